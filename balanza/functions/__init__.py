"""Column functions: text conforming, dates, rules and formats. All are native Spark expressions."""
