"""Readers and writers: Parquet tables, workbook sheets, the loan CSV, JDBC, keyed document sets."""
