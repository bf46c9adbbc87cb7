"""DataFrame operators of the warehouse: conforming, dimensions, facts, OLAP, checks."""
