"""balanza: a PySpark library for a dimensional warehouse of bank balances and a card-transaction stream.

The batch side conforms loan and deposit sources into a star schema with a type 2 bank dimension and
answers OLAP questions over it (delinquency, intermediation, market share, month-over-month change).
The event side parses, times, enriches and tags transaction lines with Structured Streaming and
aggregates the resulting event table. Every job is a lazy DataFrame plan that Catalyst optimises.
"""

__version__ = "0.1.0"
