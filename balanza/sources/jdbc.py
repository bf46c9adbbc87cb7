"""Relational sources over JDBC, read in parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, split_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              fetchsize: int = 10_000, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table or a parenthesised query.

    With ``split_column`` and bounds, Spark opens ``partitions`` connections, each reading one range;
    filters and projections applied later are pushed into the SQL sent to the database.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetchsize)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split_column is not None and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", split_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def jdbc_full_refresh(df: DataFrame, url: str, table: str, batchsize: int = 10_000,
                      properties: dict[str, str] | None = None) -> None:
    """Replace a table's rows (truncate, then batched inserts), keeping its DDL."""
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
              .option("truncate", "true").option("batchsize", str(batchsize)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
