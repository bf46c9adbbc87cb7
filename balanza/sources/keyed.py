"""Keyed document sets on Parquet: replace-by-id upserts without an in-place MERGE.

Documents lie in buckets by a hash of their key. An upsert reads and rewrites only the buckets that
its documents fall into; all others keep their files. Within those, the merge is a left anti-join
against the batch's keys plus the batch itself, with no driver-side work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balanza.session import run_dir
from balanza.sources.parts import PartTable


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the last by ``order`` (descending), or any one when no order is given."""
    if not order:
        return df.dropDuplicates(list(key))
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


class KeyedSet:
    """A keyed Parquet table under ``root``. ``buckets`` counts for a new set; an old one keeps its own."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], buckets: int = 16):
        self.spark, self.key, self.buckets = spark, list(key), buckets
        self.table = PartTable(spark, root)

    def current_version(self) -> int:
        return self.table.version()

    def read(self) -> DataFrame | None:
        return self.table.read()

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("string")

    def upsert(self, batch: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
        """Replace documents whose key appears in ``batch`` and add new ones; returns the new set."""
        latest = latest_per_key(batch, self.key, order)
        if not self.current_version():
            self.table.replace(latest, self._bucket(self.buckets), notes={"buckets": self.buckets})
            return self.read()
        bucket = self._bucket(self.table.notes()["buckets"])
        staged = run_dir(self.spark, "upsert")  # the batch is needed twice: for its buckets and for the merge
        latest.write.parquet(staged)
        latest = self.spark.read.schema(latest.schema).parquet(staged)
        touched = [r[0] for r in latest.select(bucket).distinct().collect()]
        if touched:
            current = self.table.read(touched)
            kept = current.join(latest.select(*self.key), self.key, "left_anti").select(*current.columns)
            self.table.replace(kept.unionByName(latest.select(*current.columns)), bucket, touched)
        return self.read()


def route_by_type(df: DataFrame, type_col: str, roots: dict[str, KeyedSet],
                  order: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Send each type's rows to its own keyed set (one filter per target)."""
    out = {}
    for kind, target in roots.items():
        out[kind] = target.upsert(df.filter(F.col(type_col) == kind).drop(type_col), order)
    return out
