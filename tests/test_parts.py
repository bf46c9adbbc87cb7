"""Tables in parts: commits touch only what changes, and survive crashes."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from balanza.sources.keyed import KeyedSet


@pytest.fixture
def root(scratch):
    return f"{scratch}/parts-{uuid.uuid4().hex[:8]}"


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "p string, v int")


def files(folder):
    """Data files under a folder with their times of change."""
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names
            if f.endswith(".parquet")}


def test_an_upsert_of_one_document_leaves_other_buckets_alone(spark, root):
    ks = KeyedSet(spark, root, ["k"], buckets=8)
    ks.upsert(spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v")))
    parts = ks.table.parts()
    ks.upsert(spark.createDataFrame([(5, "new")], "k long, v string"))
    assert [v for p, v in ks.table.parts().items() if parts[p] != v] == [2] and len(parts) == 8
    found = {r.k: r.v for r in KeyedSet(spark, root, ["k"]).read().collect()}
    assert found == {k: "new" if k == 5 else "old" for k in range(100)}
    ks.upsert(spark.createDataFrame([], "k long, v string"))
    assert ks.read().count() == 100
