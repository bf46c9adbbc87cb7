"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.session import run_dir


#: Has Spark remove the shuffle files of a query at its end, not only when the driver collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage, so later steps neither repeat the work nor depend on the executors that did it.
    Nothing reads the shuffle files of the write again: they go as soon as it is done.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def held_out(id_col: str) -> Column:
    """True for the fixed quarter of documents whose labels no model may see."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def ids_and_texts(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """The columns ``doc`` (the id as long) and ``text``.

    A text column of that name is taken as it is: a needless alias would keep Spark from sharing one
    exchange of the texts between the steps of a plan.
    """
    text = F.col(text_col) if text_col == "text" else F.col(text_col).alias("text")
    return docs.select(F.col(id_col).cast("long").alias("doc"), text, *more)


def texts(column: pa.Array) -> list[str]:
    """Whole texts of an Arrow string column; null becomes empty."""
    return [t or "" for t in column.to_pylist()]


def byte_slices(column: pa.Array, most: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``most`` bytes (one long text is never cut).

    Yields (first row, end row, UTF-8 bytes, offsets of the rows in them); null texts are empty.
    """
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offs, offs[first] + most, "right")) - 1)
        yield first, end, data[offs[first]:offs[end]], offs[first:end + 1] - offs[first]
        first = end
