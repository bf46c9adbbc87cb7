"""Whitened embeddings by distributed block matrices."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balanza.llm.common import shuffle_partitions, stored
from balanza.llm.vectors import whole_vectors

SIDE = 1024  # columns of a block
ENTRIES = 1 << 19  # numbers in a block of rows: 4 MB


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """Number the rows from 0 without gaps, in the column ``row``.

    A row's place is written down with it, so a lost executor can't change it.
    """
    placed = stored(df.withColumn("part", F.spark_partition_id()).withColumn(
        "place", F.monotonically_increasing_id() - F.shiftleft(F.col("part").cast("long"), 33)), name)
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return placed.join(before, "part").withColumn("row", F.col("before") + F.col("place")).drop("part", "place", "before")


def _matrix(rows: DataFrame, height: int, width: int, tall: int) -> BlockMatrix:
    """A block matrix of the columns ``row`` and ``v`` (array of double)."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector("v").alias("v")), "v")
    return IndexedRowMatrix(vectors, height, width).toBlockMatrix(tall, min(SIDE, width))


def _scatter(rows: BlockMatrix, parts: int) -> np.ndarray:
    """The product of the transposed matrix with itself, on the driver.

    All rows meet in the few blocks of a small product. So Spark is told to add them up in ``parts``
    tasks first; the Python method lacks that argument of the Scala one.
    """
    turned, whole = rows.transpose()._java_matrix_wrapper, rows._java_matrix_wrapper._java_model
    return BlockMatrix(turned.call("multiply", whole, parts), rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """Project embeddings on their main directions, scaled to unit variance and no correlation.

    Vectors that ``whole_vectors`` drops take no part, nor do those shorter or longer than most (of equally
    common lengths the longest counts). Means and covariance come from the distinct vectors, so copies
    don't weigh more; every row is projected. Only the covariance of the components, whose number doesn't grow
    with the data, reaches the driver. Directions along which the vectors don't vary are left out, so a
    table of equal vectors, and an empty one, give no rows.

    Returns a row for each vector and component: id, ``component`` (from 1, largest variance first), ``n``
    (distinct vectors), ``deviation`` (exact squared distance from the mean, times n squared; null where it
    is beyond a long), ``whitened``, ``explained`` (the component's part of all variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors is from the identity).
    """
    spark = df.sparkSession
    every = whole_vectors(df, id_col, vector_col)
    lengths = every.groupBy(F.size("x").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    empty = spark.createDataFrame([], f"{id_col} {df.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
                                      "whitened double, explained double, identity_error double")
    if lengths is None:
        return empty
    width = lengths.width
    every = _numbered(every.where(F.size("x") == width), "whole-vectors")
    # Copies are dropped by hash aggregation, which combines them before the shuffle.
    fit = _numbered(every.groupBy("x").agg(F.min("row").alias("first")), "distinct-vectors")
    sums = fit.agg(F.count(F.lit(1)), *(F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(width))).first()
    n, total = sums[0], [int(s) for s in sums[1:]]
    means = F.array(*(F.lit(s / n) for s in total))
    tall = max(1, ENTRIES // width)

    def centred(rows: DataFrame, height: int) -> BlockMatrix:
        return _matrix(rows.select("row", F.zip_with("x", means, lambda a, m: a - m).alias("v")), height, width, tall)

    parts = max(1, min(-(-n // tall), shuffle_partitions(spark)))
    spread = _scatter(centred(fit, n), parts) / n
    values, directions = np.linalg.eigh(spread)
    values, directions = values[::-1], directions[:, ::-1]
    kept = int((values[:components] > max(values[0], 0) * 1e-12).sum())
    if not kept:
        return empty
    turn = spark.createDataFrame([(i, row) for i, row in enumerate((directions[:, :kept] / np.sqrt(values[:kept])).tolist())],
                                 "row long, v array<double>")

    def projected(rows: DataFrame, height: int, name: str) -> DataFrame:
        product = centred(rows, height).multiply(_matrix(turn, width, kept, min(SIDE, width))).toIndexedRowMatrix()
        found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model).toDF("row", "v")
        return stored(found.select("row", vector_to_array("v").alias("v")), name)

    white = projected(fit, n, "whitened-distinct")
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    found = white.agg(*(F.avg(F.col("v")[i] * F.col("v")[j]) - F.avg(F.col("v")[i]) * F.avg(F.col("v")[j]) for i, j in pairs)).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))
    away = F.zip_with("x", F.array(*(F.lit(s).cast("long") for s in total)), lambda a, s: F.try_subtract(F.try_multiply(F.lit(n), a), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda sum_, d: F.try_add(sum_, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(v / values.sum())) for v in values[:kept]))
    rows = projected(every, every.count(), "whitened").join(every.select("row", "id", deviation.alias("deviation")), "row")
    return rows.select("id", "deviation", F.posexplode("v").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
