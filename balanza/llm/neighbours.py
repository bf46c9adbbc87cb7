"""Approximate nearest neighbours along several space-filling curves."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balanza.llm.common import stored

#: Most points of a curve that one task holds, and the fewest worth a run of their own.
RUN, LEAST = 8192, 512


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (a row of ``bits``-bit coordinates) on the Hilbert curve through all cells.

    From the coarsest level down, a cell's corner tells how the curve turns inside it: the finer
    bits of the first coordinate are exchanged with or mirrored like those of the others.
    """
    x = cells.astype(np.uint64).T.copy()
    for level in range(bits - 1, 0, -1):
        top, low = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i in range(len(x)):
            upper = (x[i] & top) > 0
            swap = np.where(upper, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, -1, -1):
        for i in range(len(x)):
            key = key << np.uint64(1) | (x[i] >> np.uint64(level) & np.uint64(1))
    return key.astype(np.int64)


def curve_keys(units: np.ndarray, curve: int, axes: int = 6, bits: int = 10) -> np.ndarray:
    """Keys of unit vectors on one curve: projected on random axes, shifted, and cut into cells."""
    chance = np.random.default_rng([curve, units.shape[1]])
    turn = np.linalg.qr(chance.normal(size=(units.shape[1], min(axes, units.shape[1]))))[0]
    scale = 3 / np.sqrt(units.shape[1])  # nearly all projections of unit vectors lie within
    at = (units @ turn / scale + 1) / 3 + chance.uniform(0, 1 / 3, turn.shape[1])
    return hilbert_keys(np.clip(at * (1 << bits), 0, (1 << bits) - 1).astype(np.int64), bits)


def _vectors(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` best rows of every query: largest score first, ties to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    q = queries[order]
    first = np.flatnonzero(np.r_[True, q[1:] != q[:-1]][:len(q)])
    rank = np.arange(len(q)) - np.repeat(first, np.diff(np.r_[first, len(q)]))
    return order[rank < k]


def nearest(table: DataFrame, k: int = 5, every: int = 50, curves: int = 14, share: float = 1 / 32, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors, by cosine, of each vector whose id is divisible by ``every``.

    All vectors lie on ``curves`` differently projected and shifted Hilbert curves. On each, a query
    is compared with at least ``share`` of all points to either side, by the exact cosine in double
    precision. The less the vectors cluster, the larger a share is needed for the same recall.
    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``; ties go to the smaller id.
    Vectors that are null, empty, zero, of another length than most, or hold null or non-finite
    numbers take no part, nor do rows with a null id. Equal vectors are one point on the curves; as
    no more than ``k`` of them besides the query can be in a result, the ``k`` + 1 smallest ids stand for them.
    """
    vectors = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        "id IS NOT NULL AND size(v) > 0 AND NOT exists(v, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf')) AND exists(v, x -> x <> 0)")
    width = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if width is None:
        return table.sparkSession.createDataFrame([], schema).withColumnRenamed("vec_id", id_col)
    vectors = vectors.where(F.size("v") == width.n)
    smallest = Window.partitionBy("v", "part").orderBy("id")
    # The smallest ids of each task's share come first, so that a vector with many copies is not sorted whole.
    few = (vectors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64))).withColumn("r", F.row_number().over(smallest))
           .where(F.col("r") <= k + 1).groupBy("v").agg(F.slice(F.sort_array(F.collect_list("id")), 1, k + 1).alias("ids")))
    points = stored(few, "points")
    asked = vectors.where(F.col("id") % every == 0)

    def on_curves(batches):
        for batch in batches:
            v = _vectors(batch.column(0))
            units = v / np.linalg.norm(v / np.abs(v).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(v).max(1, keepdims=True)
            for c in range(curves):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(v), c, np.int32)), pa.array(curve_keys(units, c)), *batch.columns],
                                                 ["curve", "key", "v", "ids"])

    kind = "curve int, key long, v array<double>, ids array<long>"
    placed = stored(points.mapInArrow(on_curves, kind), "curve-points")
    queries = asked.select("v", F.array("id").alias("ids")).mapInArrow(on_curves, kind)
    # Splitters cut every curve into runs of points; a query visits all runs within reach of its own.
    count = points.count()
    runs = max(1, min(round(1 / share), count // LEAST), -(-count // RUN))
    reach = int(np.ceil(share * runs))
    cuts = placed.groupBy("curve").agg(F.percentile_approx("key", [i / runs for i in range(1, runs)] or [0.5], 100 * runs).alias("cuts"))
    run = F.size(F.filter("cuts", lambda x: x < F.col("key"))) if runs > 1 else F.lit(0)
    stays = placed.join(cuts, "curve").withColumn("run", run).drop("cuts").withColumn("asks", F.lit(False))
    visits = (queries.join(cuts, "curve").withColumn("run", F.explode(F.sequence(run - reach, run + reach))).drop("cuts")
              .where(f"run >= 0 AND run < {runs}").withColumn("asks", F.lit(True)))

    def search(table: pa.Table) -> pa.Table:
        asks = np.asarray(table["asks"])
        v, lists = _vectors(table["v"].combine_chunks()), table["ids"].to_pylist()
        norms = np.sqrt((v**2).sum(1))
        units = v / norms[:, None]
        rows, found = np.flatnonzero(~asks), []
        for at in range(0, int(asks.sum()) if len(rows) else 0, 256):
            some = np.flatnonzero(asks)[at:at + 256]
            rough = units[some] @ units[rows].T
            last = max(0, len(rows) - k - 1)
            least = np.partition(rough, last, axis=1)[:, last] - 1e-9  # rounding must not decide between equals
            for q, scores, bound in zip(some, rough, least, strict=True):
                near = rows[scores >= bound]
                exact = (v[near] * v[q]).sum(1) / (norms[near] * norms[q])
                own = lists[q][0]
                found += [(own, i, x) for n, x in zip(near, exact, strict=True) for i in lists[n] if i != own]
        if not found:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        own, ids, scores = (np.array(x) for x in zip(*found, strict=True))
        best = _best(own, ids, scores, k)
        return pa.table({"query_id": own[best], "vec_id": ids[best], "score": scores[best]})

    hits = stays.unionByName(visits).groupBy("curve", "run").applyInArrow(search, "query_id long, vec_id long, score double")
    ranked = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id").alias(id_col), "score")
