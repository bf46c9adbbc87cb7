"""Centroid clustering of embeddings with Orchard's search for the nearest centroid."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.common import stored
from balanza.llm.vectors import whole_vectors

BLOCK = 1 << 15  # vectors searched at once


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number.

    Every centroid has a list of the others, nearest first. A vector walks down the list of its best
    centroid so far. When it meets a closer one it jumps to that one's list. Centroids that it has met
    are marked and skipped. It stops where the list's distance is more than twice its own distance:
    by the triangle inequality nothing beyond can be as close.
    """
    between = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
    order = np.argsort(between, 1, kind="stable")
    away = np.take_along_axis(between, order, 1)
    n, k = len(x), len(centroids)
    best, at = np.zeros(n, np.int64), np.zeros(n, np.int64)
    distance = ((x - centroids[0]) ** 2).sum(1)
    met = np.zeros((n, k), bool)
    met[:, 0] = True
    walking = np.arange(n)
    while len(walking):
        own, place = best[walking], at[walking]
        # Squared distances: more than twice as far is more than four times as much.
        walking = walking[away[own, place] <= 4 * distance[walking]]
        found = order[best[walking], at[walking]]
        at[walking] += 1
        fresh = ~met[walking, found]
        rows, found = walking[fresh], found[fresh]
        met[rows, found] = True
        d = ((x[rows] - centroids[found]) ** 2).sum(1)
        closer = (d < distance[rows]) | (d == distance[rows]) & (found < best[rows])
        rows = rows[closer]
        best[rows], distance[rows], at[rows] = found[closer], d[closer], 0
        walking = walking[at[walking] < k]
    return best, distance


def _blocks(column: pa.Array, width: int):
    x = np.asarray(column.flatten(), np.int64).reshape(-1, width)
    for a in range(0, len(x), BLOCK):
        yield a, x[a:a + BLOCK]


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Centroids after one round: the rounded-down mean of the vectors nearest to each."""
    points, width = np.array(centroids, np.int64), len(centroids[0])

    def summed(batches):
        total, count = np.zeros(points.shape, np.int64), np.zeros(len(points), np.int64)
        for batch in batches:
            for _, x in _blocks(batch.column(0), width):
                best, _ = nearest_centroids(x, points)
                order = np.argsort(best, kind="stable")
                first = np.flatnonzero(np.r_[True, best[order][1:] != best[order][:-1]][:len(order)])
                total[best[order][first]] += np.add.reduceat(x[order], first, 0)
                count += np.bincount(best, minlength=len(points))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "total"])

    parts = vectors.select("x").mapInArrow(summed, "cluster long, n long, total array<long>")
    sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *(
        F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width))).collect()
    moved = [*centroids]
    for r in sums:
        moved[r.cluster] = [int(r[f"s{i}"]) // r.n for i in range(width)]
    return moved


def cluster(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 40, rounds: int = 5,
            length: int = 64, seed: str = "2") -> DataFrame:
    """Cluster embeddings around ``k`` centroids in exact whole-number arithmetic.

    Vectors of another length, and those that ``whole_vectors`` drops, take no part. The centroids start
    as the vectors whose ``<seed>:<id>`` has the smallest SHA-256 (a null id counts as empty text; ties by
    vector). Each round assigns every vector and moves each centroid that has vectors to their mean,
    rounded down. With fewer than ``k`` vectors there are as many centroids as vectors; without any, the
    result is empty. Repeated rows count as often as they occur. Only centroids reach the driver.

    Returns one row per vector: id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all), ``centroid`` and ``centroid_sha256``.
    """
    spark = df.sparkSession
    vectors = stored(whole_vectors(df, id_col, vector_col, length), "whole-vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = [r.x for r in vectors.orderBy(hashed, "x").limit(k).select("x").collect()]
    for _ in range(rounds if centroids else 0):
        centroids = _moved(vectors, centroids)
    points = np.array(centroids, np.int64).reshape(-1, length)
    kind = vectors.schema["id"].dataType.simpleString()

    def assigned(batches):
        for batch in batches:
            found = [nearest_centroids(x, points) for _, x in _blocks(batch.column(1), length)]
            best, distance = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found, strict=True) if found else ([], [])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    rows = stored(vectors.mapInArrow(assigned, f"id {kind}, cluster int, distance long"), "clusters")
    spent = {r.cluster: r.spent for r in rows.groupBy("cluster").agg(F.sum("distance").alias("spent")).collect()}
    about = spark.createDataFrame(
        [(i, spent[i], sum(spent.values()), c, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids) if i in spent],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>, centroid_sha256 string")
    # At most k rows, so that sending them to every task is safe.
    return rows.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256")
