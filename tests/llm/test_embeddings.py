"""Whitening and clustering against plain numpy, on made-up vectors with odd rows."""

import hashlib

import numpy as np
import pytest

from balanza.llm.clusters import cluster, nearest_centroids
from balanza.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, cluster string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(5, 64))
    found = [(i, (centres[i % 5] + 0.3 * chance.normal(size=64)).astype(np.float32).tolist()) for i in range(400)]
    found += [(1000 + i, found[7][1]) for i in range(200)]  # one vector holds a third of all rows
    return found + [(3, found[3][1]), (None, found[4][1])]


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [], [None] * 64, [NAN] * 64, [INF] + [0.0] * 63, [1e30] * 64, [0.5] * 63]
    rows = [(i, v, 1, "other", "column") for i, v in [*vectors, *((2000 + i, v) for i, v in enumerate(odd))]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def whole(vectors):
    return np.floor(256 * np.array([v for _, v in vectors], np.float64)).astype(np.int64)


def test_whitening(table, vectors):
    x = whole(vectors)
    own = np.unique(x, axis=0)
    n, mean = len(own), own.mean(0)
    values, directions = np.linalg.eigh(np.cov(own.T, bias=True))
    rows = whiten(table, components=3).collect()
    assert len(rows) == 3 * len(x) and {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    for c in (1, 2, 3):
        got = sorted((r.vec_id or -1, r.deviation, r.whitened, r.explained) for r in rows if r.component == c)
        white = (x - mean) @ directions[:, -c] / np.sqrt(values[-c])
        expected = sorted((i or -1, int(((n * v - own.sum(0)) ** 2).sum()), w) for (i, _), v, w in zip(vectors, x, white, strict=True))
        assert [g[:2] for g in got] == [e[:2] for e in expected]
        a, b = np.array([g[2] for g in got]), np.array([e[2] for e in expected])
        assert np.allclose(a, b * np.sign(a @ b), atol=1e-8) and np.isclose(got[0][3], values[-c] / values.sum())


def test_whitening_without_variance(spark, table):
    assert whiten(table.where("false")).count() == 0
    assert whiten(table.where("vec_id >= 1000 and vec_id < 1100")).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r.component for r in whiten(line).collect()} == {1}


def test_nearest_centroids_with_ties():
    chance = np.random.default_rng(5)
    x, centroids = chance.integers(-2, 3, (3000, 3)), chance.integers(-2, 3, (30, 3))  # many equal distances and centroids
    all_distances = ((x[:, None] - centroids[None]) ** 2).sum(2)
    best, distance = nearest_centroids(x, centroids)
    assert (best == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


@pytest.mark.parametrize("k", [1, 12])
def test_clusters(table, vectors, k):
    x = whole(vectors)
    keys = [(hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest(), v.tolist()) for (i, _), v in zip(vectors, x, strict=True)]
    centroids = np.array([v for _, v in sorted(keys)[:k]])
    for turn in range(4):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(2)
        best = distances.argmin(1)
        if turn < 3:
            centroids = np.array([x[best == c].sum(0) // (best == c).sum() if (best == c).any() else old for c, old in enumerate(centroids)])
    rows = cluster(table, k=k, rounds=3).collect()
    assert sorted((r.vec_id or -1, r.cluster, r.distance) for r in rows) == sorted(
        (i or -1, int(b), int(d)) for (i, _), b, d in zip(vectors, best, distances.min(1), strict=True))
    for r in rows:
        assert r.centroid == centroids[r.cluster].tolist() and r.inertia == distances.min(1).sum()
        assert r.cluster_inertia == distances.min(1)[best == r.cluster].sum()
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest()


def test_clusters_of_few_vectors(table):
    assert cluster(table.where("false")).count() == 0
    assert {r.distance for r in cluster(table.where("vec_id < 3")).collect()} == {0}
