"""Toxicity on made-up documents: held-out accuracy, and defined scores for odd ones."""

import random
import zlib

import pytest

from balanza.llm.toxicity import score_toxicity, windows

LABELS = "doc_id long, toxic int, text string"
MARKED = ["grumbold", "snarkwit", "blatherop", "mopefist"]  # invented insults


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(8)
    known = ["".join(chance.choice("abcdefghiklmnoprstuv") for _ in range(chance.randint(2, 9))) for _ in range(900)]
    out = []
    for i in range(1500):
        words = chance.choices(known, k=chance.randint(30, 200))
        if i % 4 == 0:
            for _ in range(1 + len(words) // 25):
                words[chance.randrange(len(words))] = chance.choice(MARKED) + chance.choice(["", "", ".", ","])
        out.append((i, int(i % 4 == 0), " ".join(words)))
    return out


def test_windows_cover_the_whole_text():
    assert windows(None) == [] and windows(" \n") == []
    assert windows("One TWO") == ["one", "two"] and "".join(windows("x" * 1000)) == "x" * 1000


def test_held_out_accuracy(spark, rows):
    odd = [None, "", " \n ", "x" * 500_000, "ñ"]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, _, t in rows] + [(9000 + i, t, None, None) for i, t in enumerate(odd)]
                                 + [(1, rows[1][2], "a", "b"), (None, rows[0][2], None, None)],
                                 "doc_id long, text string, label string, score string").repartition(4)
    labels = spark.createDataFrame([(i, y, "other") for i, y, _ in rows] + [(9999, 1, None), (5, None, None)], LABELS)
    got = score_toxicity(docs, labels).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    known = {i: y for i, y, _ in rows}
    unseen = [r for r in got if r.doc_id in known and r.held_out]
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    assert sum(r.predicted == known[r.doc_id] for r in unseen) / len(unseen) > 0.97
    assert all(r.score < 0.5 for r in got if r.doc_id and r.doc_id >= 9000)


def test_missing_labels(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, _, t in rows[:20]], "doc_id long, text string")
    assert {r.score for r in score_toxicity(docs, spark.createDataFrame([], LABELS)).collect()} == {0.0}
    one = spark.createDataFrame([(i, 1, None) for i in range(20)], LABELS)
    assert {r.score for r in score_toxicity(docs, one).collect()} == {1.0}
    assert score_toxicity(docs.where("false"), one).count() == 0
