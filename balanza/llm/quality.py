"""Document quality: histogram gradient-boosted trees over text statistics."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.common import held_out, stored, texts

FEATURES = [
    "words", "characters", "word_length", "upper", "digits", "marks", "symbols", "stops", "other_letters", "spaces",
    "distinct_words", "top_word", "top_three_words", "repeated_pairs", "lines", "line_length", "repeated_lines",
    "repeated_line_text", "closed_lines", "upper_words", "short_words", "long_words",
]
#: Byte classes: 1 upper case, 2 digit, 3 ! and ?, 4 other symbols, 5 , ; : and ., 6 non-ASCII, 7 white space.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 4
_CLASS[65:91], _CLASS[48:58], _CLASS[[33, 63]], _CLASS[[44, 46, 58, 59]] = 1, 2, 3, 5
_CLASS[128:], _CLASS[[9, 10, 11, 12, 13, 32]] = 6, 7


def statistics(text: str) -> list[float]:
    """The statistics of one whole text, in the order of FEATURES; an empty text has zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_CLASS[data], minlength=8) / len(data)
    n, counts = len(words), Counter(words)
    top = [c for _, c in counts.most_common(3)]
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [x for x in text.split("\n") if x.strip()]
    own = set(lines)
    line_text = sum(map(len, lines))
    return [
        math.log1p(n), math.log1p(len(text)), float(lengths.mean()), *kinds[1:8],
        len(counts) / n, top[0] / n, sum(top) / n, 1 - len(set(zip(words, words[1:], strict=False))) / max(1, n - 1),
        math.log1p(len(lines)), line_text / len(lines), 1 - len(own) / len(lines),
        1 - sum(map(len, own)) / line_text, sum(x.rstrip()[-1] in ".!?\"'" for x in lines) / len(lines),
        sum(map(str.isupper, words)) / n, float((lengths <= 2).mean()), float((lengths >= 12).mean()),
    ]


def document_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    kind = docs.schema[id_col].dataType.simpleString()

    def measured(batches):
        for batch in batches:
            rows = np.array([statistics(t) for t in texts(batch.column(1))], np.float32).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float32()))],
                ["id", "features"])

    return docs.select(id_col, text_col).mapInArrow(measured, f"id {kind}, features array<float>")


@dataclass
class Trees:
    """Boosted trees flattened into arrays: node k of a tree has its children at 2k+1 and 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1, for all rows at once: every step takes all rows one level down."""
        total = np.full(len(rows), self.base)
        depth = int(math.log2(self.feature.shape[1] + 1))
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
          least: int = 10, smooth: float = 2.0) -> Trees:
    """Fit trees to log loss; every split is sought in histograms over quantile bins."""
    n, width = rows.shape
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, 2 * inner + 1))
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3) if n else 1 - 1e-3
    base = math.log(share / (1 - share))
    if n < 2 * least or labels.min() == labels.max():
        return Trees(feature[:0], threshold[:0], value[:0], base)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], 1)
    slots = binned + np.arange(width) * bins
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            keys = ((node - first)[:, None] * width * bins + slots).ravel()
            size = count * width * bins
            g, h, c = (np.bincount(keys, w, size).reshape(count, width, bins).cumsum(2)
                       for w in (np.repeat(slope, width), np.repeat(bend, width), None))
            all_g, all_h, all_c = g[:, :, -1:], h[:, :, -1:], c[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g)**2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            gain[(c < least) | (all_c - c < least)] = 0
            best = gain.reshape(count, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(1) > 1e-9):
                f, b = divmod(int(best[k]), bins)
                feature[t, first + k], threshold[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, bend))
        value[t, inner:] = rate * g / (h + smooth)
        total += value[t, node]
    return Trees(feature, threshold, value, base)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = 30_000, threshold: float = 0.7) -> DataFrame:
    """Score each document's quality from its text alone.

    The trees learn from at most ``sample`` labelled documents, chosen by a hash of the id, never
    from the held-out quarter. Returns one row per document: id, ``held_out``, ``score`` (0 to 1;
    higher: label 1 likelier) and ``predicted`` (1 from ``threshold`` on). Null and empty texts
    are scored as texts without words. Without labels of both kinds every score is the labels'
    mean (0.999 without any labels), so nothing is rejected for lack of evidence.
    """
    measured = stored(document_statistics(docs, id_col, text_col), "text-statistics")
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label IS NOT NULL")
             .groupBy("id").agg(F.max("label").alias("label")))
    chosen = (measured.where(~held_out("id")).join(known, "id")
              .orderBy(F.xxhash64("id"), "features").limit(sample).select("features", "label").toArrow())
    rows = np.array(chosen["features"].combine_chunks().flatten(), np.float32).reshape(-1, len(FEATURES))
    trees = boost(rows, np.array(chosen["label"], np.float64))
    kind = measured.schema["id"].dataType.simpleString()

    def scored(batches):
        for batch in batches:
            values = np.asarray(batch.column(2).flatten(), np.float32).reshape(-1, len(FEATURES))
            score = trees.score(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["id", "held_out", "score", "predicted"])

    return (measured.select("id", F.coalesce(held_out("id"), F.lit(False)).alias("held_out"), "features")
            .mapInArrow(scored, f"id {kind}, held_out boolean, score double, predicted int").withColumnRenamed("id", id_col))
