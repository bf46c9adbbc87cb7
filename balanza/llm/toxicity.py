"""Toxic documents, told by how well two zstandard dictionaries compress their words."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.common import stored

WINDOW = 48  # bytes of the longest window; longer words are cut
_KNOWN = 500_000  # windows whose result a task remembers
#: Ends every window and both dictionaries. zstandard seeks no match in a frame's last bytes and stores short
#: frames as they are; with a known ending, even a word of one letter is compressed.
_ENDING = bytes(range(128, 152))


def windows(text: str | None) -> list[str]:
    """The words of a whole text in lower case, the longest ones cut to WINDOW characters."""
    words = (text or "").lower().split()
    if max(map(len, words), default=0) <= WINDOW:
        return words
    return list(chain.from_iterable([w[a:a + WINDOW] for a in range(0, len(w), WINDOW)] for w in words))


def _compressor(dictionary: bytes) -> zstd.ZstdCompressor:
    # The trained dictionary serves as plain content: its coding tables would differ by more than a word is worth.
    content = zstd.ZstdCompressionDict(dictionary + _ENDING, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    return zstd.ZstdCompressor(dict_data=content, compression_params=zstd.ZstdCompressionParameters(
        strategy=zstd.STRATEGY_BTOPT, min_match=3, window_log=17, hash_log=16, chain_log=17, search_log=4,
        format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False))


class Lengths(dict):
    """Remembers for each window its size and both compressed lengths, as one number, or that number's weight."""

    def __init__(self, ordinary: bytes, toxic: bytes, weights: dict[int, float] | None = None) -> None:
        super().__init__()
        self.ordinary, self.toxic, self.weights = _compressor(ordinary), _compressor(toxic), weights

    def __missing__(self, window: str) -> float:
        if len(self) >= _KNOWN:
            self.clear()
        data = window.encode("utf-8", "replace")
        frame = b" " + data + b" " + _ENDING
        found = min(len(data), 255) << 16 | len(self.ordinary.compress(frame)) << 8 | len(self.toxic.compress(frame))
        self[window] = found = found if self.weights is None else self.weights.get(found, 0.0)
        return found


def train_dictionary(terms: list[tuple[str, int]], size: int) -> bytes:
    """A zstandard dictionary of at most ``size`` bytes for words, each given with its weight.

    Without enough words to train on it holds the words themselves.
    """
    # Copies of a word lie apart: the trainer stops early where a stretch of samples has nothing new.
    samples = [f" {word} ".encode("utf-8", "replace") for n in range(20) for word, weight in terms if weight > n]
    try:
        return zstd.train_dictionary(size, samples, k=40, d=8, level=3).as_bytes()
    except zstd.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


@dataclass
class Model:
    """Two dictionaries, the calibrated weight of each pair of lengths, and the curve from weights to a score."""

    ordinary: bytes
    toxic: bytes
    weights: dict[int, float]
    curve: np.ndarray

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(evidence) @ self.curve, -30, 30)))


def _inputs(evidence: np.ndarray) -> np.ndarray:
    """Inputs of the curve from (sum of weights, number of windows) per document."""
    total, count = evidence[:, 0], np.maximum(evidence[:, 1], 1)
    return np.stack([np.ones(len(total)), total / np.sqrt(count), total / count], 1)


def _fit_curve(evidence: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton's method."""
    x = _inputs(evidence)
    curve = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (labels - p) - ridge * curve
        curve = curve + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(curve)), slope)
    return curve


def _terms(known: DataFrame, least: float, most: int) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
    """Training words of the two dictionaries: those with the most uses in ordinary text, and those that toxic
    text uses more than chance explains (a log-likelihood ratio of ``least`` or more).

    A use is a word with the word that follows it, counted once however many documents hold both. So copies
    of a document don't make its rare words look typical.
    """
    def split(batches):
        for batch in batches:
            uses = {use for label, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True)
                    for words in [windows(text)] for use in zip(words, chain(words[1:], [""]), repeat(label))}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*uses, strict=True) if uses else ([], [], []), (pa.string(), pa.string(), pa.int64()), strict=True)],
                ["word", "next", "label"])

    uses = known.select("label", "text").mapInArrow(split, "word string, next string, label long").groupBy("word", "next").agg(
        F.max(F.col("label") == 0).alias("plain"), F.max(F.col("label") == 1).alias("toxic"))
    words = stored(uses.groupBy("word").agg(F.count_if("plain").alias("plain"), F.count_if("toxic").alias("toxic")), "toxic-words")
    size = words.agg(F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic")).first()
    if not size.plain or not size.toxic:
        return [], []
    rate = (F.col("plain") + F.col("toxic")) / F.lit(size.plain + size.toxic)

    def gain(count, total):
        own = count / F.lit(total)
        return (F.when(count > 0, count * F.log(own / rate)).otherwise(0.0)
                + F.when(count < total, (total - count) * F.log((1 - own) / (1 - rate))).otherwise(0.0))

    ratio = F.when(F.col("toxic") / size.toxic > F.col("plain") / size.plain,
                   2 * (gain(F.col("plain"), size.plain) + gain(F.col("toxic"), size.toxic))).otherwise(0.0)
    toxic = words.withColumn("ratio", ratio).where(F.col("ratio") >= least).orderBy(F.desc("ratio"), "word").limit(most).collect()
    plain = words.where("plain > 0").orderBy(F.desc("plain"), "word").limit(most).collect()
    return [(r.word, r.plain) for r in plain], [(r.word, r.toxic) for r in toxic]


def learn(known: DataFrame, dictionary: int = 112_640, least: float = 15.0, most: int = 40_000) -> Model | float:
    """Fit the model to ``known`` (id, label 0 or 1, text).

    Half of the documents train the dictionaries. The others, which the dictionaries have not seen,
    calibrate what each pair of compressed lengths says. Only words, counts and two figures a
    document reach the driver. Without both labels the result is the share of label 1.
    """
    shares = known.agg(F.avg("label")).first()[0]
    if shares in (None, 0.0, 1.0):
        return float(shares or 0.0)
    half = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0
    plain, toxic = _terms(known.where(half), least, most)
    ordinary, other = train_dictionary(plain, dictionary), train_dictionary(toxic, dictionary)

    def measured(batches):
        lengths = Lengths(ordinary, other)
        for batch in batches:
            found = [Counter(map(lengths.__getitem__, windows(t))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[*c] for c in found], pa.list_(pa.int64())),
                 pa.array([[*c.values()] for c in found], pa.list_(pa.int64()))], ["label", "pair", "n"])

    pairs = stored(known.where(~half).select("label", "text").mapInArrow(
        measured, "label long, pair array<long>, n array<long>"), "toxic-lengths")
    size = {0: 0, 1: 0} | {r.label: r.n for r in pairs.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    held = pairs.select("label", F.explode("pair").alias("pair")).groupBy("pair").agg(
        F.count_if(F.col("label") == 0).alias("plain"), F.count_if(F.col("label") == 1).alias("toxic")).collect()
    odds = {r.pair: float(np.log((r.toxic + 0.5) / (size[1] + 1)) - np.log((r.plain + 0.5) / (size[0] + 1))) for r in held}
    weights = {pair: w for pair, w in odds.items() if w > 1}

    def summed(batches):
        for batch in batches:
            total = [sum(weights.get(p, 0.0) * n for p, n in zip(*row, strict=True))
                     for row in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.float64()), pa.array([sum(n) for n in batch.column(2).to_pylist()], pa.float64())],
                ["label", "total", "n"])

    rows = pairs.mapInArrow(summed, "label long, total double, n double").toArrow()
    labels, total, count = (np.array(rows[c], np.float64) for c in ("label", "total", "n"))
    return Model(ordinary, other, weights, _fit_curve(np.stack([total, count], 1), labels))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample: int = 20_000, threshold: float = 0.7) -> DataFrame:
    """Score how toxic each whole text is.

    Every word is a window. One dictionary is trained on toxic, one on ordinary text; a window that
    the toxic one compresses much better counts by a calibrated weight. The model learns from at
    most ``sample`` labelled documents of each kind, chosen by a hash of the id, never from the
    held-out third. Returns one row per document: id, ``held_out``, ``score`` (0 to 1; higher: label
    1 likelier) and ``predicted`` (1 from ``threshold`` on). Null and empty texts have no windows
    and score low; repeated ids are scored row by row. Without labels of both kinds every score is
    the share of label 1 (0 without labels).
    """
    out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label")).where("label IN (0, 1)")
              .groupBy("id").agg(F.max("label").alias("label")).where(F.crc32(F.col("id").cast("string").cast("binary")) % 3 != 1))
    chosen = [marked.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(sample) for y in (0, 1)]
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen[0].unionByName(chosen[1]), "id")
    model = learn(stored(known.select("id", "label", "text"), "toxic-sample"))
    kind = docs.schema[id_col].dataType.simpleString()

    def scored(batches):
        weights = Lengths(model.ordinary, model.toxic, model.weights) if isinstance(model, Model) else None
        for batch in batches:
            if weights is None:
                score = np.full(len(batch), model)
            else:
                found = [windows(t) for t in batch.column(2).to_pylist()]
                score = model.score(np.array([(sum(map(weights.__getitem__, w)), len(w)) for w in found], np.float64).reshape(-1, 2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["id", "held_out", "score", "predicted"])

    return (docs.select(id_col, out.alias("held_out"), text_col)
            .mapInArrow(scored, f"id {kind}, held_out boolean, score double, predicted int").withColumnRenamed("id", id_col))
