"""Language identification with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.common import held_out, texts

WIDTH = 512
_LETTERS = 4096  # letters share a vector when their code points agree in the last 12 bits


@cache
def _letter_vectors() -> np.ndarray:
    """Random +1/-1 vectors, one per letter; the first is that of the word boundary."""
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (_LETTERS, WIDTH))


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Profiles:
    """Letter-triple profiles of some texts.

    A triple's vector binds its letters' vectors, permuted by their place, by multiplication, and a
    text's profile is the sum of its triples' vectors. Runs of other characters count as one word
    boundary. Sums are linear, so products with a profile are added up from the products of its
    triples, and the long vectors of the texts themselves are never built. As random vectors are
    nearly orthogonal, a profile's length follows from its counts.
    """

    def __init__(self, found: list[str]) -> None:
        joined = "\x00".join(t.lower().replace("\x00", " ") for t in found) + "\x00"
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        letter = _is_letter()[codes]
        doc = np.cumsum(codes == 0) - (codes == 0)
        self.lettered = np.bincount(doc[letter], minlength=len(found)) > 0
        keep = letter | np.r_[False, letter[:-1]]  # one boundary after each run of letters
        symbols, doc = np.where(letter, codes % (_LETTERS - 1) + 1, 0)[keep].astype(np.int64), doc[keep]
        same = doc[:-2] == doc[2:]
        keys = (doc[:-2] << 36 | symbols[:-2] << 24 | symbols[1:-1] << 12 | symbols[2:])[same]
        keys.sort()
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        self.counts = np.diff(np.r_[first, len(keys)])
        self.doc = keys[first] >> 36
        kinds, self.kind = np.unique(keys[first] & (1 << 36) - 1, return_inverse=True)
        base = _letter_vectors()
        self.vectors = (np.roll(base[kinds >> 24], 2, 1) * np.roll(base[kinds >> 12 & 4095], 1, 1)
                        * base[kinds & 4095]).astype(np.float32)
        self.norms = np.sqrt(WIDTH * np.bincount(self.doc, self.counts**2, len(found)))

    def cosines(self, prototypes: np.ndarray) -> np.ndarray:
        """Cosine of each text with each unit prototype; 0 for texts without a triple."""
        products = self.vectors @ prototypes.T.astype(np.float32)
        out = np.stack([np.bincount(self.doc, self.counts * p[self.kind], len(self.norms)) for p in products.T], 1)
        return out / np.maximum(self.norms, 1e-9)[:, None]

    def bundled(self, chosen: np.ndarray) -> np.ndarray:
        """Sum of the unit profiles of the chosen texts."""
        weights = self.counts / self.norms[self.doc] * chosen[self.doc]
        return np.bincount(self.kind, weights, len(self.vectors)) @ self.vectors


def _blocks(column: pa.Array, most: int = 1 << 21):
    """Texts of a column in runs of about ``most`` characters."""
    run, size = [], 0
    for t in texts(column):
        run.append(t)
        size += len(t)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def learn_languages(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> tuple[list[str], np.ndarray]:
    """Language names and their prototypes: the sums of the unit profiles of all known documents."""
    known = docs.where(F.col(lang_col).isNotNull() & ~F.coalesce(held_out(id_col), F.lit(True)))

    def summed(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, at = np.array(batch.column(0).to_pylist(), object), 0
            for run in _blocks(batch.column(1)):
                found = Profiles(run)
                own, at = names[at:at + len(run)], at + len(run)
                for name in set(own):
                    sums[name] = sums.get(name, 0) + found.bundled(own == name)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*sums], pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "sums"])

    parts = known.select(F.col(lang_col).alias("lang"), text_col).mapInArrow(summed, "lang string, sums array<double>")
    rows = (parts.select("lang", F.posexplode("sums").alias("k", "v")).groupBy("lang", "k").agg(F.sum("v").alias("v"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("k", "v"))).alias("v")).orderBy("lang").collect())
    prototypes = np.array([[x.v for x in r.v] for r in rows]).reshape(-1, WIDTH)
    return [r.lang for r in rows], prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Predict each document's language from its text alone.

    Prototypes are learnt from every document with a known language, so that rare languages count
    too, but never from the held-out quarter. Returns id, ``held_out``, ``lang_pred`` (the
    prototype with the largest cosine; ``und`` for texts that are null or have no letter, and for
    all texts when no language is known) and ``score``, the cosine, at least 0 (0 for ``und``).
    """
    names, prototypes = learn_languages(docs, id_col, text_col, lang_col)
    kind = docs.schema[id_col].dataType.simpleString()

    def predicted(batches):
        for batch in batches:
            langs, scores = [], []
            for run in _blocks(batch.column(2)):
                found = Profiles(run)
                cosine = found.cosines(prototypes) if names else np.zeros((len(run), 1))
                known = found.lettered if names else np.zeros(len(run), bool)
                langs += [names[b] if ok else "und" for b, ok in zip(cosine.argmax(1), known, strict=True)]
                scores += np.where(known, np.clip(cosine.max(1), 0, 1), 0).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["id", "held_out", "lang_pred", "score"])

    return (docs.select(id_col, F.coalesce(held_out(id_col), F.lit(False)).alias("held_out"), text_col)
            .mapInArrow(predicted, f"id {kind}, held_out boolean, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
