"""Removal of long word passages that an earlier document holds, by level-wise doubling."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from balanza.llm.common import byte_slices, ids_and_texts
from balanza.llm.exchange import found_keys, shared_keys, with_unnamed
from balanza.llm.hashing import chosen_places, covered, member, word_rolling, words


def _levels(window: int) -> list[int]:
    """Lengths from about a third of the window on, each twice the one before, up to the window."""
    first = max(1, window // 3)
    return [first, *([2 * first] if 2 * first < window else []), window]


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a ``window`` of words that also starts in a document with a smaller id.

    The search begins with short windows at places chosen by content, of which every long window
    holds one. Windows that several documents repeat are extended to twice the length, the others
    end there; the last level compares whole windows. Windows are compared by 64-bit hashes.

    Returns id, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text`` (the kept words joined
    by one space). Words are runs of bytes other than ASCII white space. Null and empty texts have
    no words. Rows that repeat an id are one document's. A row with a null id is kept whole and no
    other row loses words to it.
    """
    levels = _levels(window)
    span = window - levels[-2] + 1  # a window holds so many starts of the longest shorter ones
    text = ids_and_texts(docs, id_col, text_col)
    named = text.where("doc IS NOT NULL")

    def keys_at(level: int):
        length = levels[level]

        def keys_of(batch):
            ids = np.asarray(batch.column(0))
            known, rows = found_keys(batch.column(2)) if level else (None, None)
            for a, b, data, offsets in byte_slices(batch.column(1)):
                start, end, row = words(data, offsets)
                if len(start) < levels[0]:
                    continue
                rolling = word_rolling(data, start, end)
                keys = rolling.windows(levels[0])
                at = chosen_places(keys, span)
                if level:
                    previous = rolling.windows(levels[level - 1])
                    own = (rows >= a) & (rows < b)
                    at = np.flatnonzero(at[:len(previous)])
                    at = at[member(previous[at], row[at], known[own], rows[own] - a)]
                    keys = rolling.windows(length)
                    if length == window:
                        at = np.flatnonzero(covered(at, span - 1, 1, len(keys)))
                else:
                    at = np.flatnonzero(at)
                at = at[at + length <= len(row)]
                at = at[row[at] == row[at + length - 1]]
                yield keys[at], ids[a + row[at]]

        return keys_of

    found = shared_keys(named, keys_at(0), earlier=len(levels) == 1)
    for level in range(1, len(levels)):
        candidates = named.join(found.hint("shuffle_hash"), "doc")
        found = shared_keys(candidates, keys_at(level), earlier=level == len(levels) - 1)

    def digests(batches):
        for batch in batches:
            known, rows = found_keys(batch.column(2))
            out = []
            for a, b, data, offsets in byte_slices(batch.column(1)):
                own = (rows >= a) & (rows < b)
                drop, firsts = None, None
                if own.any():
                    start, end, row = words(data, offsets)
                    keys = word_rolling(data, start, end).windows(window)
                    hit = np.flatnonzero(member(keys, row[:len(keys)], known[own], rows[own] - a))
                    hit = hit[row[hit] == row[hit + window - 1]]
                    drop = covered(hit, 0, window, len(start))
                    firsts = np.searchsorted(row, np.arange(b - a + 1))
                raw = data.tobytes()
                for i in range(b - a):
                    found_words = raw[offsets[i]:offsets[i + 1]].split()
                    n = len(found_words)
                    if drop is not None and (gone := drop[firsts[i]:firsts[i + 1]]).any():
                        found_words = [w for w, g in zip(found_words, gone.tolist(), strict=True) if not g]
                    kept = b" ".join(found_words)
                    out.append((n, n - len(found_words), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out, strict=True)) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=False)),
                 pa.array(columns[3], pa.binary()).cast(pa.string())],
                ["doc", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return (with_unnamed(named.join(found.hint("shuffle_hash"), "doc", "left"), text)
            .mapInArrow(digests, "doc long, n_words long, n_removed long, kept_sha256 string, kept_text string")
            .withColumnRenamed("doc", id_col))
