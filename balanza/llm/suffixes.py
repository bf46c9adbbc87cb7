"""Removal of repeated byte strings with a sparse, distributed suffix array."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from balanza.llm.common import byte_slices, ids_and_texts, shuffle_partitions
from balanza.llm.exchange import RETURNED, by_document, found_keys, gathered, shared_keys, with_unnamed
from balanza.llm.hashing import byte_rolling, chosen_places, lookup, member, mixed


def multikey_order(words: np.ndarray) -> np.ndarray:
    """Order of rows of words: sort by the first word, then each group of equals by the next one."""
    order = np.argsort(words[:, 0], kind="stable")
    group = np.cumsum(np.r_[True, np.diff(words[order, 0]) != 0][:len(order)])
    for k in range(1, words.shape[1]):
        tied = np.r_[False, group[1:] == group[:-1]] | np.r_[group[1:] == group[:-1], False]
        at = np.flatnonzero(tied[:len(order)])
        if not len(at):
            break
        rows = order[at]
        again = np.lexsort((words[rows, k], group[at]))
        order[at] = rows[again]
        new = np.r_[True, (np.diff(group) != 0) | ((words[order[1:], k] != words[order[:-1], k]) & tied[1:])]
        group = np.cumsum(new)
    return order


class Suffixes:
    """Suffixes of a run of texts at places chosen by content.

    Every string of ``window`` bytes holds at least one of the places in its first ``span`` bytes,
    with a whole head of ``head`` bytes behind it. At a place a, the strings that begin at a-shift
    are whole for shifts ``low`` to ``high``. ``around`` hashes all that these strings cover.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int, head: int) -> None:
        self.span = window - head + 1
        rolling = byte_rolling(data)
        heads = rolling.windows(head)
        at = np.flatnonzero(chosen_places(heads, self.span))
        row = np.searchsorted(offsets, at, "right") - 1
        high = np.minimum(self.span - 1, at - offsets[row])
        low = np.maximum(0, at + window - offsets[row + 1])
        whole = low <= high
        self.at, self.row, self.low, self.high = at[whole], row[whole], low[whole], high[whole]
        self.heads = heads[self.at]
        start, end = self.at - self.high, self.at + window - self.low
        self.around = mixed(rolling.spans(start, end) + (self.low * 64 + self.high).astype(np.uint64))


def remove_repeated_strings(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts in a document with a smaller id.

    Suffixes are taken only at places chosen by content, of which every such string holds one.
    Suffixes whose head no other document has drop out first. If all that surrounds a place stands
    in an earlier document too, all its strings repeat. The rest, at the edges of repeated
    stretches, is range-partitioned by sampled splitters over the heads, sorted in its partition,
    and compared with its neighbours; equal heads never meet a partition's boundary.

    Returns id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``kept`` (the remaining bytes, which can hold parts of characters). Null and empty texts have
    no bytes. Rows that repeat an id are one document's. A row with a null id is kept whole and no
    other row loses bytes to it.
    """
    head = window // 2 - 1
    parts_of_keys = shuffle_partitions(docs.sparkSession)
    text = ids_and_texts(docs, id_col, text_col)
    named = text.where("doc IS NOT NULL")

    def parts(batch, *columns):
        """Suffixes of each run of texts, their ids, and which (row, key) pairs each column knows."""
        ids = np.asarray(batch.column(0))
        lists = [found_keys(batch.column(c)) for c in columns]
        for a, b, data, offsets in byte_slices(batch.column(1)):
            if len(data) < window:
                continue
            own = []
            for keys, rows in lists:
                inside = (rows >= a) & (rows < b)
                own.append((keys[inside], rows[inside] - a))
            s = Suffixes(data, offsets, window, head)
            yield s, ids[a + s.row], own, data

    def heads_of(batch):
        for s, ids, _, _ in parts(batch):
            yield s.heads, ids

    def surroundings_of(batch):
        for s, ids, (tied,), _ in parts(batch, 2):
            at = member(s.heads, s.row, *tied)
            yield s.around[at], ids[at]

    def open_heads_of(batch):
        for s, ids, (tied, settled), _ in parts(batch, 2, 3):
            at = member(s.heads, s.row, *tied) & ~member(s.around, s.row, *settled)
            yield s.heads[at], ids[at]

    def edges(batches):
        for batch in batches:
            for s, ids, (tied, settled), data in parts(batch, 2, 3):
                at = np.flatnonzero(member(s.heads, s.row, *tied) & ~member(s.around, s.row, *settled))
                padded = np.r_[np.zeros(s.span, np.uint8), data, np.zeros(window, np.uint8)]
                width = s.span - 1 + window
                for k in range(0, len(at), 50_000):
                    own = at[k:k + 50_000]
                    around = padded[(s.at[own] + 1)[:, None] + np.arange(width)]
                    first = around[:, s.span - 1:s.span - 1 + head]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[own]), pa.array(s.around[own].view(np.int64)), pa.array(s.low[own].astype(np.int32)),
                         pa.array(s.high[own].astype(np.int32)), *(pa.FixedSizeBinaryArray.from_buffers(
                             pa.binary(x.shape[1]), len(own), [None, pa.py_buffer(np.ascontiguousarray(x))]).cast(pa.binary())
                             for x in (first, around))], ["doc", "key", "low", "high", "head", "around"])

    def compared(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        ids, keys, low, high = (np.asarray(table[c]) for c in ("doc", "key", "low", "high"))
        span = window - head + 1
        around = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint8).reshape(len(ids), -1)
        suffix = np.zeros((len(ids), -(-window // 8) * 8), np.uint8)
        suffix[:, :window] = around[:, span - 1:]
        order = multikey_order(suffix.view(">u8").astype(np.uint64))
        suffix, around, ids, keys, low, high = (x[order] for x in (suffix, around, ids, keys, low, high))
        differ = suffix[1:] != suffix[:-1]
        common = np.where(differ.any(1), differ.argmax(1), window)
        masks = np.zeros(len(ids), np.uint64)
        left = np.zeros(len(ids), np.uint64)
        for shift in range(span):
            if shift:
                left = mixed(left * np.uint64(257) + around[:, span - 1 - shift])
            run = np.cumsum(np.r_[True, common < window - shift])
            own = np.flatnonzero((low <= shift) & (shift <= high))
            own = own[np.lexsort((ids[own], left[own], run[own]))]
            new = np.r_[True, (run[own][1:] != run[own][:-1]) | (left[own][1:] != left[own][:-1])][:len(own)]
            least = ids[own][new][np.cumsum(new) - 1]
            masks[own[ids[own] > least]] |= np.uint64(1 << shift)
        hit = masks > 0
        if hit.any():
            yield by_document(ids[hit], np.stack([keys[hit].view(np.uint64), masks[hit]], 1).view("V16").ravel(), parts_of_keys)

    tied = shared_keys(named, heads_of, earlier=False).hint("shuffle_hash")
    candidates = named.join(tied, "doc")
    settled = shared_keys(candidates, surroundings_of, earlier=True).withColumnRenamed("found", "settled").hint("shuffle_hash")
    still = shared_keys(candidates.join(settled, "doc", "left"), open_heads_of, earlier=False).hint("shuffle_hash")
    edge_rows = named.join(still, "doc").join(settled, "doc", "left").mapInArrow(
        edges, "doc long, key long, low int, high int, head binary, around binary")
    partly = (gathered(edge_rows.repartitionByRange(parts_of_keys, "head").mapInArrow(compared, RETURNED), parts_of_keys)
              .withColumnRenamed("found", "partly").hint("shuffle_hash"))

    def digests(batches):
        for batch in batches:
            full_keys, full_rows = found_keys(batch.column(2))
            pairs, pair_rows = found_keys(batch.column(3), np.dtype([("key", "u8"), ("mask", "u8")]))
            out = []
            for a, b, data, offsets in byte_slices(batch.column(1)):
                drop = np.zeros(len(data), bool)
                full, part = ((full_rows >= a) & (full_rows < b)), ((pair_rows >= a) & (pair_rows < b))
                if full.any() or part.any():
                    s = Suffixes(data, offsets, window, head)
                    all_of = member(s.around, s.row, full_keys[full], full_rows[full] - a)
                    change = np.zeros(len(data) + 1, np.int64)
                    np.add.at(change, (s.at - s.high)[all_of], 1)
                    np.add.at(change, (s.at - s.low)[all_of] + window, -1)
                    at = lookup(s.around, s.row, pairs["key"][part], pair_rows[part] - a)
                    some = np.flatnonzero(at >= 0)
                    masks = pairs["mask"][part][at[some]]
                    for shift in range(s.span if len(some) else 0):
                        shifted = s.at[some[masks >> np.uint64(shift) & np.uint64(1) > 0]] - shift
                        np.add.at(change, shifted, 1)
                        np.add.at(change, shifted + window, -1)
                    drop = change[:-1].cumsum() > 0
                begins = drop & ~np.r_[False, drop[:-1]][:len(drop)]
                inner = offsets[:-1][offsets[:-1] < len(data)]
                begins[inner] = drop[inner]
                raw = data.tobytes()
                for i in range(b - a):
                    lo, hi = offsets[i], offsets[i + 1]
                    gone = int(drop[lo:hi].sum())
                    kept = data[lo:hi][~drop[lo:hi]].tobytes() if gone else raw[lo:hi]
                    out.append((int(hi - lo), gone, int(begins[lo:hi].sum()), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out, strict=True)) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True))],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (with_unnamed(named.join(settled, "doc", "left").join(partly, "doc", "left"), text)
            .mapInArrow(digests, "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("doc", id_col))
