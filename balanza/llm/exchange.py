"""Which keys do documents share? A packed exchange of 64-bit keys.

Rows of Spark's would be far larger than the keys they carry, so tasks send blocks of keys as byte
strings. Every task first settles what its own block shows: of a key that many of its documents
hold, one entry leaves the task. A key that a third of all documents hold thus costs one entry per
block, not one per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.common import shuffle_partitions
from balanza.llm.hashing import mixed

#: Keys that a task holds before it sends them.
BLOCK = 1_500_000
_SENT = "part int, keys binary, docs binary, seen binary"
_OPEN, _SHARED, _SETTLED = 0, 1, 2


def _pairs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, document) pairs in order, and where each key begins."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    begins = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    new = begins | np.r_[True, docs[1:] != docs[:-1]][:len(keys)]
    return keys[new], docs[new], begins[new]


def _outgoing(keys: np.ndarray, docs: np.ndarray, parts: int, earlier: bool) -> pa.RecordBatch:
    keys, docs, begins = _pairs(keys, docs)
    first = np.flatnonzero(begins)
    many = np.diff(np.r_[first, len(keys)]) > 1
    settled = ~begins if earlier else np.repeat(many, np.diff(np.r_[first, len(keys)]))
    seen = np.where(many & (not earlier), _SHARED, _OPEN).astype(np.uint8)
    sent, owner = keys[first], docs[first]
    part = ((sent >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
    order = np.lexsort((owner, part))  # equal owners side by side take little space
    part, sent, owner, seen = part[order], sent[order], owner[order], seen[order]
    cuts = np.searchsorted(part, np.arange(parts + 1))
    rows = [(p, sent[a:b].tobytes(), owner[a:b].tobytes(), seen[a:b].tobytes())
            for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    if settled.any():
        own = np.argsort(docs[settled], kind="stable")
        rows.append((int(keys[0] % np.uint64(parts)), keys[settled][own].tobytes(), docs[settled][own].tobytes(),
                     np.full(int(settled.sum()), _SETTLED, np.uint8).tobytes()))
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        columns, (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)], ["part", "keys", "docs", "seen"])


def by_document(docs: np.ndarray, keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """Keys on their way back, packed by the part of the documents that they belong to."""
    part = (mixed(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((docs, part))
    docs, keys, cuts = docs[order], keys[order], np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(full.astype(np.int32)), *(pa.array([x[cuts[p]:cuts[p + 1]].tobytes() for p in full], pa.binary()) for x in (docs, keys))],
        ["part", "docs", "keys"])


#: Schema of what ``by_document`` makes.
RETURNED = "part int, docs binary, keys binary"


def gathered(returned: DataFrame, parts: int) -> DataFrame:
    """One row per document with all its keys: (doc, found)."""

    def gathers(batches):
        held = [(_joined(b.column(1), np.int64), b"".join(b.column(2).to_pylist())) for b in batches]
        docs = np.concatenate([np.zeros(0, np.int64), *(d for d, _ in held)])
        if not len(docs):
            return
        data = b"".join(k for _, k in held)
        keys = np.frombuffer(data, f"V{len(data) // len(docs)}")
        order = np.argsort(docs, kind="stable")
        docs, keys = docs[order], np.ascontiguousarray(keys[order])
        first = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
        cuts = np.r_[first, len(docs)]
        for a in range(0, len(first), 5000):
            some = cuts[a:a + 5001]
            yield pa.RecordBatch.from_arrays([pa.array(docs[some[:-1]]), pa.array(
                [keys[x:y].tobytes() for x, y in zip(some, some[1:], strict=False)], pa.binary())], ["doc", "found"])

    # The filter is one that inner joins add; with it, inner and outer joins can share an exchange.
    return returned.repartitionById(parts, F.col("part")).mapInArrow(gathers, "doc long, found binary").where("doc IS NOT NULL")


def shared_owners(docs: DataFrame, keys_of) -> DataFrame:
    """Pairs (a, b) of documents that tie each document to the smallest one it shares a key with.

    Documents that share any key end up connected, without a pair for every two of them.
    """
    parts = shuffle_partitions(docs.sparkSession)

    def ties(keys, owners):
        keys, owners, begins = _pairs(keys, owners)
        least = owners[begins][np.cumsum(begins) - 1]
        far = owners > least
        pairs = np.unique(np.stack([owners[far], least[far]], 1), axis=0)
        return keys[begins], owners[begins], pairs

    def rows(part, keys, owners):
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
            (part, keys, owners), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["part", "keys", "docs"])

    def sends(batches):
        held, size = [], 0

        def flush():
            keys, owners, pairs = ties(*map(np.concatenate, zip(*held, strict=True)))
            part = ((keys >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
            cuts = np.searchsorted(part, np.arange(parts + 1))
            full = np.flatnonzero(np.diff(cuts))
            yield rows(full, [keys[cuts[p]:cuts[p + 1]].tobytes() for p in full], [owners[cuts[p]:cuts[p + 1]].tobytes() for p in full])
            if len(pairs):  # settled here; they only pass through
                yield rows([int(pairs[0, 0]) % parts], [b""], [pairs.tobytes()])

        for batch in batches:
            for keys, owners in keys_of(batch):
                held.append((keys, owners))
                size += len(keys)
                if size >= BLOCK:
                    yield from flush()
                    held, size = [], 0
        if size:
            yield from flush()

    def settles(batches):
        keys, owners, settled = [], [], [np.zeros((0, 2), np.int64)]
        for batch in batches:
            for k, d in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if k:
                    keys.append(np.frombuffer(k, np.uint64))
                    owners.append(np.frombuffer(d, np.int64))
                else:
                    settled.append(np.frombuffer(d, np.int64).reshape(-1, 2))
        if keys:
            settled.append(ties(np.concatenate(keys), np.concatenate(owners))[2])
        pairs = np.unique(np.concatenate(settled), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (docs.mapInArrow(sends, "part int, keys binary, docs binary").repartitionById(parts, F.col("part"))
            .mapInArrow(settles, "a long, b long").distinct())


def _joined(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def shared_keys(docs: DataFrame, keys_of, earlier: bool) -> DataFrame:
    """The keys of each document that other documents hold too: (doc, found), found as bytes.

    ``keys_of(batch)`` yields (keys, documents) arrays of an Arrow batch of ``docs``. With
    ``earlier`` only documents with a smaller id count as others.
    """
    parts = shuffle_partitions(docs.sparkSession)

    def sends(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for keys, owners in keys_of(batch):
                held.append((keys, owners))
                size += len(keys)
                if size >= BLOCK:
                    yield _outgoing(*map(np.concatenate, zip(*held, strict=True)), parts, earlier)
                    held, size = [], 0
        if size:
            yield _outgoing(*map(np.concatenate, zip(*held, strict=True)), parts, earlier)

    def settles(batches):
        held = [[_joined(b.column(i), t) for i, t in ((1, np.uint64), (2, np.int64), (3, np.uint8))] for b in batches]
        if not held:
            return
        keys, owners, seen = map(np.concatenate, zip(*held, strict=True))
        held = None
        done = seen == _SETTLED
        order = np.lexsort((owners[~done], keys[~done]))
        k, d, s = keys[~done][order], owners[~done][order], seen[~done][order]
        first = np.flatnonzero(np.r_[True, k[1:] != k[:-1]][:len(k)])
        size = np.diff(np.r_[first, len(k)])
        if len(k):
            least = np.repeat(d[first], size)
            if earlier:
                found = d > least
            else:
                found = np.repeat((np.maximum.reduceat(d, first) > d[first]) | (np.maximum.reduceat(s, first) > 0), size) & (s == _OPEN)
            keys, owners = np.r_[keys[done], k[found]], np.r_[owners[done], d[found]]
        if len(keys):
            yield by_document(owners, keys, parts)

    return gathered(docs.mapInArrow(sends, _SENT).repartitionById(parts, F.col("part")).mapInArrow(settles, RETURNED), parts)


def found_keys(column: pa.Array, kind: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """All keys in a column of ``found`` bytes, and the row of each."""
    found = [x or b"" for x in column.to_pylist()]
    sizes = np.array([len(x) for x in found], np.int64) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(found), kind), np.repeat(np.arange(len(column)), sizes)


def with_unnamed(joined: DataFrame, text: DataFrame) -> DataFrame:
    """Add the rows without an id, which no join keeps, to joined documents."""
    return joined.unionByName(text.where("doc IS NULL"), allowMissingColumns=True)
