"""Packing token sequences by Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import os
import zlib
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from balanza.llm.common import texts

#: Windows balanced against each other at a time; bounds the tokens that a task holds.
GROUP = 64
#: Encoded words remembered per Python worker; the memory is cleared when full, which costs time only.
REMEMBERED = 1_500_000

#: Signs that are encoded apart from the word before them.
_SIGNS = (".", ",", ";", ":")

_ENCODERS: dict[int, WordEncoder] = {}


def _is_plain(word: str) -> bool:
    """True for a word of Latin letters only, also in lower case: that of U+0130 holds a combining mark."""
    return word.isalpha() and (word.isascii() or (max(word) < "\u0250" and word.lower().isalpha()))


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering each word's ids."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def learn(self, new: list[str]) -> None:
        """Remember the ids of new words.

        A plain word is encoded in lower case and apart from the sign that closes it, so that its forms
        share one encoding.
        """
        known, split, plain, others = self.known, [], set(), set()
        for word in new:
            stem, sign = (word[:-1], word[-1]) if word[-1:] in _SIGNS else (word, "")
            if _is_plain(stem):
                stem = stem.lower()
                if stem not in known:
                    plain.add(stem)
                if sign and sign not in known:
                    others.add(sign)
                if stem is not word:
                    split.append((word, stem, sign))
            else:
                others.add(word)
        words = list(plain)
        if words:  # one call for all: each plain word stays a word of its own
            joint = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
            places = np.array(joint.word_ids)
            if len(np.unique(places)) == len(words) == places[-1] + 1:
                ids, cuts = np.array(joint.ids, "<u4").tobytes(), (4 * np.searchsorted(places, np.arange(len(words) + 1))).tolist()
                known.update((w, ids[x:y]) for w, x, y in zip(words, cuts, cuts[1:], strict=False))
            else:  # the tokenizer splits words of letters: each is encoded alone
                others |= plain
        alone = list(others)
        for w, e in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False), strict=True):
            known[w] = np.array(e.ids, "<u4").tobytes()
        for word, stem, sign in split:
            known[word] = known[stem] + known[sign] if sign else known[stem]

    def encode(self, batch: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        whole = {i: t for i, t in enumerate(batch) if any(m in t for m in self.marks)}
        cut = pc.split_pattern(pa.array(["" if i in whole else t.replace("\n", " ") for i, t in enumerate(batch)], pa.large_string()), " ")
        places = cut.flatten().dictionary_encode()  # each different word is looked up once
        words = places.dictionary.to_pylist()
        found = list(map(known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        self.learn([words[i] for i in missing])
        for i in missing:
            found[i] = known[words[i]]
        found = pa.array(found, pa.large_binary()).take(places.indices)
        _, ends, ids = found.buffers()
        cuts = np.frombuffer(ends, np.int64)[cut.offsets.to_numpy()].tolist()
        ids = memoryview(ids or b"")
        return [np.array(self.tokenizer.encode(whole[i], add_special_tokens=False).ids, "<u4").tobytes() if i in whole
                else bytes(ids[x:y]) for i, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False))]


def balance(sizes: list[int], windows: int) -> np.ndarray:
    """Window of each item so that the windows' sums are nearly equal.

    Each item starts as a partition of its own: one full window, the others empty. The two
    partitions with the largest imbalance merge, the fullest window of one with the emptiest of the
    other, until one partition is left.
    """
    zeros = np.zeros(windows - 1, np.int64)
    sums: list[np.ndarray | None] = [np.r_[s, zeros] for s in sizes]
    merges: list[tuple[int, int, np.ndarray]] = []
    heap = [(-s, i) for i, s in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heappop(heap), heappop(heap)
        joint = sums[a] + sums[b][::-1]
        order = np.argsort(-joint, kind="stable")
        joint = joint[order] - joint[order[-1]]
        sums[a] = sums[b] = None
        merges.append((a, b, order))
        sums.append(joint)
        heappush(heap, (-int(joint[0]), len(sums) - 1))
    labels: dict[int, np.ndarray] = {len(sums) - 1: np.arange(windows)}
    for made in range(len(merges) - 1, -1, -1):
        a, b, order = merges[made]
        own = labels.pop(len(sizes) + made)
        slots = np.empty(windows, np.int64)
        slots[order] = own
        labels[a], labels[b] = slots, slots[::-1]
    return np.array([labels[i][0] for i in range(len(sizes))], np.int64)


def fill(pieces: list[tuple[int, int, int]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Pieces (item, start, length) dealt to the fewest windows that hold them.

    The balanced windows differ by a little; what a window has over its capacity is cut off its
    last piece and moves to windows with room.
    """
    total = sum(p[2] for p in pieces)
    windows = -(-total // capacity)
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(windows)]
    for piece, at in zip(pieces, balance([p[2] for p in pieces], windows), strict=True):
        out[at].append(piece)
    room, surplus = [], []
    for w in out:
        over = sum(p[2] for p in w) - capacity
        while over > 0:
            item, start, length = w.pop()
            keep = max(0, length - over)
            if keep:
                w.append((item, start, keep))
            surplus.append((item, start + keep, length - keep))
            over -= length - keep
        if over < 0:
            room.append([w, -over])
    for item, start, length in surplus:
        while length:
            w, free = room[-1]
            part = min(length, free)
            w.append((item, start, part))
            start, length = start + part, length - part
            room[-1][1] -= part
            if free == part:
                room.pop()
    return out


def pack(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack every document's token ids, closed by ``end_id``, into sequences of at most ``capacity``.

    ``vocabulary`` is the path of a tokenizer in JSON form that drops white space. Returns one row per piece: the document, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` of its little-endian 32-bit ids, ``doc_tokens``, ``sequence_id``, the
    piece's ``offset`` in the sequence, and the ``ids`` themselves. Documents are cut where a
    sequence is full, so only the last sequences of a task have padding. Null and empty texts are
    just ``end_id``; repeated ids are packed as separate documents; other columns are not read.
    """
    content = Path(vocabulary).read_text()
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
              "ids binary")

    def packed(batches):
        key = hash(content)
        if key not in _ENCODERS:
            _ENCODERS[key] = WordEncoder(content)
        end = np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 40
        held: list[tuple[object, bytes]] = []
        waiting: list[tuple[int, int, int]] = []
        total, id_type = 0, None

        def rows(sequences):
            nonlocal next_id
            out = []
            for sequence in sequences:
                offset = 0
                for item, start, length in sequence:
                    doc, ids = held[item]
                    own = ids[4 * start:4 * (start + length)]
                    out.append((doc, start, length, zlib.crc32(own), len(ids) // 4, next_id, offset, own))
                    offset += length
                next_id += 1
            columns = list(zip(*out, strict=True))
            types = [id_type, *[pa.int64()] * 6, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                               "offset", "ids"])

        for batch in batches:
            id_type = batch.column(0).type
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for doc, ids in zip(part.column(0).to_pylist(), _ENCODERS[key].encode(texts(part.column(1))), strict=True):
                    held.append((doc, ids + end))
                    start, left = 0, len(ids) // 4 + 1
                    while left:
                        length = min(left, capacity, GROUP * capacity - total)
                        waiting.append((len(held) - 1, start, length))
                        start, left, total = start + length, left - length, total + length
                        if total == GROUP * capacity:
                            yield rows(fill(waiting, capacity))
                            waiting, total = [], 0
                    if not waiting:
                        held = []
                    elif waiting[0][0] > 0:  # forget documents that are packed whole
                        done = waiting[0][0]
                        held, waiting = held[done:], [(i - done, s, n) for i, s, n in waiting]
        if waiting:
            yield rows(fill(waiting, capacity))

    return docs.select(id_col, text_col).mapInArrow(packed, schema).withColumnRenamed("id", id_col)
