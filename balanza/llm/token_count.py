"""Token counts of a byte-level BPE vocabulary, by heap-and-linked-list merging."""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from balanza.llm.common import texts

#: How a byte-level BPE vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Remembered counts per Python worker; the memory is cleared when full, which costs time only.
REMEMBERED = 700_000

_COUNTERS: dict[int, BytePairCounter] = {}


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies: Latin-1's visible
    characters stand for themselves, the other bytes take the code points from 256 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class BytePairCounter:
    """Counts tokens without making them: initial byte symbols minus merges."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        symbol = {letter: b for b, letter in letters.items()}
        self.rank: dict[int, int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.rank[symbol[left] << 32 | symbol[right]] = rank
            symbol.setdefault(left + right, 256 + rank)
        self.made = {rank: symbol[left + right] for rank, (left, right) in enumerate(
            p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"])}
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.marks = special
        self.split = regex.compile(SPLIT)
        self.loose = regex.compile(r" \s")
        self.after_space: dict[str, int] = {}
        self.words: dict[str, int] = {}

    def merged(self, word: bytes) -> int:
        """Tokens of one pre-split word: pop the lowest-ranked adjacent pair until none is left."""
        n = count = len(word)
        if n < 2:
            return n
        rank, made = self.rank, self.made
        symbols = list(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i in range(n - 1) if (r := rank.get(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapify(heap)
        while heap:
            r, i = heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= n or rank.get(symbols[i] << 32 | symbols[j]) != r:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j] = made[r], -1
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (s := rank.get(symbols[i] << 32 | symbols[k])) is not None:
                    heappush(heap, (s, i))
            h = before[i]
            if h >= 0 and (s := rank.get(symbols[h] << 32 | symbols[i])) is not None:
                heappush(heap, (s, h))
        return count

    def plain(self, text: str) -> int:
        """Tokens of a text without special strings."""
        words, total = self.words, 0
        for word in self.split.findall(text):
            count = words.get(word)
            if count is None:
                count = self.merged(word.encode("utf-8", "replace"))
                if len(word) < 100:
                    words[word] = count
            total += count
        return total

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        if self.special is not None and any(m in text for m in self.marks):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self._count, parts))
        return self._count(text)

    def _count(self, text: str) -> int:
        if self.loose.search(text):  # a run of white space is split by what follows it
            return self.plain(text)
        # A space before a visible character always starts a new word, so the text can be cut there.
        first, *rest = text.split(" ")
        if rest and not rest[-1]:
            return self.plain(text)
        known = self.after_space
        if len(known) + len(self.words) > REMEMBERED:
            known.clear()
            self.words.clear()
        total = self.plain(first)
        for piece in rest:
            count = known.get(piece)
            if count is None:
                count = self.plain(" " + piece)
                if len(piece) < 100:
                    known[piece] = count
            total += count
        return total


def _counter(vocabulary: str) -> BytePairCounter:
    key = hash(vocabulary)
    if key not in _COUNTERS:
        _COUNTERS[key] = BytePairCounter(vocabulary)
    return _COUNTERS[key]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document: its id, UTF-8 length, token count, and whether the count is over ``limit``.

    ``vocabulary`` is the path of a byte-level BPE vocabulary in JSON form. Counts include no begin,
    end or added tokens; special strings that stand in a text count as one token. Null and empty
    texts have 0 tokens. Repeated ids stay repeated rows, other columns are not read, and a text of
    any length is counted whole.
    """
    content = Path(vocabulary).read_text()

    def counts(batches):
        counter = _counter(content)
        for batch in batches:
            found = texts(batch.column(1))
            tokens = [counter.count(t) for t in found]
            size = [len(t.encode("utf-8", "replace")) for t in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([t > limit for t in tokens], pa.bool_())], ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, text_col)
            .mapInArrow(counts, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
            .withColumnRenamed("id", id_col))
