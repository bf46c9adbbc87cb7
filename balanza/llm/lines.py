"""Removal of lines that an earlier document holds, word for word or but for one character."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balanza.llm.common import byte_slices, ids_and_texts
from balanza.llm.exchange import found_keys, shared_keys, with_unnamed
from balanza.llm.hashing import _BASES, Rolling, member, mixed


class Lines:
    """The lines of a run of texts, as spans of their characters."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        begins = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        edges = begins[offsets]
        breaks = np.flatnonzero(codes == 10)
        row = np.r_[np.arange(len(offsets) - 1), np.searchsorted(edges, breaks, "right") - 1]
        start = np.r_[edges[:-1], breaks + 1]
        order = np.lexsort((start, row))
        self.row, self.start = row[order], start[order]
        last = np.r_[self.row[1:] != self.row[:-1], True]
        self.end = np.where(last, edges[self.row + 1], np.r_[self.start[1:], 1] - 1)
        self.length = self.end - self.start
        black = np.r_[0, np.cumsum(~np.isin(codes, (9, 11, 12, 13, 32, 160)) & (codes != 10))]
        self.blank = black[self.end] == black[self.start]
        self.rolling = Rolling(mixed(codes.astype(np.uint64) + np.uint64(1)), _BASES[0])
        self.keys = self.rolling.spans(self.start, self.end)

    def halves(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Four keys for each line: of two lines one edit apart, at least one is common.

        An edit leaves the first or the second half of the shorter line as it is; a line may be the
        shorter one or a character longer.
        """
        keys = []
        for less in (0, 1):
            short = self.length[at] - less
            tag = short.astype(np.uint64) * np.uint64(2)
            keys.append(mixed(self.rolling.spans(self.start[at], self.start[at] + short // 2) + tag))
            keys.append(mixed(self.rolling.spans(self.end[at] - (short - short // 2), self.end[at]) + tag + np.uint64(1)))
        return np.concatenate(keys), np.tile(at, 4)

    def variants(self, at: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys of each line without its i-th character, and of the whole line, both with i.

        Lines that share a key differ at most by one character put in, left out or changed at i, so
        equal keys need no further check of the distance. They come for ``most`` places at a time,
        so that a very long line takes no more memory than many short ones.
        """
        last = np.cumsum(self.length[at] + 1)
        sums, down = self.rolling.sums, self.rolling.down
        for low in range(0, int(last[-1]) if len(at) else 0, most):
            step = np.arange(low, min(low + most, int(last[-1])))
            which = np.searchsorted(last, step, "right")
            line = at[which]
            i = step - (last[which] - self.length[line] - 1)
            start, end, cut = self.start[line], self.end[line], self.start[line] + i
            place = i.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            inside = cut < end
            c, s, e = cut[inside], start[inside], end[inside]
            without = mixed((sums[c] - sums[s]) * down[s] + (sums[e] - sums[c + 1]) * down[s + 1])
            yield np.r_[mixed(self.keys[line] + place), mixed(without + place[inside])], np.r_[line, line[inside]]


def remove_repeated_lines(docs: DataFrame, least: int = 20, id_col: str = "doc_id", text_col: str = "text",
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove every line that stands in a document with a smaller id, or earlier in its own.

    Lines of at least ``least`` characters also go if a line of a document with a smaller id is one
    edit away: a character put in, left out or changed. Returns id, ``n_lines``, ``n_removed`` and
    ``kept_text``, the remaining lines; ``carry`` names other columns to return in a struct ``carried``.
    Blank lines stay and never count as repeats. Null texts have no lines and stay null; an empty text has one blank line. Rows that repeat an id are one
    document's. A row with a null id is kept whole and no other row loses lines to it.
    """
    others = [F.struct(*(F.col(f"`{c}`") for c in carry)).alias("carried")] if carry else []
    text = ids_and_texts(docs, id_col, text_col, *others)
    whole_rows = text.where("doc IS NOT NULL")
    named = whole_rows.select("doc", "text")

    def parts(batch, *columns):
        ids = np.asarray(batch.column(0))
        lists = [found_keys(batch.column(c)) for c in columns]
        for a, b, data, offsets in byte_slices(batch.column(1), 1 << 20):
            own = []
            for keys, rows in lists:
                inside = (rows >= a) & (rows < b)
                own.append((keys[inside], rows[inside] - a))
            x = Lines(data, offsets)
            yield x, ids[a + x.row], own

    def whole(batch):
        for x, ids, _ in parts(batch):
            yield x.keys[~x.blank], ids[~x.blank]

    def fresh(x, copies):
        return np.flatnonzero((x.length >= least) & ~x.blank & ~member(x.keys, x.row, *copies))

    def halves(batch):
        for x, ids, (copies,) in parts(batch, 2):
            keys, line = x.halves(fresh(x, copies))
            yield keys, ids[line]

    def alike(x, copies, near):
        keys, line = x.halves(fresh(x, copies))
        return np.unique(line[member(keys, x.row[line], *near)])

    def variants(batch):
        for x, ids, (copies, near) in parts(batch, 2, 3):
            for keys, line in x.variants(alike(x, copies, near)):
                yield keys, ids[line]

    copies = shared_keys(named, whole, earlier=True).withColumnRenamed("found", "copies").hint("shuffle_hash")
    with_copies = named.join(copies, "doc", "left")
    near = shared_keys(with_copies, halves, earlier=False).withColumnRenamed("found", "near").hint("shuffle_hash")
    edited = shared_keys(with_copies.join(near, "doc"), variants, earlier=True).withColumnRenamed("found", "edited").hint("shuffle_hash")

    def kept(batches):
        for batch in batches:
            copied, edits = found_keys(batch.column("copies")), found_keys(batch.column("edited"))
            found, out = batch.column(1).to_pylist(), []
            for a, b, data, offsets in byte_slices(batch.column(1), 1 << 20):
                x = Lines(data, offsets)
                own = [(k[(r >= a) & (r < b)], r[(r >= a) & (r < b)] - a) for k, r in (copied, edits)]
                drop = member(x.keys, x.row, *own[0])
                if len(own[1][0]):
                    some = np.flatnonzero((x.length >= least) & ~drop & np.isin(x.row, own[1][1]))
                    for keys, line in x.variants(some):
                        drop[line[member(keys, x.row[line], *own[1])]] = True
                order = np.lexsort((np.arange(len(x.row)), x.keys, x.row))
                again = (x.keys[order][1:] == x.keys[order][:-1]) & (x.row[order][1:] == x.row[order][:-1])
                drop[order[1:][again]] = True
                drop &= ~x.blank
                first = np.searchsorted(x.row, np.arange(b - a + 1))
                for i, t in enumerate(found[a:b]):
                    gone = drop[first[i]:first[i + 1]]
                    if t is not None and gone.any():
                        t = "\n".join(y for y, g in zip(t.split("\n"), gone.tolist(), strict=True) if not g)
                    out.append((0 if t is None else len(gone), int(gone.sum()), t))
            columns = list(zip(*out, strict=True)) if out else [[]] * 3
            rest = [batch.column("carried")] if carry else []
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(
                columns, (pa.int64(), pa.int64(), pa.string()), strict=True)), *rest], schema.names)

    schema = StructType.fromDDL("doc long, n_lines long, n_removed long, kept_text string")
    if carry:
        schema = schema.add(text.schema["carried"])
    joined = whole_rows.join(copies, "doc", "left").join(edited, "doc", "left")
    return with_unnamed(joined, text).mapInArrow(kept, schema).withColumnRenamed("doc", id_col)
