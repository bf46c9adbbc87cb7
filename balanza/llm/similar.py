"""Documents with nearly the same word n-grams, by a distributed prefix-tree join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.common import byte_slices, ids_and_texts, stored
from balanza.llm.components import connected
from balanza.llm.exchange import shared_owners
from balanza.llm.hashing import mixed, word_rolling, words

#: N-grams that come last in the global order, because many documents hold them. The choice affects speed only.
FREQUENT = 50_000
#: N-grams of the sets that one task compares with each other or with as many others.
BLOCK = 1_000_000
#: Sets of a large group that every one of its blocks is compared with first.
LEADERS = 16


def _sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, n-gram) pairs in order, n-grams as hashes; a shorter text is one n-gram."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    start, end, row = words(lower, offsets)
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolling = word_rolling(lower, start, end)
    grams = rolling.windows(n)
    own = row[:len(grams)] == row[n - 1:]
    counts = np.bincount(row, minlength=len(offsets) - 1)
    short = np.flatnonzero((counts > 0) & (counts < n))
    first = np.searchsorted(row, short)
    grams = np.r_[grams[own], mixed(rolling.spans(first, first + counts[short]) + counts[short].astype(np.uint64))]
    row = np.r_[row[:len(own)][own], short]
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.r_[True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])]
    return row[new], grams[new]


def linked_sets(sets: list[np.ndarray], names: np.ndarray, percent: int, sides: np.ndarray | None = None,
                known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of names that connect all sets whose similarity is at least ``percent`` percent.

    The sets, ordered from rare to frequent items, are the paths of a prefix tree. The walk goes
    through the tree depth first and keeps, at every branch, how many items of the path each set
    holds; paths that begin alike share these sums. Sets that cannot reach the bound with what is
    left of the path are dropped, and so are those already connected, also by ``known``, a label per
    set. With ``sides``, only sets of different sides are compared.
    """
    count_of, total = len(sets), sum(map(len, sets))
    if not total:
        return []
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count_of), sizes)
    items, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(items), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(items))
    common = count[item] > 1  # an item of one set adds to no overlap
    ranks, owner = rank[item[common]], owner[common]
    order = np.lexsort((ranks, owner))
    places, bounds = ranks[order], np.searchsorted(owner[order], np.arange(count_of + 1))
    paths = [places[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
    order = np.lexsort((owner, ranks))
    holders, starts = owner[order], np.searchsorted(ranks[order], np.arange(len(items) + 1))
    lengths = np.diff(starts)
    marked = np.zeros(len(items), bool)

    def held(part: np.ndarray) -> np.ndarray:
        """How many items of a part of a path each set holds."""
        n = lengths[part]
        at = np.arange(n.sum()) + np.repeat(starts[part] - np.cumsum(n) + n, n)
        return np.bincount(holders[at], minlength=count_of)

    def shared(part: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """The same for chosen sets, by way of their items where these are fewer."""
        n = bounds[chosen + 1] - bounds[chosen]
        if n.sum() > lengths[part].sum():
            return held(part)[chosen]
        marked[part] = True
        at = np.arange(n.sum()) + np.repeat(bounds[chosen] - np.cumsum(n) + n, n)
        found = np.bincount(np.repeat(np.arange(len(chosen)), n)[marked[places[at]]], minlength=len(chosen))
        marked[part] = False
        return found

    walk = sorted(range(count_of), key=lambda i: paths[i].astype(">i8").tobytes())
    label = np.arange(count_of) if known is None else np.unique(known, return_inverse=True)[1]
    out = []
    stack = [(0, np.zeros(count_of, np.int64))]
    for place, i in enumerate(walk):
        if (label == label[0]).all():
            break
        path = paths[i]
        depth, overlap = stack[-1]
        branch = 0
        if place + 1 < count_of:  # stop where the next path leaves this one, as its sums begin there
            following = paths[walk[place + 1]]
            m = min(len(path), len(following))
            differ = np.flatnonzero(path[:m] != following[:m])
            branch = int(differ[0]) if len(differ) else m
            if branch > depth:
                overlap = overlap + held(path[depth:branch])
                depth = branch
                stack.append((depth, overlap))
        need = -(-percent * (sizes[i] + sizes) // (100 + percent))
        alive = (overlap + np.minimum(len(path) - depth, sizes - overlap) >= need) & (label != label[i])
        if sides is not None:
            alive &= sides != sides[i]
        alive = np.flatnonzero(alive)
        if len(alive):
            near = alive[overlap[alive] + shared(path[depth:], alive) >= need[alive]]
            for group in np.unique(label[near]):
                out.append((int(names[i]), int(names[near[np.flatnonzero(label[near] == group)[0]]])))
            label[np.isin(label, label[near])] = label[i]
        while len(stack) > 1 and stack[-1][0] > branch:
            stack.pop()
    return out


def run_lengths(percent: int) -> list[tuple[int, float, float]]:
    """How many neighbouring items two similar sets have in common at least: (length, above, up to).

    In the order of all items, the few that only one of two similar sets holds cut the common ones
    into runs. Larger sets have a longer run, which chance rarely gives to others. Sets of more than
    ``above`` items share a run of ``length``; those of up to ``up to`` may have smaller partners,
    for which the next entry holds.
    """
    share, found, partner = percent / 100, [], float("inf")
    for k in sorted({max(1, int(0.6 * share / max(1 - share, 0.01))), 2, 1}, reverse=True):
        left = share - (k - 1) * (1 - share) / share
        if left > 0:
            found.append((k, (k - 1) / left, partner))
            partner = (k - 1) / left / share
    return found


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the size of its set of word n-grams and its component of similar documents.

    Two documents are linked when the Jaccard similarity of their sets is at least ``percent``
    percent; ``component_id`` is the smallest id reachable by links. Letters A to Z count in lower
    case. Documents with fewer words than ``n`` have their whole text as one n-gram. Null and empty
    texts have empty sets and no links. Rows that repeat an id stay rows of their own, with the
    smallest component of their texts; rows with a null id have no component.

    Equal sets are joined first. Of two similar sets, ordered alike, some neighbouring items near the
    beginning are neighbours in both (``run_lengths``); documents connected by such runs form the groups
    in which prefix trees are compared. A large group is cut into blocks. Each block is first compared
    within itself and with a few leaders of the group, which connects nearly all copies of a text. Only
    sets that remain outside the group's largest component then meet all of its blocks.
    """
    text = ids_and_texts(docs, id_col, text_col)

    def summaries(batches):
        for batch in batches:
            held: list[np.ndarray] = []
            rows: list[pa.RecordBatch] = []
            for a, b, data, offsets in byte_slices(batch.column(1)):
                row, grams = _sets(data, offsets, n)
                size = np.bincount(row, minlength=b - a)
                bits = [np.zeros(b - a, np.uint64) for _ in range(2)]
                for i, x in enumerate(bits):
                    np.add.at(x, row, mixed(grams + np.uint64(i + 1)))
                rows.append((size, *(x.view(np.int64) for x in bits)))
                held.append(grams)
            if not rows:
                continue
            grams, count = np.unique(np.concatenate(held), return_counts=True)
            often = count >= max(10, batch.num_rows // 200)
            lists = [grams[often].view(np.int64)] + [None] * (batch.num_rows - 1)
            size, one, two = map(np.concatenate, zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size.astype(np.int64)), pa.array(one), pa.array(two),
                                              pa.array(lists, pa.list_(pa.int64()))], ["doc", "size", "one", "two", "frequent"])

    summary = stored(text.mapInArrow(summaries, "doc long, size long, one long, two long, frequent array<long>"), "n-gram-sets")
    last = np.sort(np.array(summary.select(F.explode("frequent").alias("g")).groupBy("g").count().orderBy(F.desc("count"), "g")
                            .limit(FREQUENT).toArrow()["g"], np.int64).view(np.uint64))
    equal = summary.where("doc IS NOT NULL AND size > 0").groupBy("size", "one", "two").agg(F.min("doc").alias("first"))
    firsts = equal.select(F.col("first").alias("doc")).distinct().hint("shuffle_hash")

    runs = run_lengths(percent)

    def neighbours(batch):
        ids = np.asarray(batch.column(0))
        for a, b, data, offsets in byte_slices(batch.column(1)):
            row, grams = _sets(data, offsets, n)
            if not len(row):
                continue
            late = np.isin(grams, last)
            order = np.lexsort((grams, late, row))
            grams = grams[order]
            sizes = np.bincount(row, minlength=b - a)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            differ = sizes * (100 - percent) // percent  # items that a partner may lack
            for k, above, up_to in runs:
                sending = (differ > 0) & (sizes > above) & (sizes <= up_to)
                m = max(len(row) - k + 1, 0)
                first = np.flatnonzero(sending[row[:m]] & (row[:m] == row[k - 1:]) & (place[:m] <= (k * differ)[row[:m]]))
                keys = mixed(grams[first] + np.uint64(k))
                for i in range(1, k):
                    keys = mixed(keys * np.uint64(3) + grams[first + i])
                yield keys, ids[a + row[first]]

    groups = connected(shared_owners(text.join(firsts, "doc"), neighbours))
    members = groups.join(summary.select("doc", "size").groupBy("doc").agg(F.max("size").alias("size")), groups.node == F.col("doc"))
    blocks = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("members"))
    placed = stored(members.join(blocks, "root").select(
        "doc", "size", "root", "blocks", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int").alias("block"),
        (F.pmod(F.xxhash64("doc", F.lit("leader")), F.col("members")) < LEADERS).alias("leader")), "similar-groups")

    def grams_of(batches):
        for batch in batches:
            for a, b, data, offsets in byte_slices(batch.column(1)):
                row, grams = _sets(data, offsets, n)
                cuts = np.searchsorted(row, np.arange(b - a + 1))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(a, b - a) for c in (0, 2, 3, 4, 5, 6)),
                     pa.array([grams[x:y].tobytes() for x, y in zip(cuts, cuts[1:], strict=False)], pa.binary())],
                    ["doc", "root", "x", "y", "side", "known", "grams"])

    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
        sides = np.asarray(table["side"])
        pairs = np.array(linked_sets(sets, np.asarray(table["doc"]), percent, sides if sides.any() else None,
                                     np.asarray(table["known"])), np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    def links(meetings: DataFrame) -> DataFrame:
        """``meetings`` says which documents meet where: doc, root, x, y, side, known."""
        sets = text.join(meetings.hint("shuffle_hash"), "doc").mapInArrow(
            grams_of, "doc long, root long, x int, y int, side int, known long, grams binary")
        return sets.groupBy("root", "x", "y").applyInArrow(compare, "a long, b long")
    def meeting(rows: DataFrame, x: str, y: str, side: int = 0, known: str = "doc") -> DataFrame:
        return rows.select("doc", "root", F.col(x).alias("x"), F.col(y).alias("y"), F.lit(side).alias("side"), F.col(known).alias("known"))

    large = placed.where("blocks > 1")
    visiting = large.where("leader").withColumn("at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("at <> block")
    found = stored(links(meeting(placed, "block", "block").union(meeting(visiting, "at", "at"))), "similar-links")
    components = connected(found)
    state = large.join(components.select(F.col("node").alias("doc"), F.col("root").alias("known")), "doc", "left").withColumn(
        "known", F.coalesce("known", "doc"))
    largest = (state.groupBy("root", "known").agg(F.count(F.lit(1)).alias("n")).groupBy("root")
               .agg(F.max_by("known", F.struct("n", "known")).alias("main")))
    rest = state.join(largest, "root").where("known <> main").drop("main")
    turns = rest.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("turns"))
    if not turns.isEmpty():
        rest = rest.join(turns, "root").withColumn("turn", F.pmod(F.xxhash64("doc"), F.col("turns")).cast("int")).withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        hosts = state.join(turns, "root").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
        components = connected(found.union(links(meeting(rest, "turn", "at", 1, "known").union(meeting(hosts, "turn", "block", 0, "known")))))
    roots = (equal.join(components, F.col("first") == F.col("node"), "left")
             .select("size", "one", "two", F.coalesce("root", "first").alias("root")))
    return (summary.join(roots, ["size", "one", "two"], "left")
            .select(F.col("doc").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("doc").isNotNull(), F.coalesce("root", "doc")).alias("component_id")))
