"""Benchmark passages in training documents, found with a positional inverted index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.common import byte_slices, stored
from balanza.llm.hashing import byte_rolling, covered, words

#: ASCII bytes that separate words; letters, digits and all bytes of other characters belong to words.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Terms share one of 2**22 slots by their hash, so what tasks get of the benchmark never exceeds that.
_SLOT_BITS = 22


def _terms(column: pa.Array):
    """Per run of texts: its first row, the number of words of each text, and the words' hashes."""
    for a, b, data, offsets in byte_slices(column):
        lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        start, end, row = words(lower, offsets, _BETWEEN)
        yield a, np.bincount(row, minlength=b - a), byte_rolling(lower).spans(start, end).view(np.int64)


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(values))


def phrases_of(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """Every ``window`` consecutive words of an item, or all words of a shorter one: (item, terms)."""

    def split(batches):
        for batch in batches:
            for a, sizes, terms in _terms(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, len(sizes)), _lists(sizes, terms)], ["item", "words"])

    items = (benchmark.select(F.col(item_col).cast("string"), text_col).mapInArrow(split, "item string, words array<long>")
             .where("size(words) > 0"))
    return items.select("item", F.explode(F.expr(
        f"transform(sequence(0, greatest(0, size(words) - {window})), i -> slice(words, i + 1, {window}))")).alias("terms"))


def build_index(docs: DataFrame, phrases: DataFrame, id_col: str, text_col: str, slack: int | None = None) -> DataFrame:
    """One row per document with the places of those of its terms that can belong to a phrase.

    A term is left out where too few benchmark terms stand around it to make up the shortest phrase
    that holds it: in a row, or with ``slack`` as near as :func:`near_matches` asks.
    """
    slots = (phrases.select(F.size("terms").alias("n"), F.explode("terms").alias("term"))
             .groupBy(F.shiftrightunsigned("term", 64 - _SLOT_BITS).alias("slot")).agg(F.min("n").alias("n")).toArrow())
    used, least = np.array(slots["slot"], np.int64), np.array(slots["n"], np.int64)
    kind = docs.schema[id_col].dataType.simpleString()

    def posts(batches):
        shortest = np.zeros(1 << _SLOT_BITS, np.int64)
        shortest[used] = least
        for batch in batches:
            for a, sizes, terms in _terms(batch.column(1)):
                need = shortest[(terms.view(np.uint64) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
                row = np.repeat(np.arange(len(sizes)), sizes)
                known = np.r_[0, np.cumsum(need > 0)]
                keep = np.zeros(len(terms), bool)
                for n in np.unique(need[need > 0]):
                    reach = min(int(n) if slack is None else 2 * (int(n) + slack) - 1, len(terms))
                    full = np.flatnonzero(known[reach:] - known[:-reach] >= n)
                    keep |= covered(full, 0, reach, len(terms)) & (need > 0) & (need <= n)
                place = np.arange(len(terms)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                kept = np.bincount(row[keep], minlength=len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, len(sizes)), pa.array(sizes.astype(np.int64)), _lists(kept, terms[keep]),
                     _lists(kept, place[keep].astype(np.int32))], ["id", "n_words", "terms", "places"])

    index = docs.select(id_col, text_col).mapInArrow(posts, f"id {kind}, n_words long, terms array<long>, places array<int>")
    return stored(index.withColumn("row", F.monotonically_increasing_id()), "term-index")


def _rarest_first(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Distinct phrases as (phrase, n, terms): structs (postings, offset, term), rarest term first."""
    spread = phrases.select(F.xxhash64("terms").alias("phrase"), "terms").distinct().select(
        "phrase", F.size("terms").alias("n"), F.posexplode("terms").alias("offset", "term"))
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (spread.join(counts, "term").groupBy("phrase", "n")
            .agg(F.sort_array(F.collect_list(F.struct("df", "offset", "term"))).alias("terms")).where("size(terms) = n"))


def exact_matches(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every place where a phrase stands word for word: (phrase, n, row, start).

    The places of a phrase's rarest term, moved back by its offset, are the candidates; those with
    the second rarest term in its place remain, and then those with all others.
    """
    ranked = _rarest_first(postings, phrases)
    found = (ranked.withColumn("term", F.col("terms")[0].term).join(postings, "term")
             .select("phrase", "n", "terms", "row", (F.col("place") - F.col("terms")[0].offset).alias("start")))
    second = (found.where("n > 1").withColumn("term", F.col("terms")[1].term)
              .withColumn("place", F.col("start") + F.col("terms")[1].offset)
              .join(postings, ["term", "row", "place"], "left_semi"))
    rest = (second.where("n > 2").select("phrase", "n", "row", "start", F.explode(F.slice("terms", 3, 1 << 30)).alias("t"))
            .select("phrase", "n", "row", "start", F.col("t.term").alias("term"), (F.col("start") + F.col("t.offset")).alias("place"))
            .join(postings, ["term", "row", "place"], "left_semi")
            .groupBy("phrase", "n", "row", "start").agg(F.count(F.lit(1)).alias("c")).where("c = n - 2"))
    columns = ["phrase", "n", "row", "start"]
    return found.where("n = 1").select(columns).union(second.where("n = 2").select(columns)).union(rest.select(columns))


def near_matches(postings: DataFrame, phrases: DataFrame, slack: int) -> DataFrame:
    """Documents where all terms of a phrase stand, in any order, within n + ``slack`` words around
    its rarest one: (phrase, row, place of the rarest term)."""
    around = _rarest_first(postings, phrases).withColumn("term", F.col("terms")[0].term).join(postings, "term").select(
        "phrase", "n", "row", F.col("place").alias("at"), F.explode("terms").alias("t"))
    other = postings.select(F.col("term").alias("other"), F.col("row").alias("r"), "place")
    return (around.join(other, (F.col("t.term") == F.col("other")) & (F.col("row") == F.col("r"))
                        & (F.abs(F.col("place") - F.col("at")) < F.col("n") + slack))
            .groupBy("phrase", "n", "row", "at").agg(F.countDistinct("t.offset").alias("c")).where("c = n")
            .select("phrase", "row", "at"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", short_items: bool = True,
                       slack: int | None = None) -> DataFrame:
    """Which words of each document stand in benchmark passages of ``window`` words, and of which items.

    Returns id, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the item ids, sorted as
    strings and joined by commas), ``contaminated`` and ``items``. Case matters for other letters
    than A to Z only. Null or empty documents have no words, null or empty items no passages. Words of
    a passage whose item has no id are hit, but name no item. Each row is a document of its own.
    An item of fewer than ``window`` words is one passage, or none without ``short_items``.
    With ``slack`` a further column ``near_items`` lists the items of which a passage's words all stand
    near each other, in any order and with others between them: less than its length plus ``slack``
    words away from its rarest one.
    """
    phrases = phrases_of(benchmark, window, item_col, item_text_col)
    phrases = stored(phrases if short_items else phrases.where(F.size("terms") == window), "phrases")
    index = build_index(docs, phrases, id_col, text_col, slack)
    postings = index.where("size(terms) > 0").select("row", F.explode(F.arrays_zip("terms", "places")).alias("p")).select(
        "row", F.col("p.terms").alias("term"), F.col("p.places").alias("place"))
    matches = stored(exact_matches(postings, phrases), "matches")
    hit = (matches.select("row", F.explode(F.sequence("start", F.expr("start + n - 1"))).alias("place")).distinct()
           .groupBy("row").agg(F.count(F.lit(1)).alias("n_hit")))
    names = phrases.select(F.xxhash64("terms").alias("phrase"), "item").distinct()

    def items_of(found: DataFrame, column: str) -> DataFrame:
        return found.select("row", "phrase").distinct().join(names, "phrase").groupBy("row").agg(F.sort_array(F.collect_set("item")).alias(column))

    nothing = F.array().cast("array<string>")
    named = F.coalesce("items", nothing)
    found = index.select("row", "id", "n_words").join(hit, "row", "left").join(items_of(matches, "items"), "row", "left")
    near = []
    if slack is not None:
        found = found.join(items_of(near_matches(postings, phrases, slack), "near_items"), "row", "left")
        near = [F.coalesce("near_items", nothing).alias("near_items")]
    return found.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(named).cast("long").alias("n_items"), F.sha2(F.concat_ws(",", named), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"), named.alias("items"), *near)
