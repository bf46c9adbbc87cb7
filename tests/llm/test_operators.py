"""The corpus operators against plain Python versions, on small made-up documents with odd rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from balanza.llm import neighbours
from balanza.llm.components import connected
from balanza.llm.contamination import build_index, find_contamination, near_matches, phrases_of
from balanza.llm.language import identify_languages
from balanza.llm.lines import Lines, remove_repeated_lines
from balanza.llm.neighbours import hilbert_keys, nearest
from balanza.llm.packing import WordEncoder, balance, pack
from balanza.llm.passages import remove_repeated_passages
from balanza.llm.quality import score_quality
from balanza.llm.similar import similar_documents
from balanza.llm.suffixes import multikey_order, remove_repeated_strings
from balanza.llm.token_count import count_tokens

SCHEMA = "doc_id long, text string, lang string, doc string, keys string"
ODD = [None, "", " \n\t ", "ñ", "one two", "x " * 3000, "a\x00b <|endoftext|> c  d \n e", "word" * 2000]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: random words, with passages, lines and whole texts copied among them."""
    chance = random.Random(5)
    known = ["".join(chance.choice("abcdeñ") for _ in range(chance.randint(1, 9))) for _ in range(400)]
    passages = [" ".join(chance.choice(known) for _ in range(90)) for _ in range(3)]
    out = []
    for i in range(90):
        lines = [" ".join(chance.choice(known) for _ in range(chance.randint(1, 30))) for _ in range(chance.randint(1, 6))]
        if i % 4 == 0:
            lines.insert(chance.randint(0, len(lines)), chance.choice(passages))
        text = "\n".join(lines)
        if i % 9 == 8:
            words = out[chance.randrange(len(out))][1].split(" ")
            if chance.random() < 0.7 and len(words) > 3:
                words[chance.randrange(len(words))] = "changed"
            text = " ".join(words)
        out.append((i, text, "en", "other", "column"))
    out += [(200 + i, t, None, None, None) for i, t in enumerate(ODD)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, (None, rows[0][1], None, None, None)], SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def removal(rows, units, window):
    """Per document: its units and which of them an earlier document's window covers."""
    seen, out = {}, {}
    for i, text, *_ in rows:
        own = units(text or "")
        drop = np.zeros(len(own), bool)
        for a in range(len(own) - window + 1):
            if seen.setdefault(tuple(own[a:a + window]), i) < i:
                drop[a:a + window] = True
        out[i] = own, drop
    return out


@pytest.mark.parametrize("window", [50, 7])
def test_passages(docs, rows, none, window):
    got = {r.doc_id: r for r in remove_repeated_passages(docs, window).collect()}
    for i, (words, drop) in removal(rows, lambda t: t.encode().split(), window).items():
        kept = b" ".join(w for w, d in zip(words, drop, strict=True) if not d)
        assert (got[i].n_words, got[i].n_removed) == (len(words), drop.sum())
        assert got[i].kept_text == kept.decode() and got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert got[None].n_removed == 0 and remove_repeated_passages(none).count() == 0


def test_strings(docs, rows, none):
    got = {r.doc_id: r for r in remove_repeated_strings(docs).collect()}
    for i, (data, drop) in removal(rows, lambda t: t.encode(), 50).items():
        kept = bytes(b for b, d in zip(data, drop, strict=True) if not d)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(data), drop.sum(), kept)
        assert got[i].n_spans == (drop & ~np.r_[False, drop[:-1]][:len(drop)]).sum()
    assert got[None].n_removed == 0 and remove_repeated_strings(none).count() == 0


def test_multikey_order():
    words = np.random.default_rng(1).integers(0, 3, (300, 5)).astype(np.uint64)
    assert [tuple(w) for w in words[multikey_order(words)]] == sorted(map(tuple, words))


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def test_lines(spark, rows, none):
    chance = random.Random(2)
    lines = [x for r in rows[:20] for x in r[1].split("\n")]
    made = [(i, "\n".join(x if chance.random() < 0.5 else x[:p] + chance.choice(["", "x", "é"]) + x[p + chance.randint(0, 1):]
                          for x in chance.choices(lines, k=5) for p in [chance.randrange(len(x))])) for i in range(80)]
    made += [(100 + i, t) for i, t in enumerate(ODD)]
    got = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    before = set()
    for i, text in made:
        own, kept = set(), []
        for x in (text or "").split("\n"):
            again = x in own or any(x == y or min(len(x), len(y)) >= 20 and one_edit(x, y) for y in before)
            kept += [] if again and x.strip() else [x]
            own.add(x)
        before |= own
        assert got[i].kept_text == (None if text is None else "\n".join(kept))
    assert remove_repeated_lines(none).count() == 0


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_documents(docs, rows, none, n, percent):
    sets = {}
    for i, text, *_ in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets[i] = {tuple(w[a:a + n]) for a in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, n, percent).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert similar_documents(none).count() == 0


def test_connected(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7)]
    got = dict(connected(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_contamination(spark, docs, rows, none):
    items = [("b", " ".join(rows[3][1].split()[:14]).upper().replace("Ñ", "ñ")), ("a", "one, two"), ("b", None), (None, "changed"), ("c", "...")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in find_contamination(docs, benchmark).collect()}
    assert got[3].items == ["b"] and got[3].n_hit >= 10
    assert got[204].items == ["a"] and got[204].n_hit == 2 and got[204].items_sha256 == hashlib.sha256(b"a").hexdigest()
    assert got[200].n_words == 0 and not got[200].contaminated
    assert all(got[i].contaminated == (got[i].n_hit > 0) for i in got)
    assert find_contamination(none, benchmark).count() == 0
    assert not any(r.contaminated for r in find_contamination(docs, benchmark.limit(0)).collect())


def test_near_matches(spark):
    docs = spark.createDataFrame([(1, "red x green blue"), (2, "blue red green"), (3, "red x x x green x blue")], "doc_id long, text string")
    phrases = phrases_of(spark.createDataFrame([("a", "red green blue")], "item_id string, text string"), 10, "item_id", "text")
    index = build_index(docs, phrases, "doc_id", "text", slack=1)
    postings = index.selectExpr("row", "explode(arrays_zip(terms, places)) p").selectExpr("row", "p.terms term", "p.places place")
    assert {r.id for r in near_matches(postings, phrases, 1).join(index, "row").collect()} == {1, 2}


def test_items_with_words_near_each_other(spark):
    """Documents of a few different words against a plain search around the rarest one."""
    chance = random.Random(8)
    texts = [" ".join(chance.choices(["red", "green", "blue", "x"], [1, 3, 3, 4], k=chance.randint(0, 12))) for _ in range(150)]
    texts += ["green x red x blue", "red green blue", None]
    item = spark.createDataFrame([("a", "red green blue")], "item_id string, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    all_words = [(t or "").split() for t in texts]
    assert sum(w.count("red") for w in all_words) < min(sum(w.count(c) for w in all_words) for c in ("green", "blue"))
    for slack in (0, 1):
        got = {r.doc_id: r for r in find_contamination(docs, item, slack=slack).collect()}
        for i, words in enumerate(all_words):
            near = any(w == "red" and {"green", "blue"} <= {*words[max(0, at - 2 - slack):at + 3 + slack]} for at, w in enumerate(words))
            assert got[i].near_items == (["a"] if near else []), texts[i]
            assert got[i].contaminated == ("red green blue" in " ".join(words))


def test_long_lines_in_pieces():
    """A line's keys do not depend on how many places are taken at a time."""
    text = ("ñandú " * 50 + "\n" + "a" * 30 + "\n\nend").encode()
    x = Lines(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    at = np.array([0, 1, 3])
    whole, pieces = ({*zip(*map(np.ndarray.tolist, map(np.concatenate, zip(*x.variants(at, most), strict=True))), strict=True)} for most in (1 << 20, 7))
    assert whole == pieces and len(whole) == sum(2 * n + 1 for n in x.length[at].tolist())


def test_token_counts(docs, rows, none):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    right = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in count_tokens(docs, path, limit=50).collect()}
    for i, text, *_ in rows:
        n = len(right.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].over_limit, got[i].n_bytes) == (n, n > 50, len((text or "").encode()))
    assert count_tokens(none, path).count() == 0


def test_packing(docs, rows, none):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    right = Tokenizer.from_file(path)
    pieces = pack(docs, path, capacity=64).collect()
    texts = {**{r[0]: r[1] for r in rows}, None: rows[0][1]}
    for i, text in texts.items():
        ids = np.array([*right.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids
        assert all(zlib.crc32(bytes(p.ids)) == p.ids_crc32 and p.doc_tokens == len(ids) // 4 for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64
    assert len(sequences) * 64 - sum(sequences.values()) < 64 * 3  # less than one sequence for each task
    assert pack(none, path).count() == 0


@pytest.mark.parametrize("splits", [False, True])
def test_words_that_the_tokenizer_splits(splits):
    from tokenizers import Regex, Tokenizer, pre_tokenizers

    right = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    if splits:  # a vocabulary that splits words of plain letters too
        right.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex("q"), "isolated"), right.pre_tokenizer])
    encoder = WordEncoder(right.to_str())
    for batch in (["from İstanbul to İZMİR, by quiet roads", "many other words follow"], ["other roads to İstanbul follow many words"]):
        for text, ids in zip(batch, encoder.encode(batch), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == right.encode(text, add_special_tokens=False).ids


def test_repeated_words_are_looked_up_once():
    class Counted(dict):
        asked = 0

        def __getitem__(self, word):
            self.asked += 1
            return super().__getitem__(word)

        def get(self, word, default=None):
            self.asked += 1
            return super().get(word, default)

    from tokenizers import Tokenizer

    right = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    encoder = WordEncoder(right.to_str())
    batch = ["Quiet roads, quiet\nroads. " * 500, "", encoder.marks[0] + " quiet  roads"]
    encoder.known = Counted()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(batch)] == [
        right.encode(t, add_special_tokens=False).ids for t in batch]
    assert encoder.known.asked < 50


def test_balance():
    sizes = np.random.default_rng(3).integers(1, 500, 400).tolist()
    sums = np.bincount(balance(sizes, 16), sizes, 16)
    assert sums.sum() == sum(sizes) and sums.max() - sums.min() < 20


def test_quality(spark, docs, none):
    chance = random.Random(1)
    made = [(i, " ".join(chance.choice(["fine", "words", "here", "and", "there"]) if i % 3 else "BUY!!" for _ in range(chance.randint(5, 60)))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(900, None)], "doc_id long, quality int")
    got = score_quality(spark.createDataFrame(made, "doc_id long, text string"), labels).collect()
    tested = [r for r in got if r.held_out]
    assert len(tested) > 100 and all(r.predicted == int(r.doc_id % 3 > 0) for r in tested)
    assert {r.predicted for r in score_quality(docs, labels.limit(0)).collect()} == {1}
    assert score_quality(none, labels).count() == 0


def test_languages(spark, docs, none):
    chance = random.Random(1)
    words = {"en": ["the", "thing", "with", "where"], "es": ["qué", "año", "los", "llamar"]}
    made = [(i, " ".join(chance.choices(words[x], k=12)), x) for i in range(200) for x in [chance.choice(["en", "es"])]]
    made += [(300 + i, t, None) for i, t in enumerate(ODD)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(made, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].lang_pred == x and 0 <= got[i].score <= 1 for i, _, x in made[:200])
    assert [got[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3
    assert identify_languages(none).count() == 0


def test_rare_language_among_many_documents(spark):
    many = spark.range(80_000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'the thing with where', 'qué año los llamar') AS text",
                                          "IF(id % 2 = 0, 'en', 'es') AS lang")
    rare = [(i, "mikä yö hyvää päivää", "fi" if i < 100_003 else None) for i in range(100_000, 100_006)]
    docs = many.union(spark.createDataFrame(rare, "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in identify_languages(docs).where("doc_id >= 100000").collect()} == {"fi"}


def test_hilbert_keys():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_nearest(spark):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(1500, 8))
    vectors[200:900] = vectors[100]
    odd = [(5000, None), (5050, []), (5100, [0.0] * 8), (5150, [1.0, None] * 4), (5200, [float("nan")] * 8), (5250, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    norms, hits = np.linalg.norm(vectors, axis=1), 0
    assert sorted(got) == list(range(0, 1500, 50)) and got[100] == [200, 201, 202, 203, 204]
    for q, found in got.items():
        score = np.round(vectors @ vectors[q] / norms / norms[q], 12)
        hits += len({*[i for i in np.lexsort((np.arange(1500), -score)) if i != q][:5]} & {*found})
    assert hits >= 0.9 * 5 * len(got)
    assert nearest(table.limit(0)).count() == 0


def test_nearest_in_large_tables(spark, monkeypatch):
    """Isotropic vectors, the hardest case, cut into so many runs that a query sees the least share of each curve."""
    monkeypatch.setattr(neighbours, "RUN", 64)
    vectors = np.random.default_rng(6).normal(size=(20_000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(table, every=100).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = sum(len(found & {*np.argsort(-(units @ units[q]))[1:6].tolist()}) for q, found in got.items())
    assert len(got) == 200 and hits >= 0.9 * 5 * len(got)


def test_similar_documents_of_large_groups(docs, rows, monkeypatch):
    """Groups cut into many blocks give the same components."""
    whole = {tuple(r) for r in similar_documents(docs, 2, 60).collect()}
    monkeypatch.setattr("balanza.llm.similar.BLOCK", 300)
    monkeypatch.setattr("balanza.llm.similar.LEADERS", 1)
    assert {tuple(r) for r in similar_documents(docs, 2, 60).collect()} == whole
