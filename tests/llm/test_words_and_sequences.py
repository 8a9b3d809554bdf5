"""Word differences, ranked search and packing, against plain versions."""

import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldwork.llm import divergence, jobs, lexical_search, packing, token_files
from fieldwork.sources import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}
# Made up for the test: nulls, empty texts, a text of separators, ties, repeated rows, a long text.
ODD = [(None, "one two two", "en", "a"), (5001, None, None, None), (5002, "", "en", None), (5003, "-- !", "xx", "a"),
       (5004, "One-two éa İstanbul", "en", "a"), (5004, "One-two éa İstanbul", "en", "a"), (5005, "w1 w2 " * 40000, "en", "b"),
       (5006, "one two two", "en", "a")]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    docs = read_table(spark, f"{data_root}/odd", "documents").select("doc_id", "text", "lang", "source")
    more = spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string")
    return (docs.unionAll(more).withColumn("term", F.lit("x")).withColumn("n", F.lit("y")).withColumn("ids", F.lit(0))
            .repartition(5).cache())


def differences(rows, least):
    """The same table by plain loops over whole dictionaries."""
    texts = [((r["lang"] or ""), (r["source"] or ""), TERM.findall((r["text"] or "").translate(FOLD))) for r in rows]
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in texts:
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        both = sum(groups.values(), Counter())

        def chances(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: chances(c) for s, c in groups.items()}, chances(both)
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            words = [(q[t] - p[s][t], t.encode(), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:50])):
                out |= {(lang, s, part, item, -v, k) for k, (v, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("cells", [60, divergence.CELLS])
def test_source_divergence_equals_plain_counting(documents, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    got = divergence.source_divergence(documents, least_docs=8).collect()
    want = differences(documents.collect(), 8)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {p for _, _, p, *_ in want} == {"pair", "term"}


def test_source_divergence_of_nothing(documents):
    assert divergence.source_divergence(documents.limit(0)).count() == 0


def test_probabilities_do_not_overflow():
    n, total = 3 * 10 ** 12, 9 * 10 ** 12
    assert divergence._probability(np.array([n]), np.array([total]), 7)[0] == 1 + 10 ** 9 * (n + 5) // (total + 35)


def ranking(rows, text, top):
    docs = [(r["doc_id"], Counter(WORD.findall((r["text"] or "").translate(FOLD)))) for r in rows]
    docs = [(i, c, c.total()) for i, c in docs if c]
    held, total = Counter(t for _, c, _ in docs for t in c), sum(n for _, _, n in docs)
    query = Counter(WORD.findall((text or "").translate(FOLD)))
    weight = {t: floor(1000 * log((2 * len(docs) + 2) / (2 * held[t] + 1))) for t in query}
    scores = []
    for doc_id, c, n in docs:
        m = 75 + 25 * n * len(docs) // total
        score = sum(k * weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t, k in query.items())
        if score > 0:
            scores.append((-score, doc_id is None, doc_id))
    return [(k, i, -s) for k, (s, _, i) in enumerate(sorted(scores)[:top], 1)]


def test_search_equals_scoring_every_document(spark, data_root, documents, monkeypatch):
    for name, size in (("TREE_DOCS", 150), ("LEAF_DOCS", 9), ("BLOCK_ITEMS", 20)):  # small trees, so that many nodes are pruned
        monkeypatch.setattr(lexical_search, name, size)
    items = read_table(spark, f"{data_root}/odd", "benchmark").select("item_id", "text").unionAll(spark.createDataFrame(
        [(900, "one two two"), (901, None), (902, "unheard-of"), (903, "W1 one one"), (903, "W1 one one")], "item_id long, text string"))
    got = defaultdict(list)
    for r in lexical_search.best_documents(documents, items).collect():
        got[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    rows = documents.collect()
    want = {i: ranking(rows, t, 20) for i, t in items.collect()}
    want[903] *= 2
    assert {i: sorted(v, key=str) for i, v in got.items()} == {i: sorted(v, key=str) for i, v in want.items() if v}
    assert lexical_search.best_documents(documents.limit(0), items).count() == 0
    assert lexical_search.best_documents(documents, items.limit(0)).count() == 0


def test_a_search_skips_what_cannot_win():
    rng = np.random.default_rng(1)
    near = rng.integers(1, 5, 2000)  # two kinds of documents without common words
    terms = np.concatenate([[k % 2 * 10 + t, k % 2 * 10 + 7] for k, t in enumerate(near)])
    tree = lexical_search.BallTree(np.arange(0, 4001, 2), terms, np.full(4000, 1000), np.ones(20))
    leaves = tree.search(np.array([17]), np.array([3]), 1)
    seen, least = 0, None
    while True:
        try:
            rows, scores = leaves.send(least)
        except StopIteration:
            break
        seen, least = seen + len(rows), 3000
    assert 1000 <= seen <= 1200


@pytest.mark.parametrize("length", [2048, 24])
def test_packing_is_a_round_trip(documents, length):
    definition = jobs.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    rows = [{**r.asDict(), "ids": np.frombuffer(r["ids"], "<u4").tolist()}
            for r in packing.packed_sequences(documents, definition, length).collect()]
    total = sum(len(r["ids"]) for r in rows)
    sizes = {r["sequence_id"]: len(r["ids"]) for r in rows}
    assert sorted(sizes) == list(range(len(rows)))
    short = [sizes[k] for k in range(total // length, len(rows))]
    assert all(sizes[k] == length for k in range(total // length)) and sum(short) < length
    assert all(n & (n - 1) == 0 for n in short) and len(set(short)) == len(short)
    stream, pieces = [], []
    for r in sorted(rows, key=lambda r: r["sequence_id"]):
        at = 0
        for p in r["pieces"]:
            assert p["offset"] == at and p["length"] > 0
            at += p["length"]
            pieces.append(p)
        assert at == len(r["ids"])
        stream += r["ids"]
    at, back = 0, []
    for p in pieces:  # documents lie one after the other
        if p["start"] == 0:
            back.append((p["doc_id"], stream[at:at + p["doc_tokens"]]))
        at += p["length"]
    want = [(r["doc_id"], [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]) for r in documents.collect()]
    assert sorted(back, key=str) == sorted(want, key=str)
    assert packing.packed_sequences(documents.limit(0), definition, length).count() == 0


def test_splitting_texts_as_the_tokenizer_does():
    definition = jobs.tokenizer_definition()
    tokenizer, encoder = Tokenizer.from_str(definition), token_files.TextEncoder(definition)
    # Made up for the test: parts where splitting is delicate.
    parts = ["a", "word", "'s", "'", "ll", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "µ", "²", "½", "漢", "😀", "12", ".", "%%",
             "<|endoftext|>", "İ", "́"]
    rng = np.random.default_rng(2)
    for _ in range(5000):
        text = "".join(rng.choice(parts, rng.integers(0, 9)))
        assert encoder.encode(text) == np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes(), repr(text)
