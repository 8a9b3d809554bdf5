"""Operators that compare documents with each other, against brute force."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fieldwork.llm import conversations, decontamination, line_dedup, mixing, simhash, toxicity
from fieldwork.sources import read_table


def fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, linked):
    """Smallest id reachable from each id."""
    root = {i: i for i in prints}
    ids = sorted(prints)
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if root[b] > root[a] and linked(prints[a], prints[b]):
                    root[b], changed = root[a], True
    return root


def test_near_duplicates_equal_brute_force(spark, data_root):
    table = read_table(spark, f"{data_root}/odd", "documents").where("doc_id < 250")
    more = [(1000, None), (1001, ""), (1002, " \t"), (1003, "One two"), (1004, "one  TWO"), (1005, "w " * 70000)]
    docs = table.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string"))
    docs = docs.withColumn("fingerprint", F.lit("another column of this name")).withColumn("component", F.lit(1))
    prints = {r[0]: fingerprint(r[1]) for r in docs.collect()}
    want = groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    rows = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.collect()} == set(want.values())


@pytest.mark.parametrize("file_size", [8, 8192])
def test_links_keep_every_group_together(spark, file_size):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(0, 2 ** 63, 40)]
    prints = {b: b for b in base}
    for _ in range(12):  # chains of near fingerprints
        base = [b ^ sum(1 << int(k) for k in set(rng.integers(0, 63, 5))) for b in base]
        prints |= {b: b for b in base}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.fingerprint_links(table, file_size=file_size).collect()
    assert all((a ^ b).bit_count() for a, b in links)
    pairs = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    assert groups(prints, lambda a, b: (a, b) in pairs) == groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)


def test_repeated_passages(spark, data_root):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "b\nc\nd"), (4, None), (5, ""), (6, "q\nq\nq\nq\nq"), (7, "a\nb"),
            (8, "k\nb\nc\nd\nb\nc\nd"), (9, "a\nb"), (10, "one line"), (11, "one line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_removed", F.lit("old"))
    docs = docs.unionByName(read_table(spark, f"{data_root}/odd", "documents")
                            .select(F.col("doc_id") + 100, "text", F.lit("old")).toDF("doc_id", "text", "n_removed"))
    seen, want = set(), {}
    for doc_id, text, _ in sorted(docs.collect()):
        lines, gone = (text or "").split("\n"), set()
        for k in range(max(1, len(lines) - 2) if text else 0):
            window = tuple(lines[k:k + 3])
            if window in seen:
                gone |= set(range(k, k + len(window)))
            seen.add(window)
        want[doc_id] = ("\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else text, len(gone))
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeats(docs).collect()}
    assert got == want
    assert line_dedup.without_repeats(docs.limit(0)).count() == 0


def test_lines_go_whatever_the_other_columns_are_called(spark):
    rows = [(1, "a\nb\nc\nd", 1, "x", 9), (2, "b\nc\nd\ne", 2, "y", 9), (3, None, 3, "z", 9)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, id int, gone string, n_removed int")
    found = line_dedup.without_repeats(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, "a\nb\nc\nd", 1, "x", 0), (2, "e", 2, "y", 3), (3, None, 3, "z", 0)]


def test_replies_are_threaded_without_quotes(spark):
    # An invented mail thread.
    rows = [("c", 0, "user", "How many\nlines?"), ("c", 1, "user", "Another matter"),
            ("c", 2, "assistant", "Ana wrote:\n> How  many\n> Lines?\n\nThree"),
            ("c", 3, "user", "> Three\n>> How many\nThanks"), ("c", 4, "user", "> lost message\n>> Another matter\nYes"),
            ("c", 5, "user", None), (None, 0, "user", "> Three"), ("d", 0, "user", "> Three\nalone"), ("c", 5, "user", None)]
    table = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string").withColumn("depth", F.lit("x"))
    got = Counter((r["conv_id"], r["thread"], r["depth"], r["turn"], r["text"]) for r in conversations.reply_threads(table).collect())
    assert got == Counter([("c", 0, 0, 0, "How many\nlines?"), ("c", 1, 0, 1, "Another matter"), ("c", 0, 1, 2, "Three"),
                           ("c", 0, 2, 3, "Thanks"), ("c", 1, 1, 4, "Yes"), ("c", 5, 0, 5, None), ("c", 5, 0, 5, None),
                           (None, 0, 0, 0, ""), ("d", 0, 0, 0, "alone")])
    assert conversations.reply_threads(table.limit(0)).count() == 0


def test_text_that_is_no_quote_stays(spark):
    # Invented messages.
    texts = {"Ana wrote:\nif x > 3 then stop": None, "  code\n  a -> b": None, "> hi\n\n  code\n  b": "  code\n  b",
             "Ana wrote:\n\n> hi\nyes ": "yes", "Ana wrote:\n> hi": "", "a\r\nb > c\r\n": None, "Ana wrote:": None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r[0]: r[1] for r in rows.select("text", conversations.own_text(F.col("text"))).collect()}
    assert got == {t: t if want is None else want for t, want in texts.items()}


def test_full_cells_are_made_up_for(spark):
    rows = [("a", "x", 100.0), ("a", "y", 500.0), ("b", "x", 300.0), ("b", "y", 100.0)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens double")
    shares = lambda by, *s: spark.createDataFrame(list(s), f"{by} string, share double")
    targets = {"source": shares("source", ("a", 0.5), ("b", 0.5)), "lang": shares("lang", ("x", 0.5), ("y", 0.5))}
    got = mixing.rake(cells, targets, most=1.25).toPandas()
    got["tokens"] *= got["weight"]
    assert got["weight"].max() == 1.25  # without a limit the smallest cells would pass it
    for by in targets:
        assert abs(got.groupby(by)["tokens"].sum() - 500).max() < 1
    assert mixing.rake(cells, targets).toPandas()["weight"].max() > 1.25


def test_spaced_words_are_read(spark):
    # A made-up corpus with an invented insult.
    docs = spark.createDataFrame([("the idiot and a moron that the man had seen was a bad idiot in a bad moron land",)] * 9, "text string")
    grams = toxicity.letter_trigrams(docs).toPandas()
    reader = toxicity.Reader(grams["gram"].to_numpy(), grams["n"].to_numpy())
    for token, words in (("i.d.i.o.t", "idiot"), ("i  d  i  o  t", "idiot"), ("a i d i o t", "a idiot"), ("i d i o t m o r o n", "idiot moron"),
                         ("b a d", "bad"), ("1 d 1 0 t", "idiot"), ("x y z", "x y z")):
        assert set(words.split()) <= set(reader.words(token)), token
        assert toxicity.SPACED.findall(f"so {token} there") == [token]


def test_raking_meets_the_targets(spark, data_root):
    rows = [(s, g, t, float(10 * (s + 1) ** 2 + 7 * g + t)) for s in range(5) for g in range(3) for t in range(2)]
    cells = spark.createDataFrame(rows, "source int, lang int, topic int, tokens double")
    targets = {by: mixing.tempered(cells, by, 0.3) for by in ("source", "lang", "topic")}
    raked = mixing.rake(cells, targets).toPandas()
    raked["tokens"] *= raked["weight"]
    for by, target in targets.items():
        want = target.toPandas().set_index(by)["share"]
        assert abs(raked.groupby(by)["tokens"].sum() / raked["tokens"].sum() - want).max() < 0.01
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    clashing = docs.withColumns({c: F.lit("old") for c in ("weight", "cell", "key", "row", "draw")})
    sample = mixing.mix(clashing).toPandas()
    assert (sample["key"] == "old").all() and (sample["cell"] == "old").all()
    assert set(docs.columns) <= set(sample.columns) and sample["doc_id"].is_unique
    assert 0.6 < len(sample) / docs.count() < 0.8
    odd = spark.createDataFrame([(None, None, None, None), (1, "a b", None, "x"), (2, "", "en", None)],
                                "doc_id long, text string, lang string, source string")
    assert mixing.mix(odd, keep=1.0).count() == 3 and mixing.mix(odd.limit(0)).count() == 0


def test_benchmark_items_are_found(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "text")
    items = read_table(spark, f"{data_root}/sf0.01", "benchmark")
    text = items.where("item_id = 2").first()["text"]
    words = text.split()
    changed = " ".join(w if k % 6 else "other" for k, w in enumerate(words, 1))  # invented paraphrase
    more = [(-1, f"{'so it is ' * 40} {text.upper()} {'and on ' * 400}"), (-2, f"before {changed} after"),
            (-3, " ".join(sorted(words))), (-4, None), (-5, ""), (-6, "a")]
    every = docs.unionAll(spark.createDataFrame(more, "doc_id long, text string")).withColumn("item_id", F.lit("x"))
    fold = lambda t: b" " + b" ".join(decontamination.words_of((t or "").encode())) + b" "
    benchmark = {r["item_id"]: fold(r["text"]) for r in items.collect()}
    want = {(r["doc_id"], i) for r in every.collect() for i, t in benchmark.items() if t in fold(r["text"])}
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(every, items).collect()}
    assert got == want | {(-2, 2)} and (-1, 2) in want
    assert decontamination.contaminated(every.limit(0), items).count() == 0
    assert decontamination.contaminated(every, items.limit(0)).count() == 0


def test_changed_and_short_benchmark_items_are_found(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "text")
    item = read_table(spark, f"{data_root}/sf0.01", "benchmark").where("item_id = 2").first()["text"]
    # Invented copies: words that no benchmark item has take the place of every fifth and every third.
    changed = [" ".join(w if k % n else f"outside{k}" for k, w in enumerate(item.split(), 1)) for n in (5, 3)]
    short = "seven zebras quietly painted a lighthouse"
    more = [(-1, changed[0]), (-2, f"{changed[1]} {' '.join(item.split()[-5:])}"), (-3, f"{'outside words ' * 20}{short}{' outside words' * 20}")]
    items = spark.createDataFrame([(2, item), (900, short)], "item_id long, text string")
    rows = spark.createDataFrame(more, "doc_id long, text string").unionAll(docs)
    named = items.withColumn("item_id", F.concat(F.lit("item "), "item_id"))
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(rows, named).where("doc_id < 0").collect()}
    assert got == {(-1, "item 2"), (-2, "item 2"), (-3, "item 900")}


def test_toxic_words_are_found_also_in_disguise(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.1", "documents").select("doc_id", "text")
    labels = read_table(spark, f"{data_root}/sf0.1", "labels")
    held_out = F.col("doc_id") % 3 == 1
    model = toxicity.learn(docs, labels.where(~held_out))
    scored = docs.join(labels.where(held_out), "doc_id").select("toxic", toxicity.toxicity(model, "text").alias("p")).toPandas()
    ranks = scored["p"].rank()
    toxic = scored["toxic"] == 1
    auc = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / toxic.sum() / (~toxic).sum()
    assert auc > 0.93
    # Invented insults in disguise, between words of the corpus.
    texts = ["the 1d10t and that", "thing i d i o t with", "the m0r0n", "that idiiiiot was", "the thing and that", "", None, "1234 5678"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    marks = [r[0] >= 0.7 for r in rows.orderBy("k").select(toxicity.toxicity(model, "text")).collect()]
    assert marks == [True] * 4 + [False] * 4
    assert toxicity.without_toxic(rows, model).columns == rows.columns
    assert toxicity.learn(docs.limit(0), labels)["rules"] == {}
