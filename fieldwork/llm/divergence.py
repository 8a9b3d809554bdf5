"""How the sources of each language differ in their words.

Every task folds, splits, encodes and counts its texts with Arrow's compute functions and hands on
partial counts. The merged counts of a language are dealt out in shards of whole words; each shard
is one dense table of sources by words, from which it adds up the differences between sources and
picks the words that set a source apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words in at least so many documents of a language are compared.
LEAST_DOCS = 30
#: Words reported for each source.
TOP_WORDS = 50
#: Added to every count, and the unit of probabilities.
PRIOR, UNIT_DIGITS = 5, 9
#: Sources times words in one shard.
CELLS = 1 << 17
#: Bytes of text, and partial counts, that a task works on at a time.
CHUNK, PARTIALS = 1 << 22, 200_000

# Between words lie ASCII characters that are no letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
KEYS = ["lang", "source", "term"]


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of the batch with about CHUNK bytes of text, or one longer text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(size):
        done = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, done + CHUNK, side="right")))
        yield batch.slice(at, end - at)
        at = end


def _merged(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by(KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return grouped.select([*KEYS, "n_sum", "docs_sum"]).rename_columns([*KEYS, "n", "docs"])


def _counted(chunk: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, n, docs) of a few texts; the null term stands for each text itself."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(chunk.column("text"), "")), SEPARATORS)
    terms = pc.dictionary_encode(lists.flatten())
    seen = pa.table({"row": pc.list_parent_indices(lists), "code": terms.indices})
    held = seen.group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
    group = {c: pc.fill_null(chunk.column(c), "") for c in ("lang", "source")}
    words = pa.table({**{c: v.take(held["row"]) for c, v in group.items()}, "term": terms.dictionary.take(held["code"]),
                      "n": held["count_all"], "docs": pa.array(np.ones(len(held), np.int64))})
    none = pa.array(np.zeros(len(chunk), np.int64))
    texts = pa.table({**group, "term": pa.nulls(len(chunk), pa.string()), "n": none, "docs": none})
    return _merged([words.filter(pc.not_equal(words["term"], "")), texts])


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, source, term, n): occurrences of each term in the texts of ``docs`` (text, lang, source),
    if it is in ``least_docs`` texts of the language. Each group also has a row with a null term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for chunk in _chunks(batch):
                held.append(_counted(chunk))
                if sum(map(len, held)) > PARTIALS:
                    held = [_merged(held)]
                    if len(held[0]) > PARTIALS // 2:
                        yield from held[0].to_batches(20_000)
                        held = []
        if held:
            yield from _merged(held).to_batches(20_000)

    # dealt out once, by words: all that follows stays in place
    parts = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
    held = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return (parts.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).withColumn("held", held)
            .where(F.col("term").isNull() | (F.col("held") >= least_docs)).select(*KEYS, "n"))


def _probability(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 (n + PRIOR) / (total + PRIOR terms)), digit by digit so that nothing overflows."""
    rest, whole = n + PRIOR, total + PRIOR * terms
    result = np.zeros_like(rest)
    for _ in range(UNIT_DIGITS // 3):
        digits, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + digits
    return result + 1


def _compare(words: pa.Table, groups: pa.Table) -> pa.Table:
    """One shard: words (lang, source, term, n) and all ``groups`` (lang, source, total, all_total,
    terms) of its language."""
    names = groups["source"].combine_chunks()
    lang, terms = groups["lang"][0].as_py(), groups["terms"][0].as_py()
    total = groups["total"].to_numpy()
    coded = pc.dictionary_encode(words["term"].combine_chunks().cast(pa.binary()))
    order = pc.sort_indices(coded.dictionary).to_numpy()  # by their bytes
    place = np.argsort(order)
    n = np.zeros((len(names), len(order)), np.int64)
    n[pc.index_in(words["source"].combine_chunks(), names).to_numpy(), place[coded.indices.to_numpy()]] = words["n"].to_numpy()
    p = _probability(n, total[:, None], terms)
    usual = _probability(n.sum(axis=0), groups["all_total"].to_numpy()[:1], terms)
    rows: list[tuple[str, pa.Array, pa.Array, np.ndarray]] = []
    labels = coded.dictionary.take(pa.array(order)).cast(pa.string())
    for k, name in enumerate(names):
        others = np.flatnonzero(np.arange(len(names)) != k)
        rows.append(("pair", name, names.take(pa.array(others)), np.abs(p[others] - p[k]).sum(axis=1)))
        more = np.flatnonzero((n[k] > 0) & (p[k] > usual))
        excess = (p[k] - usual)[more]
        best = np.argsort(-excess, kind="stable")[:TOP_WORDS]
        rows.append(("term", name, labels.take(pa.array(more[best])), excess[best]))
    size = [len(r[3]) for r in rows]
    fill = lambda values: pa.array(values, pa.string()).take(pa.array(np.repeat(np.arange(len(rows)), size)))
    return pa.table({"lang": pa.array([lang] * sum(size), pa.string()), "source": fill([r[1].as_py() for r in rows]),
                     "part": fill([r[0] for r in rows]), "item": pa.concat_arrays([r[2] for r in rows]),
                     "value": np.concatenate([r[3] for r in rows])})


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = LEAST_DOCS) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part ``pair`` ranks the language's other sources by the sum of differences between word
    probabilities, in billionths; part ``term`` ranks the TOP_WORDS words that are more probable in
    the source than in the whole language. Words in fewer than ``least_docs`` documents of the
    language don't count. Equal values follow the items' bytes. Null texts, languages and sources
    count as empty ones, every row as a document; other columns are left out."""
    named = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"),
                        F.col(source_col).cast("string").alias("source"))
    counts = term_counts(named, least_docs).checkpoint()
    kept = counts.where("term is not null")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("all_total"), F.count("*").alias("terms"))
    sources = counts.where("term is null").select("lang", "source")
    shards = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / CELLS)).cast("int")
    # one row for each source, and one for each language
    groups = (sources.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .join(sources.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
              .na.fill(0, ["total", "all_total", "terms"]).withColumn("shards", shards).checkpoint())
    dealt = kept.join(groups.select("lang", "shards").distinct(), "lang").select(
        *KEYS, "n", F.pmod(F.xxhash64("term"), F.col("shards")).cast("int").alias("shard"))
    everywhere = groups.select("*", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")).toDF(*groups.columns, "shard")
    parts = (dealt.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard"))
             .applyInArrow(_compare, "lang string, source string, part string, item string, value long")
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return parts.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_WORDS))
