"""Quality rules: fixed counts of each text, then a likelihood ratio of hashed n-grams.

Byte trigrams of every document and of trusted documents are counted in hashed buckets. A
text's score is the mean log ratio of the two multinomials over its trigrams, so length does
not matter; texts below a fixed threshold look like the raw corpus but not like trusted text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NGRAM = 3
BUCKETS = 1 << 16
#: Least mean log likelihood ratio of a kept text.
THRESHOLD = -0.2
WINDOW_WORDS = 8
#: Size of the filter in ``rows_of``: at most half a million numbers.
FILTER_BITS = 1 << 25
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = str.maketrans("", "", "#*$%&|<>")


def hashed_ngrams(text: str) -> np.ndarray:
    """Bucket of each byte n-gram of the text, repeats included."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    if len(data) < NGRAM:
        return np.zeros(0, np.int64)
    packed = np.zeros(len(data) - NGRAM + 1, np.uint32)
    for k in range(NGRAM):
        packed = packed << np.uint32(8) | data[k:len(data) - NGRAM + 1 + k]
    return (packed * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64)


def ngram_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(bucket, n): how often each bucket's n-grams occur in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(total, hashed_ngrams(text or ""), 1)
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": found.astype(np.int32), "n": total[found]})

    return (docs.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def rows_of(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is among ``ids`` (one column of that name), read in one pass.

    A Bloom filter of FILTER_BITS bits, sent to every executor, first leaves out most of the others,
    so that only the texts asked for are shuffled to the exact join."""
    place = F.pmod(F.xxhash64(id_col), F.lit(FILTER_BITS))
    number, bit = (place / 64).cast("long"), F.expr(f"shiftleft(1L, int(pmod(xxhash64({id_col}), 64)))")
    bits = ids.select(number.alias("number"), bit.alias("bit")).groupBy("number").agg(F.bit_or("bit").alias("bits"))
    rows = docs.select(id_col, F.struct("*").alias("row"), number.alias("number"), bit.alias("bit"))
    likely = rows.join(F.broadcast(bits), "number").where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
    # an inner join, as the optimizer would move a semi-join ahead of the filter
    return likely.join(ids.distinct().hint("merge"), id_col).select("row.*")


def log_ratios(trusted: DataFrame, corpus: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log of trusted over corpus probability of each bucket, both with one added count.

    A task emits up to BUCKETS counts, however few texts it reads. ``trusted`` may come out of a
    join, in many small partitions, so each core counts several of them in one task."""
    few = trusted.coalesce(trusted.sparkSession.sparkContext.defaultParallelism)
    both = (ngram_counts(few, text_col).withColumnRenamed("n", "trusted")
            .join(ngram_counts(corpus, text_col).withColumnRenamed("n", "corpus"), "bucket", "full"))
    counts = np.ones((2, BUCKETS))
    for bucket, t, c in both.select("bucket", "trusted", "corpus").collect():  # at most BUCKETS rows
        counts[:, bucket] += (t or 0, c or 0)
    target, raw = np.log(counts / counts.sum(axis=1, keepdims=True))
    return (target - raw).astype(np.float32)


def repeated_words(words: list[str]) -> int:
    """Words inside windows of WINDOW_WORDS words that occur more than once, all counted."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    number: dict[str, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    span = 1
    while span < WINDOW_WORDS:  # number the windows of twice the length by their two halves
        pairs = ids[:-span] * (ids.max() + 1) + ids[span:]
        _, ids, times = np.unique(pairs, return_inverse=True, return_counts=True)
        if times.max() < 2:
            return 0
        span *= 2
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[ids] > 1)
    covered[starts] += 1
    np.subtract.at(covered, starts + WINDOW_WORDS, 1)
    return int((np.cumsum(covered) > 0).sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(text) - len(text.translate(SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def judge(docs: DataFrame, ratios: np.ndarray, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the counts of ``text_counts``, ``base_failed`` (under 20 words, or over 30 %
    of them repeated), ``llr`` (mean log ratio; 0 for texts under three bytes) and ``kept``.

    Null texts count as empty and fail. Every row is judged alone, so repeated rows agree.
    Columns of ``docs`` with one of these names are replaced."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.arrow_udf("struct<" + ", ".join(f"{n}: long" for n in names) + ", llr: double>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = [t or "" for t in texts.to_pylist()]
        counts = np.array([text_counts(t) for t in rows], np.int64).reshape(-1, len(names)).T
        scores = [float(ratios[g].mean(dtype=np.float64)) if len(g := hashed_ngrams(t)) else 0.0 for t in rows]
        return pa.StructArray.from_arrays([*map(pa.array, counts), pa.array(scores, pa.float64())], [*names, "llr"])

    own = [c for c in docs.columns if c not in (*names, "llr", "base_failed", "kept")]
    seen = docs.select(F.struct(*own).alias("own"), measure(F.col(text_col)).alias("measured"))
    return (seen.select("own.*", "measured.*")
            .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= threshold)))
