"""Passages that repeat anywhere in the corpus, found by windows of three lines.

Every three consecutive lines are hashed. Of a window that occurs more than once, the first
occurrence stays (lowest document id, then position); all lines that a later occurrence covers
are removed, so longer repeated passages go as a whole. A text of fewer lines is one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window_lines: int = WINDOW_LINES) -> DataFrame:
    """(id, lines): positions, from 0, of the lines of each document that later occurrences of
    repeated windows cover; only documents that have such lines.

    A text of fewer lines than a window counts as one window; null and empty texts have none. Rows
    of equal id count as one document whose equal windows are found once at each position."""
    hashes = F.transform(_lines(F.col(text_col)), lambda line: F.xxhash64(line))
    # two hashes of different kinds, as one of 64 bits meets by chance among so many windows
    window = lambda k: F.struct(*(f(*(F.get(F.col("hashes"), k + n) for n in range(window_lines))).alias(name)
                                  for f, name in ((F.xxhash64, "h1"), (F.hash, "h2"))))
    lines = F.size("hashes")
    # the only window of a short text stands at minus its number of lines
    starts = F.when(lines < window_lines, F.array(-lines)).otherwise(
        F.sequence(F.lit(0), F.greatest(lines - window_lines, F.lit(0))))
    windows = (docs.select(F.col(id_col).alias("id"), hashes.alias("hashes"))
               .where(F.length(F.col(text_col)) > 0)
               .select("id", F.explode(F.transform(starts, lambda s: F.struct(
                   s.alias("line"), window(F.greatest(s, F.lit(0))).alias("w")))).alias("at"))
               .select("id", "at.line", "at.w.h1", "at.w.h2"))
    repeated = (windows.groupBy("h1", "h2")
                .agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n"))
                .where(F.col("n") > 1).select("h1", "h2", "first")
                .checkpoint())  # so that adaptive execution can split the windows most documents share
    later = (windows.join(repeated, ["h1", "h2"])
             .where(~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("line") == F.col("first.line")))))
    return (later.groupBy("id").agg(F.collect_set("line").alias("starts"))
            .select(F.col("id").alias(id_col), F.array_distinct(F.flatten(F.transform(
                F.array_sort("starts"), lambda s: F.when(s < 0, F.sequence(F.lit(0), F.greatest(-s - 1, F.lit(0))))
                .otherwise(F.sequence(s, s + window_lines - 1))))).alias("lines")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window_lines: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with the lines of ``repeated_lines`` taken out of ``text_col`` and their number in
    ``n_removed``. Documents without such lines keep their text, null included; a column
    ``n_removed`` of ``docs`` is replaced."""
    found = (repeated_lines(docs, id_col, text_col, window_lines)
             .select(F.col(id_col).alias("id"), F.col("lines").alias("gone")))
    row = F.col("row")  # the document as one value, so that its columns can have any name
    # one sign for each line up to the last removed: 1 if it goes
    sign = lambda line, k: F.concat(
        F.repeat(F.lit("0"), line - 1 - F.when(k == 0, -1).otherwise(F.get("gone", k - 1))), F.lit("1"))
    signs = F.split(F.array_join(F.transform("gone", sign), ""), "")
    pairs = F.arrays_zip(_lines(row[text_col]).alias("line"), signs.alias("sign"))
    kept = F.array_join(F.transform(F.filter(pairs, lambda p: ~p["sign"].eqNullSafe("1")), lambda p: p["line"]), "\n")
    new = {text_col: F.when(F.col("gone").isNull(), row[text_col]).otherwise(kept),
           "n_removed": F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))}
    return (docs.select(F.struct("*").alias("row")).join(found, row[id_col].eqNullSafe(F.col("id")), "left")
            .select(*(new.get(c, row[c]).alias(c) for c in dict.fromkeys([*docs.columns, "n_removed"]))))
