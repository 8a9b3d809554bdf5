"""Word-count jobs over ``text_lines`` (file_name, line_no, line).

Tokens are cut at single spaces exactly as :func:`fieldwork.functions.line_tokens`
defines; nothing is case-folded or normalised. Counting is a hash aggregation combined
map-side, so very frequent words cost one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldwork.functions.tokens import line_tokens
from fieldwork.sources import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "text_lines")


def tokens(lines: DataFrame, text: str = "line") -> DataFrame:
    """(…, position, token): one row per token, positions from 1."""
    others = [c for c in lines.columns if c != text]
    return (lines.select(*others, F.posexplode(line_tokens(text)).alias("_p", "token"))
            .select(*others, (F.col("_p") + 1).cast("int").alias("position"), "token"))


def word_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """(word, count) over all tokens of ``lines``."""
    return (lines.select(F.explode(line_tokens(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(_lines(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens(_lines(spark, data_dir)).select("file_name", "line_no", "position", "token")


def top_words_approx(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words with their counts, ranked (ties by word).

    One pass over the text: map-side combined counts, then a distributed top-k (each task
    keeps its best k). The counts are exact, which meets any approximation bound; the
    cost is one shuffle of at most (distinct words per task) rows per task."""
    top = word_counts(_lines(spark, data_dir)).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word",
                      F.col("count").alias("approx_count"))


def keywords(lines: DataFrame, k: int = 10, file: str = "file_name", text: str = "line") -> DataFrame:
    """The k words of each file with the highest n * ln(files / files holding the word), ranked;
    words that every file holds are left out."""
    counts = (lines.select(file, F.explode(line_tokens(text)).alias("word")).where("word <> ''")
              .groupBy(file, "word").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    files = counts.select(file).distinct().count()
    # both sides are checkpointed, so that adaptive execution can split the rows of a common word
    spread = (counts.groupBy("word").agg(F.count(F.lit(1)).alias("held_by"))
              .where(F.col("held_by") < files).checkpoint())
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(files) / F.col("held_by")))
    # equal scores may differ in their last digits, so they are compared rounded
    best = Window.partitionBy(file).orderBy(F.round(F.log("score"), 9).desc(), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(file, "rank", "word", "n", "score"))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best set each text file apart from the others."""
    return keywords(_lines(spark, data_dir))


# --- expected-result SQL (DuckDB dialect), used by the tests -------------------------------------

_TOKENS_SQL = """
SELECT file_name, line_no, t.pos::INT AS position, t.token
FROM text_lines,
     LATERAL (SELECT generate_subscripts(parts, 1) AS pos, unnest(parts) AS token
              FROM (SELECT CASE WHEN line = '' THEN ['']
                                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(line, ' '), ' ') END AS parts)) t"""

TOKENIZE_LINES_SQL = _TOKENS_SQL

WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY token"

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS rank, word, count AS approx_count
FROM ({WORD_COUNT_SQL}) ORDER BY rank LIMIT 100"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS (SELECT file_name, token AS word, count(*) AS n FROM ({_TOKENS_SQL}) WHERE token <> '' GROUP BY ALL),
spread AS (SELECT word, count(*) AS held_by FROM counts GROUP BY word),
scored AS (
  SELECT file_name, word, n, n * ln((SELECT count(DISTINCT file_name) FROM counts) / held_by) AS score
  FROM counts JOIN spread USING (word))
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY round(ln(score), 9) DESC, word)::INT AS rank,
       word, n, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""
