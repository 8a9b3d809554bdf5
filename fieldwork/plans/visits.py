"""How customers buy over time: shopping sessions, recency-frequency-amount scores and the
kinds of purchase made together, from ``purchases`` and the tills' log ``purchase_times``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldwork.functions.parsing import strip_space
from fieldwork.operators.prefix import values_at_ranks
from fieldwork.sources import read_table

SESSION_GAP_MINUTES = 30


def timed_purchases(purchases: DataFrame, times: DataFrame) -> DataFrame:
    """Each purchase of a known customer once, with ``at``, the earliest time logged for it.
    Purchases without a time are left out."""
    first = (times.where(F.col("purchased_at").isNotNull())
             .groupBy("trans_id").agg(F.min("purchased_at").alias("at")))
    return purchases.where(F.col("cust_id").isNotNull()).dropDuplicates(["trans_id"]).join(first, "trans_id")


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_purchases(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "purchase_times"))


def _slot(gap_minutes: int) -> Column:
    """Number of the stretch of ``gap_minutes`` that a purchase falls into."""
    return F.floor(F.unix_micros("at") / F.lit(gap_minutes * 60_000_000)).alias("slot")


def session_slots(timed: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """(cust_id, slot, session, first, last, n, amount, items): purchases summed per customer
    and time slot, with the number of the session each slot belongs to.

    Purchases in a slot as long as the gap always share a session. Summing them first leaves a
    customer with one row per slot, however much they buy, for the ordered step."""
    slots = timed.groupBy("cust_id", _slot(gap_minutes)).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum("trans_total").alias("amount"), F.sum("num_items").alias("items"))
    in_order = Window.partitionBy("cust_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    return (slots.withColumn("begins", (pause > gap_minutes * 60_000_000).cast("int"))
            .withColumn("session", F.coalesce(F.sum("begins").over(in_order), F.lit(0))).drop("begins"))


def purchases_sessionize(spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each customer's purchases grouped into sessions that end with a pause of more than
    ``gap_minutes``."""
    return (session_slots(_timed(spark, data_dir), gap_minutes).groupBy("cust_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("n").alias("n_purchases"), F.coalesce(F.sum("amount"), F.lit(0)).alias("total_amount"),
                 F.coalesce(F.sum("items"), F.lit(0)).alias("total_items"))
            .drop("session"))


def customer_rfm_scores(spark: SparkSession, data_dir: str, levels: int = 5) -> DataFrame:
    """Every customer's scores from 1 to ``levels`` by how recently, how often and for how much
    they buy; equal customers score equally. Only the values that separate two scores are
    looked up, so scoring needs no global ordering of the customers."""
    customers = (_timed(spark, data_dir).groupBy("cust_id")
                 .agg(F.max("at").alias("last_purchase_at"), F.count(F.lit(1)).alias("n_purchases"),
                      F.coalesce(F.sum("trans_total"), F.lit(0)).alias("total_amount"))
                 .withColumn("_at", F.unix_micros("last_purchase_at")).checkpoint())
    m = customers.count()
    # a score is reached when at least this many customers have a smaller value
    ranks = [-(-j * m // levels) for j in range(1, levels)]

    def score(column: str) -> Column:
        steps = [F.when(F.col(column) > v, 1).otherwise(0) for v in values_at_ranks(customers, column, ranks)]
        return sum(steps, F.lit(1)).cast("int")

    return customers.select("cust_id", "last_purchase_at", "n_purchases", "total_amount",
                            score("_at").alias("recency_score"), score("n_purchases").alias("frequency_score"),
                            score("total_amount").alias("amount_score"))


def association_rules(baskets: DataFrame) -> DataFrame:
    """Support, confidence and lift of every ordered pair of items that share a basket.
    ``baskets`` holds distinct sets of items (``items``) and how many baskets equal each (``n``)."""
    total = baskets.agg(F.sum("n")).first()[0] or 0
    one = baskets.select("n", F.explode("items").alias("item")).groupBy("item").agg(F.sum("n").alias("n_item"))
    both = (baskets.select("n", "items", F.explode("items").alias("antecedent"))
            .select("n", "antecedent", F.explode("items").alias("consequent"))
            .where("antecedent <> consequent")
            .groupBy("antecedent", "consequent").agg(F.sum("n").alias("n_baskets")))
    confidence = F.col("n_baskets") / F.col("n_antecedent")
    return (both.join(one.toDF("antecedent", "n_antecedent"), "antecedent")
            .join(one.toDF("consequent", "n_consequent"), "consequent")
            .select("antecedent", "consequent", "n_baskets", (F.col("n_baskets") / F.lit(total)).alias("support"),
                    confidence.alias("confidence"), (confidence / (F.col("n_consequent") / F.lit(total))).alias("lift")))


def basket_association_rules(spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Which kinds of purchase customers make together in one session. Baskets with the same
    items are counted before pairs are formed."""
    timed = _timed(spark, data_dir).checkpoint()
    items = (timed.where(F.col("trans_desc").isNotNull())
             .select("cust_id", _slot(gap_minutes), F.lower(strip_space("trans_desc")).alias("item")).distinct())
    baskets = (items.join(session_slots(timed, gap_minutes).select("cust_id", "slot", "session"), ["cust_id", "slot"])
               .groupBy("cust_id", "session").agg(F.sort_array(F.collect_set("item")).alias("items"))
               .groupBy("items").agg(F.count(F.lit(1)).alias("n")))
    return association_rules(baskets.checkpoint())


# --- expected-result SQL (DuckDB dialect over the input tables), used by the tests --------------

_SESSIONS_SQL = """
WITH timed AS (
  SELECT p.*, t.bought_at FROM (SELECT DISTINCT * FROM purchases WHERE cust_id IS NOT NULL) p
  JOIN (SELECT trans_id, min(purchased_at) AS bought_at FROM purchase_times GROUP BY trans_id) t
    ON p.trans_id = t.trans_id AND t.bought_at IS NOT NULL),
marked AS (
  SELECT *, coalesce(bought_at - lag(bought_at) OVER (PARTITION BY cust_id ORDER BY bought_at) > INTERVAL 30 MINUTE, false) AS begins
  FROM timed),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY cust_id ORDER BY bought_at RANGE UNBOUNDED PRECEDING) AS session
  FROM marked)"""

PURCHASES_SESSIONIZE_SQL = f"""{_SESSIONS_SQL}
SELECT cust_id, min(bought_at) AS session_start, max(bought_at) AS session_end, count(*) AS n_purchases,
       coalesce(sum(trans_total), 0)::BIGINT AS total_amount, coalesce(sum(num_items), 0)::BIGINT AS total_items
FROM numbered GROUP BY cust_id, session"""

CUSTOMER_RFM_SCORES_SQL = f"""{_SESSIONS_SQL},
customers AS (
  SELECT cust_id, max(bought_at) AS last_purchase_at, count(*) AS n_purchases,
         coalesce(sum(trans_total), 0)::BIGINT AS total_amount FROM timed GROUP BY cust_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase_at) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY n_purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INT AS amount_score
FROM customers"""

BASKET_ASSOCIATION_RULES_SQL = rf"""{_SESSIONS_SQL},
items AS (
  SELECT DISTINCT cust_id, session, lower(regexp_replace(trans_desc, '^\s+|\s+$', '', 'g')) AS item
  FROM numbered WHERE trans_desc IS NOT NULL),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT cust_id, session FROM items)),
one AS (SELECT item, count(*) AS n FROM items GROUP BY item),
both_items AS (
  SELECT a.item AS antecedent, b.item AS consequent, count(*) AS n_baskets
  FROM items a JOIN items b ON a.cust_id = b.cust_id AND a.session = b.session AND a.item <> b.item
  GROUP BY ALL)
SELECT antecedent, consequent, n_baskets, n_baskets / total.n AS support, n_baskets / a.n AS confidence,
       (n_baskets / a.n) / (c.n / total.n) AS lift
FROM both_items JOIN one a ON a.item = antecedent JOIN one c ON c.item = consequent, total"""
