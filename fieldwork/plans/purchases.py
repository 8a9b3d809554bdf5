"""Purchase-report jobs over ``shoppers`` and ``purchases``.

The report chain is T1 (filtered purchases) -> T2 (amount statistics per item count) and
T3 (spend per young customer) -> T4 (dominance pairs among T3). Each table can be built on
its own (composed lazily from the inputs) or by :func:`purchase_report_chain`, which hands
tables on as headerless CSV and publishes all four only when
every step succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldwork.functions.parsing import strip_space
from fieldwork.operators import dominance, purchases as ops
from fieldwork.operators.quality import write_clean_and_quarantine
from fieldwork.session import output_path
from fieldwork.sources import read_table, versions, write_csv
from fieldwork.sources.files import read_csv
from fieldwork.sources.schemas import PURCHASES, T2, T3, T3_STATED, T4

T1_CUSTOMER_BOUND = 600
T1_AMOUNT_BOUND = 600
T3_MAX_AGE = 24  # "younger than 25"
T4_COMPRESSION = "gzip"  # T4 can have as many rows as the square of T3


def _purchases(spark, data_dir):
    return read_table(spark, data_dir, "purchases")


def _shoppers(spark, data_dir):
    return read_table(spark, data_dir, "shoppers")


def _write_and_read(spark, df: DataFrame, schema, job: str, out_dir, compression: str = "none") -> DataFrame:
    path = output_path(spark, job, out_dir)
    write_csv(df.select(*schema.fieldNames()), path, compression=compression)
    return read_csv(spark, path, schema)


# --- T1 ---------------------------------------------------------------------------------

def t1_by_customer(purchases: DataFrame) -> DataFrame:
    """T1 as the job computes it: purchases with cust_id below 600."""
    return ops.filter_purchases(purchases, "cust_id", T1_CUSTOMER_BOUND, inclusive=False)


def t1_by_amount(purchases: DataFrame) -> DataFrame:
    """T1 as the task states it: purchases whose total is at most 600 (refunds kept)."""
    return ops.filter_purchases(purchases, "trans_total", T1_AMOUNT_BOUND, inclusive=True)


def t1_purchases_by_customer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write T1 (cust_id < 600) as headerless CSV and return it read back."""
    return _write_and_read(spark, t1_by_customer(_purchases(spark, data_dir)), PURCHASES, "t1", out_dir)


def t1_purchases_by_amount(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write T1 (trans_total <= 600) as headerless CSV and return it read back."""
    return _write_and_read(spark, t1_by_amount(_purchases(spark, data_dir)), PURCHASES, "t1_stated", out_dir)


# --- T2 ---------------------------------------------------------------------------------

def t2_amount_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """T2: min, max and approximate median total per item count over T1 by customer."""
    t2 = ops.group_stats(t1_by_customer(_purchases(spark, data_dir)), exact=False)
    return _write_and_read(spark, t2, T2, "t2", out_dir)


def t2_amount_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """T2 as stated: min, max and true median total per item count over T1 by amount."""
    return ops.group_stats(t1_by_amount(_purchases(spark, data_dir)), exact=True)


def amount_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of purchase totals per item count."""
    return ops.group_quantiles(_purchases(spark, data_dir))


# --- T3 ---------------------------------------------------------------------------------

def t3(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """T3 as computed: spend and items per (id, name, age) younger than 25, all purchases."""
    return ops.customer_totals(shoppers, purchases, None, T3_MAX_AGE, ("id", "name", "age"))


def t3_stated(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """T3 as stated: spend and items per (id, age) aged 18 to 25, over T1 by amount."""
    return ops.customer_totals(shoppers, t1_by_amount(purchases), 18, 25, ("id", "age"))


def t3_young_customer_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = t3(_shoppers(spark, data_dir), _purchases(spark, data_dir))
    return _write_and_read(spark, df, T3, "t3", out_dir)


def t3_young_customer_totals_stated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = t3_stated(_shoppers(spark, data_dir), _purchases(spark, data_dir))
    return _write_and_read(spark, df, T3_STATED, "t3_stated", out_dir)


# --- T4 ---------------------------------------------------------------------------------

def t4(t3_rows: DataFrame, more_items: bool = True) -> DataFrame:
    """T4: ordered pairs (C1, C2) of T3 rows with C1 younger and spending more, and buying
    more items (as computed) or fewer items (``more_items=False``, as stated)."""
    greater = ("total", "num_items") if more_items else ("total",)
    less = ("age",) if more_items else ("age", "num_items")
    pairs = dominance.dominance_pairs(t3_rows, "id", less, greater)
    return pairs.select(F.col("id1").alias("c1_id"), F.col("id2").alias("c2_id"), "age1", "age2",
                        F.col("total1").cast("bigint"), F.col("total2").cast("bigint"),
                        F.col("num_items1").cast("bigint").alias("items1"),
                        F.col("num_items2").cast("bigint").alias("items2"))


def t4_dominance_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = t3(_shoppers(spark, data_dir), _purchases(spark, data_dir))
    return _write_and_read(spark, t4(rows, more_items=True), T4, "t4", out_dir, T4_COMPRESSION)


def t4_dominance_pairs_stated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = t3_stated(_shoppers(spark, data_dir), _purchases(spark, data_dir))
    return _write_and_read(spark, t4(rows, more_items=False), T4, "t4_stated", out_dir, T4_COMPRESSION)


def dominance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per T3 row: how many T3 rows it dominates and how many dominate it."""
    rows = t3(_shoppers(spark, data_dir), _purchases(spark, data_dir))
    return dominance.dominance_counts(rows, ("id", "name", "age"))


def customer_skyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """T3 rows that no other T3 row dominates."""
    rows = t3(_shoppers(spark, data_dir), _purchases(spark, data_dir))
    return dominance.skyline(rows, keys=("id", "name", "age"))


# --- the chain ----------------------------------------------------------------------------

def purchase_report_chain(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build T1..T4, each step reading the previous step's written CSV, into a new version of the
    folder ``out_dir``. It becomes the current one (``versions.current``) only when all four have
    been written, so readers never see tables of different runs. Returns (table_name, row_count)."""
    shoppers, purchases = _shoppers(spark, data_dir), _purchases(spark, data_dir)
    base = versions.new_version(spark, output_path(spark, "purchase_report", out_dir))
    write_csv(t1_by_customer(purchases), f"{base}/t1")
    t1 = read_csv(spark, f"{base}/t1", PURCHASES)
    write_csv(ops.group_stats(t1).select(*T2.fieldNames()), f"{base}/t2")
    write_csv(t3(shoppers, purchases).select(*T3.fieldNames()), f"{base}/t3")
    t3_rows = read_csv(spark, f"{base}/t3", T3)
    write_csv(t4(t3_rows).select(*T4.fieldNames()), f"{base}/t4", compression=T4_COMPRESSION)
    counts = [(name, read_csv(spark, f"{base}/{name}", schema).count())
              for name, schema in (("t1", PURCHASES), ("t2", T2), ("t3", T3), ("t4", T4))]
    versions.publish(spark, base)
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


# --- joins, checks and summaries ----------------------------------------------------------

def customer_purchases_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shoppers row paired with each of its purchases rows (inner equi-join). A task keeps
    its customers in memory and lets the purchases pass by unsorted, so a customer with very
    many purchases takes no more memory than others."""
    s, p = _shoppers(spark, data_dir), _purchases(spark, data_dir)
    return s.hint("shuffle_hash").join(p, s["id"] == p["cust_id"]).select(*s.columns, *p.columns)


def purchases_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct purchases row once (nulls equal). Few rows are copies, so they are dealt out
    before they are compared: a task then holds the rows of one shuffle partition, not all
    those of a well compressed file block."""
    rows = _purchases(spark, data_dir)
    return rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *rows.columns).distinct()


def purchases_validate_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct purchase rows with copies and the first failing check: missing_customer,
    unknown_customer, bad_total (null or outside 20..2000), bad_items (null or outside
    1..15), else ok. Clean and quarantine tables are written (Parquet)."""
    p = _purchases(spark, data_dir)
    rows = p.groupBy(*p.columns).agg(F.count(F.lit(1)).alias("copies"))
    # checkpointed, so that adaptive execution can split the rows of a customer with very many
    known = _shoppers(spark, data_dir).select(F.col("id").alias("_known")).distinct().checkpoint()
    t, n = F.col("trans_total"), F.col("num_items")
    status = (rows.join(known, rows["cust_id"] == known["_known"], "left")
              .withColumn("status",
                          F.when(F.col("cust_id").isNull(), F.lit("missing_customer"))
                          .when(F.col("_known").isNull(), F.lit("unknown_customer"))
                          .when(t.isNull() | (t < 20) | (t > 2000), F.lit("bad_total"))
                          .when(n.isNull() | (n < 1) | (n > 15), F.lit("bad_items"))
                          .otherwise(F.lit("ok")))
              .select(*p.columns, "copies", "status"))
    return write_clean_and_quarantine(status, output_path(spark, "purchases_validated", out_dir))


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct shoppers id: purchases, total spend and items (0 when none)."""
    ids = _shoppers(spark, data_dir).select("id").distinct()
    sums = ops.purchase_totals(_purchases(spark, data_dir))
    return (ids.join(sums, ids["id"] == sums["cust_id"], "left")
            .select("id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_purchases"),
                    F.coalesce("_total", F.lit(0)).cast("bigint").alias("total_spend"),
                    F.coalesce("_items", F.lit(0)).cast("bigint").alias("total_items")))


def country_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country code (null a group): customers with purchases, purchase rows, total and
    average of non-null totals. Purchases are summed per customer before the join."""
    cc = _shoppers(spark, data_dir).select("id", "country_code").distinct()
    sums = ops.purchase_totals(_purchases(spark, data_dir))
    j = cc.join(sums, cc["id"] == sums["cust_id"])
    return (j.groupBy("country_code")
            .agg(F.count_distinct("id").alias("n_customers"),
                 F.sum("_n").cast("bigint").alias("n_purchases"),
                 F.sum("_total").cast("bigint").alias("total_spend"),
                 F.try_divide(F.sum("_total").cast("double"), F.sum("_n_total")).alias("avg_total")))


def top_spenders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k customers with the largest total spend (ties: smaller id first), ranked 1..k.
    A distributed top-k: each task keeps its best k before one small merge."""
    sums = ops.purchase_totals(_purchases(spark, data_dir)).where(F.col("_n_total") > 0)
    top = sums.orderBy(F.col("_total").desc(), F.col("cust_id").asc()).limit(k)
    w = Window.orderBy(F.col("_total").desc(), F.col("cust_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cust_id",
                      F.col("_total").cast("bigint").alias("total_spend"))


def description_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per purchase description, ignoring case and surrounding white space."""
    d = F.lower(strip_space("trans_desc"))
    return (_purchases(spark, data_dir).where(F.col("trans_desc").isNotNull())
            .groupBy(d.alias("description")).agg(F.count(F.lit(1)).alias("n")))


def csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write purchases as headerless CSV and read them back with the declared schema."""
    return _write_and_read(spark, _purchases(spark, data_dir), PURCHASES, "purchases_csv", out_dir)


# --- expected-result SQL (DuckDB dialect over the input tables), used by the tests --------------

T1_PURCHASES_BY_CUSTOMER_SQL = "SELECT * FROM purchases WHERE cust_id < 600"

T1_PURCHASES_BY_AMOUNT_SQL = "SELECT * FROM purchases WHERE trans_total <= 600"

T2_AMOUNT_STATS_EXACT_SQL = """
SELECT num_items, min(trans_total) AS min_total, max(trans_total) AS max_total,
       median(trans_total)::DOUBLE AS median_total
FROM purchases WHERE trans_total <= 600 GROUP BY num_items"""

T2_AMOUNT_STATS_SQL = """
SELECT num_items, min(trans_total) AS min_total, max(trans_total) AS max_total,
       quantile_disc(trans_total, 0.5) AS median_total
FROM purchases WHERE cust_id < 600 GROUP BY num_items"""

YOUNG_CUSTOMER_TOTALS_SQL = """
SELECT s.id, s.name, s.age, sum(p.trans_total)::BIGINT AS total,
       sum(p.num_items)::BIGINT AS num_items
FROM (SELECT DISTINCT id, name, age FROM shoppers WHERE age < 25) s
JOIN purchases p ON p.cust_id = s.id
GROUP BY s.id, s.name, s.age"""

YOUNG_CUSTOMER_TOTALS_STATED_SQL = """
SELECT s.id, s.age, sum(p.trans_total)::BIGINT AS total, sum(p.num_items)::BIGINT AS num_items
FROM (SELECT DISTINCT id, age FROM shoppers WHERE age BETWEEN 18 AND 25) s
JOIN purchases p ON p.cust_id = s.id AND p.trans_total <= 600
GROUP BY s.id, s.age"""

DOMINANCE_PAIRS_SQL = f"""
WITH t3 AS ({YOUNG_CUSTOMER_TOTALS_SQL})
SELECT a.id AS c1_id, b.id AS c2_id, a.age AS age1, b.age AS age2, a.total AS total1,
       b.total AS total2, a.num_items AS items1, b.num_items AS items2
FROM t3 a JOIN t3 b ON a.id <> b.id AND a.age < b.age AND a.total > b.total
                    AND a.num_items > b.num_items"""

DOMINANCE_PAIRS_STATED_SQL = f"""
WITH t3 AS ({YOUNG_CUSTOMER_TOTALS_STATED_SQL})
SELECT a.id AS c1_id, b.id AS c2_id, a.age AS age1, b.age AS age2, a.total AS total1,
       b.total AS total2, a.num_items AS items1, b.num_items AS items2
FROM t3 a JOIN t3 b ON a.id <> b.id AND a.age < b.age AND a.total > b.total
                    AND a.num_items < b.num_items"""

DOMINANCE_COUNTS_SQL = f"""
WITH t3 AS ({YOUNG_CUSTOMER_TOTALS_SQL})
SELECT r.id, r.name, r.age,
  (SELECT count(*) FROM t3 b WHERE r.id <> b.id AND r.age < b.age AND r.total > b.total
                                AND r.num_items > b.num_items) AS n_dominated,
  (SELECT count(*) FROM t3 a WHERE a.id <> r.id AND a.age < r.age AND a.total > r.total
                                AND a.num_items > r.num_items) AS n_dominated_by
FROM t3 r"""

CUSTOMER_SKYLINE_SQL = f"""
WITH t3 AS ({YOUNG_CUSTOMER_TOTALS_SQL})
SELECT * FROM t3 r WHERE NOT EXISTS (
  SELECT 1 FROM t3 a WHERE a.id <> r.id AND a.age < r.age AND a.total > r.total
                        AND a.num_items > r.num_items)"""

CUSTOMER_PURCHASES_JOIN_SQL = """
SELECT s.id, s.name, s.age, s.country_code, s.salary,
       p.trans_id, p.cust_id, p.trans_total, p.num_items, p.trans_desc
FROM shoppers s JOIN purchases p ON p.cust_id = s.id"""

PURCHASES_DEDUPE_SQL = "SELECT DISTINCT * FROM purchases"

PURCHASES_VALIDATE_SQL = """
SELECT r.*, CASE WHEN cust_id IS NULL THEN 'missing_customer'
                 WHEN cust_id NOT IN (SELECT id FROM shoppers) THEN 'unknown_customer'
                 WHEN trans_total IS NULL OR trans_total NOT BETWEEN 20 AND 2000 THEN 'bad_total'
                 WHEN num_items IS NULL OR num_items NOT BETWEEN 1 AND 15 THEN 'bad_items'
                 ELSE 'ok' END AS status
FROM (SELECT trans_id, cust_id, trans_total, num_items, trans_desc, count(*) AS copies
      FROM purchases GROUP BY ALL) r"""

CUSTOMER_SPEND_SUMMARY_SQL = """
SELECT s.id, count(p.cust_id) AS n_purchases, coalesce(sum(p.trans_total), 0)::BIGINT AS total_spend,
       coalesce(sum(p.num_items), 0)::BIGINT AS total_items
FROM (SELECT DISTINCT id FROM shoppers) s LEFT JOIN purchases p ON p.cust_id = s.id
GROUP BY s.id"""

COUNTRY_AMOUNT_STATS_SQL = """
SELECT s.country_code, count(DISTINCT s.id) AS n_customers, count(*) AS n_purchases,
       sum(p.trans_total)::BIGINT AS total_spend, avg(p.trans_total) AS avg_total
FROM (SELECT DISTINCT id, country_code FROM shoppers) s JOIN purchases p ON p.cust_id = s.id
GROUP BY s.country_code"""

TOP_SPENDERS_SQL = """
SELECT row_number() OVER (ORDER BY total_spend DESC, cust_id)::INT AS rank, cust_id, total_spend
FROM (SELECT cust_id, sum(trans_total)::BIGINT AS total_spend FROM purchases
      WHERE cust_id IS NOT NULL AND trans_total IS NOT NULL GROUP BY cust_id)
ORDER BY rank LIMIT 100"""

DESCRIPTION_FREQUENCIES_SQL = r"""
SELECT lower(regexp_replace(trans_desc, '^\s+|\s+$', '', 'g')) AS description, count(*) AS n
FROM purchases WHERE trans_desc IS NOT NULL GROUP BY 1"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM purchases"
