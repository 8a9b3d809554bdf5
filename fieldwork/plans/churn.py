"""Customer-churn jobs over the ``ecommerce`` export: cleaning, validation, splits,
encodings, fixed-score evaluation and the six trained classifiers.

Numbers arrive as text; they are parsed with :func:`fieldwork.functions.parse_decimal`
(never raising) and missing values are filled with 0. Splits hash ``row_id`` with a seed,
so they are repeatable on any cluster and equal row ids share a side.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.parsing import parse_decimal
from fieldwork.operators import features as fx
from fieldwork.operators import metrics, models
from fieldwork.operators.quality import write_clean_and_quarantine
from fieldwork.operators.sampling import split_labels
from fieldwork.session import output_path
from fieldwork.sources import read_table, write_csv

SEED = 7
NESTED_SEED = 8
MODELS = {  # model name -> (algorithm, mixed features)
    "tree_numeric": ("tree", False),
    "forest_numeric": ("forest", False),
    "logistic_numeric": ("logistic", False),
    "tree_mixed": ("tree", True),
    "forest_mixed": ("forest", True),
    "logistic_mixed": ("logistic", True),
}


def _ecommerce(spark, data_dir):
    return read_table(spark, data_dir, "ecommerce")


def cleaned(raw: DataFrame) -> DataFrame:
    """All columns, with the five numeric text columns parsed and filled (0 for missing)."""
    return fx.fill_missing(fx.cast_numeric(raw))


def with_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    return split_labels(df, "row_id", (0.8, 0.2), ("train", "test"), seed)


def _complete(df: DataFrame) -> DataFrame:
    cond = None
    for c in fx.CATEGORICAL:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


# --- cleaning and checks ------------------------------------------------------------------

def ecommerce_cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.cast_numeric(_ecommerce(spark, data_dir)).select("row_id", *fx.NUMERIC_TEXT)


def ecommerce_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(_ecommerce(spark, data_dir)).select("row_id", *fx.NUMERIC_TEXT)


def ecommerce_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns the churn report shows, values untouched."""
    return _ecommerce(spark, data_dir).select(
        "row_id", "customer_id", "product_price", "quantity", "total_purchase_amount",
        "customer_age", "age", "churn")


def ecommerce_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ecommerce(spark, data_dir).distinct()


def ecommerce_validate_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per row: bad_label (churn not 0 or 1), bad_number (price, quantity or age missing,
    unreadable or NaN), missing_category, else ok. Clean rows and quarantined rows (with
    their reason) are written as Parquet; returns (row_id, status)."""
    raw = _ecommerce(spark, data_dir)
    churn = parse_decimal("churn")

    def bad(c):
        v = parse_decimal(c)
        return v.isNull() | F.isnan(v)

    status = (F.when(churn.isNull() | ~churn.isin(0.0, 1.0), F.lit("bad_label"))
              .when(bad("product_price") | bad("quantity") | bad("customer_age"), F.lit("bad_number"))
              .when(F.col("product_category").isNull() | F.col("gender").isNull()
                    | F.col("payment_method").isNull(), F.lit("missing_category"))
              .otherwise(F.lit("ok")))
    labelled = raw.withColumn("status", status)
    written = write_clean_and_quarantine(labelled, output_path(spark, "ecommerce_validated", out_dir))
    return written.select("row_id", "status")


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, churned rows, churn share and distinct customers per (category, gender,
    payment method), values as given and null a value of its own."""
    df = cleaned(_ecommerce(spark, data_dir))
    return (df.groupBy(*fx.CATEGORICAL)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum((F.col("churn") == 1.0).cast("long")).alias("n_churn"),
                 F.count_distinct("customer_id").alias("n_customers"))
            .select(*fx.CATEGORICAL, "n_rows", "n_churn",
                    (F.col("n_churn") / F.col("n_rows")).alias("churn_rate"), "n_customers"))


# --- splits -------------------------------------------------------------------------------

def train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Label rows train/test (80/20 by hashed row_id) and write each side as headerless CSV
    (``out``/train, ``out``/test). Returns (row_id, split)."""
    raw = with_split(_ecommerce(spark, data_dir), seed)
    base = output_path(spark, "churn_split", out_dir)
    labelled = raw.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for side in ("train", "test"):
            write_csv(labelled.where(F.col("split") == side).drop("split"), f"{base}/{side}")
        return spark.read.parquet(_write_parquet(labelled.select("row_id", "split"), f"{base}/labels"))
    finally:
        labelled.unpersist()


def _write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def nested_validation_split(spark: SparkSession, data_dir: str, seed: int = SEED,
                            nested_seed: int = NESTED_SEED) -> DataFrame:
    """Test rows keep 'test'; train rows are split again 80/20 into fit/validation with a
    second seed."""
    if nested_seed == seed:
        raise ValueError("the nested split needs its own seed")
    df = with_split(_ecommerce(spark, data_dir), seed).select("row_id", "split")
    inner = split_labels(df, "row_id", (0.8, 0.2), ("fit", "validation"), nested_seed, "_inner")
    return inner.select("row_id", F.when(F.col("split") == "test", F.lit("test"))
                        .otherwise(F.col("_inner")).alias("split"))


# --- encodings ----------------------------------------------------------------------------

def category_string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.category_index(_ecommerce(spark, data_dir), "product_category", "idx")


def one_hot_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.one_hot(_ecommerce(spark, data_dir)).select("row_id", "category_vec", "gender_vec", "payment_vec")


def encode_categoricals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace category, gender and payment method by one-hot arrays. Rows with a null in
    any of them are left out; their number is written to ``out``/left_out."""
    raw = _ecommerce(spark, data_dir)
    left_out = raw.where(~F.coalesce(F.col("product_category").isNotNull() & F.col("gender").isNotNull()
                                     & F.col("payment_method").isNotNull(), F.lit(False)))
    left_out.agg(F.count(F.lit(1)).alias("rows_left_out")).write.mode("overwrite").parquet(
        f"{output_path(spark, 'encode_categoricals', out_dir)}/left_out")
    keep = [c for c in raw.columns if c not in fx.CATEGORICAL]
    return fx.one_hot(raw).select(*keep, "category_vec", "gender_vec", "payment_vec")


def assemble_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned(_ecommerce(spark, data_dir))
    return df.select("row_id", fx.assemble(*fx.FEATURES).alias("features"), F.col("churn").alias("label"))


def assemble_mixed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = fx.one_hot(cleaned(_ecommerce(spark, data_dir)))
    return df.select("row_id", fx.assemble("product_price", "category_vec", "gender_vec", "payment_vec",
                                           "quantity", "customer_age", "returns").alias("features"),
                     F.col("churn").alias("label"))


# --- evaluation of the fixed age score ----------------------------------------------------

def _age_scored(spark, data_dir) -> DataFrame:
    df = cleaned(_ecommerce(spark, data_dir))
    return df.select((F.col("customer_age") / 100.0).alias("score"),
                     (F.col("churn") == 1.0).cast("double").alias("label"))


_CURVE_COLS = ["threshold", "tp", "fp", "tpr", "fpr", "precision", "f1"]


def age_score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_curve(_age_scored(spark, data_dir)).select(*_CURVE_COLS)


def age_score_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.curve_areas(metrics.threshold_curve(_age_scored(spark, data_dir)))


def age_rule_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _age_scored(spark, data_dir).withColumn(
        "prediction", (F.col("score") > 0.5).cast("double"))
    return metrics.weighted_metrics(scored)


# --- trained models -----------------------------------------------------------------------

def _model_columns(df: DataFrame, *others: str | Column) -> DataFrame:
    """What the classifiers read of cleaned rows, the label and ``others``."""
    return df.select("row_id", *fx.FEATURES, *fx.CATEGORICAL, F.col("churn").alias("label"), *others)


def model_data(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Cleaned rows with label and split. Every model sees the same rows, so test sets are
    comparable; in mixed models a missing category falls into the extra slot that also
    takes categories unseen in training."""
    return with_split(_model_columns(cleaned(_ecommerce(spark, data_dir))), seed)


def train_model(data: DataFrame, name: str, seed: int = SEED):
    algorithm, mixed = MODELS[name]
    train = data.where(F.col("split") == "train")
    cats = fx.CATEGORICAL if mixed else ()
    return models.fit_classifier(train, algorithm, fx.FEATURES, cats, "label", seed)


def evaluate_model(spark: SparkSession, data: DataFrame, name: str, out_base: str,
                   seed: int = SEED) -> DataFrame:
    """Fit ``name`` on the train side, score the test side, write the F1-by-threshold curve
    (and for forests and logistic regressions the training-row summary metrics) under
    ``out_base``, and return (model, n_train, n_test, auroc, aupr). ``data`` is read several
    times, so callers keep it cached."""
    model = train_model(data, name, seed)
    test = data.where(F.col("split") == "test")
    scored = models.score(model, test).persist(StorageLevel.MEMORY_AND_DISK)
    # one row per distinct test score; written and integrated, so computed once
    curve = metrics.threshold_curve(scored).persist(StorageLevel.MEMORY_AND_DISK)
    curve.select(*_CURVE_COLS).write.mode("overwrite").parquet(f"{out_base}/{name}/curve")
    areas = metrics.curve_areas(curve).collect()[0]
    curve.unpersist()
    scored.unpersist()
    if MODELS[name][0] in ("forest", "logistic"):
        train_pred = models.score(model, data.where(F.col("split") == "train"), kind="prediction")
        (metrics.weighted_metrics(train_pred).withColumn("split", F.lit("train"))
         .write.mode("overwrite").parquet(f"{out_base}/{name}/training_metrics"))
    n = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    return spark.createDataFrame(
        [(name, n.get("train", 0), n.get("test", 0), areas["auroc"], areas["aupr"])],
        "model STRING, n_train BIGINT, n_test BIGINT, auroc DOUBLE, aupr DOUBLE")


def _model_job(name):
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        data = model_data(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return evaluate_model(spark, data, name, output_path(spark, "churn_models", out_dir))
        finally:
            data.unpersist()
    job.__name__ = f"churn_{name}"
    job.__doc__ = (f"Train the '{name}' churn model on the train side and report test-set "
                   "curve areas (curves and training metrics are written alongside).")
    return job


churn_tree_numeric = _model_job("tree_numeric")
churn_forest_numeric = _model_job("forest_numeric")
churn_logistic_numeric = _model_job("logistic_numeric")
churn_tree_mixed = _model_job("tree_mixed")
churn_forest_mixed = _model_job("forest_mixed")
churn_logistic_mixed = _model_job("logistic_mixed")


def churn_model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All six models on one split: (model, n_test, auroc, aupr)."""
    base = output_path(spark, "churn_models", out_dir)
    data = model_data(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = [evaluate_model(spark, data, name, base).first() for name in MODELS]
    finally:
        data.unpersist()
    return spark.createDataFrame([(r["model"], r["n_test"], r["auroc"], r["aupr"]) for r in rows],
                                 "model STRING, n_test BIGINT, auroc DOUBLE, aupr DOUBLE")


def churn_quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the mixed logistic model holds up over time: for each calendar quarter (UTC) but the
    first, encoders and model are fitted on all earlier quarters and score this one.

    Returns (quarter_start, n_train, n_test, positive_share, auroc); auroc is null when a quarter
    holds one class only. Rows without a purchase date belong to no quarter."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("purchase_date") / 86400).cast("int"))
    data = (_model_columns(cleaned(_ecommerce(spark, data_dir)), F.trunc(day, "quarter").alias("quarter"))
            .where("quarter IS NOT NULL").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        quarters = (data.groupBy("quarter").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == 1).cast("int")).alias("share"))
                    .orderBy("quarter").collect())  # four rows a year
        results, n_train = [], 0
        for earlier, now in zip(quarters, quarters[1:]):
            n_train += earlier["n"]
            model = models.fit_classifier(data.where(F.col("quarter") < F.lit(now["quarter"])), "logistic",
                                          fx.FEATURES, fx.CATEGORICAL, "label", SEED)
            scored = models.score(model, data.where(F.col("quarter") == F.lit(now["quarter"])))
            curve = metrics.threshold_curve(scored.persist(StorageLevel.MEMORY_AND_DISK))
            results.append((now["quarter"], n_train, now["n"], now["share"], metrics.curve_areas(curve).first()["auroc"]))
            scored.unpersist()
    finally:
        data.unpersist()
    return spark.createDataFrame(
        results, "quarter_start DATE, n_train BIGINT, n_test BIGINT, positive_share DOUBLE, auroc DOUBLE")


def _logistic_mixed(spark, data_dir):
    data = model_data(spark, data_dir)
    return data, train_model(data, "logistic_mixed")


def churn_score_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    data, model = _logistic_mixed(spark, data_dir)
    return models.score(model, data.where(F.col("split") == "test"))


def churn_score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    data, model = _logistic_mixed(spark, data_dir)
    return models.score(model, data.where(F.col("split") == "test"), kind="prediction")


def churn_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted rates of the mixed logistic model on its training rows."""
    data, model = _logistic_mixed(spark, data_dir)
    pred = models.score(model, data.where(F.col("split") == "train"), kind="prediction")
    return metrics.weighted_metrics(pred).select(F.lit("train").alias("split"), "*")


def churn_customer_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability per customer from their latest purchase row (latest date, then
    larger row_id), with the mixed logistic model trained on the train side. The latest row
    is an aggregate (max over a struct), combined map-side, so a customer with very many
    rows is never gathered in one task."""
    data, model = _logistic_mixed(spark, data_dir)
    df = cleaned(_ecommerce(spark, data_dir)).withColumn("label", F.col("churn"))
    others = [c for c in df.columns if c not in ("customer_id", "purchase_date", "row_id")]
    latest = (df.groupBy("customer_id")
              .agg(F.max(F.struct("purchase_date", "row_id", *others)).alias("r"))
              .select("customer_id", "r.*"))
    scored = models.score(model, _complete(latest), keep=("customer_id",))
    return scored.select("customer_id", F.col("score").alias("churn_probability"), "label")



def churn_by_age_band(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Churn share per customer age band of ``width`` years (from the numeric age column;
    rows without an age form their own band), with distinct customers per band."""
    df = cleaned(_ecommerce(spark, data_dir))
    band = (F.floor(F.col("age") / width) * width).cast("int")
    return (df.groupBy(band.alias("age_from"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum((F.col("churn") == 1.0).cast("long")).alias("n_churn"),
                 F.count_distinct("customer_id").alias("n_customers"))
            .withColumn("churn_rate", F.col("n_churn") / F.col("n_rows")))


# --- expected-result SQL (DuckDB dialect over the input tables), used by the tests --------------

def _parse_sql(c: str) -> str:
    s = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    return (rf"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
            rf"THEN CAST({s} AS DOUBLE) WHEN {s} = 'NaN' THEN 'NaN'::DOUBLE END)")


def _fill_sql(c: str) -> str:
    v = _parse_sql(c)
    return f"(CASE WHEN {v} IS NULL OR isnan({v}) THEN 0.0 ELSE {v} END)"


_NUM = ["product_price", "quantity", "customer_age", "returns", "churn"]

ECOMMERCE_CAST_NUMERIC_SQL = ("SELECT row_id, " + ", ".join(f"{_parse_sql(c)} AS {c}" for c in _NUM)
                              + " FROM ecommerce")

ECOMMERCE_FILL_MISSING_SQL = ("SELECT row_id, " + ", ".join(f"{_fill_sql(c)} AS {c}" for c in _NUM)
                              + " FROM ecommerce")

ECOMMERCE_CONFORM_SQL = """
SELECT row_id, customer_id, product_price, quantity, total_purchase_amount, customer_age, age, churn
FROM ecommerce"""

ECOMMERCE_DEDUPE_SQL = "SELECT DISTINCT * FROM ecommerce"


def _bad_sql(c: str) -> str:
    v = _parse_sql(c)
    return f"({v} IS NULL OR isnan({v}))"


ECOMMERCE_VALIDATE_SQL = f"""
SELECT row_id, CASE
  WHEN {_parse_sql('churn')} IS NULL OR {_parse_sql('churn')} NOT IN (0.0, 1.0) THEN 'bad_label'
  WHEN {_bad_sql('product_price')} OR {_bad_sql('quantity')} OR {_bad_sql('customer_age')} THEN 'bad_number'
  WHEN product_category IS NULL OR gender IS NULL OR payment_method IS NULL THEN 'missing_category'
  ELSE 'ok' END AS status
FROM ecommerce"""

CHURN_RATE_BY_SEGMENT_SQL = f"""
SELECT product_category, gender, payment_method, count(*) AS n_rows,
       count(*) FILTER (WHERE {_fill_sql('churn')} = 1.0) AS n_churn,
       (count(*) FILTER (WHERE {_fill_sql('churn')} = 1.0))::DOUBLE / count(*) AS churn_rate,
       count(DISTINCT customer_id) AS n_customers
FROM ecommerce GROUP BY ALL"""


def _index_sql(c: str, source: str) -> str:
    return (f"SELECT {c}, (row_number() OVER (ORDER BY count(*) DESC, {c}) - 1)::DOUBLE AS idx "
            f"FROM {source} WHERE {c} IS NOT NULL GROUP BY {c}")


CATEGORY_STRING_INDEX_SQL = _index_sql("product_category", "ecommerce")

_COMPLETE = ("(SELECT * FROM ecommerce WHERE product_category IS NOT NULL AND gender IS NOT NULL "
             "AND payment_method IS NOT NULL)")


def _vec_sql(c: str, alias: str) -> str:
    return (f"(SELECT {c}, [CASE WHEN i = idx THEN 1.0 ELSE 0.0 END FOR i IN range((count(*) OVER ()) - 1)]"
            f"::DOUBLE[] AS {alias} FROM ({_index_sql(c, _COMPLETE)}))")


_ONE_HOT_FROM = (f"{_COMPLETE} e JOIN {_vec_sql('product_category', 'category_vec')} USING (product_category) "
                 f"JOIN {_vec_sql('gender', 'gender_vec')} USING (gender) "
                 f"JOIN {_vec_sql('payment_method', 'payment_vec')} USING (payment_method)")

ONE_HOT_CATEGORICALS_SQL = f"SELECT row_id, category_vec, gender_vec, payment_vec FROM {_ONE_HOT_FROM}"

ENCODE_CATEGORICALS_SQL = f"""
SELECT row_id, customer_id, purchase_date, product_price, quantity, total_purchase_amount,
       customer_age, returns, customer_name, age, churn, category_vec, gender_vec, payment_vec
FROM {_ONE_HOT_FROM}"""

ASSEMBLE_NUMERIC_FEATURES_SQL = f"""
SELECT row_id, [{_fill_sql('product_price')}, {_fill_sql('quantity')}, {_fill_sql('customer_age')},
                {_fill_sql('returns')}] AS features, {_fill_sql('churn')} AS label
FROM ecommerce"""

ASSEMBLE_MIXED_FEATURES_SQL = f"""
SELECT row_id, list_concat([{_fill_sql('product_price')}], category_vec, gender_vec, payment_vec,
       [{_fill_sql('quantity')}, {_fill_sql('customer_age')}, {_fill_sql('returns')}]) AS features,
       {_fill_sql('churn')} AS label
FROM {_ONE_HOT_FROM}"""

_AGE_CURVE = f"""
WITH s AS (SELECT {_fill_sql('customer_age')} / 100.0 AS score,
                  CASE WHEN {_fill_sql('churn')} = 1.0 THEN 1 ELSE 0 END AS label FROM ecommerce),
     g AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY score),
     c AS (SELECT score AS threshold, pos, neg,
                  sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
                  sum(pos) OVER () AS p, sum(neg) OVER () AS n FROM g)"""

AGE_SCORE_THRESHOLD_CURVE_SQL = _AGE_CURVE + """
SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / nullif(p, 0) AS tpr, fp / nullif(n, 0) AS fpr,
       tp / nullif(tp + fp, 0) AS precision, 2 * tp / nullif(tp + fp + p, 0) AS f1
FROM c"""

AGE_SCORE_CURVE_AREAS_SQL = _AGE_CURVE + """,
     k AS (SELECT *, lag(fp / n, 1, 0) OVER (ORDER BY threshold DESC) AS fpr0,
                  lag(tp / p, 1, 0) OVER (ORDER BY threshold DESC) AS tpr0,
                  lag(tp / (tp + fp), 1, tp / (tp + fp)) OVER (ORDER BY threshold DESC) AS prec0
           FROM c WHERE p > 0 AND n > 0)
SELECT sum((fp / n - fpr0) * (tp / p + tpr0) / 2) AS auroc,
       sum((tp / p - tpr0) * (tp / (tp + fp) + prec0) / 2) AS aupr
FROM k"""

AGE_RULE_WEIGHTED_METRICS_SQL = f"""
WITH s AS (SELECT CASE WHEN {_fill_sql('churn')} = 1.0 THEN 1 ELSE 0 END AS label,
                  CASE WHEN {_fill_sql('customer_age')} / 100.0 > 0.5 THEN 1 ELSE 0 END AS pred
           FROM ecommerce),
     c AS (SELECT count(*)::DOUBLE AS t,
                  count(*) FILTER (WHERE label = 0 AND pred = 0)::DOUBLE AS n00,
                  count(*) FILTER (WHERE label = 0 AND pred = 1)::DOUBLE AS n01,
                  count(*) FILTER (WHERE label = 1 AND pred = 0)::DOUBLE AS n10,
                  count(*) FILTER (WHERE label = 1 AND pred = 1)::DOUBLE AS n11 FROM s),
     m AS (SELECT t, n00 + n11 AS correct,
                  (n00 + n01) / t AS w0, (n10 + n11) / t AS w1,
                  coalesce(n00 / nullif(n00 + n10, 0), 0) AS p0, coalesce(n11 / nullif(n11 + n01, 0), 0) AS p1,
                  coalesce(n00 / nullif(n00 + n01, 0), 0) AS r0, coalesce(n11 / nullif(n11 + n10, 0), 0) AS r1,
                  coalesce(n10 / nullif(n10 + n11, 0), 0) AS f0, coalesce(n01 / nullif(n00 + n01, 0), 0) AS f1r
           FROM c)
SELECT correct / t AS accuracy, w0 * f0 + w1 * f1r AS weighted_fpr, w0 * r0 + w1 * r1 AS weighted_tpr,
       w0 * coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) + w1 * coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0)
         AS weighted_f1,
       w0 * p0 + w1 * p1 AS weighted_precision, w0 * r0 + w1 * r1 AS weighted_recall
FROM m"""

CHURN_BY_AGE_BAND_SQL = f"""
SELECT (floor(age / 10) * 10)::INT AS age_from, count(*) AS n_rows,
       count(*) FILTER (WHERE {_fill_sql('churn')} = 1.0) AS n_churn,
       count(DISTINCT customer_id) AS n_customers,
       (count(*) FILTER (WHERE {_fill_sql('churn')} = 1.0))::DOUBLE / count(*) AS churn_rate
FROM ecommerce GROUP BY 1"""
