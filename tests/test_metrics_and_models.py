"""Curve metrics on the documented example, against Spark's evaluators, and the models."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from fieldwork.functions.parsing import parse_decimal
from fieldwork.operators import metrics
from fieldwork.plans import churn


def test_curve_areas_example(spark):
    scored = spark.createDataFrame([(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.4, 1.0), (0.1, 0.0)],
                                   "score DOUBLE, label DOUBLE")
    curve = metrics.threshold_curve(scored)
    a = metrics.curve_areas(curve).collect()[0]
    assert a.auroc == pytest.approx(0.75)
    assert a.aupr == pytest.approx(0.847222, abs=1e-6)
    pts = {r.threshold: (r.tp, r.fp, r.f1) for r in curve.collect()}
    assert pts[0.8] == (2, 1, pytest.approx(2 * 2 / (2 + 1 + 3)))


def test_single_class_gives_null_areas(spark):
    scored = spark.createDataFrame([(0.9, 1.0), (0.2, 1.0)], "score DOUBLE, label DOUBLE")
    a = metrics.curve_areas(metrics.threshold_curve(scored)).collect()[0]
    assert a.auroc is None and a.aupr is None


def test_areas_match_spark_evaluator(spark):
    rows = [(float(i % 97) / 97.0, float((i * 7) % 3 == 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "score DOUBLE, label DOUBLE")
    a = metrics.curve_areas(metrics.threshold_curve(df, buckets=8)).collect()[0]
    roc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    assert a.auroc == pytest.approx(roc.evaluate(df), abs=1e-9)
    pr = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0,
                                       metricName="areaUnderPR")
    assert a.aupr == pytest.approx(pr.evaluate(df), abs=1e-9)


def test_weighted_metrics_match_spark(spark):
    rows = [(float(i % 2), float((i // 3) % 2)) for i in range(101)]
    df = spark.createDataFrame(rows, "label DOUBLE, prediction DOUBLE")
    got = metrics.weighted_metrics(df).collect()[0]
    for name, metric in [("accuracy", "accuracy"), ("weighted_precision", "weightedPrecision"),
                         ("weighted_recall", "weightedRecall"), ("weighted_f1", "weightedFMeasure"),
                         ("weighted_tpr", "weightedTruePositiveRate"),
                         ("weighted_fpr", "weightedFalsePositiveRate")]:
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        assert got[name] == pytest.approx(ev.evaluate(df), abs=1e-9), name


def test_parse_decimal(spark):
    vals = [" 12", "1.5e3", "2.50", "-0", ".5", "NaN", " NaN ", "", "n/a", "-", None, "1e", "+3."]
    df = spark.createDataFrame([(v,) for v in vals], "s STRING")
    got = [r.v for r in df.select(parse_decimal("s").alias("v")).collect()]
    assert got[:5] == [12.0, 1500.0, 2.5, 0.0, 0.5]
    assert got[5] != got[5] and got[6] != got[6]  # NaN
    assert got[7:12] == [None] * 5
    assert got[12] == 3.0


@pytest.mark.parametrize("name", sorted(churn.MODELS))
def test_models_meet_quality_bounds(spark, data_root, name):
    job = getattr(churn, f"churn_{name}")
    r = job(spark, f"{data_root}/sf0.01").collect()[0]
    data = churn.model_data(spark, f"{data_root}/sf0.01")
    pos = data.where("split = 'test'").agg(F.avg("label")).collect()[0][0]
    assert r.model == name and r.n_train > 4 * r.n_test * 0.8
    assert r.auroc >= 0.65
    assert r.aupr > pos


def test_scored_rows_and_training_metrics(spark, data_root):
    d = f"{data_root}/sf0.01"
    pred = churn.churn_score_prediction(spark, d)
    assert pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0] >= 0.6
    m = churn.churn_weighted_metrics(spark, d).collect()[0]
    assert m.split == "train" and m.accuracy >= 0.6
    assert m.weighted_tpr == pytest.approx(m.accuracy, abs=1e-9)
    assert m.weighted_recall == pytest.approx(m.accuracy, abs=1e-9)


def test_every_test_row_gets_a_probability(spark, data_root):
    d = f"{data_root}/sf0.01"
    scored = churn.churn_score_probability(spark, d)
    n, low, high = scored.agg(F.count("score"), F.min("score"), F.max("score")).first()
    assert n == churn.model_data(spark, d).where("split = 'test'").count()
    assert 0 <= low < high <= 1


def test_quarterly_backtest(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = churn.churn_quarterly_backtest(spark, d).orderBy("quarter_start").collect()
    per_quarter = [r["count"] for r in spark.read.parquet(f"{d}/ecommerce.parquet")
                   .groupBy(F.expr("date_format(purchase_date, 'yyyy-q')").alias("q")).count().orderBy("q").collect()]
    assert [r.n_test for r in rows] == per_quarter[1:]
    assert [r.n_train for r in rows] == [sum(per_quarter[:k]) for k in range(1, len(per_quarter))]
    assert all(r.auroc >= 0.58 and 0 < r.positive_share < 1 for r in rows if min(r.n_train, r.n_test) >= 500)


def test_customer_scoring_quality(spark, data_root):
    d = f"{data_root}/sf0.01"
    s = churn.churn_customer_scoring(spark, d)
    assert s.groupBy("customer_id").count().where("count > 1").count() == 0
    a = metrics.curve_areas(metrics.threshold_curve(
        s.select(F.col("churn_probability").alias("score"), "label"))).collect()[0]
    assert a.auroc >= 0.65



@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 1)), min_size=1, max_size=80))
def test_threshold_curve_equals_brute_force(spark, data):
    rows = [(s / 20.0, float(l)) for s, l in data]
    df = spark.createDataFrame(rows, "score DOUBLE, label DOUBLE")
    got = {r.threshold: (r.tp, r.fp) for r in metrics.threshold_curve(df, buckets=4).collect()}
    want = {t: (sum(1 for s, l in rows if s >= t and l == 1.0), sum(1 for s, l in rows if s >= t and l == 0.0))
            for t in {s for s, _ in rows}}
    assert got == want
