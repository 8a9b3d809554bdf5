"""Binary-classifier evaluation as DataFrame aggregations.

``threshold_curve`` gives, for every distinct score t, the positives and negatives scored
at or above t, and the rates built from them (unbinned, like MLlib's
``BinaryClassificationMetrics`` with ``numBins=0``). ``curve_areas`` integrates it with the
trapezoid rule. Both run distributed: scores are grouped first and the cumulative counts
come from :func:`fieldwork.operators.prefix.running_aggregate`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.prefix import running_aggregate


def _div(a, b):
    return F.try_divide(a.cast("double"), b.cast("double"))


def threshold_curve(scored: DataFrame, score: str = "score", label: str = "label",
                    buckets: int | None = None) -> DataFrame:
    """One row per distinct score: threshold, tp, fp, tpr, fpr, precision, f1 with
    f1 = 2 tp / (tp + fp + P). Divisions by zero give null. Label 1 is positive."""
    pos = (F.col(label) == 1).cast("long")
    per_score = scored.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.sum(pos).alias("_pos"), F.sum(1 - pos).alias("_neg"))
    tot = per_score.agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N")).collect()[0]
    p_all, n_all = int(tot["P"] or 0), int(tot["N"] or 0)
    desc = [("threshold", False)]
    run = running_aggregate(per_score, ["_pos", "_neg"], desc, ["tp", "fp"], "sum", buckets=buckets)
    run = run.withColumn("P", F.lit(p_all).cast("bigint")).withColumn("N", F.lit(n_all).cast("bigint"))
    return (run
            .select("threshold", F.col("tp").cast("bigint").alias("tp"),
                    F.col("fp").cast("bigint").alias("fp"),
                    _div(F.col("tp"), F.col("P")).alias("tpr"),
                    _div(F.col("fp"), F.col("N")).alias("fpr"),
                    _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    _div(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("P")).alias("f1"),
                    "_pos", "_neg", "P", "N"))


def curve_areas(curve: DataFrame) -> DataFrame:
    """Trapezoid areas of a :func:`threshold_curve` (kept with its helper columns): auroc
    under (fpr, tpr) from (0, 0), aupr under (recall, precision) from (0, first precision).
    Each point's predecessor is its own cumulative count minus its own group, so no
    ordered window is needed. Null when a class is absent."""
    prev_tp = (F.col("tp") - F.col("_pos")).cast("double")
    prev_fp = (F.col("fp") - F.col("_neg")).cast("double")
    tp = F.col("tp").cast("double")
    fp = F.col("fp").cast("double")
    p = F.col("P").cast("double")
    n = F.col("N").cast("double")
    roc = F.try_divide(F.try_divide((fp - prev_fp) * (tp + prev_tp), n), p) / 2.0
    prec = F.try_divide(tp, tp + fp)
    # the first point (nothing above it) starts the PR curve at its own precision
    prev_prec = F.when(prev_tp + prev_fp == 0, prec).otherwise(F.try_divide(prev_tp, prev_tp + prev_fp))
    pr = F.try_divide(tp - prev_tp, p) * (prec + prev_prec) / 2.0
    return curve.agg(
        F.when((F.max("P") > 0) & (F.max("N") > 0), F.sum(roc)).alias("auroc"),
        F.when((F.max("P") > 0) & (F.max("N") > 0), F.sum(pr)).alias("aupr"))


def weighted_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-weighted FPR, TPR, F1, precision and recall of hard predictions
    (classes 0 and 1), weighted by each class's share of labelled rows. Empty divisions
    count 0. One aggregation pass; one row out."""
    lab = F.col(label).cast("double")
    pred = F.col(prediction).cast("double")
    counts = df.agg(*[F.sum(((lab == i) & (pred == j)).cast("long")).alias(f"n{i}{j}")
                      for i in (0, 1) for j in (0, 1)])
    n = {f"{i}{j}": F.col(f"n{i}{j}").cast("double") for i in (0, 1) for j in (0, 1)}
    total = n["00"] + n["01"] + n["10"] + n["11"]

    def z(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    per = {}
    for c, o in ((0, 1), (1, 0)):
        tp = n[f"{c}{c}"]
        predicted = n[f"{c}{c}"] + n[f"{o}{c}"]
        labelled = n[f"{c}{c}"] + n[f"{c}{o}"]
        precision = z(tp, predicted)
        recall = z(tp, labelled)
        fpr = z(n[f"{o}{c}"], total - labelled)
        f1 = z(2 * precision * recall, precision + recall)
        per[c] = dict(w=z(labelled, total), precision=precision, recall=recall, fpr=fpr, f1=f1)

    def weighted(k):
        return per[0]["w"] * per[0][k] + per[1]["w"] * per[1][k]

    return counts.select(z(n["00"] + n["11"], total).alias("accuracy"),
                         weighted("fpr").alias("weighted_fpr"),
                         weighted("recall").alias("weighted_tpr"),
                         weighted("f1").alias("weighted_f1"),
                         weighted("precision").alias("weighted_precision"),
                         weighted("recall").alias("weighted_recall"))
