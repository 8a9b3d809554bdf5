"""LIBSVM text export of numeric rows.

A line is ``label_id`` followed by `` i:v`` for every feature i (1-based) that is not
null, not '' and not zero, with the value text as given ('NaN' written as 0.0). Labels are
numbered 0, 1, 2, ... in order of first appearance. Lines are built with column
expressions (Spark's own libsvm writer would print labels as doubles and keep zeros).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.parsing import DECIMAL_LITERAL, DIGITS
from fieldwork.operators.prefix import running_aggregate


def feature_ok(c) -> F.Column:
    """A feature is acceptable when null, '', 'NaN' or a decimal literal."""
    col = F.col(c)
    return col.isNull() | (col == "") | (col == "NaN") | col.rlike(DECIMAL_LITERAL)


def index_first_seen(df: DataFrame, label: str, order_by: str) -> DataFrame:
    """(label BIGINT, label_id INT, first_row_no) for rows whose label is digits; ids in
    order of each label's smallest ``order_by``, numbered in ranges so that no task holds
    all labels."""
    # digits that do not fit a BIGINT are not an integer label either
    firsts = (df.where(F.col(label).rlike(DIGITS) & F.col(label).try_cast("bigint").isNotNull())
              .groupBy(F.col(label).try_cast("bigint").alias("label"))
              .agg(F.min(order_by).alias("first_row_no")))
    ranked = running_aggregate(firsts.withColumn("one", F.lit(1)).checkpoint(), "one",
                               [("first_row_no", True), ("label", True)], "rank", inclusive=False)
    return ranked.select("label", F.col("rank").cast("int").alias("label_id"), "first_row_no")


def libsvm_pairs(features: list[str]) -> F.Column:
    """The `` i:v`` text of all kept features, concatenated in order."""
    parts = []
    for i, c in enumerate(features, start=1):
        v = F.col(c)
        zero = (v != "NaN") & (v.try_cast("double") == 0.0)
        text = F.when(v == "NaN", F.lit("0.0")).otherwise(v)
        parts.append(F.when(v.isNull() | (v == "") | zero, F.lit(""))
                     .otherwise(F.concat(F.lit(f" {i}:"), text)))
    return F.concat(*parts)


def to_libsvm(df: DataFrame, features: list[str], label: str | None = None,
              order_by: str = "row_no") -> tuple[DataFrame, DataFrame]:
    """(valid rows as (order_by, line), invalid rows). With a label column, rows need a
    digits label and valid features, and labels are numbered by first valid appearance;
    without one every line starts with 0."""
    ok = None
    for c in features:
        ok = feature_ok(c) if ok is None else ok & feature_ok(c)
    if label is not None:
        ok = ok & F.coalesce(F.col(label).rlike(DIGITS) & F.col(label).try_cast("bigint").isNotNull(),
                             F.lit(False))
    ok = F.coalesce(ok, F.lit(False))
    valid = df.where(ok)
    invalid = df.where(~ok)
    if label is None:
        lines = valid.select(order_by, F.concat(F.lit("0"), libsvm_pairs(features)).alias("line"))
        return lines, invalid
    ids = index_first_seen(valid, label, order_by).select("label", "label_id")
    lines = (valid.withColumn("_lab", F.col(label).try_cast("bigint"))
             .join(ids, F.col("_lab") == ids["label"])
             .select(order_by, F.concat(F.col("label_id").cast("string"), libsvm_pairs(features)).alias("line")))
    return lines, invalid
