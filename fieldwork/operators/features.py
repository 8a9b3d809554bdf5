"""Feature preparation for the churn models: numeric parsing, missing-value filling,
frequency-ordered category indexes, one-hot arrays and assembled feature arrays.

Category indexes are small tables (one row per distinct value) that are broadcast to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldwork.functions.parsing import parse_decimal

NUMERIC_TEXT = ("product_price", "quantity", "customer_age", "returns", "churn")
FEATURES = ("product_price", "quantity", "customer_age", "returns")
CATEGORICAL = ("product_category", "gender", "payment_method")
VECTOR_NAMES = {"product_category": "category_vec", "gender": "gender_vec",
                "payment_method": "payment_vec"}


def cast_numeric(df: DataFrame, cols=NUMERIC_TEXT) -> DataFrame:
    """Parse numeric text columns to double; unreadable text becomes null, 'NaN' NaN."""
    return df.withColumns({c: parse_decimal(c) for c in cols})


def fill_missing(df: DataFrame, cols=NUMERIC_TEXT, value: float = 0.0) -> DataFrame:
    """Replace null and NaN by ``value`` in ``cols``."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(value)), F.lit(value)) for c in cols})


def category_index(df: DataFrame, col: str, out: str = "idx") -> DataFrame:
    """(value, idx) for every distinct non-null value of ``col``: 0 for the most frequent,
    ties in code-point order of the value. One row per category, so the final ordering
    window runs over a small table."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("_n").desc(), F.col(col).asc())
    return counts.select(col, (F.row_number().over(w) - 1).cast("double").alias(out))


def category_indexes(df: DataFrame, cols) -> DataFrame:
    """(column, value, idx, k) for every non-null value of each of ``cols``, ordered as in
    :func:`category_index`, with k the number of values of that column. One pass over
    ``df`` for all columns; the result has one row per distinct value."""
    stacked = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]))
        .alias("s")).select("s.*").where(F.col("value").isNotNull()))
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("column").orderBy(F.col("_n").desc(), F.col("value").asc())
    return counts.select("column", "value", (F.row_number().over(w) - 1).cast("double").alias("idx"),
                         F.count(F.lit(1)).over(Window.partitionBy("column")).alias("k"))


def one_hot(df: DataFrame, cols=CATEGORICAL, names: dict | None = None) -> DataFrame:
    """Append for each column a one-hot ARRAY<DOUBLE> of width k-1 (the last index is all
    zeros), with indexes fitted on ``df`` itself. Rows with a null in any of ``cols`` are
    left out. The indexes of all columns come from one pass and are materialised once
    and broadcast: a column's index has about as many rows as each of its arrays has entries. So
    the rows stay where they are, and a frequent category does not gather in one task."""
    names = names or VECTOR_NAMES
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    rows = df.where(cond)
    indexes = category_indexes(rows, cols).checkpoint()
    for c in cols:
        vec = F.transform(F.sequence(F.lit(0), F.col("k") - 2),
                          lambda i: F.when(i == F.col("idx"), F.lit(1.0)).otherwise(F.lit(0.0)))
        vec = F.when(F.col("k") > 1, vec).otherwise(F.array().cast("array<double>"))
        table = indexes.where(F.col("column") == c).select(F.col("value").alias(c), "idx", "k")
        rows = rows.join(F.broadcast(table), c).withColumn(names[c], vec).drop("idx", "k")
    return rows


def assemble(*cols) -> F.Column:
    """Concatenate doubles and double arrays into one ARRAY<DOUBLE>, in the given order."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.flatten(F.array(*[
        p if _is_array(c) else F.array(p.cast("double")) for c, p in zip(cols, parts)]))


def _is_array(name) -> bool:
    return isinstance(name, str) and name.endswith("_vec")
