"""Running (prefix) aggregates without a single-task window.

``Window.orderBy(...)`` with no partition moves the whole table into one task. Here the
ordering column is cut into range buckets at approximate quantiles; running aggregates are
taken inside each bucket (one task per bucket, in parallel), bucket totals form a small
table whose own prefix gives each bucket an offset, and the two are combined. The result is
exactly the global running aggregate.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _bucketize(df: DataFrame, col: str, buckets: int, out: str) -> DataFrame:
    rel_error = min(0.001, 0.1 / buckets)  # well below the share of one bucket
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_v")) \
        .approxQuantile("_v", probs, rel_error) if buckets > 1 else []
    splits = sorted(set(c for c in cuts if c == c))
    if not splits:  # empty input or a single value: one bucket (nulls and NaN in the last)
        v = F.col(col).cast("double")
        return df.withColumn(out, F.when(v.isNull() | F.isnan(v), F.lit(1)).otherwise(F.lit(0)))
    splits = [float("-inf")] + splits + [float("inf")]
    tmp = df.withColumn("_bucket_v", F.col(col).cast("double"))
    b = Bucketizer(splits=splits, inputCol="_bucket_v", outputCol=out, handleInvalid="keep")
    return b.transform(tmp).drop("_bucket_v").withColumn(out, F.col(out).cast("int"))


def running_aggregate(df: DataFrame, value, order: list[tuple[str, bool]], out,
                      how: str = "sum", partition_by: list[str] | None = None,
                      buckets: int | None = None, inclusive: bool = True) -> DataFrame:
    """Append ``out`` = running ``how`` ('sum' or 'max') of ``value`` over rows ordered by
    ``order`` [(column, ascending), ...] within ``partition_by``. ``value`` and ``out`` may
    be lists, to scan several columns in the same pass. Rows tied on the whole ordering are
    accumulated in row order, so callers give a total order or pre-aggregate ties. With
    ``inclusive=False`` the row's own value is left out (null when nothing precedes it for
    'max', 0 for 'sum').

    The first ordering column also defines the range buckets, one per shuffle partition unless
    ``buckets`` is given."""
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    parts = list(partition_by or [])
    first, first_asc = order[0]
    df = _bucketize(df, first, buckets, "_bk")
    nb = buckets + 1
    # bucket rank in the direction of the ordering (the NaN/keep bucket sorts last)
    df = df.withColumn("_bk", F.col("_bk") if first_asc else F.lit(nb) - F.col("_bk"))
    sort_cols = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in order]
    agg = F.sum if how == "sum" else F.max
    frame_end = Window.currentRow if inclusive else -1
    w_in = (Window.partitionBy(*parts, "_bk").orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    inner = df.withColumns({f"_run{i}": agg(v).over(w_in) for i, v in enumerate(values)})
    totals = df.groupBy(*parts, "_bk").agg(*[agg(v).alias(f"_tot{i}") for i, v in enumerate(values)])
    w_b = (Window.partitionBy(*parts).orderBy("_bk")
           .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*[F.col(c).alias(f"_p{i}") for i, c in enumerate(parts)],
                            F.col("_bk").alias("_obk"),
                            *[agg(f"_tot{i}").over(w_b).alias(f"_off{i}") for i in range(len(values))])
    # partition keys may be null: join null-safely on the renamed copies
    cond = [inner["_bk"] == offsets["_obk"]] + [inner[c].eqNullSafe(offsets[f"_p{i}"])
                                                for i, c in enumerate(parts)]
    # without partitions the offsets table has at most buckets + 2 rows
    joined = (inner.join(offsets if parts else F.broadcast(offsets), cond, "left")
              .drop("_obk", *[f"_p{i}" for i in range(len(parts))]))
    results = {}
    for i, o in enumerate(outs):
        if how == "sum":
            results[o] = F.coalesce(f"_off{i}", F.lit(0)) + F.coalesce(f"_run{i}", F.lit(0))
        else:
            results[o] = F.greatest(f"_off{i}", f"_run{i}")
    drop = ["_bk"] + [f"_run{i}" for i in range(len(values))] + [f"_off{i}" for i in range(len(values))]
    return joined.withColumns(results).drop(*drop)


def values_at_ranks(df: DataFrame, column: str, ranks: list[int]) -> list:
    """The values at the given ranks (from 1) when the non-null values of a numeric column are
    sorted, repeats included; None beyond the last rank."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    upto = running_aggregate(counts, "_n", [(column, True)], "_upto")
    found = upto.agg(*[F.min(F.when(F.col("_upto") >= r, F.col(column))).alias(f"r{i}") for i, r in enumerate(ranks)])
    return list(found.first())
