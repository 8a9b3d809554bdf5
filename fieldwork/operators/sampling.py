"""Repeatable splits and exact-size samples.

Both hash a stable key with the seed, so assignments do not depend on partitioning, task
order or cluster size (a seeded ``randomSplit`` does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.randomness import unit_hash
from fieldwork.operators.prefix import values_at_ranks


def split_labels(df: DataFrame, key: str, weights=(0.8, 0.2), names=("train", "test"),
                 seed: int = 7, column: str = "split") -> DataFrame:
    """Append ``column`` naming the side of each row. Rows with equal ``key`` share a side;
    each key lands on side i independently with probability weights[i] / sum(weights)."""
    if len(weights) != len(names) or not weights:
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = unit_hash(key, seed, "split")
    expr = None
    bound = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = (F.when(u < bound, F.lit(name)) if expr is None
                else expr.when(u < bound, F.lit(name)))
    last = F.lit(names[-1])
    return df.withColumn(column, last if expr is None else expr.otherwise(last))


def hash_split(df: DataFrame, key: str, weights=(0.8, 0.2), seed: int = 7) -> tuple[DataFrame, ...]:
    """Disjoint, exhaustive split into len(weights) DataFrames by hashed key."""
    names = [f"s{i}" for i in range(len(weights))]
    labelled = split_labels(df, key, weights, names, seed, "_side")
    return tuple(labelled.where(F.col("_side") == n).drop("_side") for n in names)


def sample_exact(df: DataFrame, key: str, n: int, seed: int = 7) -> DataFrame:
    """Exactly min(n, distinct keys) rows with distinct ``key``, uniformly without
    replacement and repeatably (one row per key, chosen deterministically).

    Keys are ranked by a seeded hash u in [0, 1). The hash of rank n is found first, over the keys
    alone, so only sampled rows are grouped. Keys that share that very hash are taken in order."""
    if n <= 0:
        return df.limit(0)
    others = [c for c in df.columns if c != key]

    def one_per_key(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(key).agg(F.min(F.struct(*others)).alias("_r"))
                .select(key, *[F.col(f"_r.{c}").alias(c) for c in others]))

    u = unit_hash(key, seed, "sample")
    hashes = df.select(key).distinct().select(u.alias("u")).checkpoint()
    [cut] = values_at_ranks(hashes, "u", [n])
    if cut is None:
        return one_per_key(df)
    before = hashes.where(F.col("u") < cut).count()
    return one_per_key(df.where(u < cut)).unionByName(one_per_key(df.where(u == cut)).orderBy(key).limit(n - before))
