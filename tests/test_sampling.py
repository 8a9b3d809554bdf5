"""Hashed splits and exact samples: disjoint, exhaustive, repeatable, partition-independent."""

from pyspark.sql import functions as F

from fieldwork.operators.sampling import hash_split, sample_exact, split_labels
from fieldwork.plans import churn, proximity


def test_split_is_disjoint_exhaustive_and_partition_independent(spark):
    df = spark.range(0, 20_000).withColumnRenamed("id", "row_id")
    a = {r.row_id: r.split for r in split_labels(df, "row_id").collect()}
    b = {r.row_id: r.split for r in split_labels(df.repartition(7), "row_id").collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.78 < share < 0.82
    train, test = hash_split(df, "row_id")
    assert train.count() + test.count() == 20_000
    assert train.join(test, "row_id").count() == 0


def test_nested_split_keeps_test_side(spark, data_root):
    d = f"{data_root}/sf0.001"
    outer = churn.with_split(churn._ecommerce(spark, d)).select("row_id", F.col("split").alias("outer"))
    nested = churn.nested_validation_split(spark, d)
    j = nested.join(outer.distinct(), "row_id")
    assert j.where((F.col("outer") == "test") != (F.col("split") == "test")).count() == 0
    assert set(r.split for r in nested.select("split").distinct().collect()) == {"fit", "validation", "test"}
    assert nested.groupBy("row_id").agg(F.count_distinct("split").alias("k")).where("k > 1").count() == 0


def test_sample_exact_size_distinct_repeatable(spark):
    df = spark.range(0, 5_000).select(F.col("id"), (F.col("id") % 7).alias("v"))
    dup = df.unionByName(df)  # every id twice
    s1 = sample_exact(dup, "id", 123, seed=3)
    s2 = sample_exact(dup.repartition(5), "id", 123, seed=3)
    ids1 = [r.id for r in s1.collect()]
    assert len(ids1) == 123 == len(set(ids1))
    assert sorted(ids1) == sorted(r.id for r in s2.collect())
    assert sample_exact(df, "id", 10_000).count() == 5_000


def test_sample_activated_default_size(spark, data_root):
    d = f"{data_root}/sf0.001"
    n_ids = proximity._persons(spark, d).select("id").distinct().count()
    s = proximity.sample_activated_exact(spark, d)
    assert s.count() == (n_ids + 5) // 10
    assert s.select("id").distinct().count() == s.count()


def test_seeded_values_are_uniform_and_cover_their_range(spark):
    from fieldwork.functions.randomness import unit_hash, uniform_int
    df = spark.range(0, 200_000)
    u = df.select(F.floor(unit_hash("id", 7, "t") * 10).alias("b")).groupBy("b").count().collect()
    shares = sorted(r["count"] / 200_000 for r in u)
    assert len(shares) == 10 and shares[0] > 0.095 and shares[-1] < 0.105
    ints = df.select(uniform_int("id", "x", 3, 7, 7).alias("v")).groupBy("v").count().collect()
    assert sorted(r.v for r in ints) == [3, 4, 5, 6, 7]
    other = df.select(uniform_int("id", "x", 3, 7, 8).alias("v"))
    assert other.exceptAll(df.select(uniform_int("id", "x", 3, 7, 7).alias("v"))).count() > 0


def test_output_paths(spark):
    from fieldwork.session import checkpoint_root, output_path, scratch_path
    root = checkpoint_root(spark)
    assert root
    assert output_path(spark, "job", "/somewhere/out/") == "/somewhere/out"
    assert output_path(spark, "job").endswith("/job")
    assert scratch_path(spark, "x") != scratch_path(spark, "x")
