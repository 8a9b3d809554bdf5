"""Repeatable synthetic tables built from ``spark.range``.

Every random value is a hash of (seed, column salt, row key), so a table is identical for
the same seed whatever the number of partitions or executors, and rows are generated in
parallel with no driver-side loop. Names and descriptions are assigned round-robin from a
vocabulary table by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.randomness import cycle_pos, uniform_int


def _ids(spark: SparkSession, n: int, name: str, partitions: int | None) -> DataFrame:
    return spark.range(1, int(n) + 1, numPartitions=partitions).select(F.col("id").alias(name))


def _cycled(df: DataFrame, key: str, vocab: DataFrame, value: str, out: str) -> DataFrame:
    size = vocab.count()
    if size == 0:
        raise ValueError("the vocabulary is empty")
    table = vocab.select(F.col("pos").alias("_pos"), F.col(value).alias(out))
    return (df.withColumn("_pos", cycle_pos(key, F.lit(size)).cast("int"))
            .join(table, "_pos").drop("_pos"))


def generate_people(spark: SparkSession, names: DataFrame, n: int = 500, side: int = 250,
                    seed: int = 7, partitions: int | None = None) -> DataFrame:
    """People 1..n on a side x side grid, ages 0..99, cycled names, e-mail name+id."""
    df = _ids(spark, n, "id", partitions)
    df = df.select("id", uniform_int("id", "x", 0, side - 1, seed).alias("x"),
                   uniform_int("id", "y", 0, side - 1, seed).alias("y"),
                   uniform_int("id", "age", 0, 99, seed).alias("age"))
    df = _cycled(df, "id", names, "name", "name")
    return df.select("id", "x", "y", "name", "age",
                     F.concat("name", F.col("id").cast("string"), F.lit("@example.com")).alias("email"))


def generate_customers(spark: SparkSession, names: DataFrame, n: int = 50_000, seed: int = 7,
                       partitions: int | None = None) -> DataFrame:
    """Customers 1..n with cycled names, ages 18..100, countries 1..500, salaries
    100..9,999,999."""
    df = _ids(spark, n, "id", partitions)
    df = df.select("id", uniform_int("id", "age", 18, 100, seed).alias("age"),
                   uniform_int("id", "country", 1, 500, seed).alias("country_code"),
                   uniform_int("id", "salary", 100, 9_999_999, seed).alias("salary"))
    df = _cycled(df, "id", names, "name", "name")
    return df.select("id", "name", "age", "country_code", "salary")


def generate_purchases(spark: SparkSession, descriptions: DataFrame, n: int = 5_000_000,
                       n_customers: int = 50_000, seed: int = 7, partitions: int | None = None) -> DataFrame:
    """Purchases 1..n with uniform customer 1..n_customers, total 20..2000, items 1..15
    and cycled descriptions."""
    df = _ids(spark, n, "trans_id", partitions)
    df = df.select("trans_id",
                   uniform_int("trans_id", "customer", 1, n_customers, seed).cast("bigint").alias("cust_id"),
                   uniform_int("trans_id", "total", 20, 2000, seed).alias("trans_total"),
                   uniform_int("trans_id", "items", 1, 15, seed).alias("num_items"))
    df = _cycled(df, "trans_id", descriptions, "description", "trans_desc")
    return df.select("trans_id", "cust_id", "trans_total", "num_items", "trans_desc")
