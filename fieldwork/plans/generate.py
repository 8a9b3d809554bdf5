"""Synthetic input tables for the proximity and purchase jobs, from the vocabulary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.operators import generate as gen
from fieldwork.sources import read_table


def generate_people(spark: SparkSession, data_dir: str, n: int = 500, side: int = 250, seed: int = 7) -> DataFrame:
    return gen.generate_people(spark, read_table(spark, data_dir, "name_pool"), n, side, seed)


def generate_customers(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = 7) -> DataFrame:
    return gen.generate_customers(spark, read_table(spark, data_dir, "name_pool"), n, seed)


def generate_purchases(spark: SparkSession, data_dir: str, n: int = 5_000_000, n_customers: int = 50_000,
                       seed: int = 7) -> DataFrame:
    return gen.generate_purchases(spark, read_table(spark, data_dir, "desc_pool"), n, n_customers, seed)
