"""Parquet tables read with their declared schema, so column pruning and filter pushdown
reach the scan and a drifting file schema fails loudly instead of being inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (one Parquet file or folder per table)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
