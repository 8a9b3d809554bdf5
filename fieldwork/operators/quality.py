"""Validation outputs: split a status-labelled table into clean and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_clean_and_quarantine(status: DataFrame, base: str, status_col: str = "status",
                               ok: str = "ok") -> DataFrame:
    """Write ``status`` once (so the checks run once) partitioned by status under
    ``base``/all, then the 'ok' rows without the status column to ``base``/clean and the
    others with it to ``base``/quarantine, replacing earlier output. Returns the status
    rows read back."""
    spark = status.sparkSession
    status.write.mode("overwrite").partitionBy(status_col).parquet(f"{base}/all")
    # the schema is given, as an empty table leaves no file to infer it from
    written = spark.read.schema(status.schema).parquet(f"{base}/all")
    good = written.where(F.col(status_col) == ok)
    good.drop(status_col).write.mode("overwrite").parquet(f"{base}/clean")
    written.where(F.col(status_col) != ok).write.mode("overwrite").parquet(f"{base}/quarantine")
    return written.select(*status.columns)
