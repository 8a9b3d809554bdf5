"""LIBSVM export jobs over ``numeric_rows`` (row_no, f1..f7, label, f8, f9 as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.operators.export import index_first_seen, to_libsvm
from fieldwork.session import output_path
from fieldwork.sources import read_table

FEATURES = ["f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8", "f9"]
ALL_VALUES = ["f1", "f2", "f3", "f4", "f5", "f6", "f7", "label", "f8", "f9"]


def _rows(spark, data_dir):
    return read_table(spark, data_dir, "numeric_rows")


def _export(spark, lines: DataFrame, invalid: DataFrame | None, base: str) -> DataFrame:
    """Write (row_no, line) once as Parquet, then the lines in row_no order as a text
    folder (a range-partitioned sort, so part files are in order) and the rejects."""
    lines.write.mode("overwrite").parquet(f"{base}/lines")
    written = spark.read.parquet(f"{base}/lines")
    written.orderBy("row_no").select("line").write.mode("overwrite").text(f"{base}/libsvm")
    if invalid is not None:
        invalid.write.mode("overwrite").parquet(f"{base}/rejected")
    return written


def libsvm_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled export: label at value position 7, nine features numbered 1..9."""
    lines, invalid = to_libsvm(_rows(spark, data_dir), FEATURES, "label", "row_no")
    return _export(spark, lines, invalid, output_path(spark, "libsvm", out_dir))


def libsvm_export_unlabeled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unlabelled export: all ten values are features 1..10, every line starts with 0."""
    lines, _ = to_libsvm(_rows(spark, data_dir), ALL_VALUES, None, "row_no")
    return _export(spark, lines, None, output_path(spark, "libsvm_unlabeled", out_dir))


def label_index_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_first_seen(_rows(spark, data_dir), "label", "row_no")


# --- expected-result SQL (DuckDB dialect), used by the tests -------------------------------------

_LIT = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _ok(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR {c} = 'NaN' OR regexp_matches({c}, {_LIT}))"


def _pair(i: int, c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = '' OR ({c} <> 'NaN' AND TRY_CAST({c} AS DOUBLE) = 0) "
            f"THEN '' ELSE ' {i}:' || CASE WHEN {c} = 'NaN' THEN '0.0' ELSE {c} END END")


LABEL_INDEX_FIRST_SEEN_SQL = r"""
SELECT label::BIGINT AS label, (row_number() OVER (ORDER BY min(row_no), label::BIGINT) - 1)::INT AS label_id,
       min(row_no) AS first_row_no
FROM numeric_rows WHERE regexp_matches(label, '^[0-9]+$') GROUP BY label::BIGINT"""

_VALID = (" AND ".join(_ok(c) for c in FEATURES) + r" AND regexp_matches(label, '^[0-9]+$')")

LIBSVM_EXPORT_SQL = f"""
WITH v AS (SELECT * FROM numeric_rows WHERE {_VALID}),
     ids AS (SELECT label::BIGINT AS lab, (row_number() OVER (ORDER BY min(row_no), label::BIGINT) - 1) AS label_id
             FROM v GROUP BY label::BIGINT)
SELECT row_no, label_id::VARCHAR || {' || '.join(_pair(i, c) for i, c in enumerate(FEATURES, 1))} AS line
FROM v JOIN ids ON v.label::BIGINT = ids.lab"""

LIBSVM_EXPORT_UNLABELED_SQL = f"""
SELECT row_no, '0' || {' || '.join(_pair(i, c) for i, c in enumerate(ALL_VALUES, 1))} AS line
FROM numeric_rows WHERE {' AND '.join(_ok(c) for c in ALL_VALUES)}"""
