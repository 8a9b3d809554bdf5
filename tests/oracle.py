"""Compare a Spark result with DuckDB running expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["persons", "activations", "shoppers", "purchases", "ecommerce", "text_lines",
          "numeric_rows", "name_pool", "desc_pool", "purchase_times", "position_updates"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (environment TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def rows(records) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def compare(df, sql: str, con) -> tuple[list, list]:
    """(spark rows, duckdb rows), normalised and sorted."""
    return rows(df.collect()), rows(con.execute(sql).fetchall())
