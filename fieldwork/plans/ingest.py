"""Loading people and activation records delivered as headerless CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.sources.files import read_csv, read_text_files
from fieldwork.sources.schemas import ACTIVATIONS, PEOPLE, PERSONS

SCHEMAS = {"persons": PERSONS, "activations": ACTIVATIONS, "people": PEOPLE}


def read_people_csv(spark: SparkSession, path: str, table: str = "persons",
                    mode: str = "FAILFAST") -> DataFrame:
    """Read headerless CSV records of ``table`` ('persons', 'activations' or 'people')
    with its declared schema. FAILFAST raises on the first malformed record (a wrong field
    count or a non-integer coordinate); PERMISSIVE turns malformed fields into nulls;
    DROPMALFORMED drops such records."""
    return read_csv(spark, path, SCHEMAS[table], header=False, mode=mode)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as (file_name, line_no, line), empty lines included."""
    return read_text_files(spark, path)


def read_raw_csv(spark: SparkSession, named_path: str, positional_path: str, columns: list[str]) -> DataFrame:
    """Two sets of CSV files, every field as text: ``named`` ones carry their column names in a
    header line, ``positional`` ones have none and hold ``columns`` in this order. ``reading``
    tells which set a row comes from."""
    named = read_csv(spark, named_path, header=True).select(*columns)
    positional = read_csv(spark, positional_path, ", ".join(f"`{c}` STRING" for c in columns))
    return (named.select(F.lit("named").alias("reading"), "*")
            .unionAll(positional.select(F.lit("positional").alias("reading"), "*")))
