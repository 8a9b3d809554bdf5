"""Tokenisation rules, CSV and text round trips, malformed CSV handling."""

import os

import pytest

from fieldwork.functions.tokens import line_tokens
from fieldwork.plans import ingest, text


def test_tokens(spark):
    lines = ["", "   ", "a  b ", " lead", "tab\there x", "Spark spark, spark"]
    df = spark.createDataFrame([(s,) for s in lines], "line STRING")
    got = [r.t for r in df.select(line_tokens("line").alias("t")).collect()]
    assert got == [[""], [], ["a", "", "b"], ["", "lead"], ["tab\there", "x"], ["Spark", "spark,", "spark"]]


def test_word_counts_keep_case_and_punctuation(spark):
    df = spark.createDataFrame([("Hello Spark",), ("hello spark, Hello",), ("",)], "line STRING")
    got = {r.word: r["count"] for r in text.word_counts(df).collect()}
    assert got == {"Hello": 2, "Spark": 1, "hello": 1, "spark,": 1, "": 1}


def test_failfast_and_permissive(spark, tmp_out):
    path = f"{tmp_out}/bad.csv"
    with open(path, "w") as f:  # a made-up malformed record: a coordinate that is not a number
        f.write("1,2,3,Ann,40,ann1@example.com,yes\n2,x,3,Bo,41,bo2@example.com,no\n")
    with pytest.raises(Exception):
        ingest.read_people_csv(spark, path, "persons", "FAILFAST").collect()
    rows = ingest.read_people_csv(spark, path, "persons", "PERMISSIVE").orderBy("id").collect()
    assert rows[1].id == 2 and rows[1].x is None
    # collect, not count: a count prunes all columns and so parses no field
    assert [r.id for r in ingest.read_people_csv(spark, path, "persons", "DROPMALFORMED").collect()] == [1]


def test_top_words_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    top = text.top_words_approx(spark, d).collect()
    exact = {r.word: r["count"] for r in text.word_count(spark, d).collect()}
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert r.approx_count == exact[r.word]
