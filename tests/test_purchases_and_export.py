"""Approximate statistics within their rank bounds, dominance against brute force, the
report chain, LIBSVM output readable by Spark, and the generators."""

import math
import random

import pytest
from hypothesis import  strategies as st
from pyspark.sql import functions as F
from fieldwork.plans import export, generate, purchases
from fieldwork.sources import read_table


def _ranks_ok(values, v, target, slack):
    values = sorted(values)
    lo = values.index(v) + 1
    hi = len(values) - values[::-1].index(v)
    return lo - slack <= target <= hi + slack


def test_approx_median_and_deciles_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    p = read_table(spark, d, "purchases")
    groups = {}
    for r in p.where("cust_id < 600 AND trans_total IS NOT NULL").select("num_items", "trans_total").collect():
        groups.setdefault(r.num_items, []).append(r.trans_total)
    for r in purchases.t2_amount_stats(spark, d).collect():
        vals = groups[r.num_items]
        m = len(vals)
        assert r.min_total == min(vals) and r.max_total == max(vals)
        assert _ranks_ok(vals, r.median_total, math.ceil(m / 2), 0 if m < 1000 else m / 1000)
    groups = {}
    for r in p.where("num_items IS NOT NULL AND trans_total IS NOT NULL").select("num_items", "trans_total").collect():
        groups.setdefault(r.num_items, []).append(r.trans_total)
    dec = purchases.amount_deciles_approx(spark, d).collect()
    assert len(dec) == 9 * len(groups)
    for r in dec:
        vals = groups[r.num_items]
        m = len(vals)
        assert _ranks_ok(vals, r.value, math.ceil(r.quantile * m - 1e-9), 0 if m < 100 else m / 100)


rows = st.lists(st.tuples(st.integers(18, 24), st.one_of(st.none(), st.integers(0, 30)),
                          st.one_of(st.none(), st.integers(0, 10))), max_size=30)


def test_report_chain_counts(spark, data_root, tmp_out):
    d = f"{data_root}/sf0.001"
    got = {r.table_name: r.row_count for r in purchases.purchase_report_chain(spark, d, tmp_out).collect()}
    assert got["t1"] == purchases.t1_by_customer(read_table(spark, d, "purchases")).count()
    assert got["t3"] == purchases.t3_young_customer_totals(spark, d).count()
    assert got["t4"] == purchases.t4_dominance_pairs(spark, d).count()
    assert got["t2"] == purchases.t1_by_customer(read_table(spark, d, "purchases")).select("num_items").distinct().count()


def test_libsvm_lines_load_in_spark(spark, data_root, tmp_out):
    d = f"{data_root}/sf0.001"
    lines = export.libsvm_export(spark, d, tmp_out)
    loaded = spark.read.format("libsvm").option("numFeatures", "9").load(f"{tmp_out}/libsvm")
    assert loaded.count() == lines.count()
    first = lines.orderBy("row_no").first()
    ids = {r.label: r.label_id for r in export.label_index_first_seen(spark, d).collect()}
    assert first.line.split(" ")[0] == str(ids[1])  # the first row's label is 1


def test_generators_are_repeatable_and_in_range(spark, data_root):
    d = f"{data_root}/sf0.001"
    people = generate.generate_people(spark, d, n=1000, side=50)
    assert people.count() == 1000
    s = people.agg(F.min("x"), F.max("x"), F.min("age"), F.max("age")).collect()[0]
    assert s[0] >= 0 and s[1] <= 49 and s[2] >= 0 and s[3] <= 99
    names = read_table(spark, d, "name_pool")
    p_count = names.count()
    first = people.where("id = 1").first()
    assert first.name == names.where("pos = 1").first().name
    assert first.email == f"{first.name}1@example.com"
    assert people.where(f"id = {p_count + 1}").first().name == first.name
    again = generate.generate_people(spark, d, n=1000, side=50)
    assert sorted(people.collect()) == sorted(again.repartition(4).collect())
    buys = generate.generate_purchases(spark, d, n=20_000, n_customers=100)
    s = buys.agg(F.min("cust_id"), F.max("cust_id"), F.min("trans_total"), F.max("trans_total"),
                 F.min("num_items"), F.max("num_items")).collect()[0]
    assert tuple(s) == (1, 100, 20, 2000, 1, 15)


def test_libsvm_rules_on_odd_rows(spark):
    from fieldwork.operators.export import to_libsvm
    # made-up rows: labels with spaces, too many digits or none, bad numbers, zero variants
    rows = [(1, "2", "0", "1.50", "NaN"), (2, "1", "", None, "-0.0e+00"), (3, " 1", "1", "1", "1"),
            (4, "2", "1e", "1", "1"), (5, "99999999999999999999", "1", "1", "1"), (6, "7", "3", "0.0", "2.5e-1"),
            (7, "", "1", "1", "1")]
    df = spark.createDataFrame(rows, "row_no BIGINT, label STRING, a STRING, b STRING, c STRING")
    lines, invalid = to_libsvm(df, ["a", "b", "c"], "label", "row_no")
    got = {r.row_no: r.line for r in lines.collect()}
    assert got == {1: "0 2:1.50 3:0.0", 2: "1", 6: "2 1:3 3:2.5e-1"}
    assert sorted(r.row_no for r in invalid.collect()) == [3, 4, 5, 7]
    unlabeled, _ = to_libsvm(df.drop("label"), ["a", "b", "c"], None, "row_no")
    assert {r.row_no: r.line for r in unlabeled.collect()}[1] == "0 2:1.50 3:0.0"


med_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.one_of(st.none(), st.integers(-50, 50))),
                    min_size=1, max_size=60)
