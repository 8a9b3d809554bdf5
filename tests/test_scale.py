"""How much tasks, shuffles and the driver have to hold: the plans that keep this small on large tables."""

import datetime
import os

import pytest

from fieldwork.operators import graph
from fieldwork.plans import churn, purchases
from fieldwork.sources.schemas import ECOMMERCE, PURCHASES, SCHEMAS
from fieldwork.streaming import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def save(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def no_small_tables(spark):
    """Spark takes every table for a large one."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, old)


@pytest.fixture()
def shop(spark, tmp_out):
    save(spark, tmp_out, "shoppers", [(1, "a", 20, 1, 10), (2, "b", 24, 1, 10), (3, "c", 22, 1, 10), (4, "d", 60, 1, 10)])
    save(spark, tmp_out, "purchases", [(1, 1, 500, 5, "x"), (2, 2, 100, 1, "y"), (2, 2, 100, 1, "y"), (3, 3, 50, 9, None), (4, None, 9, 9, "z")])
    return tmp_out


@pytest.fixture()
def sales(spark, tmp_out):
    def row(i, category):
        values = {"row_id": i, "customer_id": i, "product_category": category, "gender": "f", "payment_method": "card", "age": 30}
        return tuple(values.get(f.name, datetime.datetime(2024, 1, 1) if f.name == "purchase_date" else "1") for f in ECOMMERCE)
    save(spark, tmp_out, "ecommerce", [row(1, "a"), row(2, "a"), row(3, "b"), row(4, None)])
    return tmp_out


def test_dominance_pairs_are_written_compressed(spark, shop):
    rows = purchases.t4_dominance_pairs(spark, shop, f"{shop}/t4").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 20, 24, 500, 200, 5, 2)]
    assert {f.split(".", 1)[1] for f in os.listdir(f"{shop}/t4") if f.startswith("part-")} == {"csv.gz"}


def test_stated_dominance_pairs_are_written_compressed(spark, shop):
    rows = purchases.t4_dominance_pairs_stated(spark, shop, f"{shop}/t4").collect()
    assert [tuple(r) for r in rows] == [(1, 3, 20, 22, 500, 50, 5, 9)]
    assert {f.split(".", 1)[1] for f in os.listdir(f"{shop}/t4") if f.startswith("part-")} == {"csv.gz"}


def test_purchase_statistics_keep_their_few_groups_in_few_parts(spark, tmp_out):
    rows = [(i, 1, 10 * i, i % 2, "x") for i in range(4)]
    spark.createDataFrame(rows, PURCHASES).write.parquet(f"{tmp_out}/in")
    got = jobs.purchase_stats_stream(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    assert sorted(tuple(r) for r in got.collect()) == [(0, 2, 20, 0, 20), (1, 2, 40, 10, 30)]
    assert len([p for p in os.listdir(f"{tmp_out}/out/_checkpoint/state/0") if p.isdigit()]) == 4


def test_encoding_does_not_gather_a_category_in_one_task(spark, sales, no_small_tables):
    df = churn.encode_categoricals(spark, sales, f"{sales}/out")
    assert "SortMergeJoin" not in plan(df) and "Exchange hashpartitioning" not in plan(df)
    assert sorted((r.row_id, r.category_vec) for r in df.collect()) == [(1, [1.0]), (2, [1.0]), (3, [0.0])]


def test_few_newly_reached_people_are_broadcast(spark, no_small_tables, monkeypatch):
    people = spark.createDataFrame([(i, 5 * i, 0) for i in range(6)] + [(9, 25, 0), (9, 90, 0), (10, 95, 0), (11, 500, 0)], "id BIGINT, x INT, y INT")
    start = people.where("id = 0").select("id")
    assert "BroadcastHashJoin" in plan(people.join(graph._computed(start), "id"))
    hops = {i: i + 1 for i in range(6)} | {9: 6, 10: 7}
    assert {r.id: r.hop for r in graph.bfs_hops(start, people).collect()} == hops
    monkeypatch.setattr(graph, "FEW_ROWS", 0)
    assert {r.id: r.hop for r in graph.bfs_hops(start, people).collect()} == hops


def test_purchases_of_a_customer_are_not_sorted_for_the_join(spark, shop, no_small_tables):
    df = purchases.customer_purchases_join(spark, shop)
    assert "ShuffledHashJoin" in plan(df) and "Sort " not in plan(df)
    assert sorted((r.id, r.trans_id) for r in df.collect()) == [(1, 1), (2, 2), (2, 2), (3, 3)]


def test_mixed_features_do_not_gather_a_category_in_one_task(spark, sales, no_small_tables):
    df = churn.assemble_mixed_features(spark, sales)
    assert "SortMergeJoin" not in plan(df) and "Exchange hashpartitioning" not in plan(df)
    assert sorted((r.row_id, r.features[:2]) for r in df.collect()) == [(1, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0])]


def test_one_hot_does_not_gather_a_category_in_one_task(spark, sales, no_small_tables):
    df = churn.one_hot_categoricals(spark, sales)
    assert "SortMergeJoin" not in plan(df) and "Exchange hashpartitioning" not in plan(df)
    assert sorted((r.row_id, r.category_vec, r.gender_vec) for r in df.collect()) == [(1, [1.0], []), (2, [1.0], []), (3, [0.0], [])]


def test_purchases_are_dealt_out_before_they_are_compared(spark, shop):
    df = purchases.purchases_dedupe(spark, shop)
    assert plan(df).rindex("Exchange") > plan(df).rindex("HashAggregate")  # the plan's first step stands last
    assert sorted(r.trans_id for r in df.collect()) == [1, 2, 3, 4]


def test_people_whom_no_move_touches_are_not_looked_up_by_id(spark, no_small_tables):
    rows = [(1, [(0, 0)], 1, True), (2, [(3, 0)], 2, False), (3, [(50, 0)], 1, False), (4, [(90, 0)], 4, False), (5, [], 5, False)]
    people = spark.createDataFrame(rows, "id BIGINT, points ARRAY<STRUCT<x: INT, y: INT>>, cluster_id BIGINT, moved BOOLEAN")
    df = jobs._regrouped(people, 6)
    assert plan(df).index("Union") < plan(df).index("Join")  # the rows kept as they are come past the join
    assert sorted((r.id, r.cluster_id) for r in df.collect()) == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)]
