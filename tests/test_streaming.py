"""Streaming jobs resume from their checkpoint: feeding files in two runs gives the same
final result as the batch computation, with no double counting."""

import datetime
import os
import shutil
import time

from pyspark.sql import functions as F

from fieldwork.operators import graph
from fieldwork.plans import text
from fieldwork.sources import read_table
from fieldwork.sources.schemas import ACTIVATIONS, POSITION_UPDATES
from fieldwork.streaming import jobs
from tests.oracle import rows


def _slices(spark, df, order, n, staging):
    """Write ``df`` in ``order`` as n parquet files; return their paths in order."""
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging)
                  if f.startswith("part-") and f.endswith(".parquet"))


def _feed(files, dest):
    os.makedirs(dest, exist_ok=True)
    for f in files:
        shutil.copyfile(f, os.path.join(dest, os.path.basename(f)))
        time.sleep(0.02)


def test_word_count_stream_resumes(spark, data_root, tmp_out):
    d = f"{data_root}/sf0.001"
    lines = read_table(spark, d, "text_lines")
    files = _slices(spark, lines, ["file_name", "line_no"], 4, f"{tmp_out}/staged")
    _feed(files[:2], f"{tmp_out}/in")
    jobs.word_count_stream(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    _feed(files[2:], f"{tmp_out}/in")
    got = jobs.word_count_stream(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    again = jobs.word_count_stream(spark, f"{tmp_out}/in", f"{tmp_out}/out")  # nothing new
    want = rows(text.word_count(spark, d).collect())
    assert rows(got.collect()) == want == rows(again.collect())


def test_purchase_stats_stream_equals_batch(spark, data_root, tmp_out):
    d = f"{data_root}/sf0.001"
    p = read_table(spark, d, "purchases")
    files = _slices(spark, p, ["trans_id"], 3, f"{tmp_out}/staged")
    _feed(files[:1], f"{tmp_out}/in")
    jobs.purchase_stats_stream(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    _feed(files[1:], f"{tmp_out}/in")
    got = jobs.purchase_stats_stream(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    want = p.groupBy("num_items").agg(F.count(F.lit(1)), F.sum("trans_total").cast("bigint"),
                                      F.min("trans_total"), F.max("trans_total"))
    assert rows(got.collect()) == rows(want.collect())


def plain_clusters(people, updates, activated):
    """(id, cluster, size, activated) by comparing everyone with everyone."""
    spots = {i: [(x, y) for j, x, y in people if j == i and x is not None and y is not None] for i, _, _ in people}
    latest = {}
    for i, x, y, at in updates:
        if x is not None and y is not None:
            latest[i] = max(latest.get(i, at), at)
    for i in latest.keys() & spots.keys():
        spots[i] = [(x, y) for j, x, y, at in updates if j == i and at == latest[i] and x is not None and y is not None]
    cluster = {i: i for i in spots}
    links = [(i, j) for i in spots for j in spots if i < j and any(
        (a - c) ** 2 + (b - d) ** 2 <= 36 for a, b in spots[i] for c, d in spots[j])]
    while any(cluster[i] != cluster[j] for i, j in links):
        for i, j in links:
            cluster[i] = cluster[j] = min(cluster[i], cluster[j])
    members = lambda c: [i for i in cluster if cluster[i] == c]
    return sorted((i, c, len(members(c)), sum(j in activated for j in members(c))) for i, c in cluster.items())


def test_clusters_follow_moves_and_split(spark, tmp_out):
    people = [(1, 0, 0), (2, 5, 0), (3, 10, 0), (4, 15, 0), (5, 90, 90), (6, None, 3), (7, 200, 0), (7, 300, 0), (8, 303, 0), (8, 303, 0)]
    day = lambda d: datetime.datetime(2024, 3, d)
    # 3 leaves, which parts 2 from 4; 5 and 6 join; an older position of 3 arrives late; 9 is unknown; 1 is in two places at once
    slices = [[(3, 60, 60, day(5)), (6, 92, 90, day(2)), (9, 0, 0, day(2)), (2, None, 1, day(9))],
              [(3, 10, 0, day(4)), (7, 199, 0, day(3)), (1, 303, 2, day(4)), (1, 15, 5, day(4))], [(5, 62, 62, day(1))]]
    active = [[5, 9], [4], [5, 8]]
    table = spark.createDataFrame(people, "id long, x int, y int")
    for k, (moves, ids) in enumerate(zip(slices, active), 1):
        (spark.createDataFrame([(*m, m[-1]) for m in moves], POSITION_UPDATES).write.mode("append").parquet(f"{tmp_out}/moves"))
        (spark.createDataFrame([(i, None, None, "n", None, None, day(1), day(1)) for i in ids], ACTIVATIONS)
         .write.mode("append").parquet(f"{tmp_out}/acts"))
        got = jobs.contact_clusters_stream(spark, f"{tmp_out}/moves", f"{tmp_out}/acts", table, f"{tmp_out}/out", files_per_batch=2)
        want = plain_clusters(people, sum(slices[:k], []), set(sum(active[:k], [])))
        assert sorted(map(tuple, got.collect())) == want


def test_clusters_of_all_updates_equal_batch(spark, data_root, tmp_out):
    d = f"{data_root}/sf0.001"
    persons = read_table(spark, d, "persons")
    updates, acts = (read_table(spark, d, t) for t in ("position_updates", "activations"))
    for df, name in ((updates, "moves"), (acts, "acts")):
        df.repartition(3).write.parquet(f"{tmp_out}/{name}")
    got = jobs.contact_clusters_stream(spark, f"{tmp_out}/moves", f"{tmp_out}/acts", persons, f"{tmp_out}/out", files_per_batch=2)
    known = updates.where("x is not null and y is not null")
    last = known.join(known.groupBy("id").agg(F.max("moved_at").alias("moved_at")), ["id", "moved_at"]).select("id", "x", "y")
    now = (persons.select("id", "x", "y").join(last.select("id"), "id", "left_anti")
           .unionAll(last.join(persons.select("id"), "id", "left_semi")))
    assert rows(got.select("id", "cluster_id", "cluster_size").collect()) == rows(graph.people_clusters(now).collect())
    active = {r.id for r in acts.select("id").collect()}
    members = [(r.cluster_id, r.id in active) for r in got.collect()]
    assert {(r.cluster_id, r.n_activated) for r in got.collect()} == {
        (c, sum(a for x, a in members if x == c)) for c, _ in members}


def test_hourly_stream_resumes_and_completes(spark, data_root, tmp_out):
    d = f"{data_root}/sf0.001"
    acts = read_table(spark, d, "activations")
    files = _slices(spark, acts, ["received_at"], 4, f"{tmp_out}/staged")
    _feed(files[:2], f"{tmp_out}/in")
    jobs.activations_hourly_stream(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    _feed(files[2:], f"{tmp_out}/in")
    got = jobs.activations_hourly_stream(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    kept = acts.where(F.col("received_at") <= F.col("activated_at") + F.expr("INTERVAL 2 HOURS"))
    want = (kept.groupBy(F.date_trunc("hour", "activated_at").alias("s"))
            .agg(F.count_distinct("id").alias("p"), F.count(F.lit(1)).alias("n"))
            .select("s", (F.col("s") + F.expr("INTERVAL 1 HOUR")).alias("e"), "p", "n"))
    assert rows(got.collect()) == rows(want.collect())
    closed = spark.read.parquet(f"{tmp_out}/out/windows")
    assert closed.count() > 0 and closed.groupBy("window_start").count().where("count > 1").count() == 0


def test_revenue_stream_resumes(spark, data_root, tmp_out):
    d = f"{data_root}/odd"
    eco = read_table(spark, d, "ecommerce")
    files = _slices(spark, eco, ["row_id"], 4, f"{tmp_out}/staged")
    _feed(files[:1], f"{tmp_out}/in")
    jobs.daily_category_revenue_stream(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    _feed(files[1:], f"{tmp_out}/in")
    got = rows(jobs.daily_category_revenue_stream(spark, f"{tmp_out}/in", f"{tmp_out}/out").collect())
    # expected: first copy per row_id, late when over 3 days before the running maximum
    data = sorted({r.row_id: r for r in eco.collect()}.values(), key=lambda r: r.row_id)
    from fieldwork.functions.parsing import DECIMAL_LITERAL
    import re
    totals, latest = {}, None
    for r in data:
        late = latest is not None and r.purchase_date < latest - datetime.timedelta(days=3)
        latest = r.purchase_date if latest is None else max(latest, r.purchase_date)
        if late:
            continue
        cat = r.product_category.strip().lower() if r.product_category is not None else None
        key = (r.purchase_date.date(), cat)
        amt = (r.total_purchase_amount or "").strip()
        v = float(amt) if re.match(DECIMAL_LITERAL, amt) else 0.0
        rev, n = totals.get(key, (0.0, 0))
        totals[key] = (rev + v, n + 1)
    want = rows([(k[0], k[1], v[0], v[1]) for k, v in totals.items()])
    assert got == want


def test_revenue_final_days_are_complete(spark, data_root, tmp_out):
    d = f"{data_root}/sf0.001"
    eco = read_table(spark, d, "ecommerce")
    files = _slices(spark, eco, ["row_id"], 4, f"{tmp_out}/staged")
    _feed(files, f"{tmp_out}/in")
    full = {(r.day, r.category): (r.revenue, r.n_rows)
            for r in jobs.daily_category_revenue_stream(spark, f"{tmp_out}/in", f"{tmp_out}/out").collect()}
    final = spark.read.parquet(f"{tmp_out}/out/final_days").collect()
    assert final
    keys = [(r.day, r.category) for r in final]
    assert len(keys) == len(set(keys))  # each final day is appended once
    for r in final:
        assert full[(r.day, r.category)][1] == r.n_rows
        assert abs(full[(r.day, r.category)][0] - r.revenue) < 1e-6
