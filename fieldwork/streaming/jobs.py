"""The streaming jobs: running word counts and purchase statistics, activation contacts, contact clusters,
hourly activation counts, daily revenue with a late-row rule, and churn scoring."""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.parsing import parse_decimal, strip_space
from fieldwork.functions.timeparts import utc_date
from fieldwork.functions.tokens import line_tokens
from fieldwork.operators import features as fx
from fieldwork.operators import models
from fieldwork.operators.graph import people_clusters
from fieldwork.operators.prefix import running_aggregate
from fieldwork.operators.spatial import DEFAULT_RADIUS, distinct_points, located, near_point_pairs, neighbour_offsets
from fieldwork.functions.geometry import grid_cell, squared_distance
from fieldwork.sources import versions
from fieldwork.sources.schemas import ACTIVATIONS, ECOMMERCE, POSITION_UPDATES, PURCHASES, TEXT_LINES
from fieldwork.streaming.common import (batch_log_writer, keep_current, read_log,
                                        run_available, stream_files)


#: Parts of the state of a stream that keeps few groups. Every micro-batch runs a task for each part.
FEW_GROUPS = {"spark.sql.shuffle.partitions": "4"}


def _checkpoint(out: str) -> str:
    return f"{out}/_checkpoint"


# --- running aggregates kept as an update log ------------------------------------------------

def word_count_stream(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Running word counts over text lines arriving under ``source``. Each micro-batch appends the
    words whose counts changed to ``out``/updates; each run ends by merging them into the complete
    table of counts under ``out``/table, which it returns."""
    lines = stream_files(spark, source, TEXT_LINES, files_per_batch)
    counts = (lines.select(F.explode(line_tokens("line")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    run_available(counts.writeStream.outputMode("update")
                  .option("checkpointLocation", _checkpoint(out))
                  .foreachBatch(batch_log_writer(f"{out}/updates")))
    return keep_current(spark, out, ["word"], ["count"]) or spark.createDataFrame([], "word STRING, count BIGINT")


def purchase_stats_stream(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Running per-item-count statistics (rows, sum, min and max of totals) over purchases
    arriving under ``source``, kept like the counts of ``word_count_stream``."""
    p = stream_files(spark, source, PURCHASES, files_per_batch)
    stats = p.groupBy("num_items").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("trans_total").cast("bigint").alias("sum_total"),
        F.min("trans_total").alias("min_total"), F.max("trans_total").alias("max_total"))
    run_available(stats.writeStream.outputMode("update")
                  .option("checkpointLocation", _checkpoint(out))
                  .foreachBatch(batch_log_writer(f"{out}/updates")), conf=FEW_GROUPS)
    return (keep_current(spark, out, ["num_items"], ["n_rows", "sum_total", "min_total", "max_total"])
            or spark.createDataFrame([], "num_items INT, n_rows BIGINT, sum_total BIGINT, min_total INT, max_total INT"))


# --- activations ----------------------------------------------------------------------------

def activation_contacts_stream(spark: SparkSession, source: str, persons: DataFrame, out: str,
                               radius: float = DEFAULT_RADIUS, files_per_batch: int = 1) -> DataFrame:
    """Pairs (activated_id, person_id) within ``radius`` found as activations arrive, with
    the earliest activation time of the pair. A stream-static grid join against the
    persons table; a streaming aggregate keeps one state entry per pair and emits only new
    pairs or lowered times to the ``out``/updates log. Each run merges them into the table under
    ``out``/table, which holds every pair once."""
    r = float(radius)
    people = (located(persons).select(F.col("id").alias("person_id"), F.col("x").alias("px"),
                                      F.col("y").alias("py")).distinct()
              .withColumn("gx", grid_cell("px", r)).withColumn("gy", grid_cell("py", r))
              # computed once per run, not once per micro-batch
              .checkpoint())
    offsets = neighbour_offsets()
    acts = (located(stream_files(spark, source, ACTIVATIONS, files_per_batch))
            .select(F.col("id").alias("activated_id"), "x", "y", "activated_at")
            .withColumn("o", F.explode(offsets))
            .withColumn("gx", grid_cell("x", r) + F.col("o.dx"))
            .withColumn("gy", grid_cell("y", r) + F.col("o.dy")))
    pairs = (acts.join(people, ["gx", "gy"])
             .where(squared_distance("x", "y", "px", "py") <= F.lit(r * r))
             .groupBy("activated_id", "person_id")
             .agg(F.min("activated_at").alias("first_activated_at")))
    run_available(pairs.writeStream.outputMode("update")
                  .option("checkpointLocation", _checkpoint(out))
                  .foreachBatch(batch_log_writer(f"{out}/updates")))
    return (keep_current(spark, out, ["activated_id", "person_id"], ["first_activated_at"])
            or spark.createDataFrame([], "activated_id BIGINT, person_id BIGINT, first_activated_at TIMESTAMP"))


def _people(persons: DataFrame, radius: float) -> DataFrame:
    """The starting table of ``contact_clusters_stream``."""
    point = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.struct("x", "y"))
    return (persons.groupBy("id").agg(F.collect_set(point).alias("points"))
            .join(people_clusters(persons, radius).select("id", "cluster_id"), "id")
            .select("id", F.lit(None).cast("timestamp").alias("moved_at"), "points", F.lit(False).alias("activated"), "cluster_id"))


def _moved(people: DataFrame, news: DataFrame) -> DataFrame:
    """``people`` after a batch of updates and activations; ``moved`` marks new positions."""
    latest = (news.where("x is not null and y is not null").groupBy("id", "at")
              .agg(F.collect_set(F.struct("x", "y")).alias("p")).groupBy("id")
              .agg(F.max("at").alias("at"), F.max_by("p", "at").alias("p")))
    newer = F.col("moved_at").isNull() & F.col("at").isNotNull() | (F.col("at") > F.col("moved_at"))
    points = F.when(newer, F.col("p")).when(F.col("at") == F.col("moved_at"), F.array_union("points", "p")).otherwise(F.col("points"))
    return (people.join(latest, "id", "left").join(news.where("active").select("id", "active").distinct(), "id", "left")
            .select("id", F.greatest("moved_at", "at").alias("moved_at"), points.alias("points"),
                    (F.col("activated") | F.coalesce("active", F.lit(False))).alias("activated"), "cluster_id",
                    (F.sort_array(points) != F.sort_array("points")).alias("moved")))


def _regrouped(people: DataFrame, radius: float) -> DataFrame:
    """``people`` with new clusters for all whom a move may have joined or parted: the clusters
    that the moved people were in, and those of everyone near their new positions. Only their
    members are looked up by id; the others keep their rows."""
    placed = lambda rows: rows.select("id", "cluster_id", F.explode_outer("points").alias("p")).select("id", "cluster_id", "p.x", "p.y")
    moved = people.where("moved")
    # those at one point who did not move are in one cluster
    spots = located(placed(people.where("not moved"))).groupBy("x", "y").agg(F.min("cluster_id").alias("cluster_id"))
    touched = (near_point_pairs(distinct_points(placed(moved)), spots, radius).select("cluster_id")
               .unionAll(moved.select("cluster_id")).distinct().withColumn("touched", F.lit(True)))
    people = people.join(touched, "cluster_id", "left").checkpoint()
    members = people.where("touched")
    fresh = people_clusters(placed(members), radius).select("id", F.col("cluster_id").alias("fresh"))
    return (people.where("touched is null").drop("touched")
            .unionByName(members.join(fresh, "id").withColumn("cluster_id", F.col("fresh")).drop("fresh", "touched")))


def contact_clusters_stream(spark: SparkSession, updates: str, activations: str, persons: DataFrame, out: str,
                            radius: float = DEFAULT_RADIUS, files_per_batch: int = 1) -> DataFrame:
    """Clusters of ``persons`` linked through chains of contacts, kept current while positions
    (``updates``) and activations arrive: (id, cluster_id, cluster_size, n_activated).

    A person stands where their latest update says, wherever it comes in the stream, or where
    ``persons`` has them. Each batch writes a new version of ``out``/people and forms only those
    clusters anew that a move touches, so clusters also split. Applying a batch twice changes
    nothing, and a stopped job goes on from the current version."""
    root, made = f"{out}/people", []

    def write(people: DataFrame, at: int) -> None:
        made.append(versions.new_version(spark, root, at))
        people.write.parquet(made[-1])
        versions.publish(spark, made[-1])
        if len(made) > 2:  # the one before the last may still be read
            versions.remove_own_folder(spark, made.pop(0))

    def process(batch: DataFrame, batch_id: int) -> None:
        people = _moved(spark.read.parquet(versions.current(spark, root)), batch).checkpoint()
        if not people.where("moved").isEmpty():
            people = _regrouped(people, radius)
        write(people.drop("moved"), batch_id + 1)

    if versions.current(spark, root) is None:
        write(_people(persons, radius), 0)
    moves = stream_files(spark, updates, POSITION_UPDATES, files_per_batch).select(
        "id", "x", "y", F.col("moved_at").alias("at"), F.lit(False).alias("active"))
    active = stream_files(spark, activations, ACTIVATIONS, files_per_batch).select(
        "id", F.lit(None).cast("int"), F.lit(None).cast("int"), F.lit(None).cast("timestamp"), F.lit(True))
    run_available(moves.union(active).writeStream.option("checkpointLocation", _checkpoint(out)).foreachBatch(process))
    people = spark.read.parquet(versions.current(spark, root))
    sizes = people.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"), F.count_if("activated").alias("n_activated"))
    return people.select("id", "cluster_id").join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size", "n_activated")


def activations_hourly_stream(spark: SparkSession, source: str, out: str, max_delay_hours: int = 2,
                              files_per_batch: int = 1) -> DataFrame:
    """Distinct people and rows per hour of activation time, leaving out rows received
    more than ``max_delay_hours`` after their activation.

    Windows are emitted to ``out``/windows (append mode) once the watermark passes their
    end, so each is written once, final. Two chained streaming aggregations keep the count
    of distinct people exact: (window, id) first, then per window. Kept rows are never
    older than the watermark when rows arrive in receipt order, so none is dropped. When
    the input is exhausted, windows still open are completed from the tail of the input."""
    delay = f"{int(max_delay_hours)} hours"
    acts = stream_files(spark, source, ACTIVATIONS, files_per_batch)
    kept = acts.where(F.col("received_at") <= F.col("activated_at") + F.expr(f"INTERVAL {delay}"))
    per_person = (kept.withWatermark("activated_at", delay)
                  .groupBy(F.window("activated_at", "1 hour").alias("w"), "id")
                  .agg(F.count(F.lit(1)).alias("n")))
    per_hour = (per_person.groupBy("w").agg(F.count(F.lit(1)).alias("n_people"),
                                            F.sum("n").cast("bigint").alias("n_rows"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "n_people", "n_rows"))
    query = run_available(per_hour.writeStream.outputMode("append").format("parquet")
                          .option("checkpointLocation", _checkpoint(out))
                          .option("path", f"{out}/windows"))
    closed = spark.read.schema("window_start TIMESTAMP, window_end TIMESTAMP, n_people BIGINT, n_rows BIGINT") \
        .parquet(f"{out}/windows")
    progress = query.lastProgress or {}
    watermark = (progress.get("eventTime") or {}).get("watermark")
    tail = spark.read.schema(ACTIVATIONS).parquet(source)
    tail = tail.where(F.col("received_at") <= F.col("activated_at") + F.expr(f"INTERVAL {delay}"))
    if watermark:
        # the reported watermark is UTC; windows still open start at or after its hour
        wm = datetime.datetime.strptime(watermark, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=datetime.timezone.utc)
        tail = tail.where(F.col("activated_at") >= F.lit(wm.replace(minute=0, second=0, microsecond=0)))
    open_windows = (tail.groupBy(F.window("activated_at", "1 hour").alias("w"))
                    .agg(F.count_distinct("id").alias("n_people"), F.count(F.lit(1)).alias("n_rows"))
                    .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "n_people", "n_rows")
                    .join(closed.select("window_start"), "window_start", "left_anti"))
    return closed.unionByName(open_windows)


# --- churn data -------------------------------------------------------------------------------

def daily_category_revenue_stream(spark: SparkSession, source: str, out: str, max_lateness_days: int = 3,
                                  files_per_batch: int = 1) -> DataFrame:
    """Daily revenue per normalised product category over churn rows arriving in row_id
    order. Repeated row_ids count once (streaming de-duplication with bounded state). A row is late, and left
    out, when its purchase_date is more than ``max_lateness_days`` before the latest
    purchase_date of all earlier rows: the latest date of earlier batches is carried in a
    small high-water-mark log, the one inside a batch is a distributed running maximum.
    Each batch appends its partial sums to ``out``/daily, and appends every day that has
    become final (no later row could still count for it) to ``out``/final_days. The
    returned result sums the partials, so it also holds days not yet final."""
    # De-duplication state is bounded by a watermark of the lateness allowance. The
    # watermark trails the latest date of earlier batches by that allowance, so every row
    # it drops, and every copy arriving after its key was forgotten, is late by the rule
    # below anyway.
    rows = (stream_files(spark, source, ECOMMERCE, files_per_batch)
            .withWatermark("purchase_date", f"{int(max_lateness_days)} days")
            .dropDuplicatesWithinWatermark(["row_id"]))
    daily_log, hwm_log = f"{out}/daily", f"{out}/_high_water"
    lateness = int(max_lateness_days) * 86400

    def process(batch: DataFrame, batch_id: int) -> None:
        # several actions below read the batch: compute it (and its de-duplication) once
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(batch: DataFrame, batch_id: int) -> None:
        prior = read_log(spark, hwm_log)
        carry = None
        if prior is not None:
            carry = prior.where(F.col("batch_id") < batch_id).agg(F.max("max_ts")).collect()[0][0]
        b = batch.withColumn("_ts", F.unix_micros("purchase_date"))
        b = running_aggregate(b, "_ts", [("row_id", True)], "_prev", "max", inclusive=False)
        latest = F.greatest(F.col("_prev"), F.lit(carry).cast("long")) if carry is not None else F.col("_prev")
        late = F.coalesce(F.col("_ts") < latest - F.lit(lateness * 1_000_000), F.lit(False))
        amount = parse_decimal("total_purchase_amount")
        kept = b.where(~late)
        (kept.groupBy(utc_date("purchase_date").alias("day"),
                      F.lower(strip_space("product_category")).alias("category"))
         .agg(F.sum(F.when(~F.isnan(amount), amount)).alias("revenue"), F.count(F.lit(1)).alias("n_rows"))
         .write.mode("overwrite").parquet(f"{daily_log}/batch_id={batch_id}"))
        batch_max = batch.agg(F.max(F.unix_micros("purchase_date"))).collect()[0][0]
        spark.createDataFrame([(batch_max,)], "max_ts BIGINT").write.mode("overwrite") \
            .parquet(f"{hwm_log}/batch_id={batch_id}")
        # A day is final once its end lies the lateness allowance before the latest date
        # seen: any further row for it would be late. Append the days that became final.
        def cut(latest_us):
            return None if latest_us is None else (latest_us // 1_000_000 - lateness) // 86400
        before = cut(carry)
        after = cut(max((v for v in (carry, batch_max) if v is not None), default=None))
        if after is not None and (before is None or after > before):
            log = read_log(spark, daily_log)
            d = F.unix_date("day")
            done = log.where((d < after) if before is None else ((d >= before) & (d < after)))
            (done.groupBy("day", "category")
             .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
                  F.sum("n_rows").cast("bigint").alias("n_rows"))
             .write.mode("overwrite").parquet(f"{out}/final_days/batch_id={batch_id}"))

    # every batch writes its own results, so batches without data would only add work
    run_available(rows.writeStream.option("checkpointLocation", _checkpoint(out)).foreachBatch(process),
                  conf={"spark.sql.streaming.noDataMicroBatches.enabled": "false"})
    log = read_log(spark, daily_log)
    if log is None:
        return spark.createDataFrame([], "day DATE, category STRING, revenue DOUBLE, n_rows BIGINT")
    return (log.groupBy("day", "category")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
                 F.sum("n_rows").cast("bigint").alias("n_rows")))


def churn_stream_scoring(spark: SparkSession, source: str, model: PipelineModel, out: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Score churn rows as they arrive with a fitted pipeline; appends (row_id, score,
    label) to ``out``/scores with exactly-once file output."""
    rows = fx.fill_missing(fx.cast_numeric(stream_files(spark, source, ECOMMERCE, files_per_batch)))
    scored = models.score(model, rows.withColumn("label", F.col("churn")))
    run_available(scored.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", _checkpoint(out)).option("path", f"{out}/scores"))
    return spark.read.schema("row_id BIGINT, score DOUBLE, label DOUBLE").parquet(f"{out}/scores")
