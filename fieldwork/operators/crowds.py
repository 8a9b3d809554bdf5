"""Counting people near points without pairing people with people.

People who stand at exactly the same points are near the same things, so they are looked up and
counted together: a crowded venue costs one group for each of its points, however many people are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.graph import connected_components, point_node
from fieldwork.operators.spatial import DEFAULT_RADIUS, distinct_points, located, near_point_pairs


def standing_groups(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((id, group), (group, x, y)): the group of every located id, and the points of each group.
    Ids share a group when they stand at the same set of points, told by two 64-bit hashes."""
    points = located(people).select("id", "x", "y").distinct().checkpoint()
    mark = F.struct(F.bit_xor(F.xxhash64("x", "y")).alias("h1"),
                    F.bit_xor(F.xxhash64(F.lit(1), "y", "x")).alias("h2"))
    members = points.groupBy("id").agg(mark.alias("group")).checkpoint()
    return members, members.join(points, "id").select("group", "x", "y").distinct().checkpoint()


def near_id_counts(people: DataFrame, others: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """(id, n): for each id of ``people``, how many distinct ids of ``others`` have a row within
    ``radius`` of one of its rows. Ids near nobody give no row; an id counts itself if in both."""
    members, spots = standing_groups(people)
    other_members, other_spots = standing_groups(others)
    sizes = other_members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("group", "other")
    counts = (near_point_pairs(distinct_points(spots), distinct_points(other_spots), radius)
              .join(spots.withColumnsRenamed({"x": "cx", "y": "cy"}), ["cx", "cy"])
              .join(other_spots.withColumnsRenamed({"x": "px", "y": "py", "group": "other"}), ["px", "py"])
              .select("group", "other").distinct().join(sizes, "other")
              .groupBy("group").agg(F.sum("n").alias("n"))
              .checkpoint())  # so that adaptive execution can split a group of very many people
    return members.join(counts, "group").select("id", "n")


def crowded_places(people: DataFrame, activations: DataFrame, radius: float = DEFAULT_RADIUS,
                   least: int = 10) -> DataFrame:
    """(x, y, n_people, n_activated): places where crowds stand.

    A point of ``people`` is crowded when at least ``least`` distinct ids stand within ``radius`` of it;
    crowded points within ``radius`` of each other, directly or through further ones, are one place,
    named by its smallest (x, y). The counts cover all ids within ``radius`` of its crowded points, so
    a person can count in several places. Rows without a coordinate are nowhere."""
    members, spots = standing_groups(people)
    activated = activations.select("id", F.lit(1).alias("activated")).distinct()
    sizes = (members.join(activated, "id", "left").groupBy("group")
             .agg(F.count(F.lit(1)).alias("n"), F.count("activated").alias("n_activated")).checkpoint())
    points = distinct_points(spots)
    at_point = spots.withColumnsRenamed({"x": "px", "y": "py"})
    crowded = (near_point_pairs(points, points, radius).join(at_point, ["px", "py"])
               .select("cx", "cy", "group").distinct().join(sizes, "group")
               .groupBy(F.col("cx").alias("x"), F.col("cy").alias("y")).agg(F.sum("n").alias("n"))
               .where(F.col("n") >= least).select("x", "y").checkpoint())
    links = (near_point_pairs(crowded, crowded, radius)
             .select(point_node("cx", "cy").alias("src"), point_node("px", "py").alias("dst")).where("src < dst"))
    places = (crowded.withColumn("node", point_node("x", "y")).join(connected_components(links), "node", "left")
              .select("x", "y", F.coalesce("component", "node").alias("place")))
    return (near_point_pairs(points, places, radius).select("place", F.col("cx").alias("x"), F.col("cy").alias("y"))
            .distinct().join(spots, ["x", "y"]).select("place", "group").distinct().join(sizes, "group")
            .groupBy("place").agg(F.sum("n").alias("n_people"), F.sum("n_activated").alias("n_activated"))
            .select(F.shiftright("place", 32).cast("int").alias("x"),
                    (F.col("place").bitwiseAND(F.lit((1 << 32) - 1)) - F.lit(1 << 31)).cast("int").alias("y"),
                    "n_people", "n_activated"))
