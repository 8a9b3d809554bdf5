"""Who was near an activated person at the moment of activation, given people's movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldwork.operators.spatial import DEFAULT_RADIUS, distinct_points, located, near_point_pairs


def stays(persons: DataFrame, updates: DataFrame) -> DataFrame:
    """(id, x, y, since, until): where each person was from ``since`` until before ``until``. The
    persons table gives the place before the first move (``since`` null); the last stay is open
    (``until`` null). Several positions at one moment all count."""
    start = located(persons).select("id", "x", "y").distinct()
    moves = (located(updates).join(persons.select("id").distinct(), "id", "left_semi")
             .groupBy("id", F.col("moved_at").alias("since")).agg(F.collect_set(F.struct("x", "y")).alias("places"))
             .withColumn("until", F.lead("since").over(Window.partitionBy("id").orderBy("since"))))
    first = moves.groupBy("id").agg(F.min("since").alias("until"))
    return (start.join(first, "id", "left").select("id", "x", "y", F.lit(None).cast("timestamp").alias("since"), "until")
            .unionByName(moves.select("id", F.inline("places"), "since", "until")))


def exposed(persons: DataFrame, updates: DataFrame, activations: DataFrame,
            radius: float = DEFAULT_RADIUS) -> DataFrame:
    """(person_id, first_exposed_at, n_sources): people who stood within ``radius`` of someone
    being activated, before any activation of their own.

    People who were at the same places at the same times are looked up once, so a crowd that
    stays in one place costs no more than one person there."""
    own = activations.groupBy("id").agg(F.min("activated_at").alias("own"))
    open_to = (stays(persons, updates).join(own, "id", "left").withColumn("until", F.least("until", "own"))
               .where("since IS NULL OR until IS NULL OR since < until"))
    people = open_to.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("x", "y", "since", "until"))).alias("path")).checkpoint()
    paths = people.select("path").distinct().select("path", F.inline("path")).checkpoint()
    sources = located(activations).select(F.col("id").alias("source"), F.col("x").alias("cx"), F.col("y").alias("cy"),
                                          "activated_at").distinct()
    near = near_point_pairs(distinct_points(activations), distinct_points(paths), radius)
    met = (near.join(sources, ["cx", "cy"]).join(paths.withColumnsRenamed({"x": "px", "y": "py"}), ["px", "py"])
           .where("(since IS NULL OR activated_at >= since) AND (until IS NULL OR activated_at < until)")
           .groupBy("path", "source").agg(F.min("activated_at").alias("at"))
           .groupBy("path").agg(F.min("at").alias("first_exposed_at"), F.count("source").alias("n_sources")).checkpoint())
    return people.join(met, "path").select(F.col("id").alias("person_id"), "first_exposed_at", "n_sources")
