"""Chains of transmission: who most likely infected whom, and where each chain began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.prefix import running_aggregate
from fieldwork.operators.spatial import DEFAULT_RADIUS, distinct_points, located, near_point_pairs


def likely_sources(activations: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """(id, activated_at, source_id): each activated id with its earliest activation and the id
    activated last before it within ``radius`` (the smallest of several; null if there is none).

    An id stands where its earliest activation was, at several points if several rows say so. Each
    point gets the time line of all activations near it, and the latest earlier one is a running
    maximum, so people activated in a crowd are never paired with each other."""
    cases = activations.groupBy("id").agg(F.min("activated_at").alias("activated_at")).checkpoint()
    stood = (located(activations).join(cases, ["id", "activated_at"])
             .select("id", "x", "y", F.unix_micros("activated_at").alias("t")).distinct().checkpoint())
    points = distinct_points(stood)
    first = stood.groupBy(F.col("x").alias("cx"), F.col("y").alias("cy"), "t").agg(F.min("id").alias("id"))
    line = (near_point_pairs(points, points, radius).join(first, ["cx", "cy"])
            .groupBy(F.col("px").alias("x"), F.col("py").alias("y"), "t").agg(F.min("id").alias("id"))
            .select("x", "y", "t", F.struct("t", (-F.col("id")).alias("minus_id")).alias("case")).checkpoint())
    before = running_aggregate(line, "case", [("t", True)], "before", how="max", partition_by=["x", "y"],
                               inclusive=False)
    found = (stood.join(before.select("x", "y", "t", "before"), ["x", "y", "t"])
             .groupBy("id").agg((-F.max("before")["minus_id"]).alias("source_id")))
    return cases.join(found, "id", "left").select("id", "activated_at", "source_id")


def chain_starts(links: DataFrame) -> DataFrame:
    """(id, root_id, generation): where following ``source_id`` from each id of ``links`` ends, and
    after how many steps. Every source must be an id of ``links``, and no chain may return to itself.

    Each round doubles the steps taken, so a chain of a million links takes 20 rounds."""
    state = links.select("id", F.coalesce("source_id", "id").alias("root_id"),
                         F.col("source_id").isNotNull().cast("int").alias("generation"),
                         F.col("source_id").isNotNull().alias("open")).checkpoint()
    while not state.where("open").isEmpty():
        ahead = state.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"),
                             F.col("generation").alias("steps"), F.col("open").alias("still_open"))
        moved = (state.where("open").join(ahead, "root_id")
                 .select("id", F.col("further").alias("root_id"), (F.col("generation") + F.col("steps")).alias("generation"),
                         F.col("still_open").alias("open")))
        state = state.where("NOT open").unionByName(moved).checkpoint()
    return state.drop("open")


def transmission_chains(activations: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """``likely_sources`` with the start of each id's chain, its distance from it (``generation``) and
    the number of ids it is the source of (``n_infected``)."""
    links = likely_sources(activations, radius).checkpoint()
    infected = (links.where("source_id IS NOT NULL").groupBy(F.col("source_id").alias("id"))
                .agg(F.count(F.lit(1)).alias("n_infected")))
    return (links.join(chain_starts(links), "id").join(infected, "id", "left")
            .select("id", "activated_at", "source_id", "root_id", "generation",
                    F.coalesce("n_infected", F.lit(0)).cast("bigint").alias("n_infected")))
