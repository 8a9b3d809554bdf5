"""Radius (distance) joins on integer planar coordinates.

Spark has no range join, and a distance predicate alone plans as a nested-loop or
cartesian product. These operators turn it into an equi-join on grid cells of width 4 r:
each centre is listed under the cells that the square of 2 r around it touches (one for most
centres, at most four), joined on the cell, and the exact squared distance is checked.

Everything is first reduced to *distinct points*. With integer coordinates a cell of width
24 holds at most 576 distinct points, so a crowded venue (thousands of people in a few cells)
cannot skew the grid join: a centre meets at most 4 * 576 points.
People are attached to points afterwards, either as counts (no pair expansion at all) or as
ids, where the work is proportional to the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.geometry import grid_cell, squared_distance

DEFAULT_RADIUS = 6


def _check_radius(radius: float) -> float:
    if not radius or radius <= 0:
        raise ValueError("radius must be positive")
    return float(radius)


def located(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Rows with both coordinates present; rows with a null coordinate are near nothing."""
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def distinct_points(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Distinct non-null points as (x, y)."""
    return located(df, x, y).select(F.col(x).alias("x"), F.col(y).alias("y")).distinct()


def point_counts(df: DataFrame, x: str = "x", y: str = "y", name: str = "n") -> DataFrame:
    """Rows per non-null point as (x, y, n); partial aggregation collapses crowded points
    before the shuffle."""
    return (located(df, x, y).groupBy(F.col(x).alias("x"), F.col(y).alias("y"))
            .agg(F.count(F.lit(1)).alias(name)))


def neighbour_offsets() -> Column:
    """The 3 x 3 block of cell offsets (dx, dy) around a cell."""
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                     for dx in (-1, 0, 1) for dy in (-1, 0, 1)])


def near_point_pairs(centers: DataFrame, targets: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """All (cx, cy, px, py) with centre point (cx, cy) and target point (px, py) at squared
    distance <= radius^2. Both inputs have columns x, y and should hold distinct points;
    extra columns of both, with different names, are carried along."""
    r = _check_radius(radius)
    width = 4 * r

    def touched(coord: str) -> Column:
        v = F.col(coord).cast("double")
        return F.explode(F.sequence(grid_cell(v - r, width), grid_cell(v + r, width)))

    c = (centers.withColumnsRenamed({"x": "cx", "y": "cy"})
         .withColumn("gx", touched("cx")).withColumn("gy", touched("cy")))
    extra = [c_ for c_ in targets.columns if c_ not in ("x", "y")]
    t = targets.select(F.col("x").alias("px"), F.col("y").alias("py"), *extra,
                       grid_cell("x", width).alias("gx"), grid_cell("y", width).alias("gy"))
    return (c.join(t, ["gx", "gy"])
            .where(squared_distance("cx", "cy", "px", "py") <= F.lit(r * r))
            .drop("gx", "gy"))


def _id_points(df: DataFrame, id_col: str, alias: str, x: str = "x", y: str = "y") -> DataFrame:
    return located(df, x, y).select(F.col(id_col).alias(alias), F.col(x).alias("x"),
                                    F.col(y).alias("y")).distinct()


def radius_join(centers: DataFrame, points: DataFrame, radius: float = DEFAULT_RADIUS,
                center_id: str = "id", point_id: str = "id",
                include_self: bool = True) -> DataFrame:
    """Distinct (activated_id, person_id) pairs whose rows lie within ``radius``.

    Repeated rows or ids on either side give each pair once. With ``include_self=False``
    a centre is not paired with its own id."""
    c = _id_points(centers, center_id, "activated_id")
    p = _id_points(points, point_id, "person_id")
    pairs = near_point_pairs(c.select("x", "y").distinct(), p.select("x", "y").distinct(), radius)
    out = (pairs
           .join(c.withColumnRenamed("x", "cx").withColumnRenamed("y", "cy"), ["cx", "cy"])
           .join(p.withColumnRenamed("x", "px").withColumnRenamed("y", "py"), ["px", "py"])
           .select("activated_id", "person_id"))
    if not include_self:
        out = out.where(F.col("activated_id") != F.col("person_id"))
    return out.distinct()


def near_any(points: DataFrame, centers: DataFrame, radius: float = DEFAULT_RADIUS,
             point_id: str = "id") -> DataFrame:
    """Distinct ids of ``points`` rows within ``radius`` of any ``centers`` row (a distance
    semi-join). No pair is ever materialised: near points are found first, then the ids
    standing on them."""
    near = (near_point_pairs(distinct_points(centers), distinct_points(points), radius)
            .select(F.col("px").alias("x"), F.col("py").alias("y")).distinct())
    return (_id_points(points, point_id, "id")
            .join(near, ["x", "y"], "left_semi").select("id").distinct())


def neighbor_lists(centers: DataFrame, points: DataFrame, radius: float = DEFAULT_RADIUS,
                   include_self: bool = True) -> DataFrame:
    """Per centre id, the ascending duplicate-free list of point ids within ``radius``.
    Centre ids near nothing give no row."""
    return (radius_join(centers, points, radius, include_self=include_self)
            .groupBy("activated_id")
            .agg(F.sort_array(F.collect_list("person_id")).alias("neighbor_ids")))


def neighbor_counts(people: DataFrame, flag: Column, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """For each distinct flagged row with coordinates, the number of ``people`` rows
    (repeats counted, the row itself included) within ``radius``: column ``n_contacts``.

    Counts are summed over point pairs, so a crowded point contributes one pair per
    neighbouring point, whatever its number of rows."""
    flagged = located(people.where(flag)).distinct()
    counts = point_counts(people)
    near = (near_point_pairs(distinct_points(flagged), counts, radius)
            .groupBy(F.col("cx").alias("x"), F.col("cy").alias("y"))
            .agg(F.sum("n").alias("n_contacts")))
    return flagged.join(near, ["x", "y"]).select(*people.columns, "n_contacts")


def flagged(df: DataFrame, column: str = "handshake", value: str = "yes") -> DataFrame:
    """Rows whose flag equals ``value`` exactly (case and spaces matter; null never does)."""
    return df.where(F.col(column) == F.lit(value))


def mark_members(df: DataFrame, members: DataFrame, key: str = "id", name: str = "activated",
                 yes: str = "yes", no: str = "no") -> DataFrame:
    """Append ``name`` = yes/no by whether the row's key occurs in ``members``. Rows are
    kept with their repeats; the member keys are reduced to distinct values first so the
    join cannot multiply rows."""
    keys = members.select(F.col(key).alias("_member_key")).distinct().withColumn("_is_member", F.lit(True))
    return (df.join(keys, F.col(key) == F.col("_member_key"), "left")
            .withColumn(name, F.when(F.col("_is_member"), F.lit(yes)).otherwise(F.lit(no)))
            .drop("_member_key", "_is_member"))
