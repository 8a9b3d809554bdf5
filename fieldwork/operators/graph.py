"""Graph algorithms over contact relations, as iterated DataFrame joins.

Contacts are found between *points*, not people: of all people at a point, only the one with the
smallest id is linked to neighbouring points, and the others to that one. This keeps the edge count
linear even when thousands of people share a venue, where listing all contacts would be quadratic.

Iterations cut their lineage with ``DataFrame.checkpoint()`` (the shared
``spark.checkpoint.dir``), so plans stay small and a lost executor only recomputes one
round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.geometry import grid_cell
from fieldwork.operators.spatial import DEFAULT_RADIUS, located, near_point_pairs


#: Side of the square, in radii, whose contacts are joined up in one task, and the most edges a task holds for it.
NEIGHBOURHOOD, EDGES_AT_ONCE = 128, 1_000_000

#: Up to so many ids or points are sent to every task rather than shuffled together with a large table.
FEW_ROWS = 1_000_000


def _computed(rows: DataFrame) -> DataFrame:
    """``rows``, computed once; joins broadcast them if they are few."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def point_node(x, y) -> Column:
    """A bijective, order-preserving 64-bit id for an (INT x, INT y) point:
    x * 2^32 + (y + 2^31)."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return F.shiftleft(xc.cast("bigint"), 32) + (yc.cast("bigint") + F.lit(1 << 31))


def id_points(people: DataFrame, id_col: str = "id") -> DataFrame:
    """Distinct (id, node) for rows with coordinates."""
    return (located(people).select(F.col(id_col).alias("id"), point_node("x", "y").alias("node"))
            .distinct())


def point_edges(people: DataFrame, radius: float = DEFAULT_RADIUS, id_col: str = "id") -> DataFrame:
    """Edges (src < dst) between ids that link the same people as all contacts would: everyone at a
    point is linked to the smallest id there, and the smallest ids of points within ``radius`` to each
    other. Rows without an id link nobody. Edges of one neighbourhood lie in one partition."""
    rows = located(people).select(F.col(id_col).alias("id"), "x", "y")
    points = rows.groupBy("x", "y").agg(F.min("id").alias("first"), F.max("id").alias("last")).checkpoint()
    shared = _computed(points.where(F.col("first") < F.col("last")).drop("last"))
    same_point = (rows.join(shared, ["x", "y"]).where(F.col("first") < F.col("id"))
                  .select(F.col("first").alias("src"), F.col("id").alias("dst")))
    near = (near_point_pairs(points.select("x", "y", F.col("first").alias("src")),
                             points.select("x", "y", F.col("first").alias("dst")), radius)
            .where(F.col("src") < F.col("dst"))
            .repartition(grid_cell("cx", NEIGHBOURHOOD * radius), grid_cell("cy", NEIGHBOURHOOD * radius)))
    return near.select("src", "dst").unionByName(same_point)


def _local_stars(edges: DataFrame) -> DataFrame:
    """Edges that connect the same nodes as ``edges`` do, without a shuffle: what is connected within a
    partition becomes a star around its smallest node."""
    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= EDGES_AT_ONCE:
                yield star(pa.Table.from_batches(held))
                held, n = [], 0
        if n:
            yield star(pa.Table.from_batches(held))

    def star(part: pa.Table) -> pa.RecordBatch:
        ends = np.concatenate([part.column(c).to_numpy() for c in ("src", "dst")])
        nodes, places = np.unique(ends, return_inverse=True)
        a, b = places.reshape(2, -1)
        root = np.arange(len(nodes))
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low < high
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root = root[root]
        leaf = np.flatnonzero(root != np.arange(len(nodes)))
        kind = part.schema.field("src").type
        return pa.RecordBatch.from_arrays([pa.array(nodes[root[leaf]], kind), pa.array(nodes[leaf], kind)], ["src", "dst"])

    kind = edges.schema["src"].dataType.simpleString()
    return edges.mapInArrow(stars, f"src {kind}, dst {kind}")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    # checkpointed, so that adaptive execution can split the rows of a centre with many links
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    # duplicates are harmless here: Small-Star takes minima and de-duplicates its output
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.least("v", "m").alias("src"), F.greatest("v", "m").alias("dst"))
            .where(F.col("src") != F.col("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    # orient every edge from the larger node u to the smaller node v
    d = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    m = d.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    j = d.join(m, "u")
    moved = j.select(F.least("v", "m").alias("src"), F.greatest("v", "m").alias("dst"))
    hub = m.select(F.col("m").alias("src"), F.col("u").alias("dst"))
    return moved.unionByName(hub).where(F.col("src") != F.col("dst")).distinct()


def _tangled(edges: DataFrame) -> DataFrame:
    """Nodes (n) at which stars touch: those with several sources, and sources that are also
    destinations (edges have src < dst)."""
    ends = (edges.select(F.col("src").alias("n"), F.lit(1).alias("s"), F.lit(0).alias("d"))
            .unionByName(edges.select(F.col("dst").alias("n"), F.lit(0).alias("s"), F.lit(1).alias("d"))))
    return (ends.groupBy("n").agg(F.max("s").alias("s"), F.sum("d").alias("d"))
            .where(((F.col("s") == 1) & (F.col("d") > 0)) | (F.col("d") > 1)).select("n"))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node. Then a further
    Large-Star/Small-Star round would change nothing."""
    return _tangled(edges).limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, component), where component is
    the smallest node of its component.

    Alternates Large-Star and Small-Star (Kiveris et al., "Connected Components in
    MapReduce and Beyond", SoCC 2014) until every component is a star; this converges in
    O(log^2 n) rounds, each a few shuffles of the edge list, instead of one round per unit
    of graph diameter as label propagation needs."""
    current = edges.select("src", "dst").checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    # converged: each component is a star around its smallest node
    both = current.select(F.col("src").alias("node"), F.col("src").alias("c")).unionByName(
        current.select(F.col("dst").alias("node"), F.col("src").alias("c")))
    return both.groupBy("node").agg(F.min("c").alias("component"))


def people_clusters(people: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """(id, cluster_id, cluster_size): every distinct id with the smallest id it is linked to by a
    chain of contacts. Ids without coordinates form clusters of one.

    Most clusters are complete once each neighbourhood has been joined up by itself. Only those that
    reach further go through the rounds of :func:`connected_components`."""
    links = _local_stars(point_edges(people, radius)).checkpoint()
    tangled = _computed(_tangled(links))
    reaching = _computed(links.join(tangled.withColumnRenamed("n", "dst"), "dst", "left_semi").select("src")
                         .unionAll(tangled.select(F.col("n").alias("src"))).distinct())
    joined = connected_components(links.join(reaching, "src", "left_semi"))
    members = (links.join(reaching, "src", "left_anti").select(F.col("dst").alias("id"), F.col("src").alias("cluster_id"))
               .unionAll(joined.where("node > component").select("node", "component"))
               .checkpoint())  # so that adaptive execution can split a large cluster
    sizes = members.groupBy("cluster_id").agg((F.count(F.lit(1)) + 1).alias("cluster_size")).checkpoint()
    linked = (members.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")
              .unionAll(sizes.select("cluster_id", "cluster_id", "cluster_size")))
    return (people.select("id").distinct().join(linked, "id", "left")
            .select("id", F.coalesce("cluster_id", "id").alias("cluster_id"),
                    F.coalesce("cluster_size", F.lit(1).cast("bigint")).alias("cluster_size")))


def bfs_hops(start_ids: DataFrame, people: DataFrame, radius: float = DEFAULT_RADIUS,
             id_col: str = "id", max_hops: int | None = None) -> DataFrame:
    """Fewest contact hops (id, hop) from the ids in ``start_ids`` (hop 1) through the
    relation "some row of one id is within ``radius`` of some row of the other".

    Breadth-first: each round maps the frontier's ids to points, steps to neighbouring
    points over a precomputed point adjacency, maps back to ids and removes ids already
    reached. Being near is mutual, so those can only be in the last two levels and earlier
    ones are not read again. Once few people are newly reached, a round shuffles only them and
    not the tables of people and points."""
    ip = id_points(people, id_col).checkpoint()
    pts = located(people).select("x", "y").distinct()
    adjacency = (near_point_pairs(pts, pts, radius)
                 .select(point_node("cx", "cy").alias("node"), point_node("px", "py").alias("next"))
                 .where(F.col("node") != F.col("next")).checkpoint())
    frontier = _computed(start_ids.select(F.col(id_col).alias("id")).distinct())
    levels = [frontier.withColumn("hop", F.lit(1))]
    hop = 1
    while max_hops is None or hop < max_hops:
        hop += 1
        reached = _union_all(levels[-2:]).select("id")
        nodes = _computed(ip.join(frontier, "id").select("node").distinct())
        nxt_nodes = _computed(adjacency.join(nodes, "node").select(F.col("next").alias("node")).unionByName(nodes).distinct())
        frontier = _computed(ip.join(nxt_nodes, "node").select("id").join(reached, "id", "left_anti").distinct())
        if frontier.isEmpty():
            break
        levels.append(frontier.withColumn("hop", F.lit(hop)))
    reached = _union_all(levels)
    return reached.select("id", F.col("hop").cast("int").alias("hop"))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
