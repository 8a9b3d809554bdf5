"""Connected components and hop distances against a Python union-find and BFS."""

import collections
import random

from fieldwork.operators import graph, spatial
from fieldwork.plans import proximity
from fieldwork.sources import read_table


def python_components(rows, r=6):
    pts = [(i, x, y) for i, x, y in rows if x is not None and y is not None]
    parent = {i: i for i, _, _ in rows}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    for (a, ax, ay) in pts:
        for (b, bx, by) in pts:
            if (ax - bx) ** 2 + (ay - by) ** 2 <= r * r:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(set)
    for i in parent:
        groups[find(i)].add(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_chain_components_and_hops(spark):
    # a chain 1-2-3-4 of contacts 5 apart, an isolated 5, person 6 without coordinates, and
    # person 7 seen at two places, linking 4 to 8
    rows = [(1, 0, 0), (2, 5, 0), (3, 10, 0), (4, 15, 0), (5, 100, 100), (6, None, None),
            (7, 20, 0), (7, 50, 50), (8, 55, 50), (2, 5, 0)]
    people = spark.createDataFrame(rows, "id BIGINT, x INT, y INT")
    edges = graph.point_edges(people)
    comp = graph.connected_components(edges)
    assert comp.select("component").distinct().count() == 1  # (100, 100) has no edge
    want = python_components(rows)
    assert want[8] == (1, 6)
    start = spark.createDataFrame([(1,)], "id BIGINT")
    hops = {r.id: r.hop for r in graph.bfs_hops(start, people).collect()}
    assert hops == {1: 1, 2: 2, 3: 3, 4: 4, 7: 5, 8: 6}


def test_clusters_within_a_neighbourhood_need_no_rounds(spark, monkeypatch):
    rounds, components = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda edges: rounds.append(edges.count()) or components(edges))
    rows = [(9 - i, 5 * i, 0) for i in range(8)] + [(20, 100, 100), (21, 103, 100), (30, None, 1)]
    got = graph.people_clusters(spark.createDataFrame(rows, "id BIGINT, x INT, y INT"))
    assert {r.id: (r.cluster_id, r.cluster_size) for r in got.collect()} == python_components(rows)
    assert rounds == [0]


def test_clusters_across_neighbourhoods(spark, monkeypatch):
    monkeypatch.setattr(graph, "NEIGHBOURHOOD", 1)
    monkeypatch.setattr(graph, "EDGES_AT_ONCE", 1)
    monkeypatch.setattr(graph, "FEW_ROWS", 0)
    rng = random.Random(3)
    rows = [(rng.randrange(150), rng.randrange(-90, 90), rng.randrange(-90, 90)) for _ in range(160)] + [(i, 7, 7) for i in range(140, 160)]
    got = graph.people_clusters(spark.createDataFrame(rows, "id BIGINT, x INT, y INT"))
    assert {r.id: (r.cluster_id, r.cluster_size) for r in got.collect()} == python_components(rows)


def test_contact_clusters_at_scale(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in read_table(spark, d, "persons").select("id", "x", "y").collect()]
    want = python_components(rows)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in proximity.contact_clusters(spark, d).collect()}
    assert got == want


def test_hops_start_from_direct_contacts(spark, data_root):
    d = f"{data_root}/sf0.001"
    hops = proximity.contact_hop_distance(spark, d)
    direct = spatial.near_any(read_table(spark, d, "persons"), read_table(spark, d, "activations"))
    assert {r.id for r in hops.where("hop = 1").collect()} == {r.id for r in direct.collect()}
    assert hops.groupBy("id").count().where("count > 1").count() == 0
