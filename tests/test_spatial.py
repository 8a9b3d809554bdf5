"""Radius joins against brute force, with boundary, negative, null and repeated rows."""

import itertools

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from fieldwork.operators import spatial

P_SCHEMA = "id BIGINT, x INT, y INT"


def brute_pairs(centers, points, r=6):
    out = set()
    for (a, ax, ay), (b, bx, by) in itertools.product(centers, points):
        if None in (ax, ay, bx, by):
            continue
        if (ax - bx) ** 2 + (ay - by) ** 2 <= r * r:
            out.add((a, b))
    return out


def test_boundary_negative_null_and_repeats(spark):
    centers = [(1, 0, 0), (1, 0, 0), (2, -7, -7), (3, None, 5)]
    # (6, 0) is exactly at distance 6; (5, 4) is at sqrt(41) > 6; (-7, -1) is 6 from (-7, -7)
    points = [(10, 6, 0), (11, 5, 4), (12, -7, -1), (12, -7, -1), (13, 0, None), (1, 0, 0), (14, -13, -7)]
    c = spark.createDataFrame(centers, P_SCHEMA)
    p = spark.createDataFrame(points, P_SCHEMA)
    got = {tuple(r) for r in spatial.radius_join(c, p).collect()}
    assert got == brute_pairs(centers, points) == {(1, 10), (1, 1), (2, 12), (2, 14)}
    assert spatial.radius_join(c, p).count() == 4  # each pair once
    no_self = {tuple(r) for r in spatial.radius_join(c, p, include_self=False).collect()}
    assert (1, 1) not in no_self
    near = {r.id for r in spatial.near_any(p, c).collect()}
    assert near == {10, 12, 1, 14}


def test_far_coordinates_do_not_overflow(spark):
    big = 2_000_000_000
    c = spark.createDataFrame([(1, big, big)], P_SCHEMA)
    p = spark.createDataFrame([(2, big - 6, big), (3, -big, -big)], P_SCHEMA)
    assert {tuple(r) for r in spatial.radius_join(c, p).collect()} == {(1, 2)}


def test_neighbor_counts_count_rows_with_repeats(spark):
    people = spark.createDataFrame(
        [(1, 0, 0, "yes"), (1, 0, 0, "yes"), (2, 3, 4, "no"), (3, 100, 100, "yes"), (4, None, 1, "yes"),
         (5, 1, 1, "Yes")], "id BIGINT, x INT, y INT, handshake STRING")
    got = {(r.id, r.n_contacts) for r in spatial.neighbor_counts(people, F.col("handshake") == "yes").collect()}
    # the flagged row counts itself and its copy; (3,4) is at distance 5; 'Yes' is not flagged
    assert got == {(1, 4), (3, 1)}


def test_mark_members_keeps_repeats(spark):
    people = spark.createDataFrame([(1, 0, 0), (1, 0, 0), (2, 1, 1)], P_SCHEMA)
    members = spark.createDataFrame([(1, 5, 5), (1, 6, 6)], P_SCHEMA)
    got = sorted((r.id, r.activated) for r in spatial.mark_members(people, members).collect())
    assert got == [(1, "yes"), (1, "yes"), (2, "no")]


coords = st.one_of(st.none(), st.integers(-20, 40))
rows = st.lists(st.tuples(st.integers(1, 15), coords, coords), min_size=0, max_size=25)


@settings(max_examples=15, deadline=None)
@given(rows, rows)
def test_radius_join_equals_brute_force(spark, centers, points):
    c = spark.createDataFrame(centers, P_SCHEMA)
    p = spark.createDataFrame(points, P_SCHEMA)
    assert {tuple(r) for r in spatial.radius_join(c, p).collect()} == brute_pairs(centers, points)


flag_rows = st.lists(st.tuples(st.integers(1, 12), coords, coords, st.sampled_from(["yes", "no", "Yes", None])),
                     min_size=0, max_size=25)


@settings(max_examples=12, deadline=None)
@given(flag_rows, rows)
def test_counts_and_semi_join_equal_brute_force(spark, people, centers):
    p = spark.createDataFrame(people, "id BIGINT, x INT, y INT, handshake STRING")
    got = sorted(tuple(r) for r in spatial.neighbor_counts(p, F.col("handshake") == "yes").collect())
    want = sorted(
        (*f, sum(1 for q in people if None not in (q[1], q[2])
                 and (f[1] - q[1]) ** 2 + (f[2] - q[2]) ** 2 <= 36))
        for f in set(people) if f[3] == "yes" and None not in (f[1], f[2]))
    assert got == want
    c = spark.createDataFrame(centers, P_SCHEMA)
    near = {r.id for r in spatial.near_any(p.drop("handshake"), c).collect()}
    assert near == {b for _, b in brute_pairs(centers, [q[:3] for q in people])}
