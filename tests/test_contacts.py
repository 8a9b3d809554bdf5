"""Counts near people, crowded places and chains of transmission on small rows made for the tests."""

import datetime
import random

from fieldwork.operators import chains, crowds

POINTS = "id BIGINT, x INT, y INT"
START = datetime.datetime(2024, 3, 1)


def activation(person, x, y, hours):
    return person, x, y, START + datetime.timedelta(hours=hours)


def activations(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, x INT, y INT, activated_at TIMESTAMP")


def near(a, b):
    return None not in (*a[1:3], *b[1:3]) and (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= 36


def test_counts_of_ids_with_several_points(spark):
    draw = random.Random(5)
    some = lambda n: [(draw.randint(1, 30), draw.choice([None, *range(-15, 15)]), draw.randint(-15, 15)) for _ in range(n)]
    people, others = some(60), some(60)
    people += people[:5]
    want = {p[0]: len({o[0] for q in people if q[0] == p[0] for o in others if near(q, o)}) for p in people}
    got = crowds.near_id_counts(spark.createDataFrame(people, POINTS), spark.createDataFrame(others, POINTS))
    assert {r.id: r.n for r in got.collect()} == {k: n for k, n in want.items() if n}


def test_crowds_joined_by_a_chain_of_points_are_one_place(spark):
    crowd = lambda first, x, y, n=10: [(first + i, x, y) for i in range(n)]
    people = crowd(0, -3, -9) + crowd(100, 3, -9) + crowd(200, 9, -9) + crowd(300, 16, -9) + crowd(400, 90, 0, 9)
    people += people[:3] + [(500, None, 3)]
    active = activations(spark, [activation(0, 50, 50, 1), activation(0, 51, 50, 2), activation(305, None, None, 1)])
    got = crowds.crowded_places(spark.createDataFrame(people, POINTS), active)
    assert sorted(map(tuple, got.collect())) == [(-3, -9, 30, 1), (16, -9, 10, 1)]
    assert crowds.crowded_places(spark.createDataFrame([], POINTS), active).count() == 0


def test_long_chain_leads_back_to_its_start(spark):
    line = [activation(100 - k, 6 * k, 0, k) for k in range(20)]
    got = {r.id: r for r in chains.transmission_chains(activations(spark, line)).collect()}
    assert [got[100 - k].generation for k in range(20)] == list(range(20))
    assert {r.root_id for r in got.values()} == {100}
    assert [got[100 - k].n_infected for k in range(20)] == [1] * 19 + [0]


def test_source_is_the_latest_earlier_activation_nearby(spark):
    rows = [activation(1, 0, 0, 0), activation(5, 1, 0, 2), activation(4, 0, 1, 2), activation(9, 0, 0, 3),
            activation(9, 0, 0, 3), activation(1, 0, 0, 2.5),  # repeated, and activated again later
            activation(7, None, 0, 4), activation(8, 40, 40, 5),
            activation(6, 40, 46, 6), activation(6, 0, 5, 6)]  # at two points at once
    got = {r.id: (r.source_id, r.root_id, r.generation) for r in
           chains.transmission_chains(activations(spark, rows)).collect()}
    assert got == {1: (None, 1, 0), 5: (1, 1, 1), 4: (1, 1, 1), 9: (4, 1, 2), 7: (None, 7, 0),
                   8: (None, 8, 0), 6: (8, 8, 1)}
    assert chains.transmission_chains(activations(spark, [])).count() == 0
