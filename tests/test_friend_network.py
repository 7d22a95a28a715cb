"""Influence and circles of friend graphs against dense and brute-force solutions."""

import random

import numpy as np
import pytest

from millrace.operators import circles as circles_module
from millrace.operators import influence as influence_module
from millrace.operators.circles import circles
from millrace.operators.influence import influence
from millrace.plans import friends
from millrace.runtime import materialize
from tests.conftest import data_root


def edge_table(spark, pairs):
    return spark.createDataFrame(sorted(set(pairs)), "person string, friend string")


def dense_influence(pairs):
    pairs = {(a, b) for a, b in pairs if a != b}
    people = sorted({p for pair in pairs for p in pair})
    at, n = {p: i for i, p in enumerate(people)}, len(people)
    matrix = np.zeros((n, n))
    for a, b in pairs:
        matrix[at[b], at[a]] = 1
    listed_by, listed = matrix.sum(axis=1), matrix.sum(axis=0)
    spread = np.where(listed > 0, matrix / np.maximum(listed, 1), 1 / n)
    solution = np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))
    return {p: (int(listed_by[i]), solution[i]) for p, i in at.items()}


def brute_circles(pairs):
    people = {p for pair in pairs for p in pair}
    reach = {p: {p} for p in people}
    for start in people:
        todo = [start]
        while todo:
            here = todo.pop()
            for a, b in pairs:
                if a == here and b not in reach[start]:
                    reach[start].add(b)
                    todo.append(b)
    circle = {p: sorted(q for q in reach[p] if p in reach[q]) for p in people}
    return {p: (members[0], len(members)) for p, members in circle.items()}


def random_pairs(seed, people, edges):
    chance = random.Random(seed)
    names = [chance.choice(["é", "m", "star_", "Z"]) + str(i) for i in range(people)]
    return [(chance.choice(names), chance.choice(names)) for _ in range(edges)]


def check_influence(found, pairs):
    want, got = dense_influence(pairs), {r.person: r for r in found.collect()}
    assert got.keys() == want.keys()
    for person, (listed_by, exact) in want.items():
        assert got[person].listed_by == listed_by
        assert got[person].influence == pytest.approx(exact, rel=0.01)
    assert sum(r.influence for r in got.values()) == pytest.approx(1)


@pytest.mark.parametrize("pairs", [
    random_pairs(1, 60, 90), random_pairs(2, 30, 300),
    [("a", "b"), ("b", "a"), ("c", "a"), ("d", "d")],  # a trap that keeps its influence
])
def test_influence_equals_the_dense_solution(spark, pairs):
    check_influence(influence(edge_table(spark, pairs)), pairs)


def test_more_people_take_no_more_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(influence_module, "materialize", lambda df, name: stored.append(name) or materialize(df, name))
    pairs, used = random_pairs(1, 60, 400), []
    for copies in (1, 300):
        stored.clear()
        influence(edge_table(spark, [(f"{i}{a}", f"{i}{b}") for i in range(copies) for a, b in pairs]))
        used.append(len(stored))
    assert used[1] == used[0]


def test_circles_send_no_tables_through_the_driver_in_each_step(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 3)], "a long, b long")
    assert "Broadcast" not in circles_module._inner(links)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_friend_lists(spark, folder):
    tables = f"{data_root()}/{folder}"
    pairs = [tuple(r) for r in friends.friend_edges(spark, tables).collect()]
    check_influence(friends.friend_influence(spark, tables), pairs)
    # The circle of each first name: whom it reaches and who reaches it.
    followers, followed = {}, {}
    for a, b in pairs:
        followed.setdefault(a, []).append(b)
        followers.setdefault(b, []).append(a)

    def reach(start, links):
        seen, todo = {start}, [start]
        while todo:
            for other in links.get(todo.pop(), []):
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return seen

    want, left = {}, {p for pair in pairs for p in pair}
    for person in sorted(left):
        if person not in want:
            members = reach(person, followed) & reach(person, followers)
            want.update({p: (person, len(members)) for p in members})
    assert {r.person: (r.circle, r.size) for r in friends.friend_circles(spark, tables).collect()} == want


@pytest.mark.parametrize("pairs", [
    random_pairs(3, 80, 100), random_pairs(4, 40, 60), [("a", "a")], [("a", "b")],
    [(f"p{i}", f"p{i + 1}") for i in range(150)],  # a long chain
    [(f"p{i * 7 % 211}", f"p{(i + 1) * 7 % 211}") for i in range(211)] + [("p0", "x"), ("y", "p5")],  # a long ring
], ids=["sparse", "small", "self", "pair", "chain", "ring"])
def test_circles_equal_brute_force(spark, pairs):
    assert {r.person: (r.circle, r.size) for r in circles(edge_table(spark, pairs)).collect()} == brute_circles(pairs)


def test_no_edges(spark):
    edges = edge_table(spark, [("a", "b")]).limit(0)
    assert influence(edges).count() == circles(edges).count() == 0
