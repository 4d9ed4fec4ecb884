"""Lost verifications, double accounts and degrees of separation against plain loops over small graphs."""

import random
from itertools import combinations

import pytest

from tests.fixtures import D
from vouchgraph import schema
from vouchgraph.operators.accounts import ban_fallout, double_accounts


def tables(spark, users, edges):
    """users: id -> (verified, hidden, banned); edges: (giver, receiver) -> deleted. Made up for the tests."""
    time = D(2020, 1, 1)
    rows = [(i, str(i), None, None, time if v else None, None, h, b) for i, (v, h, b) in users.items()]
    given = [(a, b, time, None, deleted, n) for n, ((a, b), deleted) in enumerate(edges.items())]
    return spark.createDataFrame(rows, schema.USERS), spark.createDataFrame(given, schema.CONFIRMATIONS)


def random_graph(seed, size=120, count=700):
    draw = random.Random(seed)
    users = {i: (draw.random() < 0.7, draw.random() < 0.1, draw.random() < 0.1) for i in range(size)}
    edges = {(draw.randrange(size + 5), draw.randrange(size + 5)): draw.random() < 0.1 for _ in range(count)}
    edges |= {(i, 0): False for i in range(0, size, 2)}  # one whom half of all confirmed
    return users, edges


def plain_fallout(users, edges, threshold):
    received = {u: [a for a, b in edges if b == u] for u in users}
    at_stake = [u for u, (v, _, banned) in users.items() if v and not banned and len(received[u]) >= threshold]
    void, lost, number = {u for u in users if users[u][2]}, {}, 0
    while True:
        number += 1
        now = [u for u in at_stake if u not in lost and sum(a not in void for a in received[u]) < threshold]
        if not now:
            return sorted((u, n, len(received[u]), sum(a not in void for a in received[u])) for u, n in lost.items())
        lost |= dict.fromkeys(now, number)
        void |= set(now)


@pytest.mark.parametrize("seed, count", [(1, 350), (2, 450), (3, 700)])
def test_fallout_equals_plain_rounds(spark, seed, count):
    users, edges = random_graph(seed, count=count)
    want = plain_fallout(users, edges, 3)
    assert want
    assert sorted(map(tuple, ban_fallout(*tables(spark, users, edges)).collect())) == want


def test_fallout_passes_along_a_chain(spark):
    users = {i: (True, False, i == 0) for i in range(7)} | {8: (False, False, False), 9: (False, True, False)}
    edges = {(i, i + 1): False for i in range(6)} | {(g, i): g == 9 for g in (8, 9) for i in range(1, 7)}
    found = ban_fallout(*tables(spark, users, edges)).orderBy("user_id").collect()
    assert [tuple(r) for r in found] == [(i, i, 3, 2) for i in range(1, 7)]


def plain_doubles(users, edges, min_common, min_similarity):
    circles = {u: {b for (a, b), deleted in edges.items() if a == u != b and not deleted} for u in users}
    rows = []
    for a, b in combinations(sorted(users), 2):
        common, either = len(circles[a] & circles[b]), len(circles[a] | circles[b])
        if common >= min_common and common / either >= min_similarity:
            rows.append((a, b, common, common / either, len(circles[a]), len(circles[b])))
    return rows


@pytest.mark.parametrize("min_common, min_similarity", [(3, 0.5), (1, 0.1), (2, 0.3), (1, 0.0), (4, 1.0)])
def test_doubles_equal_all_pairs(spark, min_common, min_similarity):
    users, edges = random_graph(5, size=70, count=260)
    draw = random.Random(6)
    for i in range(20, 40):  # some confirm nearly the same members as others
        edges |= {(i + 20, b): deleted for (a, b), deleted in list(edges.items()) if a == i and draw.random() < 0.9}
        edges |= {(i, b): False for b in range(5)}
    edges = {(a, b): d for (a, b), d in edges.items() if a < 68} | {(a, b): False for a in (68, 69) for b in range(5)}
    found = double_accounts(*tables(spark, users, edges), min_common, min_similarity)
    want = plain_doubles(users, edges, min_common, min_similarity)
    assert want
    assert sorted(map(tuple, found.collect())) == want


def plain_separation(users, edges):
    members = {u for u, (_, hidden, banned) in users.items() if not hidden and not banned}
    near = {u: set() for u in members}
    for (a, b), deleted in edges.items():
        if a != b and not deleted and {a, b} <= members:
            near[a].add(b)
            near[b].add(a)
    within, totals = {u: {u} for u in members}, []
    while True:
        within = {u: s.union(*(near[v] for v in s)) for u, s in within.items()}
        pairs = sum(len(s) - 1 for s in within.values()) // 2
        if totals[-1:] == [pairs] or not pairs:
            return totals
        totals.append(pairs)
