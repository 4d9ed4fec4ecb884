"""Suggested contacts against counting all pairs, with a member whom most others have met."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.fixtures import D
from vouchgraph import schema
from vouchgraph.operators.suggestions import suggest_contacts


def plain(members, edges, k):
    """edges: (giver, receiver) -> deleted."""
    contacts = {}
    for (a, b), deleted in edges.items():
        if a != b and not deleted and edges.get((b, a)) is False and {a, b} <= members:
            contacts.setdefault(a, set()).add(b)
    common = Counter()
    for others in contacts.values():
        for a, b in combinations(sorted(others), 2):
            if (a, b) not in edges and (b, a) not in edges:
                common[a, b] += 1
                common[b, a] += 1
    rows = []
    for a in members:
        best = sorted((-n, b) for (x, b), n in common.items() if x == a)[:k]
        rows += [(a, i, b, -n) for i, (n, b) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("busiest", [0, 1, 4, 12])
def test_suggestions_equal_counted_pairs(spark, busiest):
    draw = random.Random(busiest)
    users = [(i, str(i), None, None, None, None, i % 17 == 5, i % 23 == 7) for i in range(160)]
    pairs = [(draw.randrange(160), draw.randrange(160)) for _ in range(420)]
    pairs += [(0, i) for i in range(150)] + [(1, i) for i in range(20, 100)] + [(2, i) for i in range(90, 160, 2)]
    edges = {}
    for a, b in pairs:
        edges[a, b] = draw.random() < 0.05
        if draw.random() < 0.9:
            edges.setdefault((b, a), draw.random() < 0.05)
    table = spark.createDataFrame([(a, b, D(2020, 1, 1), None, d, i) for i, ((a, b), d) in enumerate(edges.items())], schema.CONFIRMATIONS)
    found = suggest_contacts(spark.createDataFrame(users, schema.USERS), table, k=5, busiest=busiest)
    assert sorted(map(tuple, found.collect())) == plain({u[0] for u in users if not u[6] and not u[7]}, edges, 5)


def test_suggestions_of_nothing(spark):
    users, edges = (spark.createDataFrame([], s) for s in (schema.USERS, schema.CONFIRMATIONS))
    assert suggest_contacts(users, edges).collect() == []
