"""Trust scores against the equation they solve, names taken from the directory, and chosen sort orders."""

import numpy as np

from tests.fixtures import D, graph
from vouchgraph import schema
from vouchgraph.operators import community, reports
from vouchgraph.plans.ingest import run_name_sync
from vouchgraph.sources.store import TableStore


def solve(n, edges):
    """The scores as the solution of a dense linear system."""
    given = np.bincount([a for a, _ in edges], minlength=n)
    m = np.full((n, n), 1 / n) * (given == 0)
    for a, b in edges:
        m[b, a] += 1 / given[a]
    return np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))


def test_trust_rounds_shuffle_only_what_receivers_get(spark, monkeypatch):
    plans, write = [], community.materialize_by

    def recorded(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *args)

    monkeypatch.setattr(community, "materialize_by", recorded)
    monkeypatch.setattr(community, "BUSY_GIVER", 1)  # members 1 and 2 give more
    pairs = [(1, 2), (1, 3), (1, 6), (2, 1), (2, 3), (3, 1), (6, 7)]
    users, _ = graph(spark)
    edges = spark.createDataFrame([(a, b, D(2020, 1, 1), None, False, i) for i, (a, b) in enumerate(pairs)], schema.CONFIRMATIONS)
    members = [1, 2, 3, 6, 7]
    want = solve(5, [(members.index(a), members.index(b)) for a, b in pairs])
    found = {r.user_id: r.score for r in community.trust_scores(users, edges).collect()}
    assert np.allclose([found[i] for i in members], want, rtol=1e-3)
    rounds = [plan for plan in plans if "sum(share" in plan]
    assert rounds and all(plan.count("Exchange hashpartitioning") == 1 for plan in rounds)


def test_trust_scores_solve_their_equation(spark):
    draw, n = np.random.default_rng(3), 60
    # Most members confirm member 0, who gives nothing; the last members have no edges.
    pairs = sorted({(int(a), int(b)) for a, b in draw.integers(1, 50, (120, 2)) if a != b} | {(a, 0) for a in range(1, 40)})
    users = spark.createDataFrame(
        [(i, str(i), None, None, None, None, False, False) for i in range(n)] + [(n, "h", None, None, None, None, True, False)],
        schema.USERS)
    edges = spark.createDataFrame(
        [(a, b, D(2020, 1, 1), None, False, i) for i, (a, b) in enumerate(pairs)]
        + [(0, 5, D(2020, 1, 1), None, True, 900), (n, 5, D(2020, 1, 1), None, False, 901), (5, 5, D(2020, 1, 1), None, False, 902)],
        schema.CONFIRMATIONS)
    rows = sorted(community.trust_scores(users, edges).collect())
    assert [r.user_id for r in rows] == list(range(n))
    np.testing.assert_allclose([r.score for r in rows], solve(n, pairs), rtol=1e-3)
    assert (rows[0].given, rows[0].received) == (0, 39)


def test_trust_scores_without_members(spark):
    users, edges = (spark.createDataFrame([], s) for s in (schema.USERS, schema.CONFIRMATIONS))
    assert community.trust_scores(users, edges).collect() == []


def test_name_sync_renames_and_keeps_conflicts(spark, tmp_dir):
    def member(i, name):
        return (i, name, None, D(2010, 1, 1), None, D(2010, 1, 1), False, False)

    store = TableStore(spark, tmp_dir, buckets=4)
    store.publish(replace={
        "users": spark.createDataFrame([member(1, "Ada"), member(2, "Bo"), member(3, "Cy"), member(4, "Dee"), member(5, "eli")],
                                       schema.USERS),
        # 1 takes 2's old name, 2 and 3 want the same name, 4 has no account, 5 only changes case.
        "accounts": spark.createDataFrame([(1, "bó "), (2, "Fay"), (3, "fay"), (5, "Eli")], schema.ACCOUNTS)})
    before = store.latest().number
    found = {r.user_id: r.status for r in run_name_sync(store).collect()}
    assert found == {1: "conflict", 2: "conflict", 3: "conflict", 5: "renamed"}
    assert store.latest().number == before + 1
    assert {r.user_id: r.user_name for r in store.read("users").collect()} == {
        1: "Ada", 2: "Bo", 3: "Cy", 4: "Dee", 5: "Eli"}
    assert {r.user_id for r in store.read("name_conflicts").collect()} == {1, 2, 3}


def test_report_sorted_by_chosen_columns(spark):
    users, edges = graph(spark)

    def names(*by):
        return [r.display_name for r in reports.sort_report(users, edges, by).orderBy("position").collect()]

    assert names(("display_name", True)) == ["Gus", "Fay", "Cy", "Bo", "Ada", "Ex-Teilnehmer"]
    assert names(("received_count", True), ("display_name", True)) == ["Ada", "Gus", "Cy", "Bo", "Fay", "Ex-Teilnehmer"]
