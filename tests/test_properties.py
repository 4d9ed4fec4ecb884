"""Laws that hold on any tables, checked on the test tables."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import duck
from vouchgraph.operators import approximate, degrees, edges, graph, timeseries
from vouchgraph.sources import load_graph, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    folder = data_dir(request.param)
    g = load_graph(spark, folder)
    return folder, g.users, g.confirmations


def test_degrees_sum_to_edges(tables):
    _, users, conf = tables
    ids = users.select("user_id")
    given = degrees.given_count(users, conf).agg(F.sum("given_all")).first()[0]
    received = degrees.received_count(users, conf).agg(F.sum("received_all")).first()[0]
    assert given == conf.join(ids.withColumnRenamed("user_id", "giver_id"), "giver_id", "left_semi").count()
    assert received == conf.join(ids.withColumnRenamed("user_id", "receiver_id"), "receiver_id", "left_semi").count()


def test_reciprocity_is_symmetric(tables):
    _, users, conf = tables
    flagged = degrees.with_reciprocity(conf).where("reciprocated AND giver_id <> receiver_id")
    reversed_ = flagged.select(F.col("receiver_id").alias("giver_id"), F.col("giver_id").alias("receiver_id"))
    assert reversed_.exceptAll(flagged.select("giver_id", "receiver_id")).isEmpty()
    assert flagged.count() % 2 == 0


def test_feed_pages_concatenate_to_the_feed(tables, spark):
    _, users, conf = tables
    feed = edges.recent_confirmations(users, conf, count=50)
    n = feed.count()
    assert sorted(r.position for r in feed.select("position").collect()) == list(range(1, n + 1))
    page3 = [tuple(r) for r in edges.feed_page(users, conf, page=3, count=50).collect()]
    from_feed = [tuple(r) for r in feed.where("page = 3").orderBy("position")
                 .select("giver_name", "receiver_name", "comment", "is_deleted", "confirmed_at").collect()]
    assert page3 == from_feed


def test_months_add_up_to_years_and_total(tables, spark):
    _, users, conf = tables
    series = timeseries.monthly_series(spark, users, conf)
    totals = timeseries.yearly_totals(series)
    per_series = {r.series: r.total for r in totals.where("year IS NULL").collect()}
    years = {r.series: r.s for r in totals.where("year IS NOT NULL").groupBy("series")
             .agg(F.sum("total").alias("s")).collect()}
    assert per_series == years
    visible = degrees.overview(users, conf).first().confirmations
    assert per_series["confirmations"] == visible


def test_components_are_closed_under_links(tables):
    _, users, conf = tables
    comps = graph.mutual_components(users, conf)
    links = graph.mutual_links(users, conf)
    labelled = (links.join(comps.select(F.col("user_id").alias("u"), F.col("component_id").alias("cu")), "u")
                .join(comps.select(F.col("user_id").alias("v"), F.col("component_id").alias("cv")), "v"))
    assert labelled.where("cu <> cv").isEmpty()
    assert comps.where("component_id > user_id").isEmpty()
    sizes = comps.groupBy("component_id").agg(F.count("*").alias("n"), F.max("component_size").alias("s"))
    assert sizes.where("n <> s").isEmpty()
    # Union-find over the collected links gives the same grouping.
    parent = {r.user_id: r.user_id for r in comps.select("user_id").collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in links.collect():
        a, b = find(r.u), find(r.v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    assert {r.user_id: r.component_id for r in comps.collect()} == {k: find(k) for k in parent}


def test_hops_match_a_plain_breadth_first_search(tables):
    folder, users, conf = tables
    got = {r.user_id: r.hops for r in graph.confirmation_hops(users, conf).collect()}
    con = duck(folder)
    members = {r[0] for r in con.sql("SELECT user_id FROM users").fetchall()}
    rev = {}
    for g, r in con.sql("SELECT giver_id, receiver_id FROM confirmations WHERE NOT is_deleted").fetchall():
        if g in members and r in members and g != r:
            rev.setdefault(r, set()).add(g)
    seed = min(got, key=lambda k: got[k])
    dist, frontier = {seed: 0}, [seed]
    while frontier:
        nxt = []
        for n in frontier:
            for m in rev.get(n, ()):
                if m not in dist:
                    dist[m] = dist[n] + 1
                    nxt.append(m)
        frontier = nxt
    assert got == dist


def test_approximate_figures_are_within_tolerance(tables):
    folder, users, conf = tables
    con = duck(folder)
    exact = dict(con.sql("""
        SELECT strftime(c.confirmed_at, '%Y-%m'), count(DISTINCT c.giver_id) FROM confirmations c
        JOIN users g ON g.user_id = c.giver_id AND NOT g.is_hidden
        JOIN users r ON r.user_id = c.receiver_id AND NOT r.is_hidden
        WHERE NOT c.is_deleted GROUP BY 1""").fetchall())
    est = {r.year_month: r.givers for r in approximate.approx_distinct_givers_by_month(users, conf).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    degs = sorted(v for (v,) in con.sql("""
        SELECT coalesce(d, 0) FROM users u LEFT JOIN (SELECT receiver_id, count(*) d FROM confirmations
        WHERE NOT is_deleted GROUP BY 1) x ON x.receiver_id = u.user_id""").fetchall())
    n = len(degs)
    for r in approximate.approx_degree_quantiles(users, conf).collect():
        lo = sum(1 for d in degs if d < r.value)
        hi = sum(1 for d in degs if d <= r.value)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_top_receivers_are_the_heaviest(tables, spark):
    folder, users, conf = tables
    events = read_table(spark, folder, "confirmation_events")
    con = duck(folder)
    exact = con.sql("""SELECT receiver_id, count(*) FROM (SELECT DISTINCT seq, receiver_id FROM confirmation_events)
                       GROUP BY 1 ORDER BY 2 DESC, 1""").fetchall()
    got = approximate.top_receivers(events, 10).collect()
    kth = exact[9][1]
    counts = dict(exact)
    assert len(got) == 10
    assert all(counts[r.receiver_id] >= kth and abs(r.events - counts[r.receiver_id]) <= 0.01 * counts[r.receiver_id]
               for r in got)
    total = sum(c for _, c in exact)
    assert all(rid in {r.receiver_id for r in got} for rid, c in exact if c >= total / 10)
