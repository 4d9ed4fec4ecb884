"""Hand-made cases with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import AS_OF, START, D, graph
from vouchgraph import schema
from vouchgraph.operators import degrees, edges, ingest, timeseries


@pytest.fixture(scope="module")
def g(spark):
    return graph(spark)


def test_replay_verification_follows_arrival_order(g):
    users, conf = g
    got = {r.user_id: (r.verified_at, r.updated_at) for r in ingest.replay_verification(users, conf).collect()}
    assert got[1] == (D(2008, 4, 1, 9), D(2008, 6, 14, 18))
    # Gus's third edge by arrival is the back-dated self-confirmation.
    assert got[7] == (D(2008, 4, 11, 7), D(2008, 4, 11, 7))
    assert all(v[0] is None for k, v in got.items() if k not in (1, 7))


def test_confirmation_count_switches(g):
    users, conf = g
    got = {(r.count_deleted, r.count_hidden): r.n for r in degrees.confirmation_count(users, conf).collect()}
    assert got[(True, True)] == 9
    assert got[(False, True)] == 8
    assert got[(False, False)] == 6


def test_user_directory_without_hidden(g):
    users, conf = g
    rows = degrees.user_directory(users, conf).collect()
    assert [(r.user_name, r.given_count, r.received_count) for r in rows] == [
        ("Ada", 2, 3), ("Bo", 2, 1), ("Cy", 1, 1), ("Fay", 0, 0), ("Gus", 1, 2)]


def test_roster_and_newcomers(g):
    users, conf = g
    assert [(r.user_name, r.received) for r in degrees.user_roster(users, conf).collect()] == [
        ("Ada", 3), ("Bo", 1), ("Cy", 1), ("Fay", 0), ("Gus", 3)]
    # Cy joined exactly three months before as_of: the bound is strict.
    assert [(r.user_name, r.received) for r in degrees.newcomers(users, conf, AS_OF).collect()] == [
        ("Gus", 3), ("Fay", 0)]


def test_given_and_received_lists_for_ada(g):
    users, conf = g
    given = [r for r in edges.confirmations_given(users, conf).collect() if r.giver_id == 1]
    assert [(r.receiver_name, r.reciprocated) for r in given] == [("Cy", True), ("Bo", True)]
    received = [r for r in edges.confirmations_received(users, conf).collect() if r.receiver_id == 1]
    assert [(r.giver_name, r.is_deleted, r.reciprocated) for r in received] == [
        ("Eli", False, False), ("Cy", True, True), ("Bo", False, True)]


def test_feed_order_and_pages(g):
    users, conf = g
    feed = edges.recent_confirmations(users, conf, count=4).orderBy("position").collect()
    by_time = [(r.giver_name, r.receiver_name) for r in feed]
    assert by_time == [("Eli", "Ada"), ("Bo", "Gus"), ("Gus", "Gus"), ("Ada", "Cy"), ("Ada", "Bo"), ("Bo", "Ada")]
    assert [r.position for r in feed] == [1, 2, 3, 4, 5, 6]
    assert [r.page for r in feed] == [1, 1, 1, 1, 2, 2]
    page2 = edges.feed_page(users, conf, page=2, count=4).collect()
    assert [(r.giver_name, r.receiver_name) for r in page2] == [("Ada", "Bo"), ("Bo", "Ada")]
    with pytest.raises(ValueError):
        edges.feed_page(users, conf, page=0)


def test_digest_bounds_are_strict(g):
    users, conf = g
    rows = edges.daily_digest(users, conf, AS_OF).collect()
    assert [(r.receiver_name, r.giver_name) for r in rows] == [("Ada", "Eli")]


def test_monthly_series_fills_gaps(spark, g):
    users, conf = g
    months = {r.year_month: r.n for r in timeseries.confirmations_by_month(users, conf).collect()}
    assert months == {"2008-02": 2, "2008-04": 2, "2008-06": 2}
    series = timeseries.monthly_series(spark, users, conf, AS_OF)
    conf_series = {r.year_month: r.total for r in series.where("series = 'confirmations'").collect()}
    assert conf_series == {"2008-02": 2, "2008-03": 0, "2008-04": 2, "2008-05": 0, "2008-06": 2}
    user_series = {r.year_month: (r.grp0, r.grp1) for r in series.where("series = 'users'").collect()}
    assert user_series == {"2008-02": (1, 1), "2008-03": (1, 0), "2008-04": (0, 1), "2008-05": (0, 0),
                           "2008-06": (1, 0)}
    totals = {(r.series, r.year): r.total for r in timeseries.yearly_totals(series).collect()}
    assert totals[("confirmations", 2008)] == totals[("confirmations", None)] == 6


def test_per_day_average(g):
    users, conf = g
    row = degrees.overview(users, conf, AS_OF, START).first()
    assert (row.confirmations, row.days, row.per_day, row.per_day_shown) == (6, 128, 0.047, 0)
    same_day = degrees.overview(users, conf, dt.datetime(2008, 2, 8, 12), START).first()
    assert same_day.days == 0 and same_day.per_day is None


def test_empty_tables(spark):
    users = spark.createDataFrame([], schema.USERS)
    conf = spark.createDataFrame([], schema.CONFIRMATIONS)
    assert {r.n for r in degrees.user_count(users).collect()} == {0}
    assert [tuple(r) for r in degrees.graph_summary(users, conf).collect()] == [(0,) * 11]
    assert degrees.user_directory(users, conf).count() == 0
    assert timeseries.monthly_series(spark, users, conf, "2007-01-01 00:00:00").count() == 0


def test_null_join_time_is_kept_by_month_count_but_not_on_the_spine(spark):
    users = spark.createDataFrame(
        [(1, "A", None, None, None, None, False, False), (2, "B", None, D(2008, 3, 1), None, None, False, False)],
        schema.USERS)
    by_month = {(r.year_month, r.grp): r.n for r in timeseries.users_by_month(users).collect()}
    assert by_month == {(None, 0): 1, ("2008-03", 0): 1}
    conf = spark.createDataFrame([], schema.CONFIRMATIONS)
    series = timeseries.monthly_series(spark, users, conf, "2008-04-01 00:00:00").where("series = 'users'")
    assert series.agg(F.sum("total")).first()[0] == 1


def test_mask_and_links(spark, g):
    users, conf = g
    masked = {r.user_id: r.display_name for r in edges.mask_hidden(users).collect()}
    assert masked[4] == "Ex-Teilnehmer" and masked[5] == "Eli"
    html = {r.receiver_id: r.comment_html for r in edges.format_feed(conf, "https://w/").collect()
            if r.giver_id == 1 and r.receiver_id == 3}
    assert html[3] == '<a href="https://w/A]] and [[B">[[A]] and [[B]]</a>'
