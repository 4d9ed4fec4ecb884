"""Restoring snapshots and keeping the members' history (all rows are made up for the tests)."""

import datetime as dt

import pytest

from tests.fixtures import D, confirmation_rows, graph, users_rows, write_tables
from vouchgraph import schema
from vouchgraph.operators.timeseries import confirmations_by_month
from vouchgraph.plans.ingest import run_confirmation_ingest
from vouchgraph.plans.recovery import HISTORY, daily_history, extend_member_history, restore_from_catalog, run_restore
from vouchgraph.sources.snapshots import SnapshotCatalog
from vouchgraph.sources.store import TableStore, store_from_folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def store(spark, tmp_dir):
    users, confirmations = graph(spark)
    write_tables(spark, f"{tmp_dir}/tables", {"users": users, "confirmations": confirmations})
    return store_from_folder(spark, f"{tmp_dir}/store", f"{tmp_dir}/tables", ["users", "confirmations"])


def test_restore_sets_broken_rows_aside_and_replaces_the_rest(spark, store):
    member = (None, None, None, None, False, False)
    users = [(1, "Ada ", " x ", *member[1:]), (10, "ÀDA", *member), (11, "Zoë  ", *member), (12, " Ada", *member), (9, "zoe", *member)]
    edges = [(1, 12), (12, 1), (10, 1), (1, 11), (9, 9), (9, 77), (10, 78)]
    given = [(a, b, D(2020, 1, 1), " [[A]] ", n == 1, n) for n, (a, b) in enumerate(edges)]
    snapshot = spark.createDataFrame(users, schema.USERS), spark.createDataFrame(given, schema.CONFIRMATIONS)
    for _ in range(2):
        number = store.latest().number
        assert rows(run_restore(store, *snapshot)) == [("confirmations", 3, 4), ("users", 3, 2)]
        assert store.latest().number == number + 1
        assert rows(store.read("users")) == sorted((u for u in users if u[0] in (1, 9, 12)), key=repr)
        assert rows(store.read("confirmations")) == given[:2] + given[4:5]
        assert {(r.user_id, r.reason) for r in store.read("users_set_aside").collect()} == {(10, "name_taken"), (11, "name_taken")}
        assert {(r.seq, r.reason) for r in store.read("confirmations_set_aside").collect()} == {
            (2, "unknown_giver"), (3, "unknown_receiver"), (5, "unknown_receiver"), (6, "unknown_giver")}
        assert rows(store.read("monthly_stats")) == rows(confirmations_by_month(store.read("users"), store.read("confirmations")))


def test_events_after_the_snapshot_can_be_ingested_again(spark, store, tmp_dir):
    day = dt.date(2026, 1, 1)
    SnapshotCatalog(spark, f"{tmp_dir}/snapshots").export({n: store.read(n) for n in ("users", "confirmations")}, day)
    events = spark.createDataFrame([(20, 6, 3, None, "2020-01-01 00:00:00"), (21, 6, 3, None, "2020-01-02 00:00:00")], schema.CONFIRMATION_EVENTS)
    first = rows(run_confirmation_ingest(store, events, batch_key="daily:1").statuses)
    after = [rows(store.read(n)) for n in ("users", "confirmations")]
    assert len(after[1]) == len(confirmation_rows()) + 1
    result = restore_from_catalog(spark, store.root, f"{tmp_dir}/snapshots", day)
    assert rows(result) == [("confirmations", len(confirmation_rows()), 0), ("users", len(users_rows()), 0)]
    store.latest(refresh=True)
    assert rows(store.read("confirmations")) == sorted(confirmation_rows(), key=repr)
    assert rows(run_confirmation_ingest(store, events, batch_key="daily:1").statuses) == first
    assert [rows(store.read(n)) for n in ("users", "confirmations")] == after


def snapshots_of(spark):
    """Four days: a name changes and changes back, a member leaves and returns, only updated_at changes."""
    def member(i, name, comment=None, hidden=False, updated=1):
        return (i, name, comment, D(2020, 1, 1), None, D(2020, 1, updated), hidden, False)

    days = [[member(1, "Ada"), member(2, "Bo"), member(3, "Cy", "")],
            [member(1, "ada"), member(3, "Cy", None), member(4, "Dee")],
            [member(1, "ada", updated=2), member(2, "Bo"), member(3, "Cy", None), member(4, "Dee")],
            [member(1, "Ada"), member(2, "Bo", hidden=True), member(4, "Dee")]]
    return [(dt.date(2026, n, 1), m) for n, m in enumerate(days, 1)]


def test_history_holds_exactly_the_members_of_each_day(spark, tmp_dir):
    once, twice = TableStore(spark, f"{tmp_dir}/once"), TableStore(spark, f"{tmp_dir}/twice")
    days = snapshots_of(spark)
    for day, members in days:
        users = spark.createDataFrame(members, schema.USERS)
        extend_member_history(once, users, day)
        # A first, wrong copy of the day, then the right one two times.
        for copy in (users.where("user_id > 1"), users, users):
            extend_member_history(twice, copy, day)
    history = once.read(HISTORY).collect()
    assert rows(twice.read(HISTORY)) == rows(once.read(HISTORY))
    for day, members in days:
        held = sorted(tuple(r)[:7] for r in history if r.valid_from <= day and (r.valid_to is None or r.valid_to > day))
        assert held == sorted(m[:5] + m[6:] for m in members)
    assert [(r.valid_from.month, r.valid_to and r.valid_to.month) for r in sorted(history, key=lambda r: (r.user_id, r.valid_from))] == [
        (1, 2), (2, 4), (4, None), (1, 2), (3, 4), (4, None), (1, 2), (2, 4), (2, None)]
    with pytest.raises(ValueError):
        extend_member_history(once, users, days[1][0])


def test_daily_history_reads_the_exported_snapshots(spark, tmp_dir):
    catalog, (day, members) = SnapshotCatalog(spark, f"{tmp_dir}/snapshots"), snapshots_of(spark)[0]
    catalog.export({"users": spark.createDataFrame(members, schema.USERS)}, day)
    daily_history(spark, f"{tmp_dir}/history", f"{tmp_dir}/snapshots", day)
    assert TableStore(spark, f"{tmp_dir}/history").read(HISTORY).count() == len(members)
