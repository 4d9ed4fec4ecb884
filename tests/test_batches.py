"""Stored results don't depend on how the input is split into batches, nor on restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vouchgraph import schema
from vouchgraph.operators import graph
from vouchgraph.operators.graph import confirmation_hops, connected_components
from vouchgraph.plans.ingest import run_confirmation_ingest, run_signup_registration, run_touches, scheduled_ingest
from vouchgraph.plans.maintenance import BATCH_TABLES, merge_batches
from vouchgraph.sources import read_table
from vouchgraph.sources.store import TableStore, store_from_folder
from vouchgraph.streaming.jobs import read_complete_days, read_digest

TIME = "2026-10-02 10:00:00"


def _member(user_id, name):
    return (user_id, name, None, None, None, None, False, False)


def _store(spark, root, members, accounts=(), buckets=4):
    store = TableStore(spark, root, buckets=buckets)
    store.publish(replace={"users": spark.createDataFrame([_member(*m) for m in members], schema.USERS),
                           "confirmations": spark.createDataFrame([], schema.CONFIRMATIONS),
                           "accounts": spark.createDataFrame(list(accounts), schema.ACCOUNTS)})
    return store


def test_signup_is_a_duplicate_of_a_request_in_an_earlier_batch(spark, tmp_dir):
    # The account "anna" is a member under an old name; "Anna" is another account.
    store = _store(spark, f"{tmp_dir}/s", [(1, "old name")], [(1, "anna"), (2, "Anna")])
    for seq, name in ((10, "anna"), (11, "Anna")):
        run_signup_registration(store, spark.createDataFrame([(seq, name, TIME, None)], schema.SIGNUP_EVENTS))
    assert {r.seq: r.status for r in store.read("signup_status").collect()} == {10: "duplicate", 11: "duplicate"}
    assert store.read("users").count() == 1


def test_older_touch_in_a_later_batch_changes_nothing(spark, tmp_dir):
    store = _store(spark, f"{tmp_dir}/s", [(1, "a"), (2, "b")])
    for seq, day in ((2, 5), (1, 9), (3, 4)):
        run_touches(store, spark.createDataFrame([(seq, 1, dt.datetime(2026, 10, day))], schema.USER_TOUCHES))
        assert store.read("users").where("user_id = 1").first().updated_at.day == (4 if seq == 3 else 5)


def test_reopened_store_keeps_its_buckets(spark, tmp_dir):
    store = _store(spark, f"{tmp_dir}/s", [(i, f"m{i}") for i in range(100)], buckets=4)
    touches = [(i, i, dt.datetime(2026, 10, 5)) for i in range(100)]
    run_touches(store, spark.createDataFrame(touches, schema.USER_TOUCHES))
    reopened = TableStore(spark, f"{tmp_dir}/s", buckets=8)
    run_touches(reopened, spark.createDataFrame([(200 + i, i, dt.datetime(2026, 10, 6)) for i in range(9)], schema.USER_TOUCHES))
    assert reopened.buckets == 4
    assert sorted(r.user_id for r in reopened.read("users").collect()) == list(range(100))


def test_digest_is_published_with_its_confirmations(spark, tmp_dir):
    events = read_table(spark, data_dir("sf0.001"), "confirmation_events")
    half = events.approxQuantile("seq", [0.5], 0.0)[0]
    digests = []
    for name, parts in (("one", [events]), ("two", [events.where(F.col("seq") <= half), events.where(F.col("seq") > half)])):
        store = store_from_folder(spark, f"{tmp_dir}/{name}", data_dir("sf0.001"), ["users", "confirmations"])
        for i, part in enumerate(parts):
            before = store.latest().number
            run_confirmation_ingest(store, part, batch_key=f"b:{i}", digest=True)
            # One version holds both, so there is no state between them to stop in.
            assert store.latest().number == before + 1
            # A restart may hand in the same batch again.
            run_confirmation_ingest(TableStore(spark, f"{tmp_dir}/{name}"), part, batch_key=f"b:{i}", digest=True)
        digests.append(sorted(tuple(r) for r in read_digest(TableStore(spark, f"{tmp_dir}/{name}")).collect()))
    assert digests[0] and digests[0] == digests[1]


def test_days_are_emitted_once_over_and_corrected_by_late_events(spark, tmp_dir):
    store = _store(spark, f"{tmp_dir}/s", [(i, f"m{i}") for i in range(6)])

    def emitted(*events):  # seq, giver_id, day of October
        rows = [(seq, giver, 0, None, f"2026-10-{day:02d} 10:00:00") for seq, giver, day in events]
        run_confirmation_ingest(store, spark.createDataFrame(rows, schema.CONFIRMATION_EVENTS), digest=True)
        return {r.day.day: r.giver_names for r in read_complete_days(store).collect()}

    assert emitted((1, 1, 1)) == {}  # the first is still going on
    assert emitted((2, 2, 1), (3, 3, 3)) == {1: ["m1", "m2"]}
    assert emitted((4, 4, 1)) == {1: ["m1", "m2", "m4"]}
    assert emitted((5, 5, 4)) == {1: ["m1", "m2", "m4"], 3: ["m3"]}
    assert {r.day.day: r.n for r in read_digest(store).collect()} == {1: 3, 3: 1, 4: 1}


def test_batch_folders_are_merged_and_the_newest_version_is_found(spark, tmp_dir):
    store = _store(spark, f"{tmp_dir}/s", [(i, f"m{i}") for i in range(20)])
    for i in range(7):
        rows = [(10 * i + g, g, i, None, TIME) for g in range(3)]
        run_confirmation_ingest(store, spark.createDataFrame(rows, schema.CONFIRMATION_EVENTS), batch_key=f"a:{i}", digest=True)
        reopened = TableStore(spark, f"{tmp_dir}/s").latest()
        assert reopened.number == store.latest().number and reopened.holds(f"a:{i}") and not reopened.holds("b:0")
        if i % 3 == 2:
            before = [sorted(map(str, store.read(t).collect())) for t in BATCH_TABLES]
            assert merge_batches(store, least=9) is store.latest()
            folders = merge_batches(store, least=3).tables["confirmation_status"]
            assert len(folders) == (i + 1) // 3
            assert [sorted(map(str, store.read(t).collect())) for t in BATCH_TABLES] == before
    assert store.read("confirmation_status").count() == 21


def test_long_chains_are_followed_to_their_end(spark):
    n = 12
    users = spark.createDataFrame([_member(i, f"m{i}") for i in range(n)], schema.USERS)
    edges = spark.createDataFrame([(i, i + 1, dt.datetime(2020, 1, 1), None, False, i) for i in range(n - 1)],
                                  schema.CONFIRMATIONS)
    assert {r.user_id: r.hops for r in confirmation_hops(users, edges, seed=n - 1).collect()} == {i: n - 1 - i for i in range(n)}
    assert [tuple(r) for r in confirmation_hops(users, edges.limit(0)).collect()] == [(0, 0)]
    links = edges.select(F.col("giver_id").alias("u"), F.col("receiver_id").alias("v"))
    assert {(r.component_id, r.component_size) for r in connected_components(users, links).collect()} == {(0, n)}


def test_a_component_of_most_members_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(graph, "BROADCAST_LINKS", 0)
    monkeypatch.setattr(graph, "MERGED_ROUNDS", 2)
    n = 60
    users = spark.createDataFrame([_member(i, f"m{i}") for i in range(n)], schema.USERS)
    # 50 has met 10 to 49, 49 to 52 form a chain, 53 and 54 a pair, and the others are alone.
    links = spark.createDataFrame([(50, i) for i in range(10, 50)] + [(51, 50), (51, 52), (53, 54)], "u long, v long")
    found = {r.user_id: (r.component_id, r.component_size) for r in connected_components(users, links).collect()}
    assert found == {i: (10, 43) if 10 <= i <= 52 else (53, 2) if i in (53, 54) else (i, 1) for i in range(n)}
    edges = spark.createDataFrame([(i, i + 1, dt.datetime(2020, 1, 1), None, False, i) for i in range(6)], schema.CONFIRMATIONS)
    assert {r.user_id: r.hops for r in confirmation_hops(users, edges, seed=6).collect()} == {i: 6 - i for i in range(7)}


def test_second_run_of_a_day_changes_nothing(spark, tmp_dir):
    path, root = data_dir("sf0.001"), f"{tmp_dir}/s"
    store_from_folder(spark, root, path, ["users", "confirmations", "accounts"])
    states = []
    for _ in range(2):
        scheduled_ingest(spark, root, f"{path}/signup_events.parquet", f"{path}/confirmation_events.parquet", dt.date(2026, 10, 2))
        store = TableStore(spark, root)
        states.append((store.latest().number, store.read("users").count(), store.read("confirmations").count()))
    assert states[0] == states[1] and states[0][0] == 1


def _results(store, *tables):
    return {t: sorted(map(str, store.read(t).collect())) for t in tables}


def _in_parts(events, order):
    """The events in five batches by seq, in the given order."""
    bounds = [-1, *events.approxQuantile("seq", [0.2, 0.4, 0.6, 0.8], 0.0), 1 << 60]
    return [events.where((F.col("seq") > bounds[i]) & (F.col("seq") <= bounds[i + 1])) for i in order]


@pytest.mark.parametrize("order", [(4, 2, 3, 0, 1)])
def test_order_of_event_batches_does_not_matter(spark, tmp_dir, order):
    path = data_dir("sf0.001")
    events = read_table(spark, path, "confirmation_events")
    # A third of the pairs come again in the opposite order (made up for the test).
    low, high = events.agg(F.min("seq"), F.max("seq")).first()
    again = events.where("seq % 3 = 0").withColumn("seq", 2 * (low + high - F.col("seq")) + 1)
    events = (events.withColumn("seq", 2 * F.col("seq"))
              .unionByName(again.withColumn("ts_text", F.lit("2026-11-05 08:00:00"))))
    results = []
    for name, batches in (("whole", [events]), ("parts", _in_parts(events, order))):
        store = store_from_folder(spark, f"{tmp_dir}/{name}", path, ["users", "confirmations"])
        for batch in batches:
            run_confirmation_ingest(store, batch, digest=True)
        results.append(_results(store, "users", "confirmations", "confirmation_status")
                       | {"digest": sorted(map(str, read_digest(store).collect()))})
    assert results[0] == results[1]


def test_late_event_takes_the_pair_and_corrects_verification(spark, tmp_dir):
    store = _store(spark, f"{tmp_dir}/s", [(i, f"m{i}") for i in range(6)])

    def ingest(*events):  # seq, giver_id, hour
        rows = [(seq, giver, 0, f"by {seq}", f"2026-10-02 {hour:02d}:00:00") for seq, giver, hour in events]
        run_confirmation_ingest(store, spark.createDataFrame(rows, schema.CONFIRMATION_EVENTS), digest=True)
        member = store.read("users").where("user_id = 0").first()
        return member.verified_at and member.verified_at.hour, member.updated_at and member.updated_at.hour

    assert ingest((20, 1, 1), (21, 2, 2)) == (None, None)
    assert ingest((30, 3, 3)) == (3, 3)
    assert ingest((10, 4, 4)) == (2, 3)  # in order: 10, 20, 21, 30
    assert ingest((5, 3, 5)) == (1, 2)  # in order: 5 (instead of 30), 10, 20, 21
    assert {r.seq: r.status for r in store.read("confirmation_status").collect()} == {
        5: "accepted", 10: "accepted", 20: "accepted", 21: "accepted", 30: "duplicate"}
    assert {r.seq: r.comment for r in store.read("confirmations").collect()} == {s: f"by {s}" for s in (5, 10, 20, 21)}


@pytest.mark.parametrize("order", [(4, 2, 3, 0, 1)])
def test_order_of_signup_batches_does_not_matter(spark, tmp_dir, order):
    path = data_dir("sf0.01")
    requests = read_table(spark, path, "signup_events")
    results = []
    for name, batches in (("whole", [requests]), ("parts", _in_parts(requests, order))):
        store = store_from_folder(spark, f"{tmp_dir}/{name}", path, ["users", "accounts"])
        for batch in batches:
            run_signup_registration(store, batch)
        results.append(_results(store, "users", "signup_status"))
    assert results[0] == results[1]


def test_late_signup_takes_an_equal_name(spark, tmp_dir):
    store = _store(spark, f"{tmp_dir}/s", [(1, "old")], [(2, "Müller"), (3, "muller"), (4, "old ")])
    for seq, name, status in ((9, "Müller", "accepted"), (8, "old ", "duplicate"), (7, "muller", "accepted"), (6, "muller", "accepted")):
        run_signup_registration(store, spark.createDataFrame([(seq, name, f"2026-10-0{seq} 10:00:00", None)], schema.SIGNUP_EVENTS))
        assert store.read("signup_status").where(F.col("seq") == seq).first().status == status
    assert {r.user_id: r.joined_at and r.joined_at.day for r in store.read("users").collect()} == {1: None, 3: 6}
    assert {r.seq: r.status for r in store.read("signup_status").collect()} == {9: "duplicate", 8: "duplicate", 7: "duplicate", 6: "accepted"}
