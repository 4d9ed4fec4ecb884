"""Ingest: statuses of odd events, verification order, split batches, reruns (rows made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import D, graph, users_rows, write_tables
from vouchgraph import schema
from vouchgraph.operators import ingest
from vouchgraph.plans.ingest import run_confirmation_ingest, run_daily_ingest, run_signup_registration
from vouchgraph.sources.store import TableStore


def events(spark, rows):
    return spark.createDataFrame(rows, schema.CONFIRMATION_EVENTS)


EVENTS = [
    # seq, giver, receiver, comment, ts_text
    (10, 6, 3, "a", "2008-06-20 10:00:00"),      # accepted
    (11, 6, 3, "b", "2008-06-20 11:00:00"),      # same pair again: duplicate
    (12, 3, 1, "c", "2008-06-20 12:00:00"),      # pair stored as deleted: duplicate
    (13, 6, 99, "d", "2008-06-20 12:00:00"),     # unknown receiver
    (14, 6, 2, "e", "2008-13-01 10:00:00"),      # month 13
    (15, 6, 5, "f", "2008-06-20 10:00:00 UTC"),  # trailing text
    (16, 6, 2, "g", " 2008-06-20 10:00:00"),     # leading blank
    (17, 6, 6, None, "2008-06-21 09:00:00"),     # self-confirmation: accepted
    (18, 6, 2, "  [[Ünï]]  ", "2008-02-29 23:59:59"),  # leap day, comment kept as is
    (18, 6, 2, "  [[Ünï]]  ", "2008-02-29 23:59:59"),  # exact redelivery
    (19, 2, 3, "h", "2008-06-22 08:00:00"),      # third for Cy after 13
    (20, 5, 3, "i", "2008-06-22 09:00:00"),      # fourth for Cy
]

EXPECTED = {10: "accepted", 11: "duplicate", 12: "duplicate", 13: "unknown_user", 14: "bad_timestamp",
            15: "bad_timestamp", 16: "bad_timestamp", 17: "accepted", 18: "accepted", 19: "accepted",
            20: "accepted"}


def test_statuses_first_match_wins(spark):
    users, conf = graph(spark)
    judged = ingest.judge_confirmations(users, conf, events(spark, EVENTS))
    assert {r.seq: r.status for r in judged.collect()} == EXPECTED


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_events_are_judged_without_a_shuffle_by_seq(spark):
    users, conf = graph(spark)
    assert "hashpartitioning(seq" not in plan_text(ingest.judge_confirmations(users, conf, events(spark, EVENTS)))


def test_times_are_parsed_before_texts_are_shuffled(spark):
    users, conf = graph(spark)
    ev = events(spark, EVENTS)
    assert "first(ts_text" not in plan_text(ingest.accepted_confirmations(ingest.judge_confirmations(users, conf, ev), ev))


def test_digest_takes_the_accepted_rows(spark):
    users, conf = graph(spark)
    ev = events(spark, EVENTS)
    accepted = ingest.accepted_confirmations(ingest.judge_confirmations(users, conf, ev), ev)
    rows = ingest.digest_events(users, spark.createDataFrame(accepted.collect(), schema.CONFIRMATIONS))
    assert plan_text(rows).count("Join") == 2  # with the givers' and the receivers' names
    assert {r.seq for r in rows.collect()} == {10, 17, 18, 19, 20}


def test_statuses_of_new_events_are_read_without_a_join(spark, tmp_dir):
    users, conf = graph(spark)
    store = TableStore(spark, f"{tmp_dir}/s", buckets=4)
    store.publish(replace={"users": users, "confirmations": conf, "accounts": spark.createDataFrame([], schema.ACCOUNTS)})
    signups = spark.createDataFrame([], schema.SIGNUP_EVENTS)
    statuses = run_daily_ingest(store, signups, events(spark, EVENTS)).statuses
    assert "Join" not in plan_text(statuses)
    assert {r.seq: r.status for r in statuses.collect()} == EXPECTED
    again = run_daily_ingest(store, signups, events(spark, EVENTS[:3])).statuses
    assert {r.seq: r.status for r in again.collect()} == {seq: EXPECTED[seq] for seq in (10, 11, 12)}


def test_verification_of_a_batch(spark):
    users, conf = graph(spark)
    ev = events(spark, EVENTS)
    judged = ingest.judge_confirmations(users, conf, ev)
    accepted = ingest.accepted_confirmations(judged, ev)
    assert {r.seq: r.comment for r in accepted.collect()}[18] == "  [[Ünï]]  "
    changes = {r.user_id: (r.verified_at, r.updated_at) for r in ingest.verify_users(users, conf, accepted).collect()}
    # Cy had 1 stored edge (deleted counts): seq 10 makes 2, seq 19 makes 3, seq 20 makes 4.
    assert changes[3] == (D(2008, 6, 22, 8), D(2008, 6, 22, 9))
    # Fay reaches only 1 (self-confirmation); Bo reaches 2: no change.
    assert set(changes) == {3}


def _store(spark, tmp_dir):
    users, conf = graph(spark)
    folder = write_tables(spark, f"{tmp_dir}/data", {"users": users, "confirmations": conf})
    store = TableStore(spark, f"{tmp_dir}/store")
    store.publish(link={"users": [f"{folder}/users.parquet"], "confirmations": [f"{folder}/confirmations.parquet"]})
    return store


def _state(store):
    users = sorted(tuple(r) for r in store.read("users").collect())
    conf = sorted(tuple(r) for r in store.read("confirmations").collect())
    status = sorted(tuple(r) for r in store.read("confirmation_status").collect())
    return users, conf, status


@pytest.mark.parametrize("split", [None, 12, 17, 19])
def test_split_batches_and_reruns_give_the_same_tables(spark, tmp_dir, split):
    ev = events(spark, EVENTS)
    whole = _store(spark, f"{tmp_dir}/whole")
    run_confirmation_ingest(whole, ev)
    expected = _state(whole)
    assert {r[0]: r[3] for r in expected[2]} == EXPECTED
    store = _store(spark, f"{tmp_dir}/split")
    if split is None:
        run_confirmation_ingest(store, ev)
    else:
        run_confirmation_ingest(store, ev.where(F.col("seq") < split))
        run_confirmation_ingest(store, ev.where(F.col("seq") >= split))
    assert _state(store) == expected
    result = run_confirmation_ingest(store, ev)  # a rerun changes nothing and reports the same
    assert _state(store) == expected
    assert {r.seq: r.status for r in result.statuses.collect()} == EXPECTED


def test_replayed_batch_key_is_skipped(spark, tmp_dir):
    store = _store(spark, tmp_dir)
    ev = events(spark, EVENTS)
    first = run_confirmation_ingest(store, ev, batch_key="b1")
    again = run_confirmation_ingest(store, ev, batch_key="b1")
    assert again.after.number == first.after.number


SIGNUPS = [
    # seq, user_name, ts_text, comment
    (1, "Hal", "2008-07-01 10:00:00", None),       # accepted
    (2, "hal", "2008-07-01 11:00:00", None),       # equal to Hal ignoring case: duplicate
    (3, "Müller", "2008-07-01 10:00:00", None),    # accepted
    (4, "muller ", "2008-07-02 10:00:00", None),   # no account with exactly this name
    (5, "Ada", "2008-07-01 10:00:00", None),       # already a member
    (6, "", "2008-07-01 10:00:00", None),          # empty name
    (7, "Ivo", "2008-07-32 10:00:00", None),       # bad day
    (8, "MULLER", "2008-07-03 10:00:00", None),    # equal to Müller ignoring case and accents
    (9, "Ivo", "2008-07-05 10:00:00", None),       # accepted: seq 7 failed the time test
    (9, "Ivo", "2008-07-05 10:00:00", None),       # redelivery
    (10, "Bø", "2008-07-05 10:00:00", None),       # account id already a member
]


def accounts(spark):
    rows = [(1, "Ada"), (2, "Bo"), (50, "Hal"), (51, "hal"), (52, "Müller"), (53, "MULLER"), (54, "Ivo"),
            (2000, "Bø")]
    return spark.createDataFrame(rows, schema.ACCOUNTS)


def test_signup_statuses(spark):
    users, _ = graph(spark)
    users = users.unionByName(spark.createDataFrame(
        [(2000, "Zed", None, None, None, None, False, False)], schema.USERS))
    judged = ingest.judge_signups(users, accounts(spark), spark.createDataFrame(SIGNUPS, schema.SIGNUP_EVENTS))
    got = {r.seq: (r.status, r.user_id) for r in judged.collect()}
    assert got == {1: ("accepted", 50), 2: ("duplicate", 51), 3: ("accepted", 52), 4: ("unknown_account", None),
                   5: ("duplicate", 1), 6: ("unknown_account", None), 7: ("bad_timestamp", 54),
                   8: ("duplicate", 53), 9: ("accepted", 54), 10: ("duplicate", 2000)}


def test_registration_then_confirmations_in_one_daily_run(spark, tmp_dir):
    users, conf = graph(spark)
    folder = write_tables(spark, f"{tmp_dir}/data", {"users": users, "confirmations": conf,
                                                     "accounts": accounts(spark)})
    store = TableStore(spark, f"{tmp_dir}/store")
    store.publish(link={t: [f"{folder}/{t}.parquet"] for t in ("users", "confirmations", "accounts")})
    signups = spark.createDataFrame(SIGNUPS, schema.SIGNUP_EVENTS)
    ev = events(spark, [(100, 50, 1, None, "2008-07-02 10:00:00"), (101, 1, 54, None, "2008-07-06 10:00:00"),
                        (102, 51, 1, None, "2008-07-02 10:00:00")])
    result = run_daily_ingest(store, signups, ev)
    assert {r.seq: r.status for r in result.statuses.collect()} == {100: "accepted", 101: "accepted",
                                                                    102: "unknown_user"}
    members = {r.user_id: r for r in store.read("users").collect()}
    assert members[50].joined_at == members[50].updated_at == dt.datetime(2008, 7, 1, 10)
    assert len(members) == 7 + 3
    again = run_daily_ingest(store, signups, ev)
    assert sorted(tuple(r) for r in store.read("users", again.after).collect()) == \
        sorted(tuple(r) for r in store.read("users", result.after).collect())
    assert store.read("confirmations").count() == 9 + 2


def test_registration_store_is_idempotent(spark, tmp_dir):
    users, conf = graph(spark)
    folder = write_tables(spark, f"{tmp_dir}/data", {"users": users, "accounts": accounts(spark)})
    store = TableStore(spark, f"{tmp_dir}/store")
    store.publish(link={t: [f"{folder}/{t}.parquet"] for t in ("users", "accounts")})
    signups = spark.createDataFrame(SIGNUPS, schema.SIGNUP_EVENTS)
    run_signup_registration(store, signups.where("seq <= 4"))
    run_signup_registration(store, signups.where("seq > 4"))
    run_signup_registration(store, signups)
    statuses = {r.seq: r.status for r in store.read("signup_status").collect()}
    assert [s for s, v in sorted(statuses.items()) if v == "accepted"] == [1, 3, 9]
    assert store.read("users").count() == len(users_rows()) + 3


def test_touches_take_the_highest_seq(spark):
    users, _ = graph(spark)
    touches = spark.createDataFrame([(1, 1, D(2009, 1, 1)), (2, 1, D(2007, 1, 1)), (3, 99, D(2009, 1, 1))],
                                    schema.USER_TOUCHES)
    got = {r.user_id: r.updated_at for r in ingest.touch_users(users, touches).collect()}
    assert got[1] == D(2007, 1, 1) and got[2] == D(2008, 2, 20) and 99 not in got
