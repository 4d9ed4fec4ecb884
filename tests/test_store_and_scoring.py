"""Versioned store, snapshot catalog and the ban-risk model (rows made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import graph
from vouchgraph import schema
from vouchgraph.operators import scoring
from vouchgraph.operators.snapshots import snapshot_diff
from vouchgraph.plans.maintenance import compare_snapshots
from vouchgraph.sources import read_table
from vouchgraph.sources.snapshots import SnapshotCatalog
from vouchgraph.sources.store import TableStore


def test_store_versions_are_published_whole(spark, tmp_dir):
    users, conf = graph(spark)
    store = TableStore(spark, f"{tmp_dir}/store")
    assert store.latest().number == -1
    v0 = store.publish(replace={"users": users, "confirmations": conf})
    v1 = store.publish(append={"confirmations": conf.limit(2)}, replace={"users": users.limit(3)})
    assert store.read("confirmations", v0).count() == 9 and store.read("confirmations", v1).count() == 11
    assert store.read("users").count() == 3 and store.read("users", v0).count() == 7
    assert store.read("monthly_stats").count() == 0


def test_snapshots_replace_same_day_and_retire_old_dates(spark, tmp_dir):
    users, conf = graph(spark)
    catalog = SnapshotCatalog(spark, f"{tmp_dir}/snap")
    day = dt.date(2027, 1, 1)
    catalog.export({"users": users, "confirmations": conf}, day - dt.timedelta(days=40))
    catalog.export({"users": users.limit(1)}, day)
    counts = catalog.export({"users": users, "confirmations": conf.union(conf)}, day)
    assert {(r.table_name, r.row_count) for r in counts.collect()} == {("users", 7), ("confirmations", 18)}
    assert catalog.read(day, "users").count() == 7
    assert sorted(tuple(r) for r in catalog.read(day, "confirmations").collect()) == \
        sorted(tuple(r) for r in conf.union(conf).collect())
    dates = {r.snapshot_date for r in catalog.current().collect()}
    assert dates == {day}
    assert catalog.expired_folders().count() == 3


def test_ban_model_separates_an_obvious_pattern(spark):
    # Made-up members: banned ones give many confirmations that were later deleted.
    users, conf = [], []
    seq = 0
    for i in range(400):
        banned = i % 5 == 0
        users.append((i, f"u{i}", None, dt.datetime(2010, 1, 1), None, None, False, banned))
        for k in range(1, 4 if not banned else 12):
            seq += 1
            conf.append((i, (i + k) % 400, dt.datetime(2011, 1, 1 + k % 28), None, banned and k % 2 == 0, seq))
    u = spark.createDataFrame(users, schema.USERS)
    c = spark.createDataFrame(conf, schema.CONFIRMATIONS)
    features = scoring.member_features(u, c)
    decisions = u.select("user_id", F.col("is_banned").alias("was_banned"))
    assert scoring.held_out_auc(features, decisions) > 0.9
    scores = scoring.ban_risk_scores(u, c, decisions)
    assert scores.count() == 400
    assert scores.where((F.col("ban_risk") < 0) | (F.col("ban_risk") > 1)).isEmpty()


def test_ban_risk_is_learned_from_stored_decisions(spark):
    tables = [read_table(spark, data_dir("sf0.01"), name) for name in ("users", "confirmations", "ban_reviews")]
    assert scoring.held_out_auc(scoring.member_features(*tables[:2]), tables[2]) > 0.75
    assert scoring.ban_risk_scores(*tables[:2], tables[2].limit(0)).where("ban_risk IS NOT NULL").isEmpty()


def test_upserts_rewrite_only_touched_buckets(spark, tmp_dir):
    users, _ = graph(spark)
    store = TableStore(spark, f"{tmp_dir}/store", buckets=4)
    v0 = store.publish(replace={"users": users})
    first = store.upsert_folders("users", v0.tables["users"], users.where("user_id = 1"), "user_id", 1)
    assert store.read_folders("users", first).count() == 7  # first upsert buckets the whole table
    changed = users.where("user_id = 2").withColumn("is_banned", F.lit(True))
    second = store.upsert_folders("users", first, changed, "user_id", 2)
    assert len(set(first) & set(second)) == len(first) - 1  # one bucket rewritten, the rest kept
    rows = {r.user_id: r.is_banned for r in store.read_folders("users", second).collect()}
    assert len(rows) == 7 and rows[2] is True and rows[3] is False
    added = spark.createDataFrame([(99, "New", None, None, None, None, False, False)], schema.USERS)
    third = store.upsert_folders("users", second, added, "user_id", 3)
    assert store.read_folders("users", third).count() == 8
    assert store.upsert_folders("users", third, added.limit(0), "user_id", 4) == third


def test_retired_date_can_be_exported_again_and_compared(spark, tmp_dir):
    users, confirmations = graph(spark)
    catalog, old, new = SnapshotCatalog(spark, f"{tmp_dir}/s"), dt.date(2026, 1, 1), dt.date(2026, 6, 1)
    for day in (old, new):
        catalog.export({"users": users, "confirmations": confirmations}, day)
    assert (old, "users") not in catalog.index()
    catalog.export({"users": users.where("user_id <> 2"), "confirmations": confirmations}, old)
    assert catalog.read(old, "users").count() == 6
    changes = compare_snapshots(spark, f"{tmp_dir}/s", old, new).collect()
    assert [(r.kind, r.user_id) for r in changes] == [("member_added", 2)]


def test_each_kind_of_change_is_told(spark):
    now = dt.datetime(2026, 1, 1)

    def members(*rows):  # user_id, verified, hidden, banned
        return spark.createDataFrame([(i, f"m{i}", None, None, now if v else None, None, h, b) for i, v, h, b in rows], schema.USERS)

    def edges(*rows):  # receiver_id, deleted
        return spark.createDataFrame([(1, r, now, None, d, r) for r, d in rows], schema.CONFIRMATIONS)

    changes = snapshot_diff(
        members((1, 0, False, False), (2, 1, False, True), (3, 1, True, False), (4, 0, False, False)), edges((2, False), (3, True), (4, False)),
        members((1, 1, True, True), (2, 1, False, False), (3, 1, False, False), (5, 0, False, False)), edges((2, True), (3, False), (5, False)))
    assert sorted((r.kind, r.user_id or r.receiver_id) for r in changes.collect()) == [
        ("confirmation_added", 5), ("confirmation_deleted", 2), ("confirmation_removed", 4), ("confirmation_restored", 3),
        ("member_added", 5), ("member_banned", 1), ("member_hidden", 1), ("member_removed", 4), ("member_unbanned", 2),
        ("member_unhidden", 3), ("member_verified", 1)]
