"""Ingest jobs: sign-ups, confirmation events, touches, verification and audits.

Jobs that change tables work on a ``TableStore``: they read the newest
version, write new folders and publish users, confirmations and status logs
together. Each event's status is kept in a status log keyed by ``seq``; an
event whose ``seq`` is already logged is not judged again, so rerunning a
batch, or replaying it after a failure, changes nothing.

Events count in the order of ``seq``, whatever the order of the batches. An
event that arrives after one of higher ``seq`` for the same pair (or name)
takes its place: the confirmation, the member, the status and the digest are
corrected in the version that brings the late event.

The ``(spark, path)`` functions start a fresh store in the shared checkpoint
folder from the tables under ``path``, run the job there and return what it
published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchgraph import schema
from vouchgraph.operators import directory, ingest
from vouchgraph.session import materialize, scratch_dir
from vouchgraph.sources import load_graph, read_table
from vouchgraph.sources.store import TableStore, Version, store_from_folder

GRAPH_TABLES = ["users", "confirmations"]
DIRECTORY_TABLES = ["accounts"]


@dataclass
class IngestResult:
    """What a run published: the version, and the status rows of the run's events."""

    before: Version
    after: Version
    statuses: DataFrame


class _Log:
    """The status log as far as a batch needs it.

    Filters on ``seq`` reach the Parquet files, whose statistics tell which parts hold such events;
    for a batch of new events that is none of the older ones.
    """

    def __init__(self, store: TableStore, version: Version, name: str, events: DataFrame):
        self.all = store.read(name, version)
        self.low, self.high = events.agg(F.min("seq"), F.max("seq")).first()

    def unseen(self, events: DataFrame, columns: list[str]) -> DataFrame:
        """Events, narrowed to ``columns``, whose ``seq`` has no status yet; redeliveries are still among them."""
        return events.select(*columns).join(self.near().select("seq"), "seq", "left_anti")

    def near(self) -> DataFrame:
        return self.all.where(F.col("seq").between(self.low, self.high))

    def accepted_later(self) -> DataFrame | None:
        """Accepted events with a higher ``seq`` than the batch's lowest; None if there are none."""
        later = self.all.where((F.col("status") == ingest.ACCEPTED) & (F.col("seq") > self.low))
        return None if later.isEmpty() else later


def _batch_statuses(store: TableStore, version: Version, name: str, events: DataFrame, before: Version | None = None) -> DataFrame:
    """The status of each event. If the version ``before`` has none in their range of ``seq``, all there are theirs."""
    log = _Log(store, version, name, events)
    if before and store.read(name, before).where(F.col("seq").between(log.low, log.high)).isEmpty():
        return log.near()
    return log.near().join(events.select("seq").distinct(), "seq", "left_semi")


def _rewrite(store: TableStore, name: str, folders: list[str], seqs: DataFrame, number: int,
             status: str | None = None) -> list[str]:
    """The folders of a table after removing the rows of ``seqs``, or giving them another status.

    Only folders that hold such rows are written again.
    """
    marked = seqs.select("seq", F.lit(True).alias("_marked"))
    files = (store.read_folders(name, folders).select("seq", F.input_file_name().alias("file"))
             .join(marked, "seq").select("file").distinct().collect())
    touched = [f for f in folders if any(f.rsplit("/", 1)[-1] in r.file for r in files)]
    if not touched:
        return folders
    rows = store.read_folders(name, touched).join(marked, "seq", "left")
    if status:
        rows = rows.withColumn("status", F.when(F.col("_marked"), F.lit(status)).otherwise(F.col("status")))
    else:
        rows = rows.where(F.col("_marked").isNull())
    return [f for f in folders if f not in touched] + [store.write_folder(name, rows, number)]


@dataclass
class _Members:
    """Members that a batch of sign-ups adds, and the ids of those whose place they take."""

    added: DataFrame
    withdrawn: DataFrame

    def applied(self, users: DataFrame) -> DataFrame:
        gone = self.added.select("user_id").union(self.withdrawn)
        return users.join(gone, "user_id", "left_anti").unionByName(self.added)


@dataclass
class _Written:
    """The tables' folders after a batch, not yet published, with what it accepted in the last folder of the
    confirmations; and the events accepted before that it replaced (None if it brought no late events)."""

    tables: dict[str, list[str]]
    replaced: DataFrame | None = None


def _write_confirmation_batch(store: TableStore, version: Version, events: DataFrame, threshold: int,
                              members: _Members | None = None) -> _Written | None:
    """Judge the unseen events of a batch and write the tables' new folders.

    Each result is written once into its final folder and read back from
    there, so later steps neither recompute it nor depend on executors that
    may be lost. Only the user buckets holding verified or updated members
    (and ``members`` registered in the same run) are rewritten. Returns
    None when every event already has a status.
    """
    number = store.next_number(version)
    users = store.read("users", version)
    if members:
        users = members.applied(users)
    confirmations, log = store.read("confirmations", version), _Log(store, version, "confirmation_status", events)
    later = log.accepted_later()
    fresh = log.unseen(events, ["seq", "giver_id", "receiver_id", "ts_text"])
    judged = ingest.judge_confirmations(users, confirmations, fresh, later)
    status_folder = store.write_folder("confirmation_status", ingest.statuses(judged), number)
    status = store.read_folders("confirmation_status", [status_folder])
    users_folders = version.tables.get("users", [])
    if status.isEmpty():
        return members and _Written({"users": store.upsert_folders(
            "users", users_folders, members.added, "user_id", number, removed=members.withdrawn)})
    accepted_folder = store.write_folder("confirmations", ingest.accepted_confirmations(status, events), number)
    accepted = store.read_folders("confirmations", [accepted_folder])
    tables = {name: version.tables.get(name, []) for name in ("confirmation_status", "confirmations", "event_verified")}
    replaced = None
    if later is None:
        changes = ingest.verify_users(users, confirmations, accepted, threshold)
    else:
        replaced = materialize(ingest.replaced_confirmations(later, accepted), "replaced")
        by_events = store.read("event_verified", version)
        changes = ingest.verify_again(users, confirmations, accepted, log.all, later, replaced, by_events, threshold)
        tables["confirmation_status"] = _rewrite(
            store, "confirmation_status", tables["confirmation_status"], replaced, number, ingest.DUPLICATE)
        tables["confirmations"] = _rewrite(store, "confirmations", tables["confirmations"], replaced, number)
    changes = materialize(changes, "changes")
    verified = users.where(F.col("verified_at").isNull()).select("user_id").join(
        changes.where(F.col("verified_at").isNotNull()), "user_id", "left_semi")
    tables["event_verified"] = tables["event_verified"] + [store.write_folder("event_verified", verified, number)]
    rows = ingest.changed_rows(users, changes, ["verified_at", "updated_at"])
    if members:
        rows = members.added.join(changes.select("user_id"), "user_id", "left_anti").unionByName(rows)
    tables["users"] = store.upsert_folders("users", users_folders, rows, "user_id", number,
                                           removed=members.withdrawn if members else None)
    tables["confirmation_status"] = tables["confirmation_status"] + [status_folder]
    tables["confirmations"] = tables["confirmations"] + [accepted_folder]
    return _Written(tables, replaced)


def run_confirmation_ingest(store: TableStore, events: DataFrame, threshold: int = ingest.VERIFY_THRESHOLD,
                            batch_key: str | None = None, digest: bool = False) -> IngestResult:
    """Validate a batch of confirmation events, store accepted edges, verify receivers, publish.

    With ``digest``, the batch's part of the daily digest and the days it completes or corrects
    are published in the same version, so that a stop at any point leaves all or nothing.
    """
    before = store.latest()
    if before.holds(batch_key):
        return IngestResult(before, before, _batch_statuses(store, before, "confirmation_status", events))
    written = _write_confirmation_batch(store, before, events, threshold)
    if written is None:
        after = before
    else:
        if digest:
            written.tables |= _write_digest(store, before, written)
        after = store.publish(replace_folders=written.tables, batch_key=batch_key, base=before)
    return IngestResult(before, after, _batch_statuses(store, after, "confirmation_status", events, before))


def _write_digest(store: TableStore, version: Version, written: _Written) -> dict[str, list[str]]:
    """Write a batch's events for the digest, and the rows of days that are over and changed by it.

    Of the events before, only those of the days that the batch touches are read.
    """
    number, folders = store.next_number(version), version.tables.get("digest_events", [])
    accepted = store.read_folders("confirmations", written.tables["confirmations"][-1:])
    new = ingest.digest_events(store.read("users", version), accepted)
    # Sorted by day, so that a day's events lie in few parts of the files.
    folder = store.write_folder("digest_events", new.orderBy("day"), number)
    added = store.read_folders("digest_events", [folder])
    changed = added.select("day", "receiver_id")
    if written.replaced is not None:
        lost = store.read("digest_events", version).join(written.replaced, "seq", "left_semi")
        changed = changed.union(materialize(lost.select("day", "receiver_id"), "lost"))
        folders = _rewrite(store, "digest_events", folders, written.replaced, number)
    reached = store.read("digest_reached", version).first()
    reached = reached and reached.day
    latest = max(filter(None, (reached, added.agg(F.max("day")).first()[0])), default=None)
    if latest is None:
        return {"digest_events": folders + [folder]}
    # At most one row for each day of the calendar.
    days = {r.day for r in changed.select("day").distinct().collect()} | {reached}
    touched = store.read_folders("digest_events", folders + [folder]).where(F.col("day").isin([d for d in days if d and d < latest]))
    if reached and reached < latest:  # the day that was going on is over, with all its receivers
        changed = changed.union(touched.where(F.col("day") == F.lit(reached)).select("day", "receiver_id"))
    rows = ingest.digest_rows(touched, changed.where(F.col("day") < F.lit(latest)).distinct())
    return {"digest_events": folders + [folder],
            "digest_days": version.tables.get("digest_days", []) + [
                store.write_folder("digest_days", rows.withColumn("revision", F.lit(number)), number)],
            "digest_reached": [store.write_folder("digest_reached", store.spark.createDataFrame(
                [(latest,)], schema.DIGEST_REACHED), number)]}


def _judge_signup_batch(store: TableStore, version: Version, requests: DataFrame) -> tuple[list[str], _Members] | None:
    """Judge the unseen sign-ups; returns the status log's folders and the members to add and withdraw,
    or None when every request already has a status."""
    number = store.next_number(version)
    log, users = _Log(store, version, "signup_status", requests), store.read("users", version)
    fresh = log.unseen(requests, ["seq", "user_name", "ts_text"]).distinct()
    judged = ingest.judge_signups(users, store.read("accounts", version), fresh, log.all)
    folder = store.write_folder("signup_status", ingest.signup_statuses(judged), number)
    status = store.read_folders("signup_status", [folder])
    if status.isEmpty():
        return None
    accepted = status.where(F.col("status") == ingest.ACCEPTED).join(fresh.select("seq", "ts_text"), "seq")
    added = ingest.new_members(accepted.withColumn("joined_at", ingest.parse_strict_timestamp("ts_text")))
    folders, withdrawn = version.tables.get("signup_status", []), added.select("user_id").limit(0)
    later = log.accepted_later()
    if later is not None:
        replaced = materialize(ingest.replaced_signups(later, accepted), "replaced")
        folders = _rewrite(store, "signup_status", folders, replaced, number, ingest.DUPLICATE)
        withdrawn, added = replaced.select("user_id"), ingest.joined_earlier(added, users)
    added = store.read_folders("users", [store.write_folder("users", added, number)])
    return folders + [folder], _Members(added, withdrawn)


def run_signup_registration(store: TableStore, requests: DataFrame, batch_key: str | None = None) -> IngestResult:
    """Register members from a batch of sign-up requests and publish the enlarged users table.

    A request that arrives after one of higher ``seq`` for an equal name takes its place; the member
    registered before is withdrawn. Confirmation events judged in between keep their statuses.
    """
    before = after = store.latest()
    judged = None if before.holds(batch_key) else _judge_signup_batch(store, before, requests)
    if judged:
        folders, members = judged
        users = store.upsert_folders("users", before.tables.get("users", []), members.added, "user_id",
                                     store.next_number(before), removed=members.withdrawn)
        after = store.publish(replace_folders={"signup_status": folders, "users": users}, batch_key=batch_key, base=before)
    return IngestResult(before, after, _batch_statuses(store, after, "signup_status", requests))


def run_daily_ingest(store: TableStore, requests: DataFrame, events: DataFrame,
                     threshold: int = ingest.VERIFY_THRESHOLD, batch_key: str | None = None) -> IngestResult:
    """The bot's daily run: register sign-ups, then ingest confirmation events against the
    enlarged member table, verifying receivers; everything is published as one version."""
    before = store.latest()
    if before.holds(batch_key):
        return IngestResult(before, before, _batch_statuses(store, before, "confirmation_status", events))
    signups, members = _judge_signup_batch(store, before, requests) or (None, None)
    written = _write_confirmation_batch(store, before, events, threshold, members)
    tables = (written.tables if written else {}) | ({"signup_status": signups} if signups else {})
    after = store.publish(replace_folders=tables, batch_key=batch_key, base=before)
    return IngestResult(before, after, _batch_statuses(store, after, "confirmation_status", events, before))


def scheduled_ingest(spark: SparkSession, store_root: str, signups: str, events: str, day: dt.date) -> IngestResult:
    """Daily entry point: ingest the sign-up and event files of ``day`` into the store at ``store_root``.

    ``signups`` and ``events`` are Parquet folders. A second run for the same day changes nothing.
    """
    requests, confirmations = (spark.read.schema(schema.TABLES[name]).parquet(folder) for name, folder in (
        ("signup_events", signups), ("confirmation_events", events)))
    return run_daily_ingest(TableStore(spark, store_root), requests, confirmations, batch_key=f"daily:{day}")


def run_touches(store: TableStore, touches: DataFrame, batch_key: str | None = None) -> Version:
    """Apply a batch of last-update requests to the stored users table and publish it.

    The ``seq`` applied last is kept for each member, so an older request that arrives in a later
    batch changes nothing.
    """
    before = store.latest()
    if before.holds(batch_key):
        return before
    number = store.next_number(before)
    applied = store.read("applied_touches", before).select("user_id", F.col("seq").alias("applied_seq"))
    latest = (touches.groupBy("user_id").agg(F.max("seq").alias("seq"), F.max_by("touched_at", "seq").alias("updated_at"))
              .join(applied, "user_id", "left")
              .where(F.col("applied_seq").isNull() | (F.col("seq") > F.col("applied_seq"))))
    rows = ingest.changed_rows(store.read("users", before), latest.select("user_id", "updated_at"), ["updated_at"])
    replace = {
        "users": store.upsert_folders("users", before.tables.get("users", []), rows, "user_id", number),
        "applied_touches": store.upsert_folders("applied_touches", before.tables.get("applied_touches", []),
                                                latest.select("user_id", "seq"), "user_id", number)}
    return store.publish(replace_folders=replace, batch_key=batch_key, base=before)


def run_name_sync(store: TableStore) -> DataFrame:
    """Give members the new names of their accounts and publish the users table.

    Names that would equal another member's are left as they are and published as
    ``name_conflicts``. Returns every outdated member with its status.
    """
    before = store.latest()
    users = store.read("users", before)
    found = materialize(directory.outdated_names(users, store.read("accounts", before)), "names")
    renamed = found.where(F.col("status") == "renamed").select("user_id", F.col("new_name").alias("user_name"))
    folders = store.upsert_folders("users", before.tables.get("users", []),
                                   ingest.changed_rows(users, renamed, ["user_name"]), "user_id", store.next_number(before))
    store.publish(replace={"name_conflicts": found.where(F.col("status") == "conflict")},
                  replace_folders={"users": folders}, base=before)
    return found


def user_changes(store: TableStore, before: Version, after: Version) -> DataFrame:
    """Members whose verified_at or updated_at differ between two versions, with the new values."""
    old = store.read("users", before).select("user_id", F.col("verified_at").alias("_v"),
                                              F.col("updated_at").alias("_u"))
    new = store.read("users", after).select("user_id", "verified_at", "updated_at")
    return (new.join(old, "user_id")
            .where(~F.col("verified_at").eqNullSafe(F.col("_v")) | ~F.col("updated_at").eqNullSafe(F.col("_u")))
            .select("user_id", "verified_at", "updated_at"))


def new_store(spark: SparkSession, path: str, purpose: str, tables: list[str]) -> TableStore:
    """A fresh store in the shared checkpoint folder, starting from the tables under ``path``."""
    return store_from_folder(spark, scratch_dir(spark, purpose), path, tables)


# --- jobs over a data folder ----------------------------------------------------------------------

def ingest_confirmations(spark: SparkSession, path: str) -> DataFrame:
    """Validate the confirmation events against the stored graph and store the accepted ones."""
    store = new_store(spark, path, "ingest", GRAPH_TABLES)
    return run_confirmation_ingest(store, read_table(spark, path, "confirmation_events")).statuses


def register_users(spark: SparkSession, path: str) -> DataFrame:
    """Register members from the sign-up requests, with a status per request."""
    store = new_store(spark, path, "signups", GRAPH_TABLES + DIRECTORY_TABLES)
    return run_signup_registration(store, read_table(spark, path, "signup_events")).statuses


def verify_users(spark: SparkSession, path: str, threshold: int = ingest.VERIFY_THRESHOLD) -> DataFrame:
    """Members verified or updated by ingesting the confirmation events."""
    store = new_store(spark, path, "verify", GRAPH_TABLES)
    result = run_confirmation_ingest(store, read_table(spark, path, "confirmation_events"), threshold)
    return user_changes(store, result.before, result.after)


def daily_ingest(spark: SparkSession, path: str) -> DataFrame:
    """The bot's daily run over the sign-ups and confirmation events."""
    store = new_store(spark, path, "daily", GRAPH_TABLES + DIRECTORY_TABLES)
    return run_daily_ingest(store, read_table(spark, path, "signup_events"),
                            read_table(spark, path, "confirmation_events")).statuses


def touch_users(spark: SparkSession, path: str) -> DataFrame:
    """Members after applying the last-update requests, stored as a new users version."""
    store = new_store(spark, path, "touch", ["users"])
    version = run_touches(store, read_table(spark, path, "user_touches"))
    return store.read("users", version)


def sync_member_names(spark: SparkSession, path: str) -> DataFrame:
    """Members whose name in the directory changed, renamed unless another member has that name."""
    return run_name_sync(new_store(spark, path, "names", ["users", *DIRECTORY_TABLES]))


def replay_verification(spark: SparkSession, path: str, threshold: int = ingest.VERIFY_THRESHOLD) -> DataFrame:
    """Every member's verification recomputed from the whole confirmation log."""
    g = load_graph(spark, path)
    return ingest.replay_verification(g.users, g.confirmations, threshold)


def verification_drift(spark: SparkSession, path: str, threshold: int = ingest.VERIFY_THRESHOLD) -> DataFrame:
    """Members whose stored verification disagrees with the replayed one."""
    g = load_graph(spark, path)
    return ingest.verification_drift(g.users, g.confirmations, threshold)


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Every violation of the stored tables' keys and references."""
    g = load_graph(spark, path)
    return ingest.check_constraints(g.users, g.confirmations)
