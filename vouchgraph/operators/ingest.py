"""Validated ingest of raw events, verification and member updates.

Every event gets a status instead of failing its batch. Events are judged in
arrival order (``seq``): the order decides which of two events for the same
pair is stored and when a member reaches the verification threshold. Order
is applied with aggregations (smallest ``seq`` per key) and with ranks cut to
the threshold, which Spark limits per partition before shuffling, so a member
who receives a large share of all events never sorts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchgraph.functions.names import name_key
from vouchgraph.functions.times import parse_strict_timestamp

# Incoming confirmations reaching this many make the receiver verified.
VERIFY_THRESHOLD = 3

UNKNOWN_USER = "unknown_user"
BAD_TIMESTAMP = "bad_timestamp"
UNKNOWN_ACCOUNT = "unknown_account"
DUPLICATE = "duplicate"
ACCEPTED = "accepted"


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered events repeat a row exactly and count once."""
    return events.dropDuplicates(["seq"])


def _member_marker(users: DataFrame, side: str, name: str) -> DataFrame:
    return users.select(F.col("user_id").alias(side), F.lit(True).alias(name))


# --- confirmations ------------------------------------------------------------------------------

def judge_confirmations(users: DataFrame, confirmations: DataFrame, events: DataFrame,
                        later: DataFrame | None = None) -> DataFrame:
    """Status of every distinct event against the stored graph, first match wins.

    ``unknown_user``: giver or receiver is not a member. ``bad_timestamp``: the
    time is not exactly 'YYYY-MM-DD hh:mm:ss' or not a real time.
    ``duplicate``: the pair is stored (deleted or not) or a valid event with a
    lower ``seq`` has the same pair. Otherwise ``accepted``. ``later`` holds events accepted before
    that may have a higher ``seq``: an event below theirs takes their pair.

    Works on a narrow projection: comments, which can be several KB, are
    fetched later for accepted events only. Redeliveries are exact copies, so
    a hash ``distinct`` over the narrow columns removes them. The stored edge
    table is only probed for the batch's valid pairs, a semi-join Spark can
    run by broadcasting the batch side when it is small.

    Returns seq, giver_id, receiver_id, confirmed_at (parsed), status.
    """
    pair = ["giver_id", "receiver_id"]
    # Dealt out by pair once: copies of an event, events of a pair and stored pairs then meet without another shuffle.
    distinct = (events.select("seq", *pair, parse_strict_timestamp("ts_text").alias("confirmed_at"))
                .repartition(*pair).distinct())
    # Both ends of a pair are members or not for all its events, so the first event with a real
    # time is found by pair, before the joins gather the events of a busy receiver.
    timed = F.when(F.col("confirmed_at").isNotNull(), F.col("seq"))
    ev = distinct.withColumn("_first_seq", F.min(timed).over(Window.partitionBy(*pair)))
    stored = (confirmations.select(*pair).join(distinct.select(*pair).distinct(), pair, "left_semi")
              .withColumn("_stored", F.lit(True)))
    ev = ev.join(stored, pair, "left")
    held = F.col("_stored").isNotNull()
    if later is not None:
        ev = ev.join(later.select(*pair, F.col("seq").alias("_later_seq")), pair, "left")
        held &= F.coalesce(F.col("_later_seq") < F.col("seq"), F.lit(True))
    # The status among members is settled first, so that the joins with them carry few columns.
    among = (F.when(F.col("confirmed_at").isNull(), F.lit(BAD_TIMESTAMP))
             .when(held | (F.col("seq") != F.col("_first_seq")), F.lit(DUPLICATE))
             .otherwise(F.lit(ACCEPTED)))
    ev = (ev.select("seq", *pair, "confirmed_at", among.alias("_among"))
          .join(_member_marker(users, "giver_id", "_g"), "giver_id", "left")
          .join(_member_marker(users, "receiver_id", "_r"), "receiver_id", "left"))
    status = F.when(F.col("_g").isNull() | F.col("_r").isNull(), F.lit(UNKNOWN_USER)).otherwise(F.col("_among"))
    return ev.select("seq", "giver_id", "receiver_id", "confirmed_at", status.alias("status"))


def accepted_confirmations(judged: DataFrame, events: DataFrame) -> DataFrame:
    """The stored form of the accepted events, with their comments byte for byte."""
    accepted = judged.where(F.col("status") == ACCEPTED).select("seq", "giver_id", "receiver_id")
    texts = (events.select("seq", "comment", parse_strict_timestamp("ts_text").alias("confirmed_at"))
             .join(accepted.select("seq"), "seq", "left_semi").dropDuplicates(["seq"]))
    return accepted.join(texts, "seq").select(
        "giver_id", "receiver_id", "confirmed_at", "comment", F.lit(False).alias("is_deleted"), "seq")


def statuses(judged: DataFrame) -> DataFrame:
    return judged.select("seq", "giver_id", "receiver_id", "status")


def replaced_confirmations(later: DataFrame, accepted: DataFrame) -> DataFrame:
    """The events of ``later`` whose pair an ``accepted`` event with a lower ``seq`` took: seq, receiver_id."""
    new = accepted.select("giver_id", "receiver_id", F.col("seq").alias("_new"))
    return later.join(new, ["giver_id", "receiver_id"]).where(F.col("_new") < F.col("seq")).select("seq", "receiver_id")


def digest_events(users: DataFrame, accepted: DataFrame) -> DataFrame:
    """The ``accepted`` confirmations between members who aren't hidden, except those whose time is exactly
    midnight: seq, day, receiver_id, receiver_name, giver_name."""
    shown = users.where(~F.col("is_hidden")).select("user_id", "user_name")
    return (accepted.select("seq", "giver_id", "receiver_id", F.col("confirmed_at").alias("at"))
            .where(F.date_format("at", "HH:mm:ss") != "00:00:00")
            .join(shown.withColumnsRenamed({"user_id": "giver_id", "user_name": "giver_name"}), "giver_id")
            .join(shown.withColumnsRenamed({"user_id": "receiver_id", "user_name": "receiver_name"}), "receiver_id")
            .select("seq", F.to_date("at").alias("day"), "receiver_id", "receiver_name", "giver_name"))


def digest_rows(events: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Per day and receiver the number of events and the giver names sorted by code point.

    With ``keys`` (day, receiver_id), a row for each of them, also where no event is left (n is 0).
    """
    if keys is not None:
        events = keys.join(events, ["day", "receiver_id"], "left")
    return events.groupBy("day", "receiver_id").agg(
        F.max("receiver_name").alias("receiver_name"), F.count("seq").alias("n"),
        F.array_sort(F.collect_list("giver_name")).alias("giver_names"))


def _first_ranks(edges: DataFrame, key: str, limit: int) -> DataFrame:
    """The ``limit`` lowest-``seq`` edges per ``key`` with their rank ``k``.

    The filter on the rank lets Spark keep only ``limit`` rows per key in each
    partition before the shuffle.
    """
    w = Window.partitionBy(key).orderBy("seq")
    return edges.withColumn("k", F.row_number().over(w)).where(F.col("k") <= limit)


def verify_users(users: DataFrame, confirmations: DataFrame, accepted: DataFrame,
                 threshold: int = VERIFY_THRESHOLD) -> DataFrame:
    """Members whose verification or last-update time changes when ``accepted`` edges are added.

    Edges are added one at a time in ``seq`` order. After each, the receiver's
    incoming count (all stored edges, deleted or not, plus those added so far)
    is compared with ``threshold``: at or above it, a null ``verified_at``
    becomes that edge's time and ``updated_at`` always does. So the first
    qualifying edge is the one of rank ``max(1, threshold - prior)`` and the
    last is the receiver's last added edge.
    """
    receivers = accepted.select("receiver_id").distinct()
    prior = (confirmations.select("receiver_id").join(receivers, "receiver_id", "left_semi")
             .groupBy(F.col("receiver_id").alias("user_id")).agg(F.count(F.lit(1)).alias("prior")))
    added = (accepted.groupBy(F.col("receiver_id").alias("user_id"))
             .agg(F.count(F.lit(1)).alias("added"),
                  F.max_by("confirmed_at", "seq").alias("last_at")))
    first = _first_ranks(accepted.select("receiver_id", "seq", "confirmed_at"), "receiver_id", threshold) \
        .select(F.col("receiver_id").alias("user_id"), "k", F.col("confirmed_at").alias("at"))
    per_user = (added.join(prior, "user_id", "left").fillna(0, subset=["prior"])
                .where(F.col("prior") + F.col("added") >= threshold)
                .withColumn("k", F.greatest(F.lit(1), F.lit(threshold) - F.col("prior")))
                .join(first, ["user_id", "k"], "left"))
    current = users.select("user_id", F.col("verified_at").alias("old_verified"),
                           F.col("updated_at").alias("old_updated"))
    changed = per_user.join(current, "user_id").select(
        "user_id",
        F.coalesce("old_verified", "at").alias("verified_at"),
        F.col("last_at").alias("updated_at"), "old_verified", "old_updated")
    return changed.where(~F.col("verified_at").eqNullSafe(F.col("old_verified"))
                         | ~F.col("updated_at").eqNullSafe(F.col("old_updated"))) \
        .select("user_id", "verified_at", "updated_at")


def verify_again(users: DataFrame, confirmations: DataFrame, accepted: DataFrame, log: DataFrame, later: DataFrame,
                 replaced: DataFrame, verified_by_events: DataFrame, threshold: int = VERIFY_THRESHOLD) -> DataFrame:
    """Like :func:`verify_users` where events of higher ``seq`` (``later``) were added before.

    The receivers that have such events are taken back to their state before any event, and all their
    events are added again in order, without those ``replaced``. ``log`` holds the status of every event
    before, ``verified_by_events`` the members whom events verified.
    """
    again = accepted.select("receiver_id").join(later.select("receiver_id"), "receiver_id", "left_semi").distinct()
    events = log.where(F.col("status") == ACCEPTED).join(again, "receiver_id", "left_semi").select("seq")
    undone = (again.select(F.col("receiver_id").alias("user_id")).join(verified_by_events, "user_id", "left_semi")
              .withColumn("verified_at", F.lit(None).cast("timestamp_ntz")))
    before = confirmations.join(events, "seq", "left_semi").join(replaced.select("seq"), "seq", "left_anti")
    return verify_users(apply_user_changes(users, undone, ["verified_at"]), confirmations.join(events, "seq", "left_anti"),
                        accepted.unionByName(before), threshold)


def apply_user_changes(users: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``columns`` of the members listed in ``changes`` (keyed by user_id)."""
    renamed = changes.select("user_id", *[F.col(c).alias(f"_new_{c}") for c in columns],
                             F.lit(True).alias("_changed"))
    out = users.join(renamed, "user_id", "left")
    return out.select([
        F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in users.columns])


def changed_rows(users: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """Whole member rows for the members listed in ``changes``, with ``columns`` replaced."""
    renamed = changes.select("user_id", *[F.col(c).alias(f"_new_{c}") for c in columns])
    return users.join(renamed, "user_id").select([
        F.col(f"_new_{c}").alias(c) if c in columns else F.col(c) for c in users.columns])


def replay_verification(users: DataFrame, confirmations: DataFrame, threshold: int = VERIFY_THRESHOLD) -> DataFrame:
    """Each member's verification and last-update time recomputed from the whole log by ``seq``."""
    edges = confirmations.select("receiver_id", "seq", "confirmed_at")
    counts = edges.groupBy(F.col("receiver_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("in_count"), F.max_by("confirmed_at", "seq").alias("last_at"))
    nth = (_first_ranks(edges, "receiver_id", threshold).where(F.col("k") == threshold)
           .select(F.col("receiver_id").alias("user_id"), F.col("confirmed_at").alias("nth_at")))
    out = (users.select("user_id", "joined_at").join(counts, "user_id", "left").join(nth, "user_id", "left")
           .fillna(0, subset=["in_count"]))
    reached = F.col("in_count") >= threshold
    return out.select("user_id", F.when(reached, F.col("nth_at")).alias("verified_at"),
                      F.when(reached, F.col("last_at")).otherwise(F.col("joined_at")).alias("updated_at"),
                      "in_count")


def verification_drift(users: DataFrame, confirmations: DataFrame, threshold: int = VERIFY_THRESHOLD) -> DataFrame:
    """Members whose stored ``verified_at`` differs from the replayed one."""
    replay = replay_verification(users, confirmations, threshold).select(
        "user_id", F.col("verified_at").alias("replay_verified_at"), "in_count")
    joined = users.select("user_id", F.col("verified_at").alias("stored_verified_at")).join(replay, "user_id")
    kind = (F.when(F.col("stored_verified_at").isNull(), F.lit("missing"))
            .when(F.col("replay_verified_at").isNull(), F.lit("unexpected"))
            .otherwise(F.lit("different")))
    return (joined.where(~F.col("stored_verified_at").eqNullSafe(F.col("replay_verified_at")))
            .select("user_id", "stored_verified_at", "replay_verified_at", "in_count", kind.alias("kind")))


# --- members ------------------------------------------------------------------------------------

def touch_users(users: DataFrame, touches: DataFrame) -> DataFrame:
    """Set each member's ``updated_at`` to its highest-``seq`` touch, even if earlier; others unchanged."""
    latest = touches.groupBy("user_id").agg(F.max_by("touched_at", "seq").alias("updated_at"))
    return apply_user_changes(users, latest, ["updated_at"])


def judge_signups(users: DataFrame, accounts: DataFrame, requests: DataFrame,
                  earlier: DataFrame | None = None) -> DataFrame:
    """Status of every distinct sign-up request, first match wins.

    ``bad_timestamp``: the time is not exactly 'YYYY-MM-DD hh:mm:ss' or not
    real. ``unknown_account``: the name is empty or no account has exactly
    that name. ``duplicate``: the account is already a member, the name equals
    a member's name, or a lower-``seq`` request that passed the first two
    tests has an equal name - names compared ignoring case, accents and
    trailing blanks. Otherwise ``accepted``. ``earlier`` holds the statuses of
    requests judged before; those that passed the first two tests count too,
    and members registered by requests of a higher ``seq`` don't stand in the way.

    Returns seq, user_name, user_id (the account id), joined_at (parsed), status.
    """
    req = (requests.select("seq", "user_name", "ts_text").distinct()
           .withColumn("joined_at", parse_strict_timestamp("ts_text"))
           .join(accounts.select(F.col("account_name").alias("user_name"), F.col("account_id").alias("user_id")),
                 "user_name", "left"))
    good_time = F.col("joined_at").isNotNull()
    has_account = (F.length("user_name") > 0) & F.col("user_id").isNotNull()
    req = req.withColumn("_passed", good_time & has_account).withColumn("_key", name_key("user_name"))
    first = req.where("_passed").groupBy("_key").agg(F.min("seq").alias("_first_seq"))
    # A member stands in the way of requests above the one that registered them, or of all.
    members = users.select("user_id", "user_name", F.lit(-(1 << 63)).alias("_since"))
    if earlier is not None:
        joined = earlier.where(F.col("status") == ACCEPTED).select("user_id", "user_name", F.col("seq").alias("_joined"))
        members = members.join(joined, ["user_id", "user_name"], "left").select(
            "user_id", "user_name", F.coalesce("_joined", "_since").alias("_since"))
        passed = earlier.where(F.col("status").isin(ACCEPTED, DUPLICATE)).select(
            F.lit(None).cast("long").alias("user_id"), "user_name", F.col("seq").alias("_since"))
    names = (members if earlier is None else members.unionByName(passed)).groupBy(name_key("user_name").alias("_key"))
    req = (req.join(first, "_key", "left").join(names.agg(F.min("_since").alias("_name_since")), "_key", "left")
           .join(members.select("user_id", F.col("_since").alias("_id_since")), "user_id", "left"))
    dup = (F.coalesce(F.least("_name_since", "_id_since") < F.col("seq"), F.lit(False))
           | (F.col("seq") != F.col("_first_seq")))
    status = (F.when(~good_time, F.lit(BAD_TIMESTAMP))
              .when(~has_account, F.lit(UNKNOWN_ACCOUNT))
              .when(dup, F.lit(DUPLICATE))
              .otherwise(F.lit(ACCEPTED)))
    return req.select("seq", "user_name", "user_id", "joined_at", status.alias("status"))


def new_members(judged: DataFrame) -> DataFrame:
    """Member rows for the accepted sign-ups."""
    return judged.where(F.col("status") == ACCEPTED).select(
        "user_id", "user_name", F.lit(None).cast("string").alias("comment"), "joined_at",
        F.lit(None).cast("timestamp_ntz").alias("verified_at"), F.col("joined_at").alias("updated_at"),
        F.lit(False).alias("is_hidden"), F.lit(False).alias("is_banned"))


def replaced_signups(later: DataFrame, accepted: DataFrame) -> DataFrame:
    """The requests of ``later`` whose name an ``accepted`` request with a lower ``seq`` took: seq, user_id."""
    new = accepted.select(name_key("user_name").alias("_key"), F.col("seq").alias("_new"))
    return (later.withColumn("_key", name_key("user_name")).join(new, "_key").where(F.col("_new") < F.col("seq"))
            .select("seq", "user_id"))


def joined_earlier(added: DataFrame, users: DataFrame) -> DataFrame:
    """New member rows, which keep what is stored of those who are members by a later request already."""
    kept = ["comment", "verified_at", "is_hidden", "is_banned"]
    touched = F.when(F.col("u.updated_at") != F.col("u.joined_at"), F.col("u.updated_at"))
    rows = added.alias("a").join(users.alias("u"), F.col("a.user_id") == F.col("u.user_id"), "left")
    return rows.select([
        F.coalesce(F.col(f"u.{c}"), F.col(f"a.{c}")).alias(c) if c in kept else
        F.coalesce(touched, F.col("a.updated_at")).alias(c) if c == "updated_at" else F.col(f"a.{c}") for c in added.columns])


def signup_statuses(judged: DataFrame) -> DataFrame:
    return judged.select("seq", "user_name", "user_id", "status")


# --- constraints ----------------------------------------------------------------------------------

def check_constraints(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Every violation of the tables' keys, uniqueness, references and not-null columns."""
    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    def nulls(table, rule, ref, *columns):
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
        return table.select(F.lit(rule).alias("rule"), ref.alias("ref"), F.explode(missing).alias("detail"))

    pair_ref = F.concat_ws(",", text("giver_id"), text("receiver_id"))
    out = []
    out.append(users.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
               .where(F.col("count") > 1)
               .select(F.lit("users_pk").alias("rule"), text("user_id").alias("ref"),
                       F.col("count").cast("string").alias("detail")))
    named = users.where(F.col("user_name").isNotNull() & F.col("user_id").isNotNull())
    out.append(named.groupBy(name_key("user_name").alias("_key"))
               .agg(F.min(F.col("user_name")).alias("ref"), F.collect_set("user_id").alias("ids"))
               .where(F.size("ids") > 1)
               .select(F.lit("users_name").alias("rule"), F.col("ref").cast("string").alias("ref"),
                       F.array_join(F.array_sort("ids").cast("array<string>"), ",").alias("detail")))
    out.append(nulls(users, "users_not_null", text("user_id"), "user_id", "user_name", "is_hidden", "is_banned"))
    keyed = confirmations.where(F.col("giver_id").isNotNull() & F.col("receiver_id").isNotNull())
    out.append(keyed.groupBy("giver_id", "receiver_id").count().where(F.col("count") > 1)
               .select(F.lit("confirmations_pk").alias("rule"), pair_ref.alias("ref"),
                       F.col("count").cast("string").alias("detail")))
    ends = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(side).alias("user_id")) for side, rule in (
        ("giver_id", "confirmations_giver_fk"), ("receiver_id", "confirmations_receiver_fk"))])
    out.append(confirmations.select(pair_ref.alias("ref"), F.inline(ends)).where(F.col("user_id").isNotNull())
               .join(users.select("user_id"), "user_id", "left_anti")
               .select("rule", "ref", text("user_id").alias("detail")))
    out.append(nulls(confirmations, "confirmations_not_null", pair_ref,
                     "giver_id", "receiver_id", "confirmed_at", "is_deleted"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result
