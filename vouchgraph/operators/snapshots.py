"""What dated snapshots of the stored graph tell: changes, members' histories, and what can be restored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.functions.names import name_key

DIFF_COLUMNS = "kind string, user_id bigint, giver_id bigint, receiver_id bigint"
# The values that make up a member's state; the time of the last update isn't one.
MEMBER_STATE = ["user_name", "comment", "joined_at", "verified_at", "is_hidden", "is_banned"]


def snapshot_diff(users_a: DataFrame, confirmations_a: DataFrame,
                  users_b: DataFrame, confirmations_b: DataFrame) -> DataFrame:
    """What changed from state a to state b, one row per change.

    Member changes (``user_id`` set): member_added, member_removed,
    member_verified (verified_at went from null to a time), member_hidden,
    member_unhidden, member_banned, member_unbanned. Confirmation changes
    (``giver_id`` and ``receiver_id`` set): confirmation_added,
    confirmation_removed, confirmation_deleted (the flag went on),
    confirmation_restored (it went off).
    """
    a = users_a.select("user_id", F.lit(True).alias("in_a"), F.col("verified_at").alias("va"),
                       F.col("is_hidden").alias("ha"), F.col("is_banned").alias("ba"))
    b = users_b.select("user_id", F.lit(True).alias("in_b"), F.col("verified_at").alias("vb"),
                       F.col("is_hidden").alias("hb"), F.col("is_banned").alias("bb"))
    u = a.join(b, "user_id", "full")
    both = F.col("in_a").isNotNull() & F.col("in_b").isNotNull()
    member_kinds = F.array_compact(F.array(
        F.when(F.col("in_a").isNull(), F.lit("member_added")),
        F.when(F.col("in_b").isNull(), F.lit("member_removed")),
        F.when(both & F.col("va").isNull() & F.col("vb").isNotNull(), F.lit("member_verified")),
        F.when(both & ~F.col("ha") & F.col("hb"), F.lit("member_hidden")),
        F.when(both & F.col("ha") & ~F.col("hb"), F.lit("member_unhidden")),
        F.when(both & ~F.col("ba") & F.col("bb"), F.lit("member_banned")),
        F.when(both & F.col("ba") & ~F.col("bb"), F.lit("member_unbanned")),
    ))
    members = u.select(F.explode(member_kinds).alias("kind"), "user_id",
                       F.lit(None).cast("long").alias("giver_id"), F.lit(None).cast("long").alias("receiver_id"))
    key = ["giver_id", "receiver_id"]
    ca = confirmations_a.select(*key, F.lit(True).alias("in_a"), F.col("is_deleted").alias("da"))
    cb = confirmations_b.select(*key, F.lit(True).alias("in_b"), F.col("is_deleted").alias("db"))
    c = ca.join(cb, key, "full")
    both = F.col("in_a").isNotNull() & F.col("in_b").isNotNull()
    edge_kind = (F.when(F.col("in_a").isNull(), F.lit("confirmation_added"))
                 .when(F.col("in_b").isNull(), F.lit("confirmation_removed"))
                 .when(both & ~F.col("da") & F.col("db"), F.lit("confirmation_deleted"))
                 .when(both & F.col("da") & ~F.col("db"), F.lit("confirmation_restored")))
    edges = c.select(edge_kind.alias("kind"), F.lit(None).cast("long").alias("user_id"), *key) \
        .where(F.col("kind").isNotNull())
    return members.unionByName(edges)


def restorable_users(users: DataFrame) -> DataFrame:
    """The members of a snapshot with a ``reason`` for those who can't be restored.

    Of members whose names are equal (ignoring case, accents and trailing blanks), the one with the smallest id can.
    """
    first = (users.groupBy(name_key("user_name").alias("_key"))
             .agg(F.min("user_id").alias("_first"), F.max("user_id").alias("_last")).where(F.col("_first") < F.col("_last")))
    taken = F.when(F.col("user_id") > F.col("_first"), F.lit("name_taken"))
    return (users.withColumn("_key", name_key("user_name")).join(first, "_key", "left")
            .select(*users.columns, taken.alias("reason")))


def restorable_confirmations(confirmations: DataFrame, users: DataFrame) -> DataFrame:
    """The confirmations of a snapshot with a ``reason`` for those whose giver or receiver isn't one of ``users``."""
    out = confirmations
    for side in ("giver", "receiver"):
        ids = users.select(F.col("user_id").alias(f"{side}_id"), F.lit(True).alias(f"_{side}"))
        out = out.join(ids, f"{side}_id", "left")
    reason = (F.when(F.col("_giver").isNull(), F.lit("unknown_giver"))
              .when(F.col("_receiver").isNull(), F.lit("unknown_receiver")))
    return out.select(*confirmations.columns, reason.alias("reason"))


def extend_history(runs: DataFrame, users: DataFrame, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Carry the members' current states on to the snapshot ``users`` of ``day``: (ended, current).

    ``runs`` are the states that held at the snapshot before, with valid_from and no valid_to. A state ends on
    ``day`` if the member has another one there or is missing.
    """
    a, b = runs.alias("a"), users.select("user_id", *MEMBER_STATE).alias("b")
    same = F.col("a.user_id") == F.col("b.user_id")
    for name in MEMBER_STATE:
        same = same & F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
    ended = a.join(b, same, "left_anti").withColumn("valid_to", F.lit(day))
    begun = b.join(a, same, "left_anti").select("*", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return ended, a.join(b, same, "left_semi").unionByName(begun)
