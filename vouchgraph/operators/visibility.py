"""Visibility rules: which members and which confirmations a page or report shows.

The rules differ between reports, so each operator states its own rule with
these building blocks rather than sharing one filter:

* hidden members asked not to be shown; banned members were excluded by admins;
* a deleted confirmation is kept in storage but left out of feeds and statistics;
* an edge whose endpoint is not a stored member is left out wherever an
  endpoint has to be checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def visible_users(users: DataFrame, show_hidden: bool = True, show_banned: bool = False) -> DataFrame:
    """Members passing the two switches; each switch removes one kind when false."""
    out = users
    if not show_hidden:
        out = out.where(~F.col("is_hidden"))
    if not show_banned:
        out = out.where(~F.col("is_banned"))
    return out


def shown_member_ids(users: DataFrame) -> DataFrame:
    """Ids of members that are not hidden (banned ones included)."""
    return users.where(~F.col("is_hidden")).select("user_id")


def with_shown_endpoint(edges: DataFrame, users: DataFrame, side: str) -> DataFrame:
    """Keep edges whose ``side`` ('giver_id' or 'receiver_id') is a member that is not hidden."""
    ids = shown_member_ids(users).withColumnRenamed("user_id", side)
    return edges.join(ids, side, "left_semi").select(edges.columns)


def visible_confirmations(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Confirmations as feeds and statistics use them.

    Not deleted, and giver and receiver are both members that are not hidden;
    banned members count. The deletion filter runs first so the joins only see
    live edges.
    """
    live = confirmations.where(~F.col("is_deleted"))
    return with_shown_endpoint(with_shown_endpoint(live, users, "giver_id"), users, "receiver_id")


def with_endpoint_flags(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``giver_known``, ``giver_hidden``, ``receiver_known``, ``receiver_hidden``.

    Unknown endpoints get ``*_known`` false and ``*_hidden`` null.
    """
    flags = users.select("user_id", "is_hidden")
    out = edges
    for side, prefix in (("giver_id", "giver"), ("receiver_id", "receiver")):
        side_flags = flags.select(
            F.col("user_id").alias(side),
            F.lit(True).alias(f"{prefix}_known"),
            F.col("is_hidden").alias(f"{prefix}_hidden"),
        )
        out = out.join(side_flags, side, "left").select(out.columns + side_flags.columns[1:]).withColumn(
            f"{prefix}_known", F.coalesce(F.col(f"{prefix}_known"), F.lit(False)))
    return out
