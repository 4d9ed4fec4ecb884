"""Degrees, counts and member lists.

Edges are aggregated per member before they are joined to the member table,
so a join never multiplies in-degree rows by out-degree rows, and map-side
partial aggregation absorbs members who receive a large share of all edges.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchgraph.functions.names import name_sort_key
from vouchgraph.functions.times import as_datetime, ts_literal
from vouchgraph.operators.visibility import (
    visible_confirmations,
    visible_users,
    with_endpoint_flags,
    with_shown_endpoint,
)


def _count_by(edges: DataFrame, key: str, name: str) -> DataFrame:
    return edges.groupBy(F.col(key).alias("user_id")).agg(F.count(F.lit(1)).alias(name))


def attach_counts(base: DataFrame, *counts: DataFrame) -> DataFrame:
    """Left-join per-member counts to ``base``; absent counts read as 0."""
    out = base
    for c in counts:
        out = out.join(c, "user_id", "left")
    names = [n for c in counts for n in c.columns if n != "user_id"]
    return out.fillna(0, subset=names)


def _switch_rows(agg: DataFrame, switches: tuple[str, str], cells: dict[tuple[bool, bool], str]) -> DataFrame:
    """Turn one row of conditional counts into one row per switch combination."""
    rows = [
        F.struct(F.lit(a).alias(switches[0]), F.lit(b).alias(switches[1]),
                 F.coalesce(F.col(col), F.lit(0)).cast("long").alias("n"))
        for (a, b), col in cells.items()
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def user_count(users: DataFrame) -> DataFrame:
    """Members counted under every combination of ``count_hidden`` and ``count_banned``."""
    hidden, banned = F.col("is_hidden"), F.col("is_banned")
    agg = users.agg(
        F.count(F.lit(1)).alias("tt"),
        F.count_if(~banned).alias("tf"),
        F.count_if(~hidden).alias("ft"),
        F.count_if(~hidden & ~banned).alias("ff"),
    )
    return _switch_rows(agg, ("count_hidden", "count_banned"),
                        {(True, True): "tt", (True, False): "tf", (False, True): "ft", (False, False): "ff"})


def confirmation_count(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Confirmations counted under every combination of ``count_deleted`` and ``count_hidden``.

    With ``count_hidden`` false an edge needs two known, non-hidden endpoints.
    """
    flagged = with_endpoint_flags(confirmations.select("giver_id", "receiver_id", "is_deleted"), users)
    shown = (F.col("giver_known") & ~F.col("giver_hidden")
             & F.col("receiver_known") & ~F.col("receiver_hidden"))
    live = ~F.col("is_deleted")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("tt"),
        F.count_if(live).alias("ft"),
        F.count_if(shown).alias("tf"),
        F.count_if(live & shown).alias("ff"),
    )
    return _switch_rows(agg, ("count_deleted", "count_hidden"),
                        {(True, True): "tt", (False, True): "ft", (True, False): "tf", (False, False): "ff"})


def given_count(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Out-degree of every member: all edges, and only those to a non-hidden member."""
    edges = confirmations.select("giver_id", "receiver_id")
    all_ = _count_by(edges, "giver_id", "given_all")
    shown = _count_by(with_shown_endpoint(edges, users, "receiver_id"), "giver_id", "given_visible")
    return attach_counts(users.select("user_id"), all_, shown)


def received_count(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """In-degree of every member: all edges, and only those from a non-hidden member."""
    edges = confirmations.select("giver_id", "receiver_id")
    all_ = _count_by(edges, "receiver_id", "received_all")
    shown = _count_by(with_shown_endpoint(edges, users, "giver_id"), "receiver_id", "received_visible")
    return attach_counts(users.select("user_id"), all_, shown)


def user_directory(users: DataFrame, confirmations: DataFrame, show_hidden: bool = False,
                   show_banned: bool = False, count_hidden: bool | None = None) -> DataFrame:
    """The public member list with confirmations given and received.

    Deleted edges count. With ``show_hidden`` false, hidden members are not
    listed; with ``count_hidden`` false (by default the same as
    ``show_hidden``) edges to or from hidden members are not counted. Edges
    with an endpoint that is not a member never count. Rows are ordered by
    name ignoring case and accents, then id.
    """
    edges = confirmations.select("giver_id", "receiver_id")
    if count_hidden is None:
        count_hidden = show_hidden
    if count_hidden:
        ids = users.select("user_id")
        to_member = edges.join(ids.withColumnRenamed("user_id", "receiver_id"), "receiver_id", "left_semi")
        from_member = edges.join(ids.withColumnRenamed("user_id", "giver_id"), "giver_id", "left_semi")
    else:
        to_member = with_shown_endpoint(edges, users, "receiver_id")
        from_member = with_shown_endpoint(edges, users, "giver_id")
    listed = visible_users(users, show_hidden, show_banned).select(
        "user_name", "user_id", "comment", "is_hidden", "is_banned", "joined_at", "verified_at")
    out = attach_counts(listed, _count_by(to_member, "giver_id", "given_count"),
                         _count_by(from_member, "receiver_id", "received_count"))
    return out.select(listed.columns + ["given_count", "received_count"]).orderBy(
        name_sort_key("user_name"), "user_id")


def live_in_degree(confirmations: DataFrame, name: str = "received") -> DataFrame:
    """Non-deleted incoming edges per receiver, from any giver."""
    return _count_by(confirmations.where(~F.col("is_deleted")), "receiver_id", name)


def user_roster(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Visible members with their non-deleted in-degree, ordered by name."""
    listed = visible_users(users, False, False).select("user_id", "user_name", "joined_at")
    out = attach_counts(listed, live_in_degree(confirmations))
    return out.select("user_id", "user_name", "received", "joined_at").orderBy(
        name_sort_key("user_name"), "user_id")


def three_months_before(as_of: dt.datetime | str | None) -> Column:
    """``as_of`` moved back three calendar months, same time, day clamped to month end."""
    return ts_literal(as_datetime(as_of)) - F.expr("INTERVAL 3 MONTHS")


def newcomers(users: DataFrame, confirmations: DataFrame, as_of=None) -> DataFrame:
    """Visible members who joined strictly after ``as_of`` minus three months (no upper bound)."""
    listed = (visible_users(users, False, False)
              .where(F.col("joined_at") > three_months_before(as_of))
              .select("user_id", "user_name", "joined_at"))
    theirs = confirmations.join(listed.select(F.col("user_id").alias("receiver_id")), "receiver_id", "left_semi")
    out = attach_counts(listed, live_in_degree(theirs))
    return out.select("user_id", "user_name", "received", "joined_at").orderBy(
        "joined_at", name_sort_key("user_name"), "user_id")


def with_reciprocity(confirmations: DataFrame) -> DataFrame:
    """Add ``reciprocated``: the reverse pair is stored too, deleted or not.

    Both directions of a pair meet in one window partition keyed by the
    unordered pair, which holds at most two rows, so the window cannot skew.
    A self-confirmation is its own reverse.
    """
    lo = F.least("giver_id", "receiver_id")
    hi = F.greatest("giver_id", "receiver_id")
    pair = Window.partitionBy(lo, hi)
    both = F.min("giver_id").over(pair) != F.max("giver_id").over(pair)
    return confirmations.withColumn(
        "reciprocated", both | (F.col("giver_id") == F.col("receiver_id")))


def reciprocity_report(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Per member: confirmations given, how many were returned, and the ratio."""
    edges = with_reciprocity(confirmations.select("giver_id", "receiver_id"))
    per_giver = edges.groupBy(F.col("giver_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("given"), F.count_if("reciprocated").alias("mutual"))
    out = attach_counts(users.select("user_id"), per_giver)
    return out.select("user_id", "given", "mutual",
                      F.try_divide(F.col("mutual").cast("double"), F.col("given")).alias("ratio"))


def _sum_indicators(*parts: DataFrame) -> DataFrame:
    """Sum 0/1 indicator columns over the union of parts in one global aggregation."""
    names = sorted({c for p in parts for c in p.columns})
    aligned = [p.select([(F.col(n) if n in p.columns else F.lit(0)).cast("long").alias(n)
                         for n in names]) for p in parts]
    union = reduce(DataFrame.unionByName, aligned)
    return union.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])


def graph_summary(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """One row of health figures for the stored graph."""
    edges = confirmations.select("giver_id", "receiver_id", "is_deleted")
    receivers = edges.select(F.col("receiver_id").alias("user_id"), F.lit(1).alias("has_in")).distinct()
    u = users.select("user_id", "is_hidden", "is_banned", "verified_at").join(receivers, "user_id", "left")
    user_part = u.select(
        F.lit(1).alias("users"),
        F.col("is_hidden").cast("int").alias("hidden"),
        F.col("is_banned").cast("int").alias("banned"),
        (~F.col("is_hidden") & ~F.col("is_banned")).cast("int").alias("plain"),
        F.col("verified_at").isNotNull().cast("int").alias("verified"),
        F.col("has_in").isNull().cast("int").alias("isolated"),
    )
    flagged = with_endpoint_flags(with_reciprocity(edges), users.select("user_id", "is_hidden"))
    edge_part = flagged.select(
        F.lit(1).alias("edges"),
        F.col("is_deleted").cast("int").alias("deleted"),
        (F.col("giver_id") == F.col("receiver_id")).cast("int").alias("self_loops"),
        F.col("reciprocated").cast("int").alias("reciprocated"),
        (~F.col("giver_known") | ~F.col("receiver_known")).cast("int").alias("dangling"),
    )
    cols = ["users", "hidden", "banned", "plain", "verified", "isolated",
            "edges", "deleted", "self_loops", "reciprocated", "dangling"]
    return _sum_indicators(user_part, edge_part).select(*cols)


def overview(users: DataFrame, confirmations: DataFrame, as_of=None, start_date=None) -> DataFrame:
    """Front-page numbers: visible members, visible confirmations, and confirmations per day."""
    from vouchgraph.operators.timeseries import per_day_columns

    user_part = visible_users(users, False, False).select(F.lit(1).alias("users"))
    edge_part = visible_confirmations(users, confirmations).select(F.lit(1).alias("confirmations"))
    sums = _sum_indicators(user_part, edge_part)
    return per_day_columns(sums.select("users", F.col("confirmations").alias("n")), as_of, start_date).select(
        "users", F.col("n").alias("confirmations"), "days", "per_day",
        F.round("per_day", 0).cast("long").alias("per_day_shown"))
