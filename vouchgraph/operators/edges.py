"""Edge lists, pair lookups, the feed and the daily digest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.functions.display import (
    format_boolean,
    format_date,
    format_time,
    mask_name,
    wiki_links,
)
from vouchgraph.functions.names import name_key, name_sort_key
from vouchgraph.functions.times import as_datetime, ts_literal
from vouchgraph.operators.degrees import with_reciprocity
from vouchgraph.operators.ranking import with_position

# Article path that wiki links in comments point to.
WIKI_BASE_URL = "https://de.wikipedia.org/wiki/"
# Rows per page of the feed, and rows of the feed on the front page.
FEED_PAGE_SIZE = 50
FRONT_PAGE_SIZE = 10


def _member_side(users: DataFrame, side: str, prefix: str, only_shown: bool) -> DataFrame:
    m = users if not only_shown else users.where(~F.col("is_hidden"))
    return m.select(F.col("user_id").alias(side), F.col("user_name").alias(f"{prefix}_name"),
                    F.col("is_hidden").alias(f"{prefix}_hidden"))


def confirmations_given(users: DataFrame, confirmations: DataFrame, show_hidden: bool = False) -> DataFrame:
    """Every member's given confirmations, with the receiver and whether it confirmed back.

    Deleted edges are listed and flagged. Each giver's rows come newest first.
    """
    edges = with_reciprocity(confirmations)
    givers = users.select(F.col("user_id").alias("giver_id"))
    out = (edges.join(givers, "giver_id", "left_semi")
           .join(_member_side(users, "receiver_id", "receiver", not show_hidden), "receiver_id"))
    return out.select("giver_id", "receiver_id", "receiver_name", "receiver_hidden", "confirmed_at",
                      "comment", "is_deleted", "reciprocated").orderBy(
        "giver_id", F.desc("confirmed_at"), "receiver_id")


def confirmations_received(users: DataFrame, confirmations: DataFrame, show_hidden: bool = False) -> DataFrame:
    """Every member's received confirmations, with the giver and whether it was confirmed back."""
    edges = with_reciprocity(confirmations)
    receivers = users.select(F.col("user_id").alias("receiver_id"))
    out = (edges.join(receivers, "receiver_id", "left_semi")
           .join(_member_side(users, "giver_id", "giver", not show_hidden), "giver_id"))
    return out.select("giver_id", "receiver_id", "giver_name", "giver_hidden", "confirmed_at",
                      "comment", "is_deleted", "reciprocated").orderBy(
        "receiver_id", F.desc("confirmed_at"), "giver_id")


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Distinct directed (giver_id, receiver_id) pairs of any DataFrame that has them."""
    return df.select("giver_id", "receiver_id").distinct()


def has_confirmed(confirmations: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each asked directed pair, whether a confirmation is stored (deleted ones count)."""
    stored = confirmations.select("giver_id", "receiver_id", F.lit(True).alias("exists"))
    return (distinct_pairs(pairs).join(stored, ["giver_id", "receiver_id"], "left")
            .select("giver_id", "receiver_id", F.coalesce("exists", F.lit(False)).alias("exists")))


def confirmation_lookup(confirmations: DataFrame, pairs: DataFrame) -> DataFrame:
    """Time, comment and deleted flag of the asked directed pairs that are stored."""
    return (confirmations.join(distinct_pairs(pairs), ["giver_id", "receiver_id"], "left_semi")
            .select("giver_id", "receiver_id", "confirmed_at", "comment", "is_deleted"))


def users_by_id(users: DataFrame, ids: DataFrame) -> DataFrame:
    """Members for a set of ids (column ``user_id``), all flags, without the last-update time."""
    return (users.join(ids.select("user_id").distinct(), "user_id", "left_semi")
            .select("user_id", "user_name", "comment", "joined_at", "verified_at", "is_hidden", "is_banned"))


def users_by_name(users: DataFrame, names: DataFrame) -> DataFrame:
    """Members whose name equals a query (column ``query``) ignoring case, accents and trailing blanks."""
    queries = names.select("query").distinct()
    members = users.select("user_id", "user_name", "joined_at", "verified_at", "is_hidden", "is_banned")
    return (queries.join(members, name_key(queries["query"]) == name_key(members["user_name"]))
            .select("query", "user_id", "user_name", "joined_at", "verified_at", "is_hidden", "is_banned"))


def pair_detail(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Each unordered pair of distinct members with an edge, and the edge in each direction."""
    ids = users.select("user_id")
    edges = (confirmations.where(F.col("giver_id") != F.col("receiver_id"))
             .join(ids.withColumnRenamed("user_id", "giver_id"), "giver_id", "left_semi")
             .join(ids.withColumnRenamed("user_id", "receiver_id"), "receiver_id", "left_semi"))
    lo, hi = F.least("giver_id", "receiver_id"), F.greatest("giver_id", "receiver_id")
    detail = F.struct("confirmed_at", "comment")
    pairs = edges.groupBy(lo.alias("user_a"), hi.alias("user_b")).agg(
        F.max(F.when(F.col("giver_id") == lo, detail)).alias("ab"),
        F.max(F.when(F.col("giver_id") == hi, detail)).alias("ba"))
    names = users.select("user_id", "user_name")
    out = (pairs.join(names.select(F.col("user_id").alias("user_a"), F.col("user_name").alias("name_a")), "user_a")
           .join(names.select(F.col("user_id").alias("user_b"), F.col("user_name").alias("name_b")), "user_b"))
    return out.select(
        "user_a", "user_b", "name_a", "name_b",
        F.col("ab").isNotNull().alias("a_to_b_exists"), F.col("ab.confirmed_at").alias("a_to_b_at"),
        F.col("ab.comment").alias("a_to_b_comment"),
        F.col("ba").isNotNull().alias("b_to_a_exists"), F.col("ba.confirmed_at").alias("b_to_a_at"),
        F.col("ba.comment").alias("b_to_a_comment"))


def mutual_pairs(confirmations: DataFrame) -> DataFrame:
    """Unordered pairs of distinct ids that confirmed each other, neither edge deleted."""
    live = confirmations.where(~F.col("is_deleted") & (F.col("giver_id") != F.col("receiver_id")))
    lo, hi = F.least("giver_id", "receiver_id"), F.greatest("giver_id", "receiver_id")
    return (live.groupBy(lo.alias("user_a"), hi.alias("user_b"))
            .agg(F.min("giver_id").alias("_g0"), F.max("giver_id").alias("_g1"),
                 F.min("confirmed_at").alias("first_at"), F.max("confirmed_at").alias("second_at"))
            .where(F.col("_g0") != F.col("_g1")).drop("_g0", "_g1"))


def _visible_with_names(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Visible confirmations with their members' names; the joins that add the names drop hidden members."""
    names = users.where(~F.col("is_hidden")).select("user_id", "user_name")
    edges = confirmations.where(~F.col("is_deleted"))
    return (edges.join(names.select(F.col("user_id").alias("giver_id"), F.col("user_name").alias("giver_name")),
                       "giver_id")
            .join(names.select(F.col("user_id").alias("receiver_id"),
                               F.col("user_name").alias("receiver_name")), "receiver_id"))


def recent_confirmations(users: DataFrame, confirmations: DataFrame, count: int = FEED_PAGE_SIZE) -> DataFrame:
    """The whole feed of visible confirmations, newest first, with position and page."""
    if count < 1:
        raise ValueError("count must be at least 1")
    feed = _visible_with_names(users, confirmations)
    ranked = with_position(feed, F.desc("confirmed_at"), "giver_id", "receiver_id")
    return ranked.select(
        "position", (F.floor((F.col("position") - 1) / count) + 1).cast("long").alias("page"),
        "giver_name", "receiver_name", "comment", "is_deleted", "confirmed_at")


def feed_page(users: DataFrame, confirmations: DataFrame, page: int = 1, count: int = FEED_PAGE_SIZE) -> DataFrame:
    """One page of the feed; pages start at 1. Runs as a top-k, without ranking the whole feed."""
    if page < 1:
        raise ValueError("pages start at 1")
    feed = _visible_with_names(users, confirmations)
    return (feed.orderBy(F.desc("confirmed_at"), "giver_id", "receiver_id")
            .offset((page - 1) * count).limit(count)
            .select("giver_name", "receiver_name", "comment", "is_deleted", "confirmed_at"))


def daily_digest(users: DataFrame, confirmations: DataFrame, as_of=None, day: int = 1, delta: int = 1) -> DataFrame:
    """Visible confirmations strictly inside (midnight - day days, that + delta days), by receiver name."""
    midnight = as_datetime(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    lower = ts_literal(midnight) - F.make_dt_interval(F.lit(day))
    upper = lower + F.make_dt_interval(F.lit(delta))
    inside = confirmations.where((F.col("confirmed_at") > lower) & (F.col("confirmed_at") < upper))
    edges = _visible_with_names(users, inside)
    return (edges.select("receiver_name", "giver_name", "confirmed_at")
            .orderBy(name_sort_key("receiver_name"), "giver_name", "confirmed_at"))


def format_feed(confirmations: DataFrame, base_url: str = WIKI_BASE_URL, greedy: bool = True) -> DataFrame:
    """Every stored confirmation rendered for display."""
    return confirmations.select(
        "giver_id", "receiver_id",
        format_date("confirmed_at").alias("date_text"),
        format_time("confirmed_at").alias("time_text"),
        format_boolean("is_deleted").alias("deleted_text"),
        wiki_links("comment", base_url, greedy).alias("comment_html"))


def mask_hidden(users: DataFrame) -> DataFrame:
    """Each member's display name: the hidden label for hidden members."""
    return users.select("user_id", mask_name("user_name", "is_hidden").alias("display_name"))


def mask_report(report: DataFrame, names_to_flags: dict[str, str]) -> DataFrame:
    """Redact every name column of a report whose hidden flag column is true.

    ``names_to_flags`` maps a name column to the column telling whether that
    member is hidden. Rows and other columns are unchanged.
    """
    out = report
    for name_col, flag_col in names_to_flags.items():
        out = out.withColumn(name_col, mask_name(name_col, flag_col))
    return out
