"""Edge lists, pair pages, lookups, the feed and the digest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchgraph.operators import edges, reports
from vouchgraph.sources import load_graph, read_table


def confirmations_given(spark: SparkSession, path: str, show_hidden: bool = False) -> DataFrame:
    """For every member, the confirmations they gave and whether each was returned."""
    g = load_graph(spark, path)
    return edges.confirmations_given(g.users, g.confirmations, show_hidden)


def confirmations_received(spark: SparkSession, path: str, show_hidden: bool = False) -> DataFrame:
    """For every member, the confirmations they received and whether each was returned."""
    g = load_graph(spark, path)
    return edges.confirmations_received(g.users, g.confirmations, show_hidden)


def pair_detail(spark: SparkSession, path: str) -> DataFrame:
    """Every pair of members with an edge, with the confirmation in each direction."""
    g = load_graph(spark, path)
    return edges.pair_detail(g.users, g.confirmations)


def mutual_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of distinct members who confirmed each other, neither edge deleted."""
    return edges.mutual_pairs(read_table(spark, path, "confirmations"))


def has_confirmed(spark: SparkSession, path: str) -> DataFrame:
    """Whether each pair asked by the incoming events is already stored."""
    return edges.has_confirmed(read_table(spark, path, "confirmations"),
                               read_table(spark, path, "confirmation_events"))


def confirmation_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Stored time and comment of each pair asked by the incoming events."""
    return edges.confirmation_lookup(read_table(spark, path, "confirmations"),
                                     read_table(spark, path, "confirmation_events"))


def users_by_id(spark: SparkSession, path: str) -> DataFrame:
    """Members named as givers by the incoming events."""
    ids = read_table(spark, path, "confirmation_events").select(F.col("giver_id").alias("user_id"))
    return edges.users_by_id(read_table(spark, path, "users"), ids)


def users_by_name(spark: SparkSession, path: str) -> DataFrame:
    """Members found by the names of sign-up requests, compared as the project compares names."""
    names = (read_table(spark, path, "signup_events").where(F.length("user_name") > 0)
             .select(F.col("user_name").alias("query")))
    return edges.users_by_name(read_table(spark, path, "users"), names)


def recent_confirmations(spark: SparkSession, path: str, count: int = edges.FEED_PAGE_SIZE) -> DataFrame:
    """The whole paged feed of visible confirmations, newest first."""
    g = load_graph(spark, path)
    return edges.recent_confirmations(g.users, g.confirmations, count)


def daily_digest(spark: SparkSession, path: str, as_of=None, day: int = 1, delta: int = 1) -> DataFrame:
    """The bot's daily list of new visible confirmations."""
    g = load_graph(spark, path)
    return edges.daily_digest(g.users, g.confirmations, as_of, day, delta)


def format_feed(spark: SparkSession, path: str, base_url: str = edges.WIKI_BASE_URL) -> DataFrame:
    """Every stored confirmation rendered for display."""
    return edges.format_feed(read_table(spark, path, "confirmations"), base_url)


def mask_hidden(spark: SparkSession, path: str) -> DataFrame:
    """Display names with hidden members redacted."""
    return edges.mask_hidden(read_table(spark, path, "users"))


def sort_report(spark: SparkSession, path: str,
                by: Sequence[tuple[str, bool]] = (("display_name", False),)) -> DataFrame:
    """The member list sorted by (column, descending) pairs as the interactive tables sort it."""
    g = load_graph(spark, path)
    return reports.sort_report(g.users, g.confirmations, by)


def feed_page(spark: SparkSession, path: str, page: int = 1, count: int = edges.FEED_PAGE_SIZE) -> DataFrame:
    """One page of the feed (pages start at 1), computed as a top-k."""
    g = load_graph(spark, path)
    return edges.feed_page(g.users, g.confirmations, page, count)
