"""Member counts, member lists and the front page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchgraph.operators import degrees, visibility
from vouchgraph.sources import load_graph, read_table


def user_count(spark: SparkSession, path: str) -> DataFrame:
    """Number of members for each combination of the hidden and banned switches."""
    return degrees.user_count(read_table(spark, path, "users"))


def confirmation_count(spark: SparkSession, path: str) -> DataFrame:
    """Number of confirmations for each combination of the deleted and hidden switches."""
    g = load_graph(spark, path)
    return degrees.confirmation_count(g.users, g.confirmations)


def given_count(spark: SparkSession, path: str) -> DataFrame:
    """Out-degree of every member, with and without hidden receivers."""
    g = load_graph(spark, path)
    return degrees.given_count(g.users, g.confirmations)


def received_count(spark: SparkSession, path: str) -> DataFrame:
    """In-degree of every member, with and without hidden givers."""
    g = load_graph(spark, path)
    return degrees.received_count(g.users, g.confirmations)


def visible_users(spark: SparkSession, path: str, show_hidden: bool = False,
                  show_banned: bool = False) -> DataFrame:
    """Members as the public pages list them."""
    return visibility.visible_users(read_table(spark, path, "users"), show_hidden, show_banned)


def visible_confirmations(spark: SparkSession, path: str) -> DataFrame:
    """Confirmations as feeds and statistics use them."""
    g = load_graph(spark, path)
    return visibility.visible_confirmations(g.users, g.confirmations)


def user_directory(spark: SparkSession, path: str, show_hidden: bool = False,
                   show_banned: bool = False) -> DataFrame:
    """The public member list with confirmations given and received."""
    g = load_graph(spark, path)
    return degrees.user_directory(g.users, g.confirmations, show_hidden, show_banned)


def user_roster(spark: SparkSession, path: str) -> DataFrame:
    """The bot's roster of visible members with their non-deleted in-degree."""
    g = load_graph(spark, path)
    return degrees.user_roster(g.users, g.confirmations)


def newcomers(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Visible members who joined in the three calendar months before ``as_of``."""
    g = load_graph(spark, path)
    return degrees.newcomers(g.users, g.confirmations, as_of)


def reciprocity_report(spark: SparkSession, path: str) -> DataFrame:
    """Per member, how many given confirmations were returned."""
    g = load_graph(spark, path)
    return degrees.reciprocity_report(g.users, g.confirmations)


def graph_summary(spark: SparkSession, path: str) -> DataFrame:
    """Health figures of the stored graph, for monitoring after each load."""
    g = load_graph(spark, path)
    return degrees.graph_summary(g.users, g.confirmations)


def overview(spark: SparkSession, path: str, as_of=None, start_date=None) -> DataFrame:
    """Front-page headline numbers."""
    g = load_graph(spark, path)
    return degrees.overview(g.users, g.confirmations, as_of, start_date)
