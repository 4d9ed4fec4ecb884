"""Jobs over the external account directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchgraph.operators import degrees, directory
from vouchgraph.operators.visibility import with_shown_endpoint
from vouchgraph.sources import load_directory, load_graph, read_table


def resolve_account_ids(spark: SparkSession, path: str) -> DataFrame:
    """Directory ids for the names of the sign-up requests, compared exactly."""
    names = read_table(spark, path, "signup_events").select(F.col("user_name").alias("name"))
    return directory.resolve_account_ids(read_table(spark, path, "accounts"), names)


def blocked_users(spark: SparkSession, path: str) -> DataFrame:
    """Whether each member's directory account is blocked."""
    d = load_directory(spark, path)
    return directory.blocked_users(read_table(spark, path, "users"), d.accounts, d.blocks)


def previous_names(spark: SparkSession, path: str) -> DataFrame:
    """Former names from the directory's rename log, renamed at or after joining."""
    return directory.previous_names(read_table(spark, path, "users"), read_table(spark, path, "rename_log"))


def rename_chains(spark: SparkSession, path: str) -> DataFrame:
    """Each member's chain of former names."""
    return directory.rename_chains(read_table(spark, path, "users"), read_table(spark, path, "rename_log"))


def directory_mismatch(spark: SparkSession, path: str) -> DataFrame:
    """Members whose stored name no longer agrees with the directory."""
    return directory.directory_mismatch(read_table(spark, path, "users"), read_table(spark, path, "accounts"))


def name_collisions(spark: SparkSession, path: str) -> DataFrame:
    """Directory accounts whose names clash with a member's name."""
    return directory.name_collisions(read_table(spark, path, "users"), read_table(spark, path, "accounts"))


def user_profile(spark: SparkSession, path: str) -> DataFrame:
    """One profile row per member: stored fields, block flag, former name, list sizes."""
    g = load_graph(spark, path)
    d = load_directory(spark, path)
    blocked = directory.blocked_users(g.users, d.accounts, d.blocks).select("user_id", "is_blocked")
    former = directory.previous_names(g.users, d.rename_log).select("user_id", "former_name")
    edges = g.confirmations.select("giver_id", "receiver_id")
    given = (with_shown_endpoint(edges, g.users, "receiver_id")
             .groupBy(F.col("giver_id").alias("user_id")).agg(F.count(F.lit(1)).alias("given_count")))
    received = (with_shown_endpoint(edges, g.users, "giver_id")
                .groupBy(F.col("receiver_id").alias("user_id")).agg(F.count(F.lit(1)).alias("received_count")))
    base = g.users.select("user_id", "user_name", "comment", "joined_at", "verified_at", "is_hidden", "is_banned")
    out = base.join(blocked, "user_id", "left").join(former, "user_id", "left")
    out = degrees.attach_counts(out, given, received)
    return out.select(*base.columns, "is_blocked", "former_name", "given_count", "received_count")
