"""Audits of who vouches for whom: verifications that rest on banned members, and members who may be one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchgraph.operators.ingest import VERIFY_THRESHOLD
from vouchgraph.session import materialize

# Keeps rounding from turning a whole number of shared receivers into the next one.
ROUNDING = 1e-9


def ban_fallout(users: DataFrame, confirmations: DataFrame, threshold: int = VERIFY_THRESHOLD) -> DataFrame:
    """Members who would lose their verification if banned members' confirmations were void:
    user_id, round, received, remaining.

    In the first round the confirmations given by banned members are void, in later ones also those given by
    members who lost their verification before. Verified members who aren't banned and have ``threshold``
    confirmations can lose it, when fewer than that are left. ``remaining`` counts those left at the end.

    A round joins only the confirmations given by the members who lost their verification in the round before.
    """
    received = confirmations.groupBy(F.col("receiver_id").alias("user_id")).agg(F.count(F.lit(1)).alias("received"))
    at_stake = (users.where(F.col("verified_at").isNotNull() & ~F.col("is_banned")).select("user_id")
                .join(received.where(F.col("received") >= threshold), "user_id"))
    state = materialize(at_stake.select("user_id", F.lit(None).cast("int").alias("round"), "received",
                                        F.col("received").alias("remaining")), "fallout")
    banned = users.where("is_banned").select("user_id")
    # Only banned members and those at stake can have void confirmations.
    edges = materialize(confirmations.select("giver_id", "receiver_id")
                        .join(state.select(F.col("user_id").alias("receiver_id")), "receiver_id", "left_semi")
                        .join(banned.union(state.select("user_id")).withColumnRenamed("user_id", "giver_id"),
                              "giver_id", "left_semi"), "fallout")
    void, number = banned, 0
    while not void.isEmpty():
        number += 1
        gone = (edges.join(void.withColumnRenamed("user_id", "giver_id"), "giver_id", "left_semi")
                .groupBy(F.col("receiver_id").alias("user_id")).agg(F.count(F.lit(1)).alias("gone")))
        left = F.col("remaining") - F.coalesce("gone", F.lit(0))
        state = materialize(state.join(gone, "user_id", "left").select(
            "user_id", F.coalesce("round", F.when(left < threshold, F.lit(number))).alias("round"),
            "received", left.alias("remaining")), "fallout")
        void = state.where(F.col("round") == number).select("user_id")
    return state.where(F.col("round").isNotNull())


def _circles(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """The members whom each member confirmed: user_id, receiver_id, place, size.

    ``place`` counts a member's receivers from 1, those with the fewest givers first.
    """
    edges = (confirmations.where(~F.col("is_deleted") & (F.col("giver_id") != F.col("receiver_id")))
             .select(F.col("giver_id").alias("user_id"), "receiver_id").distinct()
             .join(users.select("user_id"), "user_id", "left_semi"))
    edges = materialize(edges, "circles")
    givers = edges.groupBy("receiver_id").agg(F.count(F.lit(1)).alias("givers"))
    sizes = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("size"))
    rare_first = Window.partitionBy("user_id").orderBy("givers", "receiver_id")
    return materialize(edges.join(givers, "receiver_id").join(sizes, "user_id").select(
        "user_id", "receiver_id", F.row_number().over(rare_first).alias("place"), "size"), "circles")


def double_accounts(users: DataFrame, confirmations: DataFrame, min_common: int = 3,
                    min_similarity: float = 0.5) -> DataFrame:
    """Pairs of members who confirmed largely the same people: user_a, user_b, common, similarity, given_a, given_b.

    ``common`` receivers of both are at least ``min_common`` and, divided by the receivers of either, at least
    ``min_similarity``. Deleted confirmations and self-confirmations don't count.

    Every such pair is found without pairing up all givers of a receiver. If two members need n receivers in common
    and each sorts theirs by one order, they share one that isn't among the last n - 1 of either. With the
    least confirmed receivers first, the widely confirmed ones hardly ever take part in that search.
    """
    if min_common < 1:
        raise ValueError("min_common must be at least 1")
    circles = _circles(users, confirmations)
    needed = F.greatest(F.lit(min_common), F.ceil(F.col("size") * min_similarity - ROUNDING))
    first = materialize(circles.where(F.col("place") <= F.col("size") - needed + 1), "circles")
    a, b = first.alias("a"), first.alias("b")
    both = F.col("a.size") + F.col("b.size")
    # What two members can share from their first common receiver on.
    most = 1 + F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    pairs = a.join(b, (F.col("a.receiver_id") == F.col("b.receiver_id")) & (F.col("a.user_id") < F.col("b.user_id"))
                   & (most >= min_common) & (most >= both * (min_similarity / (1 + min_similarity)) - ROUNDING))
    pairs = materialize(pairs.select(F.col("a.user_id").alias("user_a"), F.col("b.user_id").alias("user_b"),
                                     F.col("a.size").alias("given_a"), F.col("b.size").alias("given_b")).distinct(), "pairs")
    given = circles.select("user_id", "receiver_id")
    shared = (pairs.join(given.withColumnRenamed("user_id", "user_a"), "user_a")
              .join(given.withColumnRenamed("user_id", "user_b"), ["user_b", "receiver_id"], "left_semi")
              .groupBy("user_a", "user_b", "given_a", "given_b").agg(F.count(F.lit(1)).alias("common")))
    similarity = F.col("common") / (F.col("given_a") + F.col("given_b") - F.col("common"))
    return (shared.withColumn("similarity", similarity)
            .where((F.col("common") >= min_common) & (F.col("similarity") >= min_similarity))
            .select("user_a", "user_b", "common", "similarity", "given_a", "given_b"))
