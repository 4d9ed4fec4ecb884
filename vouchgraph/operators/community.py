"""How the community grows together: trust passed along confirmations, meetups, activity of cohorts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchgraph.functions.times import as_datetime, month_key
from vouchgraph.operators.degrees import attach_counts
from vouchgraph.operators.visibility import visible_confirmations, visible_users, with_shown_endpoint
from vouchgraph.session import materialize, materialize_by

# A wiki link in a comment; its page and label lie between the brackets.
PAGE_LINK = r"\[\[([^\[\]]+)\]\]"
BUSY_GIVER = 100_000


def trust_scores(users: DataFrame, confirmations: DataFrame, damping: float = 0.85,
                 tolerance: float = 9e-4, memory: int = 5) -> DataFrame:
    """PageRank of the visible members over their live confirmations, with degrees.

    Members who give no confirmation pass their score to everyone alike, which only scales all
    scores. So the rounds solve ``weight = 1 + damping * received shares`` and the weights are
    divided by their sum at the end. A round starts from the mix of the last ``memory`` rounds that
    comes closest to a solution (Anderson acceleration), which takes less than half the rounds of
    plain repetition. Rounds stop once no weight changes by more than ``tolerance``;
    every weight is then within that fraction of the solution.

    Confirmations lie in buckets of their givers and weights in buckets of the members, so a round only
    shuffles what the receivers get. Each round writes its own weights and reads those of the last ones.
    Givers of more than ``BUSY_GIVER`` confirmations are few: theirs lie apart, spread over all tasks.
    """
    ids = visible_users(users, False, False).select("user_id")
    edges = materialize(
        confirmations.where(~F.col("is_deleted") & (F.col("giver_id") != F.col("receiver_id")))
        .select("giver_id", "receiver_id")
        .join(ids.withColumnRenamed("user_id", "giver_id"), "giver_id", "left_semi")
        .join(ids.withColumnRenamed("user_id", "receiver_id"), "receiver_id", "left_semi"), "trust")
    nodes = materialize_by(attach_counts(
        ids, *(edges.groupBy(F.col(side).alias("user_id")).agg(F.count(F.lit(1)).alias(name))
               for side, name in (("giver_id", "given"), ("receiver_id", "received")))).repartition("user_id"), "trust", "user_id")
    busy = F.broadcast(nodes.where(F.col("given") > BUSY_GIVER).select(F.col("user_id").alias("giver_id")))
    apart = materialize(edges.join(busy, "giver_id", "left_semi"), "trust")
    edges = materialize_by(edges.join(busy, "giver_id", "left_anti").repartition("giver_id"), "trust", "giver_id")
    # The weights that the last rounds found, newest first, and by how much each changed.
    last = [materialize_by(nodes.select("user_id", F.lit(1.0).alias("found"), F.lit(0.0).alias("change")), "trust", "user_id")]
    mix, done, change, all_alike = [1.0], 0, 1.0, apart.isEmpty()
    while change > tolerance:
        parts = F.zip_with("found", F.array(*map(F.lit, mix)), lambda weight, part: weight * part)
        rounds = _with_rounds(nodes, last).withColumn("weight", F.aggregate(parts, F.lit(0.0), lambda total, part: total + part))
        shares = rounds.where(F.col("given") > 0).select(
            F.col("user_id").alias("giver_id"), (F.col("weight") / F.col("given")).alias("share"), "given")
        sent = edges.join(shares.hint("shuffle_hash"), "giver_id")
        if not all_alike:
            sent = sent.unionByName(apart.join(F.broadcast(shares.where(F.col("given") > BUSY_GIVER)), "giver_id"))
        received = sent.groupBy(F.col("receiver_id").alias("user_id")).agg(F.sum("share").alias("shares"))
        new = 1 + damping * F.coalesce("shares", F.lit(0.0))
        kept = min(done, memory)
        newest = materialize_by(rounds.join(received.hint("shuffle_hash"), "user_id", "left").select(
            "user_id", new.alias("found"), (new - F.col("weight")).alias("change")), "trust", "user_id")
        last = [newest, *last[:kept]]
        change, mix = _best_mix(_with_rounds(nodes, last), kept)
        done += 1
    total = last[0].agg(F.sum("found")).first()[0] or 1.0
    return nodes.join(last[0], "user_id").select("user_id", (F.col("found") / total).alias("score"), "given", "received")


def _with_rounds(nodes: DataFrame, last: list[DataFrame]) -> DataFrame:
    """Members with the weights that rounds found (found) and by how much each changed (changes)."""
    for i, weights in enumerate(last):
        weights = weights.select("user_id", F.col("found").alias(f"found{i}"), F.col("change").alias(f"change{i}"))
        nodes = nodes.join(weights.hint("shuffle_hash"), "user_id")
    return nodes.select("user_id", "given", "received", *(
        F.array(*(f"{name}{i}" for i in range(len(last)))).alias(to) for name, to in (("found", "found"), ("change", "changes"))))


def _best_mix(rounds: DataFrame, earlier: int) -> tuple[float, list[float]]:
    """The largest change of the newest round, and the shares of it and the ``earlier`` ones in the mix that changes least.

    Squared changes are divided by the weights. In that measure a round never takes a mix farther from the solution.
    """
    newest = F.get("changes", F.lit(0))
    apart = [F.get("changes", F.lit(i + 1)) - newest for i in range(earlier)]
    scale = F.greatest(F.get("found", F.lit(0)), F.lit(1.0))
    largest, *sums = rounds.agg(F.max(F.abs(newest)), *(
        F.sum(a * b / scale) for a in apart for b in [*apart, -newest])).first()
    if largest is None or not earlier:
        return largest or 0.0, [1.0]
    table = np.array(sums).reshape(earlier, earlier + 1)
    parts = np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=1e-12)[0].tolist()
    return largest, [1.0 - sum(parts), *parts]


def meetup_report(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Per wiki page linked in comments of visible confirmations: confirmations, members and period.

    Rows are first added up per page and member, so a page that most comments link doesn't gather
    in one task.
    """
    pages = F.transform(F.regexp_extract_all("comment", F.lit(PAGE_LINK), 1),
                        lambda link: F.trim(F.replace(F.substring_index(link, "|", 1), F.lit("_"), F.lit(" "))))
    linked = (visible_confirmations(users, confirmations.where(F.col("comment").contains("[[")))
              .select("giver_id", "receiver_id", "confirmed_at", F.explode(F.array_distinct(pages)).alias("page"))
              .where(F.col("page") != ""))
    # The giver's row counts the confirmation, the receiver's row only the member.
    ends = F.explode(F.array(F.struct(F.col("giver_id").alias("member"), F.lit(1).alias("n")),
                             F.struct(F.col("receiver_id").alias("member"), F.lit(0).alias("n"))))
    by_member = linked.select("page", "confirmed_at", ends.alias("end")).groupBy("page", "end.member").agg(
        F.sum("end.n").alias("n"), F.min("confirmed_at").alias("first_at"), F.max("confirmed_at").alias("last_at"))
    return by_member.groupBy("page").agg(
        F.sum("n").alias("confirmations"), F.count(F.lit(1)).alias("members"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def _month_number(col: str) -> Column:
    return F.year(col) * 12 + F.month(col)


def cohort_activity(users: DataFrame, confirmations: DataFrame, as_of=None) -> DataFrame:
    """Of the visible members who joined in a month, how many gave confirmations in each month since.

    Deleted confirmations and those to hidden members don't count. Months run to that of ``as_of``.
    """
    end = as_datetime(as_of)
    last = end.year * 12 + end.month
    members = (visible_users(users, False, False)
               .select("user_id", month_key("joined_at").alias("cohort"), _month_number("joined_at").alias("joined"))
               .where(F.col("joined") <= last))
    months = (members.groupBy("cohort", "joined").agg(F.count(F.lit(1)).alias("members"))
              .withColumn("months_since", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("joined")))))
    live = with_shown_endpoint(confirmations.where(~F.col("is_deleted")), users, "receiver_id")
    active = (live.select(F.col("giver_id").alias("user_id"), _month_number("confirmed_at").alias("month")).distinct()
              .join(members, "user_id")
              .groupBy("cohort", (F.col("month") - F.col("joined")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (months.join(active, ["cohort", "months_since"], "left")
            .select("cohort", "months_since", "members", F.coalesce("active", F.lit(0)).cast("long").alias("active")))
