"""Cheap figures for very large logs: sketches instead of exact distinct counts and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.functions.times import month_key
from vouchgraph.operators.degrees import attach_counts, live_in_degree
from vouchgraph.operators.ingest import distinct_events
from vouchgraph.operators.visibility import visible_confirmations

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
DEGREE_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_givers_by_month(users: DataFrame, confirmations: DataFrame,
                                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct givers of visible confirmations per month.

    One HyperLogLog++ sketch per month is merged across partitions, so no
    shuffle carries giver ids.
    """
    visible = visible_confirmations(users, confirmations)
    return (visible.groupBy(month_key("confirmed_at").alias("year_month"))
            .agg(F.approx_count_distinct("giver_id", rsd).cast("double").alias("givers")))


def approx_degree_quantiles(users: DataFrame, confirmations: DataFrame,
                            quantiles=DEGREE_QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantiles of members' non-deleted in-degree (0 for members without edges)."""
    degrees = attach_counts(users.select("user_id"), live_in_degree(confirmations, "d"))
    qs = list(quantiles)
    values = degrees.agg(F.percentile_approx("d", qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"))


def top_receivers(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` receivers of the most distinct events, with their counts.

    Redeliveries are dropped by ``seq`` (a shuffle keyed by the unique
    ``seq``, so it cannot skew), counts are combined per partition before the
    shuffle by receiver, and the top ``k`` is kept per partition before the
    final merge. The counts are exact, which is within any tolerance.
    """
    counts = (distinct_events(events.select("seq", "receiver_id"))
              .groupBy("receiver_id").agg(F.count(F.lit(1)).alias("n")))
    return (counts.orderBy(F.desc("n"), "receiver_id").limit(k)
            .select("receiver_id", F.col("n").cast("double").alias("events")))
