"""Suggest members to each other by the contacts they share.

Counting common contacts pairs up the contacts of every member, which for a member whom everybody has met
is the square of the community. So the busiest members are left out of the pairing. Each member has a mask
that tells which of them are contacts, and only the few different masks are compared with one another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchgraph.operators.graph import mutual_links
from vouchgraph.operators.ranking import with_position
from vouchgraph.session import materialize


def suggest_contacts(users: DataFrame, confirmations: DataFrame, k: int = 10, busiest: int = 10) -> DataFrame:
    """Up to ``k`` members for each member who share contacts with them and whom no stored confirmation links
    to them: user_id, position (from 1), suggested_id, common (contacts).

    Contacts confirmed each other, neither deleted. Members who are hidden or banned are left out
    everywhere. Most common contacts come first, then the smaller id.

    ``busiest`` members, at most 62, are compared by masks, of which there are 2^busiest at most.
    """
    links = materialize(mutual_links(users.where(~F.col("is_banned")), confirmations), "contacts")
    busy = [r.v for r in links.groupBy("v").count().orderBy(F.desc("count"), "v").limit(busiest).collect()]
    is_busy = F.col("v").isin(busy)
    bit = reduce(lambda rest, i: F.when(F.col("v") == busy[i], F.lit(1 << i)).otherwise(rest), range(len(busy)), F.lit(0))
    masks = materialize(links.where(is_busy).groupBy("u").agg(F.bit_or(bit.cast("long")).alias("mask")), "masks")

    shared = _through_others(links.where(~is_busy), masks).unionByName(_through_busy(masks, confirmations, k))
    stored = confirmations.select(F.col("giver_id").alias("a"), F.col("receiver_id").alias("b"))
    known = stored.unionByName(stored.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # A pair with contacts of both kinds comes twice, once with all of them.
    found = shared.groupBy("a", "b").agg(F.max("common").alias("common")).join(known, ["a", "b"], "left_anti")
    best = Window.partitionBy("a").orderBy(F.desc("common"), "b")
    return (found.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select(F.col("a").alias("user_id"), "position", F.col("b").alias("suggested_id"), "common"))


def _in_common(left: Column, right: Column) -> Column:
    return F.coalesce(F.bit_count(left.bitwiseAND(right)), F.lit(0)).cast("long")


def _through_others(links: DataFrame, masks: DataFrame) -> DataFrame:
    """Pairs (a, b) with a common contact in ``links``, and the number of all their common contacts."""
    pairs = (links.select("v", F.col("u").alias("a")).join(links.select("v", F.col("u").alias("b")), "v")
             .where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    for side in ("a", "b"):
        pairs = pairs.join(masks.select(F.col("u").alias(side), F.col("mask").alias(f"mask_{side}")), side, "left")
    pairs = materialize(pairs.select("a", "b", (F.col("n") + _in_common(F.col("mask_a"), F.col("mask_b"))).alias("common")), "shared")
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "common"))


def _through_busy(masks: DataFrame, confirmations: DataFrame, k: int) -> DataFrame:
    """Pairs (a, b) with a common busy contact and the number of these, enough of them for ``k`` suggestions.

    Members with the same mask have the same list of others, by common contacts and id. Of that list a
    member needs the first ``k``, and one more for every confirmation and for the member's own place.
    """
    ends = confirmations.select(F.explode(F.array("giver_id", "receiver_id")).alias("u"))
    need = masks.join(ends.groupBy("u").agg(F.count(F.lit(1)).alias("stored")), "u")
    # Rounded up to a power of two, so that members of one mask share a few lengths of the list.
    level = F.ceil(F.log2(F.col("stored") + k + 1)).cast("int")
    need = materialize(need.select("u", "mask", level.alias("level")), "needs")
    longest = need.groupBy("mask").agg(F.max("level").alias("level"))

    # Within a mask only the smallest ids can be needed.
    placed = with_position(masks, "mask", "u", name="place")
    first = placed.groupBy("mask").agg(F.min("place").alias("first"))
    placed = placed.join(first, "mask").select(F.col("mask").alias("other"), F.col("u").alias("b"), (F.col("place") - F.col("first")).alias("place"))
    bits = longest.select("mask", "level", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(62)), lambda i: F.getbit("mask", i) == 1)).alias("bit"))
    pairs = (bits.join(bits.select(F.col("mask").alias("other"), "bit"), "bit").select("mask", "level", "other").distinct()
             .withColumn("common", _in_common(F.col("mask"), F.col("other"))))
    listed = pairs.join(placed, "other").where(F.col("place") < F.pow(F.lit(2.0), F.col("level")))
    listed = with_position(listed.select("mask", "common", "b"), "mask", F.desc("common"), "b", name="place")
    first = listed.groupBy("mask").agg(F.min("place").alias("first"))
    levels = need.select("mask", "level").distinct()
    lists = (listed.join(first, "mask").join(levels, "mask")
             .where(F.col("place") - F.col("first") < F.pow(F.lit(2.0), F.col("level"))).select("mask", "level", "b", "common"))
    return need.join(lists, ["mask", "level"]).where(F.col("u") != F.col("b")).select(F.col("u").alias("a"), "b", "common")
