"""Graph traversals over the confirmation graph, as rounds of joins and aggregations.

Each round is one distributed step over all edges; the edge sets of the
rounds are checkpointed to the shared folder so that lineage stays short and
a lost executor only repeats its own round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.operators.degrees import live_in_degree
from vouchgraph.session import materialize, shared_dir

BROADCAST_LINKS = 500_000  # at two long ids each, some 10 MB
MERGED_ROUNDS = 16


def mutual_links(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Undirected links (u, v), stored in both directions, between non-hidden members who
    confirmed each other with neither edge deleted."""
    from vouchgraph.operators.edges import mutual_pairs

    nodes = users.where(~F.col("is_hidden")).select("user_id")
    pairs = (mutual_pairs(confirmations)
             .join(nodes.withColumnRenamed("user_id", "user_a"), "user_a", "left_semi")
             .join(nodes.withColumnRenamed("user_id", "user_b"), "user_b", "left_semi"))
    return pairs.select(F.col("user_a").alias("u"), F.col("user_b").alias("v")).unionByName(
        pairs.select(F.col("user_b").alias("u"), F.col("user_a").alias("v")))


def _canonical(links: DataFrame) -> DataFrame:
    """Links as (a, b) with a > b, each once."""
    return links.select(F.greatest("u", "v").alias("a"), F.least("u", "v").alias("b")) \
        .where(F.col("a") != F.col("b")).distinct()


def _smallest_below(e: DataFrame, links: int) -> DataFrame:
    """For each node with a smaller neighbour: (node, its smallest neighbour).

    Up to ``BROADCAST_LINKS`` links it goes to every task. Beyond that it is written out first, so that
    adaptive execution can split the join of a node with many links.
    """
    m = e.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    return F.broadcast(m) if links <= BROADCAST_LINKS else materialize(m, "components")


def _large_star(e: DataFrame, links: int) -> DataFrame:
    """Re-link every node to the smallest id in the neighbourhood of each smaller neighbour:
    (a, b) becomes (a, m(b)), where m(b) is b's smallest neighbour or b itself. Never adds links."""
    m = _smallest_below(e, links)
    out = e.join(m, F.col("b") == F.col("node"), "left").select(
        "a", F.coalesce(F.col("m"), F.col("b")).alias("b"))
    return materialize(out.distinct(), "components")


def _small_star(e: DataFrame, links: int) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them. Never adds links."""
    ends = F.explode(F.array("a", "b")).alias("a")
    out = e.join(_smallest_below(e, links), F.col("a") == F.col("node")).select(ends, F.col("m").alias("b"))
    return materialize(out.where(F.col("a") != F.col("b")).distinct(), "components")


def _signature(e: DataFrame) -> tuple:
    """Size and two independent hash folds of a link set: equal signatures mean the rounds
    stopped changing the links (a collision of both folds is negligible). XOR cannot
    overflow, whatever the number of links."""
    row = e.agg(F.count(F.lit(1)).alias("n"),
                F.bit_xor(F.xxhash64("a", "b")).alias("h1"),
                F.bit_xor(F.hash("b", "a").cast("long")).alias("h2")).first()
    return (row.n, row.h1, row.h2)


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest id of its component (component_id) for every linked node, except that id itself.

    ``links`` has undirected (u, v). Large-star and small-star rounds (Kiveris et al., 2014)
    alternate until the links stop changing. Links are kept once, from the larger to the smaller
    id. The rounds needed grow with the logarithm of the component size, not with its diameter;
    each is written once to the shared folder.
    """
    e = materialize(_canonical(links), "components")
    seen, now = None, _signature(e)
    while now != seen:
        e, seen = _small_star(_large_star(e, now[0]), now[0]), now
        now = _signature(e)
    return e.select(F.col("a").alias("node"), F.col("b").alias("component_id"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Component label and size for each of ``nodes`` (user_id), linked or not."""
    label = component_labels(links).withColumnRenamed("node", "user_id")
    out = nodes.select("user_id").join(label, "user_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "user_id"))
    # Both sides of the last join are written out: adaptive execution splits a giant component.
    out = materialize(out, "components")
    sizes = materialize(out.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")), "components")
    return out.join(sizes, "component_id").select("user_id", "component_id", "component_size")


def mutual_components(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Components of non-hidden members linked by mutual, non-deleted confirmations."""
    nodes = users.where(~F.col("is_hidden")).select("user_id")
    return connected_components(nodes, mutual_links(users, confirmations))


def default_seed(users: DataFrame, confirmations: DataFrame) -> DataFrame:
    """The member with the most non-deleted incoming confirmations, ties to the smallest id."""
    deg = users.select("user_id").join(live_in_degree(confirmations, "d"), "user_id", "left")
    return deg.orderBy(F.desc(F.coalesce("d", F.lit(0))), "user_id").limit(1).select("user_id")


def confirmation_hops(users: DataFrame, confirmations: DataFrame, seed: int | None = None) -> DataFrame:
    """Length of the shortest chain of non-deleted confirmations from each member to the seed.

    Breadth-first from the seed, against the edges: each round joins the newest frontier with the
    edges and keeps givers not reached before, until there are none. Only members are nodes. The
    rounds' members are merged into one table now and then, so that late rounds take no longer than early ones.
    """
    shared_dir(users.sparkSession)
    ids = users.select("user_id")
    edges = (confirmations.where(~F.col("is_deleted")).select("giver_id", "receiver_id")
             .join(ids.withColumnRenamed("user_id", "giver_id"), "giver_id", "left_semi")
             .join(ids.withColumnRenamed("user_id", "receiver_id"), "receiver_id", "left_semi")
             .where(F.col("giver_id") != F.col("receiver_id")))
    edges = materialize(edges, "hops")
    if seed is None:
        start = default_seed(users, confirmations)
    else:
        start = ids.where(F.col("user_id") == F.lit(seed))
    frontier = materialize(start.select("user_id", F.lit(0).alias("hops")), "hops")
    reached, hops = frontier, 0
    while not frontier.isEmpty():
        hops += 1
        frontier = materialize(
            edges.join(frontier.select(F.col("user_id").alias("receiver_id")), "receiver_id")
            .select(F.col("giver_id").alias("user_id")).distinct()
            .join(reached.select("user_id"), "user_id", "left_anti")
            .select("user_id", F.lit(hops).alias("hops")), "hops")
        reached = reached.unionByName(frontier)
        if hops % MERGED_ROUNDS == 0:
            reached = materialize(reached.coalesce(reached.sparkSession.sparkContext.defaultParallelism), "hops")
    return reached
