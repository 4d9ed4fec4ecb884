"""Mix documents of many sources to target weights, along a curriculum.

Every source gives a target number of words, in passes over its documents in an order drawn by hash. Its
weight changes over the training. The integral of that weight tells how much of the target is due up to
each moment; inverted, it gives every document the moment when its words are due. Sorted by that moment,
the documents are the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchgraph.operators.ranking import with_position
from vouchgraph.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
# How each source's weight runs from the start of the training to its end, in a straight line.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; none in a null text."""
    # White space becomes one blank, so the words are one more than the blanks between them.
    flat = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    return F.coalesce(F.when(flat != "", F.length(flat) - F.length(F.replace(flat, F.lit(" "), F.lit(""))) + 1), F.lit(0)).cast("long")


def repeating(values: tuple, rank: Column) -> Column:
    """The value for a rank from 1 on, starting over after the last one."""
    return F.element_at(F.array(*map(F.lit, values)), ((rank - 1) % len(values) + 1).cast("int"))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Share the words of all sources by weight; no source gives over ``most`` times what it has.

    ``sources`` has source and source_size. What a source can't give goes to the others by weight. Adds
    rank (by code point, null last) and target.
    """
    ranked = materialize(with_position(sources, F.col("source").asc_nulls_last(), name="rank")
                         .withColumn("weight", repeating(weights, F.col("rank"))), "sources")
    # At the level L every source gives L times its weight, or all it can. L rises until the words are shared out.
    level, limit = 0.0, most * F.col("source_size") / F.col("weight")
    while True:
        full = limit <= level
        words, given, weight = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, most * F.col("source_size")).otherwise(0.0)),
            F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        higher = (words - given) / weight if weight else level
        if higher <= level:
            break
        level = higher
    return ranked.withColumn("target", F.least(most * F.col("source_size"), level * F.col("weight")))


def due_at(share: Column, start: Column, end: Column) -> Column:
    """The moment, from 0 to 1, up to which a weight that runs from ``start`` to ``end`` has brought ``share``.

    The weight's integral up to t is start*t + (end - start)*t*t/2, and half of start + end in all.
    """
    whole, slope = (start + end) / 2, end - start
    root = F.sqrt(F.greatest(start * start + 2 * slope * share * whole, F.lit(0.0)))
    return 2 * share * whole / F.greatest(start + root, F.lit(1e-300))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0,
                schedules: tuple[tuple[float, float], ...] = SCHEDULES, group_rows: int = 1000) -> DataFrame:
    """How many words the mix takes of every document, and when.

    Returns for every row: doc_id, source, size (words), source_size, target (of its source), taken (words,
    repeats counted) and due (the moments, from 0 to 1, at which its repeats start; empty if it isn't taken).
    A source's documents come in passes until its target is reached to the word; the last one may be cut.
    ``weights`` and ``schedules`` go to the sources by code point, null last, and start over after the last.

    Null and empty texts have no words and are never taken. Repeated rows count as documents of their own, in
    any order among themselves. An empty table gives an empty one; other columns are ignored. A source's
    documents are ordered in groups of about ``group_rows`` by their hash, so one of any size is spread over
    many tasks.
    """
    sized = materialize(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                        .withColumn("draw", F.xxhash64("doc_id")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")),
                             weights, most)
    sources = sources.select(
        F.col("source").alias("of"), "source_size", "target", F.round("target").cast("long").alias("wanted"),
        F.ceil(F.col("rows") / group_rows).alias("groups"), repeating(tuple(s for s, _ in schedules), F.col("rank")).alias("first_weight"),
        repeating(tuple(e for _, e in schedules), F.col("rank")).alias("last_weight"))
    # The hash's range is cut evenly, so a source's groups follow one another in the order of the hash.
    placed = (sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("group", F.floor((F.col("draw") / 2.0 ** 64 + 0.5) * F.col("groups"))))
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source", "group").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("group").alias("place"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("group_start"))

    before = Window.partitionBy("source", "group").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = (placed.withColumn("in_group", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("group") == F.col("place"))))
    start, size, total, wanted = F.col("group_start") + F.col("in_group"), F.col("size"), F.col("source_size"), F.col("wanted")
    # Its words are numbers start to start + size of every pass; the mix takes the first ``wanted`` numbers.
    passes = F.when(size > 0, F.floor(wanted / F.greatest(total, F.lit(1)))).otherwise(0)
    rest = F.least(F.greatest(wanted - passes * total - start, F.lit(0)), size)
    repeats = passes + F.when(rest > 0, 1).otherwise(0)
    moments = F.transform(F.sequence(F.lit(0).cast("long"), F.greatest(repeats - 1, F.lit(0))), lambda i: due_at(
        (i * total + start) / F.greatest(wanted, F.lit(1)), F.col("first_weight"), F.col("last_weight")))
    return rows.select("doc_id", "source", "size", "source_size", "target", (passes * size + rest).alias("taken"),
                       F.when(repeats > 0, moments).otherwise(F.array().cast("array<double>")).alias("due"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for every time that a document is taken, in the order of the training: doc_id, source, due."""
    return mixed.select("doc_id", "source", F.explode("due").alias("due")).orderBy("due", "doc_id")
