"""Global positions over a sorted DataFrame without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. Instead the data is range-partitioned by the sort, tagged with
its partition and index, written once to the shared folder, counted per
partition (one small row per partition), and each row's position is its
partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchgraph.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def with_position(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following ``order``; the order must be total."""
    sorted_ = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "ranking")
    part = F.shiftright("_mid", _ROW_BITS)
    counts = sorted_.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # One row per partition of the sorted data, so the broadcast side is bounded.
    joined = sorted_.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    index = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (joined.withColumn(name, (F.col("_offset") + index + 1).cast("long"))
            .drop("_part", "_offset", "_mid"))
