"""Groups of linked items: links found inside a block of items, and the groups they add up to."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.operators.graph import component_labels
from vouchgraph.session import materialize

LINKS = "id long, n_links long, root long"


def summarise_links(ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Per item of a block that has links: how many items it links to, copies counted, and the
    smallest id that it reaches inside the block. ``left`` and ``right`` hold the linked rows."""
    n = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    root = ids.copy()
    while True:
        least = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        if (root == before).all():
            break
    at = np.flatnonzero(n)
    return pa.table([ids[at], n[at].astype(np.int64), root[at]], ["id", "n_links", "root"])


def linked_groups(found: DataFrame) -> DataFrame:
    """Add up the blocks' summaries: id, links (number of linked items) and component_id."""
    found = materialize(found, "links")
    labels = component_labels(found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    return (found.groupBy("id").agg(F.sum("n_links").alias("links"))
            .join(labels.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("component_id", F.coalesce("component_id", "id")))
