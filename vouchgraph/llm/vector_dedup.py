"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again at the median along random directions; those near a
split go to both sides. Vectors are compared in full within the leaves. The trees are fitted on a
sample of bounded size, and every vector is indexed.

Splits would part a crowd of near copies that is larger than a leaf, so crowds stay out of the trees:
each is compared in full with all vectors that its members can link to.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.llm.linked import LINKS, linked_groups, summarise_links
from vouchgraph.session import materialize


class ProjectionForest:
    """Random-projection trees over unit vectors. The nodes of one level share a direction."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, spill: float, seed: int = 17):
        draw = np.random.default_rng(seed)
        self.depth = depth
        self.directions = draw.standard_normal((trees, depth, sample.shape[1]))
        self.bounds = []  # per tree and level, for each node: right from the first value on, left up to the second
        for tree in range(trees):
            levels, rows, node = [], np.arange(len(sample)), np.zeros(len(sample), np.int64)
            for level in range(depth):
                at = sample[rows] @ self.directions[tree, level]
                bounds = np.zeros((1 << level, 2))
                for k in np.unique(node):
                    bounds[k] = np.quantile(at[node == k], [0.5 - spill, 0.5 + spill])
                levels.append(bounds)
                rows, node = self._split(rows, node, at, bounds)
            self.bounds.append(levels)

    @staticmethod
    def _split(rows, node, at, bounds):
        left, right = at <= bounds[node, 1], at >= bounds[node, 0]
        return np.r_[rows[left], rows[right]], np.r_[2 * node[left], 2 * node[right] + 1]

    def leaves(self, vectors: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors`` and the leaves of ``tree`` that they lie in; a row can be in several."""
        rows, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for level in range(self.depth):
            at = (vectors @ self.directions[tree, level])[rows]
            rows, node = self._split(rows, node, at, self.bounds[tree][level])
        return rows, node

    def first_shared(self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray, tree: int, leaf: int) -> np.ndarray:
        """Which of the row pairs share no leaf before this one, counting tree by tree."""
        new = np.ones(len(left), bool)
        for earlier in range(tree + 1):
            rows, node = self.leaves(vectors, earlier)
            order = np.lexsort((node, rows))
            rows, node = rows[order], node[order]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            table = np.full((len(vectors), place.max(initial=0) + 1), -1)
            table[rows, place] = node
            for a in table.T:
                for b in table.T:
                    shared = (a[left] == b[right]) & (a[left] >= 0)
                    new &= ~(shared & (a[left] < leaf)) if earlier == tree else ~shared
        return new


class Crowds:
    """Centres with many vectors within the threshold. A vector belongs to the first centre that it is near to."""

    def __init__(self, sample: np.ndarray, threshold: float, least: float):
        self.threshold = threshold
        # No link of a member leads farther from the centre than twice the threshold's angle.
        self.reach = math.cos(min(math.pi, 2 * math.acos(min(1.0, max(-1.0, threshold))))) - 1e-9
        near = np.concatenate([sample[i:i + 512] @ sample.T >= threshold for i in range(0, len(sample), 512)])
        free, held, centres = np.ones(len(sample), bool), near.sum(axis=1), []
        while held.max() >= least:
            centres.append(int(held.argmax()))
            members = near[centres[-1]] & free
            free &= ~members
            held -= near[members].sum(axis=0)
        self.centres, self.free = sample[centres], free

    def places(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's crowd, or the number of crowds if it has none; and the rows and crowds to
        compare. A row is compared with its own crowd and the later ones in reach, so two rows meet
        in the crowd that comes first for them."""
        at = vectors @ self.centres.T
        near = np.c_[at >= self.threshold, np.ones(len(vectors), bool)]
        home = near.argmax(axis=1)
        rows, crowd = np.nonzero((at >= self.reach) & (np.arange(len(self.centres)) <= home[:, None]))
        return home, rows, crowd


def unit_rows(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    x = column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(rows, -1)
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def similar_vectors(embeddings: DataFrame, threshold: float = 0.9, trees: int = 12, spill: float = 0.06,
                    leaf_rows: int = 1024, sample_rows: int = 8192) -> DataFrame:
    """Link vectors whose cosine reaches ``threshold`` and group them.

    Returns for every row: vec_id, n_links (other rows linked directly), component_id (the smallest
    id reachable) and kept (whether that is the row's own). Vectors that are null, empty or zero or hold a
    null or non-finite component link with nothing, and vectors of different lengths don't link.
    Equal vectors are compared once and counted as often as they occur. A leaf over ``leaf_rows``
    is compared block by block, so no vector is left out.
    """
    x = F.col("embedding")
    fine = (F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
            & F.exists(x, lambda c: c != 0))
    distinct = materialize(
        embeddings.where(F.col("vec_id").isNotNull() & fine).groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    found = None
    for (length,) in distinct.select(F.size("embedding")).distinct().collect():
        links = _links_in_leaves(distinct.where(F.size("embedding") == length), threshold, trees, spill,
                                 leaf_rows, sample_rows)
        found = links if found is None else found.unionByName(links)
    if found is None:
        found = embeddings.sparkSession.createDataFrame([], LINKS)
    return (embeddings.select("vec_id", "embedding").join(distinct, "embedding", "left")
            .join(linked_groups(found), "id", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component_id", "id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _links_in_leaves(vectors: DataFrame, threshold: float, trees: int, spill: float, leaf_rows: int,
                     sample_rows: int) -> DataFrame:
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("embedding").toArrow()
    unit, count = unit_rows(sample.column(0), sample.num_rows), vectors.count()
    # Half a leaf makes a crowd, if that is enough sampled vectors to tell.
    crowds = Crowds(unit, threshold, max(4, leaf_rows / 2 * len(unit) / count) if count > leaf_rows else math.inf)
    rest = unit[crowds.free]
    depth = max(0, math.ceil(math.log2(max(1, count * len(rest) / len(unit) / leaf_rows))))
    depth = min(depth, int(math.log2(max(1, len(rest) / 8))))  # a split needs a few sampled vectors
    forest = ProjectionForest(rest, trees, depth, spill)

    def index(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = unit_rows(pa.chunked_array([batch.column("embedding")]), batch.num_rows)
            home, rows, crowd = crowds.places(unit)
            yield placed(batch, rows, -1, crowd, home[rows] == crowd)
            single = np.flatnonzero(home == len(crowds.centres))
            for tree in range(trees):
                rows, leaf = forest.leaves(unit[single], tree)
                yield placed(batch, single[rows], tree, leaf, np.zeros(len(rows), bool))

    def placed(batch, rows, tree, leaf, member):
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(rows), tree, np.int32)), pa.array(leaf), pa.array(member), *batch.take(pa.array(rows)).columns],
            ["tree", "leaf", "member", *batch.schema.names])

    def compare(key, table):
        tree, leaf, low, high = (k.as_py() for k in key)
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        unit = unit_rows(table.column("embedding"), len(ids))
        if low < high:
            a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
            left, right = np.nonzero(unit[a] @ unit[b].T >= threshold)
            left, right = a[left], b[right]
        else:
            left, right = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
        if tree < 0:
            member = table.column("member").to_numpy()
            new = member[left] | member[right]
        else:
            rows, at = np.unique(np.r_[left, right], return_inverse=True)
            new = forest.first_shared(unit[rows], at[:len(left)], at[len(left):], tree, leaf)
        return summarise_links(ids, copies, left[new], right[new])

    members = vectors.select("id", "copies", "embedding").mapInArrow(
        index, "tree int, leaf long, member boolean, id long, copies long, embedding array<float>")
    # One row per crowd and leaf of the forest, whose number is bounded by the sample.
    blocks = members.groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / (2 * leaf_rows)).alias("blocks"))
    return (in_block_pairs(members.join(F.broadcast(blocks), ["tree", "leaf"]), "id", "blocks")
            .groupBy("tree", "leaf", "low", "high").applyInArrow(compare, LINKS))


def in_block_pairs(rows: DataFrame, key: str, blocks: str) -> DataFrame:
    """Deal each group's rows into its number of blocks, and repeat them for every pair of blocks
    (low, high) that needs them, so that any two rows of a group meet."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)).alias("other")
    return (rows.withColumn("block", F.pmod(F.xxhash64(key), F.col(blocks))).select("*", other)
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", blocks))
