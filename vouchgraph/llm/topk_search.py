"""Exact k nearest vectors by inner product, with bounds from segment statistics.

Vectors are cut into segments, and for each segment the mean and the standard deviation are kept.
They give a lower bound on the distance of two vectors, first with few long segments, then with more
and shorter ones; only vectors that no bound excludes are compared in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score long"


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and v, the components times ``scale``, rounded down.

    Vectors that are null or empty or hold a null or non-finite component are left out. An id that
    repeats counts once, with the smallest of its vectors.
    """
    x = F.col("embedding")
    fine = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return (embeddings.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & fine)
            .select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")))


def segment_features(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, weighted by the root of the segments' length.

    Squared distances between such rows never exceed those between the vectors themselves.
    """
    starts = np.arange(segments) * x.shape[1] // segments
    lengths = np.diff(np.r_[starts, x.shape[1]])
    mean = np.add.reduceat(x, starts, axis=1) / lengths
    spread = np.sqrt(np.maximum(np.add.reduceat(x * x, starts, axis=1) / lengths - mean * mean, 0))
    return np.hstack([mean, spread]) * np.tile(np.sqrt(lengths), 2)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                 resolutions: tuple[int, ...], tile: int = 512) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query among the vectors: query ids, vector ids and scores.

    A distance d bounds the score of q and x, as 2 q.x = |q|^2 + |x|^2 - d^2. Ties go to smaller ids.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * float(queries.shape[1]) < 2.0 ** 53
    q, x = queries.astype(np.float64), vectors.astype(np.float64)
    levels = [(segment_features(q, s), segment_features(x, s)) for s in resolutions if s < q.shape[1]]
    slack = 1e-9 * np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(x, axis=1).max(initial=0) + 1e-6
    best = (np.zeros(0, np.int64),) * 3  # query row, vector row, score
    for start in range(0, len(q), tile):
        rows = np.arange(start, min(start + tile, len(q)))
        least = np.full((len(rows), 1), -np.inf)  # each query's k-th score so far
        found = (np.zeros(0, np.int64),) * 3
        for low in range(0, len(x), 8 * tile):
            at = np.arange(low, min(low + 8 * tile, len(x)))
            for fq, fx in levels if np.isfinite(least).all() else ():
                # |fq|^2 = |q|^2 and |fx|^2 = |x|^2, so the bound on the score is a product again.
                at = at[(fq[rows] @ fx[at].T + slack[rows] >= least).any(axis=0)]
            if not len(at):
                continue
            score = (q[rows] @ x[at].T).astype(np.int64) if exact else queries[rows] @ vectors[at].T
            own = query_ids[rows][:, None] == ids[at]
            ranked = np.where(own, np.iinfo(np.int64).min, score)
            if len(at) > k:
                least = np.maximum(least, np.partition(ranked, -k, axis=1)[:, -k][:, None])
            r, c = np.nonzero((ranked >= least) & ~own)
            r, c, s = (np.r_[a, b] for a, b in zip(found, (r, at[c], score[r, c])))
            by = np.lexsort((c, -s, r))
            place = np.arange(len(by)) - np.searchsorted(r[by], r[by])
            found = tuple(a[by][place < k] for a in (r, c, s))
        best = tuple(np.r_[a, b] for a, b in zip(best, (found[0] + start, *found[1:])))
    return query_ids[best[0]], ids[best[1]], best[2]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, resolutions: tuple[int, ...] = (4, 16),
          block_rows: int = 8192) -> DataFrame:
    """Each query's k vectors of highest inner product: query_id, rank (from 1), vec_id, score.

    Both inputs have vec_id (unique) and v (array of long). A vector is no match for itself; ties go
    to the smaller id. Vectors of different lengths aren't compared. Queries and vectors are dealt
    into blocks of about ``block_rows``, and every query block meets every vector block in a task of
    its own. A query without candidates has no rows.
    """
    query_blocks = max(1, math.ceil(queries.count() / block_rows))
    vector_blocks = max(1, math.ceil(vectors.count() / block_rows))
    cell = ["dimension", "query_block", "vector_block"]

    def deal(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select("vec_id", "v", F.size("v").alias("dimension"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(*(F.lit(i).cast("long") for i in (0, others - 1)))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])
        (a, q), (b, x) = ((t.column("vec_id").to_numpy(), t.column("v").combine_chunks().flatten().to_numpy()
                           .reshape(t.num_rows, -1)) for t in (left, right))
        return pa.table(search_block(a, q, b, x, k, resolutions), ["query_id", "vec_id", "score"])

    found = (deal(queries, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*cell)
             .cogroup(deal(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*cell))
             .applyInArrow(search, FOUND))
    by = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
