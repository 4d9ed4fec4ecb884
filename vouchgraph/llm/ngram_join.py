"""Join documents whose sets of word n-grams are similar, by a MinHash LSH forest and exact checks.

Every document has a signature of one byte for each of many hash functions, cut into the labels of a
number of trees. In a tree, documents with a common prefix of their labels lie under one node. The forest
is first read at full depth; the similarities met there tell what share of all similar pairs each shorter
prefix would find, and prefixes are shortened until that reaches the wanted recall. Documents under a
common node are compared by their signatures, and those that may be similar exactly by their texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.llm.linked import LINKS, linked_groups, summarise_links
from vouchgraph.llm.textbatch import mix, text_bytes, text_slices, window_hashes, word_hashes
from vouchgraph.llm.vector_dedup import in_block_pairs
from vouchgraph.operators.graph import component_labels
from vouchgraph.session import materialize


def found_share(similarity: np.ndarray | float, length: int, trees: int) -> np.ndarray | float:
    """The share of pairs of a similarity that have a common prefix of this length in some tree."""
    return 1 - (1 - similarity ** length) ** trees


def prefix_length(similarity: np.ndarray, met: np.ndarray, recall: float, trees: int, depth: int) -> int:
    """The longest prefix that finds the share ``recall`` of all pairs.

    ``met`` tells how often pairs of each similarity lay under one node at full depth. A pair does so in
    trees * similarity^depth trees on average, which gives the number of pairs that there are.
    """
    pairs = met / (trees * similarity ** depth)
    return next((k for k in range(depth, 1, -1) if found_share(similarity, k, trees) @ pairs >= recall * pairs.sum()), 1)


def ngram_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """The sorted hashes of each text's different n-grams of words; a shorter text is one n-gram."""
    flat, counts = word_hashes(texts)
    hashes, starts = window_hashes(flat, n), np.cumsum(counts) - counts
    return [np.unique(hashes[a:a + c - n + 1]) if c >= n else window_hashes(flat[a:a + c], c) if c else hashes[:0]
            for a, c in zip(starts.tolist(), counts.tolist())]


def signatures(documents: DataFrame, n: int, values: int) -> DataFrame:
    """doc_id, set_hash (equal for equal n-gram sets, null for empty texts), size and the signature."""
    factors = np.random.default_rng(11).integers(1 << 31, 1 << 32, values, np.uint64).astype(np.uint32) | np.uint32(1)

    def run(batches):
        for part in text_slices(batches):
            sets = ngram_sets(text_bytes(part.column("text")), n)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            flat = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[full]
            set_hash, signature = np.zeros(len(sets), np.int64), np.zeros((len(sets), values), np.uint8)
            if len(full):
                set_hash[full] = mix(np.add.reduceat(mix(flat), starts)).view(np.int64)
                short = (flat >> np.uint64(32)).astype(np.uint32)
                for i, factor in enumerate(factors):
                    least = np.minimum.reduceat(short * factor, starts)
                    signature[full, i] = (least ^ least >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(24)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(set_hash, mask=sizes == 0), pa.array(sizes), pa.array([*map(bytes, signature)], pa.binary())],
                ["doc_id", "set_hash", "size", "signature"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, set_hash long, size long, signature binary")


def likely_links(sets: DataFrame, length: int, trees: int, depth: int, least: float, block_rows: int = 1024) -> DataFrame:
    """Compare the signatures of documents that have a common prefix of ``length`` in some tree.

    Returns two kinds of rows. With an id: a document and the smallest id (root) that it reaches under a
    node by pairs with at least the share ``least`` of equal values. Without id: how often (n) pairs with
    ``equal`` equal values lay under one node.
    """
    labels = F.posexplode(F.array(*[F.substring("signature", i * depth + 1, length) for i in range(trees)])).alias("tree", "prefix")
    members = sets.select("id", labels)
    node = ["tree", "prefix"]
    nodes = members.groupBy(*node).agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > 1)
    members = materialize(members.join(nodes, node), "nodes")
    # Small nodes share a task with others; larger ones are dealt into several blocks.
    bins = math.ceil(members.count() / (32 * block_rows)) + 1
    blocks = F.ceil(F.col("held") / block_rows)
    rows = (members.withColumn("node", F.xxhash64(*node)).withColumn("blocks", blocks)
            .withColumn("bin", F.when(blocks == 1, F.pmod("node", F.lit(bins))).otherwise(F.col("node")))
            .join(sets.select("id", "signature"), "id").select("id", "node", "signature", "blocks", "bin", (blocks > 1).alias("large")))
    values = trees * depth

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("node", "ascending"), ("id", "ascending")])
        ids, of_node, block = (table.column(c).to_numpy() for c in ("id", "node", "block"))
        across = table.column("low")[0].as_py() < table.column("high")[0].as_py()
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, values)
        left, right, met = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(values + 1, np.int64)
        for step in range(1, len(ids)):
            at = np.flatnonzero(of_node[:-step] == of_node[step:])
            if not len(at):
                break
            if across:
                at = at[block[at] != block[at + step]]
            for part in np.array_split(at, len(at) // 50_000 + 1):
                equal = (signature[part] == signature[part + step]).sum(axis=1)
                met += np.bincount(equal, minlength=values + 1)
                near = part[equal >= least * values]
                left.append(near), right.append(near + step)
        linked = summarise_links(ids, np.ones(len(ids), np.int64), np.concatenate(left), np.concatenate(right))
        equal = np.flatnonzero(met)
        return pa.table([pa.concat_arrays([linked.column("id").combine_chunks(), pa.nulls(len(equal), pa.int64())]),
                         pa.concat_arrays([linked.column("root").combine_chunks(), pa.array(equal)]),
                         pa.concat_arrays([pa.nulls(linked.num_rows, pa.int64()), pa.array(met[equal])])], ["id", "root", "n"])

    return materialize(in_block_pairs(rows, "id", "blocks").groupBy("bin", "large", "low", "high").applyInArrow(
        compare, "id long, root long, n long"), "likely")


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements each two sets share, as products of blocks of their membership matrix."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column_of = np.cumsum(held > 1) - 1  # elements of a single set don't count
    row, column = row[held[column] > 1], column_of[column[held[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, columns):
        a, b = np.searchsorted(column, [low, low + columns])
        member = np.zeros((len(sets), columns), np.float32)
        member[row[a:b], column[a:b] - low] = 1
        shared += member @ member.T
    return shared


def similar_documents(documents: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999,
                      trees: int = 20, depth: int = 8, block_ngrams: int = 200_000) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``threshold`` or more.

    Returns for every row: doc_id, n_links (other documents linked directly), component_id (the
    smallest doc_id reachable) and kept (whether that is the row's own). Texts without words link
    with nothing; documents with equal sets are compared once and counted as often as they occur. A
    row that repeats a doc_id counts as a document of its own, and rows without doc_id take no part.
    An empty table gives an empty one; other columns are ignored. Groups of documents that may be similar
    are compared whole, whatever their size, in blocks of about ``block_ngrams``.
    """
    values = trees * depth
    signed = materialize(signatures(documents, n, values), "signatures")
    sets = materialize(
        signed.where(F.col("set_hash").isNotNull() & F.col("doc_id").isNotNull()).groupBy("set_hash")
        .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.max("size").alias("size"),
             F.min("signature").alias("signature")), "sets")
    # A share of equal values lies this far below the similarity in one of a thousand cases.
    least = threshold - 3.1 * math.sqrt(threshold * (1 - threshold) / values)
    links = likely_links(sets, depth, trees, depth, least)
    met = links.where(F.col("id").isNull() & (F.col("root") >= threshold * values)).groupBy("root").agg(F.sum("n")).toArrow()
    equal, times = (c.to_numpy() for c in met.columns)  # a row for each number of equal values
    if not len(equal):  # nothing similar at full depth: go by the pairs that are hardest to find
        equal, times = np.array([threshold * values]), np.ones(1)
    length = prefix_length(equal / values, times, recall, trees, depth)
    if length < depth:
        links = likely_links(sets, length, trees, depth, least)
    groups = component_labels(links.where(F.col("id").isNotNull()).select(F.col("id").alias("u"), F.col("root").alias("v")))
    found = _compare(documents, sets, groups, threshold, n, block_ngrams)
    return (signed.select("doc_id", "set_hash").join(sets.select("set_hash", "id", "copies"), "set_hash", "left")
            .join(linked_groups(found), "id", "left")
            .select("doc_id", F.when(F.col("doc_id").isNull(), 0).otherwise(
                F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _compare(documents: DataFrame, sets: DataFrame, groups: DataFrame, threshold: float, n: int,
             block_ngrams: int) -> DataFrame:
    """Compare the texts of each group of candidates exactly."""
    roots = groups.select(F.col("component_id").alias("id"), "component_id").distinct()
    members = materialize(groups.select(F.col("node").alias("id"), "component_id").unionByName(roots)
                          .join(sets.select("id", "copies", "size", "set_hash"), "id"), "candidates")
    # A document counts at least as 100 n-grams, since a block also has a cell for each two of its documents.
    sizes = materialize(members.groupBy("component_id").agg(F.sum(F.col("size") + 100).alias("total")), "candidates")
    # Groups that fit a block share one with others; larger ones are dealt into several.
    bins = math.ceil((sizes.agg(F.sum("total")).first()[0] or 0) / block_ngrams) + 1
    blocks = F.ceil(F.col("total") / block_ngrams)
    dealt = members.join(sizes, "component_id").select(
        "id", "copies", "set_hash", "component_id", blocks.alias("blocks"),
        F.when(blocks == 1, F.pmod(F.xxhash64("component_id"), F.lit(bins))).otherwise(-1 - F.col("component_id")).alias("bin"))
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(dealt, "id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component_id", "ascending"), ("id", "ascending")])
        found = ngram_sets(text_bytes(table.column("text").combine_chunks()), n)
        ids, copies, block, group, set_hash = (table.column(c).to_numpy() for c in (
            "id", "copies", "block", "component_id", "set_hash"))
        low, high = (table.column(c)[0].as_py() for c in ("low", "high"))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        # Of rows that repeat an id, the one that the id stands for remains, once.
        own = np.array([len(s) and mix(np.add.reduce(mix(s), keepdims=True)).view(np.int64)[0] == h
                        for s, h in zip(found, set_hash)], bool)
        own[1:] &= ~((ids[1:] == ids[:-1]) & own[:-1])
        rows = np.flatnonzero(own)
        for part in np.split(rows, np.flatnonzero(np.diff(group[rows])) + 1):
            if len(part) < 2:
                continue
            shared = shared_counts([found[i] for i in part])
            size = np.array([len(found[i]) for i in part], np.float64)
            a, b = np.nonzero(np.triu(shared >= threshold * (size[:, None] + size - shared) - 1e-9, 1))
            left.append(part[a]), right.append(part[b])
        left, right = np.concatenate(left), np.concatenate(right)
        if low < high:
            across = block[left] != block[right]
            left, right = left[across], right[across]
        return summarise_links(ids, copies, left, right)

    return in_block_pairs(texts, "id", "blocks").groupBy("bin", "low", "high").applyInArrow(compare, LINKS)
