"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces, the first piece taking what is over. Full
pieces are sequences already. The others are dealt into large groups, and each group is packed by
best-fit decreasing: longest piece first, into the open sequence that it fills most tightly, which a
segment tree over the remaining capacities finds in logarithmic time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.llm.bpe import ID, map_tokens
from vouchgraph.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut it into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (the document's tokens before it), length and ids (unsigned
    32-bit little-endian integers). A null or empty text gives one piece holding the end token.
    """
    def make(_, part, ids):
        doc, piece, start, length, data = [], [], [], [], []
        for doc_id, row in zip(part.column("doc_id").to_pylist(), ids):
            raw = row + np.array(end_id, ID).tobytes()
            n = len(raw) // 4
            cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                doc.append(doc_id), piece.append(i), start.append(a), length.append(b - a)
                data.append(raw[4 * a:4 * b])
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), pa.array(data, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return map_tokens(documents, tokenizer, PIECES, make)


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree that tells which capacities occur."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.by_capacity: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, capacity: int) -> None:
        self.by_capacity[capacity].append(sequence)
        node = capacity + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = True
            node //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest open sequence for ``size``: its number and its capacity."""
        filled, node = self.filled, size + self.leaves
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):  # up, until a subtree to the right has one
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if filled[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        sequence = self.by_capacity[capacity].pop()
        if not self.by_capacity[capacity]:
            filled[node] = False
            while node > 1 and not filled[node ^ 1]:
                node //= 2
                filled[node] = False
        return sequence, capacity


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset in it for each length, 0 < length <= capacity."""
    lengths = np.asarray(lengths, np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_, made = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = open_.take(size)
        if found is None:
            found, made = (made, capacity), made + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > size:
            open_.add(found[0], found[1] - size)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 1024, group_size: int = 32_768) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``; other columns stay.

    Columns of these two names are replaced. Pieces are dealt evenly into groups of about
    ``group_size``, whatever documents they come from; only the last sequences of a group stay
    partly empty. No piece is dropped; an empty table gives an empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "packing")
    full = pieces.where(F.col("length") == capacity).select(
        "*", (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < capacity)
    groups = max(1, math.ceil(rest.count() / group_size))

    def pack(table: pa.Table) -> pa.Table:
        group = table.column("packing_group")[0].as_py()
        sequence, offset = best_fit_decreasing(table.column("length").to_numpy(), capacity)
        return (table.drop_columns(["packing_group"])
                .append_column("sequence_id", pa.array(((group << 32) + sequence) * 2))
                .append_column("offset", pa.array(offset)))

    packed = (rest.withColumn("packing_group", F.monotonically_increasing_id() % groups)
              .groupBy("packing_group").applyInArrow(pack, full.schema))
    return full.unionByName(packed)
