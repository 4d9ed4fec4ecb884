"""Compress vectors to short codes: each part of a vector is named by the nearest entry of a codebook.

The codebooks come from Lloyd's rounds in integer arithmetic. Between rounds every vector keeps its code
and the exact distance of each part to its entry. A part whose entry stayed where it was is compared with
the entries that moved only; the others are compared with the whole codebook.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.session import materialize

# Scaled components beyond this have squared distances that 64-bit integers can't hold.
LARGEST = 1 << 27


def scaled_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and v, the components times ``scale``, rounded down, of the rows that can be coded."""
    x = F.col("embedding")
    fine = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) * scale < LARGEST, F.lit(False)))
    return (embeddings.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & fine)
            .select("vec_id", "label", F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("int")).alias("v")))


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all parts to all entries."""
    small = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) ** 2 * 4 * parts.shape[1] < 2 ** 53
    x, c = (m.astype(np.float64 if small else np.int64) for m in (parts, entries))
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equal ones, and its distance."""
    found = distances(parts, entries)
    code = found.argmin(axis=1)
    return code, found[np.arange(len(parts)), code]


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray,
             error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entries after those in ``moved`` changed, from the codes and distances before."""
    code, error, lost = code.copy(), error.copy(), moved[code]
    if lost.any():
        code[lost], error[lost] = nearest(parts[lost], entries)
    kept, active = np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(kept) and len(active):
        best, at = nearest(parts[kept], entries[active])
        best = active[best]
        closer = (at < error[kept]) | ((at == error[kept]) & (best < code[kept]))
        code[kept[closer]], error[kept[closer]] = best[closer], at[closer]
    return code, error


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(rows, -1)


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def _assign(rows: DataFrame, books: list[np.ndarray], before: list[np.ndarray] | None) -> DataFrame:
    """Each vector's codes and errors by part. ``before`` holds the codebooks that its present codes are from."""
    shared = rows.sparkSession.sparkContext.broadcast((books, before))  # parts x entries, whatever the data

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            entries, earlier = shared.value
            v = _matrix(batch.column("v"), batch.num_rows)
            if earlier:
                codes, errors = (_matrix(batch.column(c), batch.num_rows) for c in ("codes", "errors"))
            else:
                codes, errors = np.zeros((2, len(v), len(entries)), np.int64)
            start = 0
            for p, book in enumerate(entries):
                part = v[:, start:start + book.shape[1]]
                start += book.shape[1]
                codes[:, p], errors[:, p] = reassign(
                    part, book, (book != earlier[p]).any(axis=1), codes[:, p], errors[:, p]) if earlier else nearest(part, book)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("v"), _lists(codes.astype(np.int16)), _lists(errors)],
                ["vec_id", "label", "v", "codes", "errors"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id long, label {label}, v array<int>, codes array<short>, errors array<long>")


def _moved_books(rows: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    widths, entries = [b.shape[1] for b in books], len(books[0])

    def run(batches):
        starts, owner = np.cumsum([0, *widths]), np.repeat(np.arange(len(widths)), widths)
        sums, counts = np.zeros((entries, sum(widths)), np.int64), np.zeros((len(widths), entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                v, codes = (_matrix(batch.column(c), batch.num_rows) for c in ("v", "codes"))
                for i, p in enumerate(owner):  # a batch's sums stay far below 2^53, so they are exact
                    sums[:, i] += np.bincount(codes[:, p], v[:, i], entries).astype(np.int64)
                for p in range(len(widths)):
                    counts[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array([sums[e, starts[p]:starts[p + 1]].tolist() for p, e in zip(part, entry)], pa.list_(pa.int64()))],
            ["part", "entry", "n", "sums"])

    found = rows.select("v", "codes").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    total = found.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.try_element_at("sums", F.lit(i + 1))).alias(f"s{i}") for i in range(max(widths))])
    books = [b.copy() for b in books]
    for part, entry, n, *sums in total.collect():  # a row for each entry in use, whatever the data
        books[part][entry] = np.array(sums[:widths[part]], np.int64) // n
    return books


def compress_vectors(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, list[np.ndarray]]:
    """Code vectors by ``parts`` codebooks, which start as the parts of the ``entries`` vectors of smallest id.

    Returns vec_id, label, codes (an entry's index for each part) and errors (squared distances, in units of
    1/``scale``), and the codebooks. Ties go to the lower index; an entry that no part uses stays as it is.

    Rows without vec_id and vectors that are null or empty or hold a null, non-finite or huge component
    (half a million at the given scale) are left out, and so are those of another length than the vector of
    smallest id. Repeated rows are coded each. An empty table gives no rows and empty codebooks.
    """
    rows = scaled_vectors(embeddings, scale)
    first = rows.orderBy("vec_id", "v").limit(1).collect()
    width = len(first[0].v) if first else 0
    rows = rows.where(F.size("v") == width)
    start = [r.v for r in rows.orderBy("vec_id", "v").limit(entries).collect()]
    start = np.array(start, np.int64).reshape(len(start), width)
    books, before = np.array_split(start, min(parts, max(width, 1)), axis=1), None
    for _ in range(rounds):
        rows = materialize(_assign(rows, books, before), "codes")
        before, books = books, _moved_books(rows, books)
    return materialize(_assign(rows, books, before).drop("v"), "codes"), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components in decimal, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
