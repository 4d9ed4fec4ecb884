"""Find and remove passages that repeat an earlier document.

Hashing every window of a passage's length would shuffle a row per word. Instead, shorter windows
(anchors) are hashed only at places whose remainder by a period lies in a difference cover. Wherever
two documents share a passage, some place in it has such a remainder in both, so they share an
anchor there. Only around shared anchors are the full windows hashed and looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.llm.textbatch import mix, positions, text_bytes, text_slices, window_hashes, word_hashes
from vouchgraph.session import materialize

# Every remainder by PERIOD is a difference of two numbers of COVER.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
WINDOWS = "hash long, doc_id long, start int"


def _text_hash(flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each text's sequence of words."""
    rows, at = positions(counts)
    total = np.zeros(len(counts), np.uint64)
    np.add.at(total, rows, mix(flat + mix(at.astype(np.uint64) + np.uint64(1))))
    return mix(total).view(np.int64)


def _windows(doc_ids: np.ndarray, flat: np.ndarray, counts: np.ndarray, size: int, wanted: np.ndarray) -> pa.RecordBatch:
    """The windows of ``size`` words that start at wanted words and end in the same text."""
    rows, at = positions(counts)
    starts = np.flatnonzero(wanted & (at + size <= counts[rows]))
    hashes = window_hashes(flat, size)[starts] if len(starts) else np.zeros(0, np.uint64)
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(doc_ids[rows[starts]]), pa.array(at[starts].astype(np.int32))],
        ["hash", "doc_id", "start"])


def repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """The words of each document that lie in a window of ``window`` words which also starts in a
    document with a smaller doc_id.

    Words are separated by ASCII white space. Returns doc_id, text_hash (of the words) and starts,
    the sorted first words of repeated windows; documents without any have no row. Windows are judged on the
    input, not on what is left. Rows without doc_id and null texts repeat nothing; of texts that share a doc_id, one
    (the smallest hash) stands for it, and the others stay as they are.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")

    def describe(batches):
        for part in text_slices(batches):
            flat, counts = word_hashes(text_bytes(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_text_hash(flat, counts)), pa.array(counts)],
                                             ["doc_id", "text_hash", "n_words"])

    def anchors(batches):
        cover = np.isin(np.arange(PERIOD), COVER)
        for part in text_slices(batches):
            flat, counts = word_hashes(text_bytes(part.column("text")))
            yield _windows(part.column("doc_id").to_numpy(), flat, counts, window - PERIOD + 1,
                           cover[positions(counts)[1] % PERIOD])

    # Copies of a whole text are told by its hash: only the first of them can hold new windows.
    stated = materialize(texts.mapInArrow(describe, "doc_id long, text_hash long, n_words long")
                         .where(F.col("n_words") >= window).groupBy("doc_id")
                         .agg(F.min_by(F.struct("text_hash", "n_words"), "text_hash").alias("text"))
                         .select("doc_id", "text.*"), "texts")
    firsts = materialize(stated.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")), "texts")
    copies = (stated.join(firsts.withColumnRenamed("doc_id", "first"), "text_hash").where(F.col("doc_id") > F.col("first"))
              .select("doc_id", "text_hash", F.sequence(F.lit(0), (F.col("n_words") - window).cast("int")).alias("starts")))

    shared = _in_several(texts.mapInArrow(anchors, WINDOWS))
    near = (texts.mapInArrow(anchors, WINDOWS).join(shared, "hash").groupBy("doc_id")
            .agg(F.collect_list("start").alias("starts")).join(firsts, "doc_id"))

    def windows(batches):
        for part in text_slices(batches):
            flat, counts = word_hashes(text_bytes(part.column("text")))
            own = _text_hash(flat, counts) == part.column("text_hash").to_numpy()
            begin, wanted = np.cumsum(counts) - counts, np.zeros(len(flat) + 1, np.int64)
            for row in np.flatnonzero(own):  # windows that hold a shared anchor start up to PERIOD - 1 words before it
                at = np.asarray(part.column("starts")[int(row)].values)
                np.add.at(wanted, begin[row] + np.maximum(at - PERIOD + 1, 0), 1)
                np.add.at(wanted, begin[row] + at + 1, -1)
            yield _windows(part.column("doc_id").to_numpy(), flat, counts, window, np.cumsum(wanted)[:-1] > 0)

    candidates = materialize(texts.join(near, "doc_id").select("doc_id", "text", "text_hash", "starts")
                             .mapInArrow(windows, WINDOWS), "windows")
    repeated = (candidates.join(_in_several(candidates), "hash").where(F.col("doc_id") > F.col("first"))
                .groupBy("doc_id").agg(F.array_sort(F.collect_set("start")).alias("starts")))
    return materialize(repeated.join(firsts, "doc_id").select("doc_id", "text_hash", "starts").unionByName(copies), "repeats")


def _in_several(windows: DataFrame) -> DataFrame:
    """Hashes that occur in more than one document, with the smallest doc_id (first)."""
    return materialize(windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                       .where(F.col("first") < F.col("last")).drop("last"), "shared")


def _stays(part: pa.RecordBatch, counts: np.ndarray, own: np.ndarray, row: int, window: int) -> np.ndarray | None:
    """Which words of a row stay; None if all do."""
    starts = part.column("starts")[row]
    if not starts.is_valid or part.column("text_hash")[row].as_py() != own[row]:
        return None
    at, edge = np.asarray(starts.values), np.zeros(counts[row] + 1, np.int64)
    edge[at] += 1
    edge[at + window] -= 1
    return np.cumsum(edge)[:-1] == 0


def map_kept_words(documents: DataFrame, repeats: DataFrame, result: str, make: Callable[[list[bytes]], object],
                   window: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and what ``make`` returns for the words that stay.

    ``repeats`` are the rows of ``repeated_spans``; ``result`` names and types the last column.
    """
    def run(batches):
        for part in text_slices(batches):
            texts = text_bytes(part.column("text"))
            flat, counts = word_hashes(texts)
            own, n_removed, out = _text_hash(flat, counts), [], []
            for row, text in enumerate(texts):
                words, stays = text.split(), _stays(part, counts, own, row, window)
                if stays is not None:
                    words = [*compress(words, stays.tolist())]
                n_removed.append(int(counts[row]) - len(words))
                out.append(make(words))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), pa.array(n_removed, pa.int64()), pa.array(out)],
                ["doc_id", "n_words", "n_removed", result.split()[0]])

    return (documents.select("doc_id", "text").join(repeats, "doc_id", "left").select("doc_id", "text", "text_hash", "starts")
            .mapInArrow(run, f"doc_id long, n_words long, n_removed long, {result}"))


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """The documents, with all their columns, without passages that an earlier one has.

    A removed word takes the white space after it along; other text stays as it is. Documents of
    which nothing is left are dropped. Null texts, empty texts, rows without doc_id and all but one text of a
    repeated doc_id stay as they are; an empty table gives an empty one.
    """
    def run(batches):
        for part in text_slices(batches):
            texts, out = text_bytes(part.column("text")), part.column("text").to_pylist()
            flat, counts = word_hashes(texts)
            own, keep = _text_hash(flat, counts), np.ones(len(texts), bool)
            for row, text in enumerate(texts):
                stays = _stays(part, counts, own, row, window)
                if stays is not None:
                    out[row] = b"".join(compress(WORD_AND_SPACE.findall(text), stays.tolist())).decode()
                    keep[row] = stays.any()
            at = part.schema.get_field_index("text")
            part = part.set_column(at, part.schema.field(at), pa.array(out, pa.string())).filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays(part.columns[:len(columns)], columns)

    columns = documents.columns
    # Numbered meanwhile, so that no column has a name of the repeats.
    rows = documents.toDF(*[c if c == "text" else f"column {i}" for i, c in enumerate(columns)])
    repeats = repeated_spans(documents, window)
    return (rows.join(repeats, rows[f"column {columns.index('doc_id')}"] == repeats["doc_id"], "left").drop("doc_id")
            .mapInArrow(run, documents.schema))
