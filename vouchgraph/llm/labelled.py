"""Labelled texts for fitting a classifier: a sample of bounded size, and scores for every document."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.llm.textbatch import text_slices


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from fitting: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> tuple[list[str], np.ndarray]:
    """Up to ``rows_per_class`` labelled texts for each of the labels 0 and 1, drawn by a hash of their id.

    Held-out documents and rows without label or id are never drawn.
    """
    known = labels.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    drawn = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
             for value in (0, 1)]
    # At most twice rows_per_class ids, so they can go to every task.
    table = (documents.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
             .select("doc_id", "text", "label").toArrow().sort_by("doc_id"))
    return pc.fill_null(table.column("text"), "").to_pylist(), table.column("label").to_numpy().astype(np.float64)


def score_documents(documents: DataFrame, score: Callable[[list[str]], np.ndarray], threshold: float) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) for every row, repeated ones too.

    Null texts are scored as empty ones. ``score`` holds the fitted model, whose size the training sample bounds.
    """
    shared = documents.sparkSession.sparkContext.broadcast(score)

    def run(batches):
        for part in text_slices(batches):
            found = shared.value([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return (documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def filter_documents(documents: DataFrame, score: Callable[[list[str]], np.ndarray],
                     keep: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, for whose scores ``keep`` holds."""
    shared = documents.sparkSession.sparkContext.broadcast(score)

    def run(batches):
        for part in text_slices(batches):
            yield part.filter(pa.array(keep(shared.value([t or "" for t in part.column("text").to_pylist()]))))

    return documents.mapInArrow(run, documents.schema)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
