"""From raw documents to training sequences: filter, deduplicate and pack a corpus.

Each stage takes the documents that the one before it kept. Its result is written to the shared
folder and read again, so a lost executor never reaches back further than one stage.

Every stage but the last returns all columns of the documents, whatever their names. Null texts are judged like
empty ones and link with nothing; repeated rows are judged each, and only the near-copy stage drops them. An
empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchgraph.llm import labelled, ngram_join, packing, quality, substring_dedup, toxicity
from vouchgraph.llm.jobs import vocabulary_file
from vouchgraph.operators.ranking import with_position
from vouchgraph.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier bad than good."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return labelled.filter_documents(docs, model, lambda score: score >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches 0.7."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return labelled.filter_documents(docs, model, lambda score: score < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies, and rows without an id.

    Rows are told apart by their position, because an id can stand on several rows and texts.
    """
    has_id = F.col("doc_id").isNotNull()
    rows = with_position(docs.where(has_id), "doc_id", F.xxhash64("text"), name="_row")
    copies = (ngram_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
              .where(~F.col("kept")).select(F.col("doc_id").alias("_row")))
    return rows.join(copies, "_row", "left_anti").select(*docs.columns).unionByName(docs.where(~has_id))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has."""
    cut = substring_dedup.remove_repeats(docs)
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and lay them out in sequences of 1024 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs, vocabulary_file()))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
