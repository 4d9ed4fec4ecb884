"""The operators applied to a folder of tables: f(spark, path) -> DataFrame.

The tokenizers' vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchgraph.llm import (bpe, labelled, license_scan, ngram_join, packing, quality, source_mixing, substring_dedup,
                            token_alignment, topk_search, toxicity, vector_codes, vector_dedup)


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The five vectors of highest inner product for every 50th vector, in integer arithmetic."""
    vectors = topk_search.integer_vectors(spark.read.parquet(f"{path}/embeddings.parquet"))
    return topk_search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(spark.read.parquet(f"{path}/documents.parquet"), vocabulary_file())
    return packing.pack_pieces(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them, to compare encoders."""
    def digest(codec: bpe.BpeCodec, part: pa.RecordBatch, coded: list[bytes]) -> pa.RecordBatch:
        n, of_ids, of_text = [], [], []
        for raw in coded:
            ids = np.frombuffer(raw, bpe.ID).tolist()
            n.append(len(ids))
            of_ids.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            of_text.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_text)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return bpe.map_tokens(spark.read.parquet(f"{path}/documents.parquet"), vocabulary_file(),
                          "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def vector_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more, linked and grouped."""
    return vector_dedup.similar_vectors(spark.read.parquet(f"{path}/embeddings.parquet"))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Documents that share 80 % or more of their five-word shingles, linked and grouped."""
    return ngram_join.similar_documents(spark.read.parquet(f"{path}/documents.parquet"))


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Each document's number of words, how many of them repeat an earlier document's passage, and a
    digest of the words that stay."""
    documents = spark.read.parquet(f"{path}/documents.parquet")
    return substring_dedup.map_kept_words(
        documents, substring_dedup.repeated_spans(documents), "kept_sha256 string",
        lambda words: hashlib.sha256(b" ".join(words)).hexdigest())


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """How likely each document is toxic, by a model that a third of the labels took no part in."""
    documents, labels = (spark.read.parquet(f"{path}/{name}.parquet") for name in ("documents", "labels"))
    return labelled.score_documents(documents, toxicity.fit_toxicity(documents, labels), threshold=0.7)


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """How likely each document is of good quality, by a model that a third of the labels took no part in."""
    documents, labels = (spark.read.parquet(f"{path}/{name}.parquet") for name in ("documents", "labels"))
    return labelled.score_documents(documents, quality.fit_quality(documents, labels), threshold=0.5)


def license_notices(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all documents that place them under a known license."""
    return license_scan.find_licenses(spark.read.parquet(f"{path}/documents.parquet"))


def aligned_tokens(spark: SparkSession, path: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, with a digest of the aligned groups."""
    found = token_alignment.align_documents(
        spark.read.parquet(f"{path}/documents.parquet"), vocabulary_file(), vocabulary_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def compressed_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Each embedding's code of 16 bytes, its error, the error of all embeddings with its label, and a digest
    of the codebooks."""
    coded, books = vector_codes.compress_vectors(spark.read.parquet(f"{path}/embeddings.parquet"))
    rows = coded.select("vec_id", "label", F.array_join(F.transform(
        "codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"))
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (rows.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")))


def mixed_documents(spark: SparkSession, path: str) -> DataFrame:
    """How many words a mix of the sources takes of each document, in the order of the training."""
    mixed = source_mixing.mix_sources(spark.read.parquet(f"{path}/documents.parquet"))
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "due")
            .orderBy(F.get("due", F.lit(0)).asc_nulls_last(), "doc_id"))
