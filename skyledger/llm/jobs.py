"""Jobs that apply each operator to the tables of a folder: functions of the session and the folder's path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    clustering,
    decontamination,
    epsilon_join,
    line_dedup,
    ngram_join,
    packing,
    quality,
    sharding,
    token_counts,
    toxicity,
    warc,
)
from skyledger.llm.workspace import Workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of three folds in four."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; labels of two folds in three give the lexicon."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near vectors and group of every embedding."""
    return epsilon_join.near_vectors(_table(spark, folder, "embeddings"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of near copies of every document."""
    return ngram_join.near_copies(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items they contain."""
    return decontamination.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of every document, and of the source and language that stand before its text."""
    return token_counts.token_counts(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), fields=("source", "lang", "text")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of equal numbers of documents, equal texts together."""
    dealt = sharding.shard_documents(_table(spark, folder, "documents"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit(sharding.LAW).alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives, then list the records that the archives hold."""
    path = f"{Workspace(spark).root}/archives"
    warc.write_warc(_table(spark, folder, "pages"), path)
    page = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    return warc.read_warc(spark, path, payloads=False, verify=True).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding around 40 centroids, with a digest of its centroid."""
    found = clustering.cluster_vectors(_table(spark, folder, "embeddings"))
    numbers = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(numbers, 256)).drop("centroid")


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines in number and what is left of its text without lines that ten documents share."""
    docs = _table(spark, folder, "documents")
    kept = line_dedup.kept_texts(docs, line_dedup.repeated_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
