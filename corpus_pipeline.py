"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes the session, the documents that are left, and the folder with
the other tables (``labels``, ``benchmark``), and works on all of them. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import leaked_items
from skyledger.llm.ngram_join import near_copies
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import quality_scores
from skyledger.llm.toxicity import toxicity_scores
from skyledger.llm.workspace import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without labels of both classes it rejects none."""
    scores = quality_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), without_model=1)
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    scores = toxicity_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_copies(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each one's result is stored and read back."""
    space = Workspace(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.save(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
