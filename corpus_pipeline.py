"""Prepares the documents of a folder for training: filters, deduplicates, decontaminates, encodes.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns the
documents that go on, with the columns they came with; the last one returns token ids and the
text they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metqc.llm import byte_bpe, decontamination, near_duplicates, quality, similar_lines
from metqc.llm.storage import materialise
from metqc.tables import Tables

MIN_QUALITY = 0.7


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.learn_quality(docs, Tables(spark, data_dir).labels)
    return docs.where(quality.quality_score(model) >= F.lit(MIN_QUALITY))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat within a document, and boilerplate from all documents but one."""
    return similar_lines.remove_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark items from the texts."""
    return decontamination.remove_benchmark_passages(docs, Tables(spark, data_dir).benchmark)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, tokens, text``: token ids and the text they decode to."""
    return byte_bpe.encode_and_decode(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("byte-level encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = Tables(spark, data_dir).documents
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
