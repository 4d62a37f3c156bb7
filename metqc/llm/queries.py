"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, data_dir)`` and reads ``documents``, ``labels``, ``benchmark``,
``pages`` or ``embeddings`` there as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metqc.llm import byte_bpe, decontamination, hilbert, near_duplicates, nearest_codes, privacy, quality, repeated_passages, token_counts, warc
from metqc.tables import Tables


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data and of words that disclose it, for each document."""
    found = privacy.find_disclosures(Tables(spark, data_dir).documents)

    def places(kind: str) -> Column:
        name = "term" if kind == "terms" else kind
        return F.transform(kind, lambda m: F.concat_ws(":", F.lit(name), m["start"].cast("string"), m["end"].cast("string")))

    base = F.concat(*map(places, privacy.PATTERNS))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in privacy.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"), F.array_join(F.concat(base, places("terms")), ",").alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and which one is kept."""
    return near_duplicates.near_duplicates(Tables(spark, data_dir).documents)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that repeat in the corpus."""
    cut = repeated_passages.remove_repeated_passages(Tables(spark, data_dir).documents)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document by a model that never saw the held-out quarter."""
    tables = Tables(spark, data_dir)
    model = quality.learn_quality(tables.documents, tables.labels)
    scored = tables.documents.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and the number of edits."""
    tables = Tables(spark, data_dir)
    return decontamination.find_benchmark_passages(tables.documents, tables.benchmark)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest binary codes of every fiftieth vector, searched among all vectors."""
    codes = nearest_codes.binary_codes(Tables(spark, data_dir).embeddings, "vec_id", "embedding")
    return nearest_codes.nearest_codes(codes, codes.where("id % 50 = 0"), k=10)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The WARC record of each page, read back from compressed archives."""
    archives = warc.write_archives(Tables(spark, data_dir).pages)
    return warc.read_archives(archives, payload=False).drop("url")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and of the text they decode to."""
    return byte_bpe.token_digests(Tables(spark, data_dir).documents)


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal row counts along a Hilbert curve over language, source and length."""
    text = F.encode(F.col("text"), "UTF-8")
    placed = hilbert.write_in_curve_order(Tables(spark, data_dir).documents, ["lang", "source", "n_chars"], shards=8)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    checksum = F.crc32(F.coalesce(text, F.lit("").cast("binary")))
    return placed.select("doc_id", size.alias("size"), checksum.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, and whether a context of 2,048 tokens is too short for it."""
    return token_counts.count_tokens(Tables(spark, data_dir).documents).withColumn("over_limit", F.col("n_tokens") > 2048)
