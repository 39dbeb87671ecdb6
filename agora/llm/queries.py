"""The corpus operators with production parameters, as queries over a folder of tables.

Each function takes ``(spark, folder)``, reads ``{folder}/{table}.parquet``
whole and returns one row per document, page or pair.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import (
    compact_windows,
    compression_classifier,
    decontamination,
    line_dedup,
    mixing,
    quality_rules,
    search,
    shards,
    simhash,
    tokens,
    warc,
)
from agora.llm.text import word_count
from agora.sources.storage import scratch_path

CONTEXT_TOKENS = 2048
GOOD_FROM = 0.3
N_SHARDS = 24
# Bytes that a record takes in a shard beside its text.
RECORD_BYTES = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without repeated passages of three or more lines, with the lines removed from each."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents")).drop("others")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    return quality_rules.clean_documents(_table(spark, folder, "documents")).drop("clean_text", "others")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources are mixed to their target weights."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"), word_count(F.col("text")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, verbatim or with other values filled in."""
    found = decontamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "share", "verbatim")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as found in the WARC archives written from the pages table."""
    path = scratch_path(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("page_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048.

    The tokenizer is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names, unless given.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.token_counts(spark, F.col("text"), file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    model = compression_classifier.fit_quality_model(docs.join(labels, "doc_id"), "doc_id", "text", "quality")
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        compression_classifier.quality_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too, or nearly so."""
    return compact_windows.repeated_passages(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 24 shards of equal counts, each with all sources in proportion."""
    text = F.coalesce("text", F.lit(""))
    return shards.interleaved_shards(_table(spark, folder, "documents"), N_SHARDS).select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
