"""Turn raw documents into a training mix, stage by stage.

Every stage is a function of ``(spark, docs, folder)`` and works on all rows
that the stage before it kept.  ``run`` writes each stage's rows as Parquet to the
cluster's shared folder and gives the next stage what was written, so a lost
executor never sets the work back by more than one stage.

Texts may be null or empty, and rows may repeat: rows that agree in id and text count
as one document and stay or go together.  Columns beside those of a
documents table are not kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.decontamination import contaminated_documents
from agora.llm.line_dedup import dedup_lines
from agora.llm.mixing import mix_sources
from agora.llm.quality_rules import clean_documents
from agora.llm.simhash import near_duplicate_groups
from agora.llm.text import NON_BLANK, stored, text_key, word_count

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
SHINGLE_WORDS = 4
MAX_BITS = 4


def _identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``document``, which tells different texts under one id apart."""
    return docs.select(*DOCUMENT, F.struct("doc_id", text_key(F.col("text")).alias("text_key")).alias("document"))


def _with_text(rows: DataFrame, text: str) -> DataFrame:
    """Columns of a documents table from an operator's ``doc_id``, its new text and the other columns it passed on."""
    return rows.select(
        "doc_id",
        F.col(text).alias("text"),
        F.col("others.lang").alias("lang"),
        F.col("others.source").alias("source"),
        F.length(text).cast("long").alias("n_chars"),
    )


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that are no prose, and documents that fail the quality rules."""
    return _with_text(clean_documents(docs.select(*DOCUMENT)).where("kept"), "clean_text")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds, and documents of which nothing else is left."""
    left = dedup_lines(docs.select(*DOCUMENT)).where(F.col("text").rlike(NON_BLANK) | (F.col("n_removed") == 0))
    return _with_text(left, "text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    marked = _identified(docs)
    groups = near_duplicate_groups(marked, "document", shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("document"))
    return marked.join(copies, "document", "left_anti").select(*DOCUMENT)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold an item of the benchmark table in ``folder``."""
    marked = _identified(docs)
    leaks = contaminated_documents(marked, spark.read.parquet(f"{folder}/benchmark.parquet"), "document")
    return marked.join(leaks.select(F.col("doc_id").alias("document")).distinct(), "document", "left_anti").select(*DOCUMENT)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents taken into the mix, with ``copies``: how many times each is to be read.

    ``size`` is a document's number of words, ``source_size`` and ``target`` are
    those of its source, and ``taken`` is ``copies`` times ``size``.
    """
    marked = _identified(docs)
    mix = mix_sources(marked, word_count(F.col("text")), "document")
    figures = ("size", "source_size", "target", "copies", "taken")
    chosen = mix.where("copies > 0").groupBy(F.col("doc_id").alias("document")).agg(*[F.max(c).alias(c) for c in figures])
    return marked.join(chosen, "document").select(*DOCUMENT, *figures)


STAGES = [
    ("quality rules", keep_prose),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
