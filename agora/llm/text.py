"""Expressions on whole texts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources.storage import scratch_path

# Words are separated by ASCII white space: spaces and these.
OTHER_BLANKS = r"[\x09-\x0D]"
NON_BLANK = r"[^\x20\x09-\x0D]"


def spaced(text: Column) -> Column:
    """``text`` with every white-space character made a space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), OTHER_BLANKS, " ")


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    return F.array_remove(F.split(spaced(text), " "), "")


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.size(words(text)).cast("long")


def chars_of(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(F.regexp_replace(text, f"[^{chars}]+", ""))


def other_columns(docs: DataFrame, *named: str) -> Column:
    """All columns of ``docs`` but the named ones as a struct, where their names cannot clash with an operator's own."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in named])


def settled(df: DataFrame) -> DataFrame:
    """``df`` with its columns computed once.

    Spark evaluates a filter on a plain projection before it, with all that the
    column is made of; inside an array function that happens for every element.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def text_key(text: Column) -> Column:
    """A hash that tells rows with equal ids and different texts apart."""
    return F.xxhash64(text)


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    The rows then no longer depend on executors that may be lost, and are
    computed once however often they are used.
    """
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
