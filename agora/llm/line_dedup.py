"""Remove passages of three or more lines that an earlier document already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.text import NON_BLANK, other_columns, settled, stored, text_key


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window of three consecutive non-blank lines of ``docs`` (``doc_id``, ``text``).

    ``w1`` and ``w2`` together are a 128-bit hash of the window; ``first_line``
    counts non-blank lines from 0.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(NON_BLANK))
    hashed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.transform(lines, lambda x: F.xxhash64(x)).alias("h"),
                         F.transform(lines, lambda x: F.xxhash64(F.lit(1), x)).alias("g"))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("h") - 3),
        lambda i: F.struct(
            i.alias("first_line"),
            F.xxhash64(F.slice("h", i + 1, 3)).alias("w1"),
            F.xxhash64(F.slice("g", i + 1, 3)).alias("w2"),
        ),
    )
    return hashed.where(F.size("h") >= 3).select("doc_id", "text_key", F.inline(windows))


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the lines of repeated three-line windows, except at their first occurrence.

    Occurrences are ordered by document id, then by position.  The positions
    that later occurrences cover are merged, so overlapping windows remove a
    long shared passage as a whole.  Where a window repeats inside one
    document and overlaps its own first occurrence, only the lines after that
    occurrence go.  Every removed line therefore still stands somewhere earlier.

    Returns one row per row of ``docs``: ``doc_id``, ``n_lines`` (non-blank),
    ``n_removed``, ``text`` and, in the struct ``others``, the other columns of ``docs``.  Blank lines take no part and stay.  A null
    text stays null.  Rows that repeat an id with the same text are one
    document given twice and keep the same lines; a null id is an id of its
    own and sorts first.
    """
    spark = docs.sparkSession
    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), other_columns(docs, doc_id, text).alias("others"))
    windows = stored(spark, line_windows(given), "line_windows")
    # Stored, so that Spark can split the tasks of a window that very many documents share.
    repeated = stored(
        spark,
        windows.groupBy("w1", "w2")
        .agg(F.min(F.struct("doc_id", "text_key", "first_line")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n"),
        "repeated_windows",
    )
    here = F.struct("doc_id", "text_key", "first_line")
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    removed = (
        windows.join(repeated, ["w1", "w2"])
        .where(here > F.col("first"))
        .select(
            "doc_id",
            "text_key",
            F.explode(
                F.filter(
                    F.transform(F.array(*[F.lit(k) for k in range(3)]), lambda k: F.col("first_line") + k),
                    lambda p: ~same_text | (p > F.col("first.first_line") + 2),
                )
            ).alias("line"),
        )
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("line").alias("removed"))
    )
    split = given.select("*", text_key(F.col("text")).alias("text_key")).alias("d").join(
        removed.alias("r"),
        F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.text_key") == F.col("r.text_key")),
        "left",
    ).select("d.doc_id", "text", "others", F.split("text", "\n").alias("lines"), "removed")
    # The places of non-blank lines among all lines, to drop the removed ones by position.
    placed = split.select(
        "doc_id",
        "text",
        "others",
        "lines",
        "removed",
        F.filter(F.transform("lines", lambda x, i: F.when(x.rlike(NON_BLANK), i)), lambda i: i.isNotNull()).alias("places"),
    )
    gone = F.transform("removed", lambda k: F.get(F.col("places"), k))
    stays = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    rebuilt = F.array_join(F.transform(stays, lambda i: F.get(F.col("lines"), i)), "\n")
    cleaned = placed.select(
        "doc_id",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
        "others",
    )
    return settled(cleaned)
