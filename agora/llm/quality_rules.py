"""Clean documents line by line, and reject those that lose too much text or repeat themselves."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.text import NON_BLANK, chars_of, other_columns, settled, spaced, words

# The end of a line that ends like a sentence, possibly in quotes or brackets and padded with blanks.
SENTENCE_END = r"[.!?…。！？؟।][\"')\]»”’\x20\x09-\x0D]*$"
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›•·"
# Phrases of page furniture and licence notices in English, German, Spanish and French, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "accept cookies",
    "enable javascript",
    "powered by",
    "sign up for",
    "subscribe to our",
    "click here",
    "permission is hereby granted",
    "without warranty",
    "spdx-license-identifier",
    "alle rechte vorbehalten",
    "nutzungsbedingungen",
    "datenschutzerklärung",
    "cookies akzeptieren",
    "newsletter abonnieren",
    "hier klicken",
    "todos los derechos reservados",
    "condiciones de uso",
    "política de privacidad",
    "aceptar cookies",
    "suscríbete a",
    "haga clic aquí",
    "tous droits réservés",
    "conditions d'utilisation",
    "politique de confidentialité",
    "accepter les cookies",
    "abonnez-vous",
    "cliquez ici",
)
MIN_WORDS = 50
# How far the full lines of a text wrapped to a fixed width stay below that width.
RAGGED_CHARS = 12


def with_sentence_ends(split: DataFrame) -> DataFrame:
    """``split`` with the array ``ended``: "E" for each of its ``lines`` that ends like a sentence or is wrapped within one.

    A text wrapped to a fixed width, as at least half of it lies in full lines, breaks a line where the next word would not fit.
    Such a line belongs to the sentence that ends up to 50 lines further down.
    """
    lengths = settled(split.withColumn("lengths", F.transform("lines", lambda x: F.length(F.rtrim(x)))))
    written = F.sort_array(F.filter("lengths", lambda n: n > 0))
    width = settled(lengths.withColumn("width", F.get(written, (F.size(written) * 0.9).cast("int"))))

    def chars(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0), lambda n, x: n + x)

    full = F.filter("lengths", lambda n: F.abs(n - F.col("width")) <= RAGGED_CHARS)
    fixed = settled(width.withColumn("fixed", F.when(2 * chars(full) >= chars(F.col("lengths")), F.col("width"))))

    def mark(line: Column, i: Column) -> Column:
        length, next_word = F.get("lengths", i), F.length(F.substring_index(F.ltrim(F.get("lines", i + 1)), " ", 1))
        wrapped = (next_word > 0) & (length + 1 + next_word > F.col("fixed")) & (length <= F.col("fixed") + RAGGED_CHARS)
        return F.when(line.rlike(SENTENCE_END), "E").when(wrapped, "W").otherwise("-")

    marks = F.regexp_replace(F.array_join(F.transform("lines", mark), ""), "W(?=W{0,49}E)", "E")
    return settled(fixed.withColumn("ended", F.split(marks, "")).drop("lengths", "width", "fixed"))


def line_passes(line: Column, lowered: Column, ended: Column) -> Column:
    """Whether a line reads like prose.

    It is the end or part of a sentence (``ended``), fewer than a tenth of its characters are symbols
    or exclamation marks, it is no row of links (three or more separators, one
    in 40 characters at least) and it holds no boilerplate phrase.
    """
    separators = chars_of(line, SEPARATORS)
    return (
        ended
        & (chars_of(line, SYMBOLS + "!") * 10 < F.length(line))
        & ~((separators >= 3) & (separators * 40 >= F.length(line)))
        & ~reduce(or_, [F.contains(lowered, F.lit(phrase)) for phrase in BOILERPLATE])
    )


def hashed_windows(hashes: Column) -> Column:
    """Hash and position of every three-word window, sorted by hash.

    ``hashes`` holds one hash per word.  It must be a column of the table, not an
    expression, which Spark would compute again for every word.
    """
    windows = F.transform(
        hashes, lambda x, i: F.struct(F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("w"), i.alias("i"))
    )
    return F.sort_array(F.slice(windows, 1, F.greatest(F.size(hashes) - 2, F.lit(0))))


def _following(array: Column) -> Column:
    return F.slice(array, 2, F.greatest(F.size(array), F.lit(1)))


def clean_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_lost: float = 0.5) -> DataFrame:
    """Measures, cleaned text and verdict of every document.

    Lines that fail :func:`line_passes` are removed.  A document is rejected if
    the removed lines hold more than ``max_lost`` of its characters, and beforehand
    (``base_failed``) if it has fewer than 50 words or more than half of them lie in
    repeated three-word windows.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``,
    ``base_failed``, ``kept``, ``lost_share``, ``clean_text`` (blank lines stay as they are) and, in the
    struct ``others``, the other columns of ``docs``.  Null and blank texts have no words and are rejected; their clean text is empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.transform(words(F.col(text)), lambda w: F.xxhash64(w)).alias("hashes"),
        F.length(F.replace(spaced(F.col(text)), F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        chars_of(body, SYMBOLS).cast("long").alias("n_symbols"),
        F.split(body, "\n").alias("lines"),
        F.split(F.lower(body), "\n").alias("lowered"),
        other_columns(docs, doc_id, text).alias("others"),
    )
    written = F.filter("lines", lambda x: x.rlike(NON_BLANK))
    measured = with_sentence_ends(split).select(
        "doc_id",
        "others",
        "word_chars",
        "n_symbols",
        F.size("hashes").cast("long").alias("n_words"),
        hashed_windows(F.col("hashes")).alias("windows"),
        (F.size(written) - F.size(F.array_distinct(written))).cast("long").alias("n_dup_lines"),
        F.aggregate(written, F.lit(0), lambda n, x: n + F.length(x)).alias("line_chars"),
        F.filter("lines", lambda x, i: ~x.rlike(NON_BLANK) | line_passes(x, F.get("lowered", i), F.get("ended", i) == "E")).alias("passed"),
    )
    # Equal windows are neighbours now.  Their positions, sorted, each cover the words up to the next one, three at most.
    same = F.zip_with("windows", _following(F.col("windows")), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    starts = measured.withColumn(
        "starts", F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))
    )
    covered = F.aggregate(
        F.zip_with("starts", _following(F.col("starts")), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))),
        F.lit(0),
        lambda n, x: n + x,
    )
    passed_chars = F.aggregate(
        F.filter("passed", lambda x: x.rlike(NON_BLANK)), F.lit(0), lambda n, x: n + F.length(x)
    )
    counted = starts.select(
        "doc_id",
        "others",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        covered.cast("long").alias("n_repeat_words"),
        F.when(F.col("line_chars") > 0, 1 - passed_chars / F.col("line_chars")).otherwise(F.lit(1.0)).alias("lost_share"),
        F.array_join("passed", "\n").alias("clean_text"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("lost_share") <= max_lost)).alias("kept"),
        "lost_share",
        "clean_text",
        "others",
    )
    return settled(judged)
