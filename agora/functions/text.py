"""Text folding for city names typed in many spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_accents(text: Column) -> Column:
    """Unicode-decompose and drop combining accent marks (``são`` → ``sao``).

    Letters that are no letter with a mark, such as ``ł``, stay as they are.
    Spark SQL has no Unicode normalization function, so this calls the one of
    ICU (shipped with Spark) through ``reflect``: it stays in the JVM, with no Python worker.
    ``reflect`` cannot pass on a null, hence the guard.
    """
    decomposed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), F.coalesce(text, F.lit("")), F.lit(False))
    return F.when(text.isNotNull(), F.regexp_replace(decomposed, r"\p{Mn}+", ""))


def folded_words(text: Column) -> Column:
    """The words of ``text`` without accents and in lower case: its longest runs of letters of any script."""
    folded = F.lower(F.regexp_replace(strip_accents(text), r"\p{M}+", ""))
    return F.array_remove(F.split(folded, r"\P{L}+"), "")


def fold_city(city: str | Column) -> Column:
    """Fold one place's spellings together.

    Accents removed, lower case, runs of white space collapsed to one space,
    ends trimmed, then a trailing state suffix such as `` - sp`` removed and
    trimmed again; an empty result is null.
    """
    c = F.col(city) if isinstance(city, str) else city
    folded = F.lower(strip_accents(c))
    folded = F.trim(F.regexp_replace(folded, r"\s+", " "))
    folded = F.trim(F.regexp_replace(folded, r"-\s*\p{L}{2}$", ""))
    return F.when(folded != "", folded)


def fold_state(state: str | Column) -> Column:
    """State code upper-cased, without white space of any kind around it."""
    s = F.col(state) if isinstance(state, str) else state
    return F.upper(F.regexp_replace(s, r"^\s+|\s+$", ""))
