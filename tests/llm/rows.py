"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n_words: int, per_line: int = 9) -> str:
    """Invented sentences of ``n_words`` words, ``per_line`` of them on a line."""
    rng = random.Random(seed)
    said = ["".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randint(1, 4))) for _ in range(n_words)]
    lines = [" ".join(said[i : i + per_line]).capitalize() + "." for i in range(0, n_words, per_line)]
    return "\n".join(lines)


def documents(spark, texts, ids=None):
    """A documents table of ``texts``, with ids from 0 unless given and an extra column named like an internal one."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", f"src{(i or 0) % 3}", len(t or ""), 7) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, DOCUMENTS + ", size long")


ODD_TEXTS = [None, "", " \t\n\x0b\f\r ", "one", "a b c d", "\n\n\nx\n\n", "🙂 🙂 🙂 🙂 🙂 🙂", "word " * 30_000]
