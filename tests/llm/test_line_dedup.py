"""Line deduplication agrees with a plain Python version that reads the documents in order."""

from __future__ import annotations

import random

from agora.llm.line_dedup import dedup_lines
from tests.llm.rows import ODD_TEXTS, documents, prose


def deduplicated(texts):
    first, covered = {}, [set() for _ in texts]
    for d, text in enumerate(texts):
        places = [i for i, x in enumerate((text or "").split("\n")) if x.strip(" \t\n\x0b\f\r")]
        lines = (text or "").split("\n")
        for i in range(len(places) - 2):
            window = tuple(lines[p] for p in places[i : i + 3])
            home, at = first.setdefault(window, (d, i))
            if (home, at) != (d, i):
                covered[d] |= {places[k] for k in range(i, i + 3) if home != d or k > at + 2}
    return [None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in covered[d]) for d, t in enumerate(texts)]


def test_equals_a_plain_version(spark):
    rng = random.Random(5)
    pool = [f"Line {k} stands here." for k in range(6)] + ["", " "]
    texts = [*ODD_TEXTS, *["\n".join(rng.choices(pool, k=rng.randint(0, 14))) for _ in range(60)], prose(1, 99), "x\n" + prose(1, 99) + "\ny"]
    rows = {r.doc_id: r for r in dedup_lines(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(len(texts))] == deduplicated(texts)
    assert rows[len(texts) - 1].text == "x\ny" and rows[len(texts) - 1].n_removed == 11


def test_one_id_with_different_texts_and_repeated_rows(spark):
    a = prose(2, 40)
    docs = documents(spark, [a, a, "other\n" + a, a], [4, 4, 4, None])
    got = sorted(dedup_lines(docs).collect(), key=lambda r: (r.doc_id is not None, r.text))
    assert [(r.doc_id, r.text) for r in got if r.n_removed == 0] == [(None, a)]
    assert dedup_lines(docs.limit(0)).count() == 0
