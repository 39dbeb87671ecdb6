"""Ranked search equals a plain calculation over all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

from agora.llm import search
from agora.llm.search import ranked_documents
from tests.llm.rows import ODD_TEXTS, documents, prose

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_terms(text):
    return re.findall(TERM, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, ids, item, k):
    counts = [Counter(plain_terms(t)) for t in texts]
    n_docs, n_terms = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    hits = []
    for doc_id, count in zip(ids, counts, strict=True):
        score = 0
        for term in set(plain_terms(item)) & set(count):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for c in counts) + 1)))
            size = 50 + 50 * sum(count.values()) * n_docs // n_terms
            score += weight * (10**9 * count[term] // (1000 * count[term] + 20 * size))
        if score > 0 and doc_id is not None:
            hits.append((-score, doc_id))
    return [(i + 1, d, -s) for i, (s, d) in enumerate(sorted(hits)[:k])]


def test_ranking_equals_a_plain_calculation(spark, monkeypatch):
    monkeypatch.setattr(search, "DOCS_PER_TILE", 16)
    monkeypatch.setattr(search, "TERMS_PER_TILE", 7)
    copies = [prose(7, 30)] * 60  # more ties than are asked for
    texts = [*ODD_TEXTS, *copies, *(prose(i, 20 + 9 * i) for i in range(50)), "ÄB äb c-d é9", "No id " + prose(7, 30)]
    ids = [*range(len(texts) - 1, 0, -1), None]
    items = [(1, prose(7, 12)), (2, "Äb word É9 🙂"), (3, None), (4, "---"), (5, prose(3, 300)), (5, prose(7, 5)), (None, prose(9, 9))]
    wanted = {i: " ".join(t or "" for j, t in items if j == i) for i, _ in items}
    for per_block in (500, 2):
        monkeypatch.setattr(search, "ITEMS_PER_BLOCK", per_block)
        got = {}
        found = ranked_documents(documents(spark, texts, ids).repartition(3), spark.createDataFrame(items, "item_id int, text string"))
        for r in found.collect():
            got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
        plain = {i: plain_ranking(texts, ids, text, 50) for i, text in wanted.items()}
        assert {i: sorted(rows) for i, rows in got.items()} == {i: rows for i, rows in plain.items() if rows}
    assert len(got[1]) == 50


def test_empty_tables_match_nothing(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in ranked_documents(docs, items).collect()] == [0]
