"""Fingerprints and near-duplicate groups agree with plain Python versions."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from agora.llm.golay import nearby_codewords
from agora.llm.simhash import fingerprint, linked_groups, near_duplicate_groups
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, max_bits):
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits and root[a] != root[b]:
                old, new = root[a], root[b]
                root = {v: new if r == old else r for v, r in root.items()}
    return {frozenset(v for v in values if root[v] == r) for r in root.values()}


def test_fingerprints():
    for text in [*ODD_TEXTS, prose(1, 500), "É Éa\x1fb A\x85B c d", "a b c", prose(2, 70_000)]:
        assert fingerprint(text, 4) & (1 << 64) - 1 == plain_fingerprint(text, 4)


def test_codewords_are_the_near_ones():
    words = np.array([0, 1, 0b11, 2**23 - 1, 12345, 7_654_321])
    assert (nearby_codewords(words)[:, 0] >= 0).all()
    for word in words:
        home = nearby_codewords(np.array([word]))[0, 0]
        for bit in range(23):
            assert home in nearby_codewords(np.array([word ^ 1 << bit]))[0, :6]
            assert home in nearby_codewords(np.array([word ^ 1 << bit ^ 1 << (bit + 5) % 23]))[0]


def test_groups_equal_all_comparisons(spark):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        start = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):  # chains of links of up to five bits
            values.add(start)
            start ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
    centre = rng.getrandbits(64)
    values |= {centre ^ sum(1 << b for b in rng.sample(range(0, 64, 6), 3)) for _ in range(150)}  # many near copies of one text
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    for bits in (4, 2):
        groups = {}
        for r in linked_groups(spark.createDataFrame(signed, "fp long"), bits).collect():
            groups.setdefault(r.root, set()).add(r.fp & (1 << 64) - 1)
        assert {frozenset(g) for g in groups.values()} == plain_groups(values, bits)


def test_documents(spark):
    text = prose(5, 400)
    texts = [*ODD_TEXTS, text, text.upper(), text + " end", prose(6, 400)]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    n = len(ODD_TEXTS)
    assert [got[i].component_id for i in range(len(texts))][:3] == [0, 0, 0]
    assert [got[i].component_id for i in range(n, n + 4)] == [n, n, n, n + 3]
    assert got[n].fingerprint == f"{plain_fingerprint(text, 4):016x}"
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    no_ids = near_duplicate_groups(docs.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert len(no_ids) == len(texts) and {r.component_id for r in no_ids} == {None}
