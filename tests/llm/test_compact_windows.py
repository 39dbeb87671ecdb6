"""Compact windows equal a plain recursion, and repeated passages are found where they were put."""

from __future__ import annotations

import random
from functools import partial

import numpy as np
from pyspark.sql import functions as F

from agora.llm.compact_windows import WINDOWS, _other_candidates, _windows, compact_windows, picked_runs, repeated_passages, shared_run
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_windows(ranks, first, last, length):
    if last - first + 1 < length:
        return set()
    center = first + int(np.argmin(ranks[first : last + 1]))
    return {(center, first, last)} | plain_windows(ranks, first, center - 1, length) | plain_windows(ranks, center + 1, last, length)


def test_windows_are_those_of_the_cartesian_tree():
    rng = np.random.default_rng(1)
    for n in (0, 1, 9, 10, 11, 300):
        ranks = rng.integers(1, 1 << 63, n).astype(np.uint64)
        assert set(compact_windows(ranks, 10)) == plain_windows(ranks, 0, n - 1, 10)


def test_passages_of_50_words_are_found(spark):
    passage, edited = prose(1, 80, 80), prose(1, 80, 80).split()
    edited[40] = "changed"
    texts = [
        f"{prose(2, 200)} {passage} {prose(3, 90)}",
        f"{prose(4, 30)} {passage.upper()} {prose(5, 200)}",
        f"{prose(6, 70)} {' '.join(edited)}",
        f"{prose(7, 90)} {' '.join(passage.split()[:30])} {prose(8, 90)}",
        prose(9, 400),
        *ODD_TEXTS,
    ]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    repeats_itself = len(texts) - 1
    assert set(found) == {1, 2, repeats_itself}
    assert [found[i].first_doc_id for i in found if i != repeats_itself] == [0, 0] and found[repeats_itself].first_doc_id == repeats_itself
    assert (found[1].start_word, found[1].n_words, found[1].first_start_word) == (30, 80, 200)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_both_passages_around_a_replaced_middle_are_found(spark):
    before, after = prose(11, 60, 60), prose(12, 70, 70)
    texts = [f"{before} {prose(13, 90)} {after}", f"{before} {prose(14, 90)} {after}"]
    found = repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.start_word, r.n_words, r.first_start_word) for r in found) == [(1, 0, 60, 0), (1, 150, 70, 150)]


def test_later_documents_that_share_more_than_the_first_are_found(spark):
    texts, pairs = [], []
    for i in range(20):
        passage = prose(1000 + i, 50, 50).rstrip(".").split()
        first = len(texts)
        quoted = passage[:45] if i % 2 else passage[5:]
        texts += [f"{prose(3 * first + k, 60)} {' '.join(part)} {prose(3 * first + k + 500, 40)}" for k, part in enumerate((quoted, passage, passage))]
        pairs.append((first + 2, first + 1))
    found = {(r.doc_id, r.first_doc_id) for r in repeated_passages(documents(spark, texts)).collect()}
    assert set(pairs) <= found


def test_near_copies_in_later_documents_are_found(spark):
    """The first document holds half of a passage, the next one all of it, the third all but for one word."""
    texts, pairs = [], []
    for i in range(40):
        passage = prose(5000 + i, 60, 60).rstrip(".").split()
        edited = passage.copy()
        edited[5 + 7 * i % 50] = "changed"
        first = len(texts)
        quoted = passage[:35] if i % 2 else passage[25:]
        texts += [f"{prose(3 * first + k + 9000, 60)} {' '.join(part)} {prose(3 * first + k + 19000, 40)}" for k, part in enumerate((quoted, passage, edited))]
        pairs.append((first + 2, first + 1))
    found = {(r.doc_id, r.first_doc_id) for r in repeated_passages(documents(spark, texts)).collect()}
    assert found == set(pairs)


def test_comparisons_do_not_grow_with_the_square_of_a_common_phrase(spark):
    phrase = prose(31, 40, 40)
    docs = documents(spark, [f"{prose(100 + i, 60)} {phrase} {prose(200 + i, 60)}" for i in range(60)]).select("doc_id", "text")
    windows = docs.mapInPandas(partial(_windows, length=46, similarity=0.8), WINDOWS).withColumn("in_doubt", F.lit(True))
    compared = _other_candidates(docs, windows, 46, 0.8).select("doc_id", "other_id").distinct().count()
    # All pairs would be 1,770; a few marks of each text lead to one other text each.
    assert 59 <= compared <= 5 * 60


def test_similar_passages_share_a_picked_run():
    assert shared_run(46, 0.8) == 21 and shared_run(46, 1.0) == 46
    rng = np.random.default_rng(2)
    for _ in range(200):
        common = rng.integers(1, 1 << 63, 21).astype(np.uint64)
        one, two = (np.concatenate([rng.integers(1, 1 << 63, n).astype(np.uint64), common, rng.integers(1, 1 << 63, n).astype(np.uint64)]) for n in (0, 30))
        assert set(picked_runs(one, 21)[0]) & set(picked_runs(two, 21)[0])


def test_passages_repeated_in_one_document_are_found(spark):
    passage = prose(21, 60, 60)
    texts = [f"{prose(22, 30)} {passage} {prose(23, 100)} {passage} {prose(24, 20)}", f"{prose(25, 10)} {passage} {passage}", "over and over again " * 100]
    found = {(r.doc_id, r.first_doc_id): r for r in repeated_passages(documents(spark, texts)).collect()}
    assert set(found) == {(0, 0), (1, 0), (1, 1), (2, 2)}
    assert (found[0, 0].start_word, found[0, 0].n_words, found[0, 0].first_start_word) == (190, 60, 30)
    for d, start, end in ((1, 70, 130), (2, 50, 400)):
        assert found[d, d].start_word <= start and found[d, d].start_word + found[d, d].n_words >= end


def test_every_repeated_passage_is_touched(spark):
    """Any 50 words that stand further up in the corpus are reported at least in part; unrelated texts are not."""
    rng = random.Random(8)
    pool = prose(30, 4_000).lower().replace(".", "").split()
    texts = []
    for _ in range(60):
        words = prose(rng.randrange(10**6), 40).lower().replace(".", "").split()
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(0, 400, 20)
            words += pool[at : at + rng.choice([20, 40, 49, 50, 55, 90])] + prose(rng.randrange(10**6), 15).lower().replace(".", "").split()
        texts.append(" ".join(words))
    covered = {}
    for r in repeated_passages(documents(spark, texts)).collect():
        covered.setdefault(r.doc_id, set()).update(range(r.start_word, r.start_word + r.n_words))
    seen, repeated = set(), {}
    for d, text in enumerate(texts):
        words = text.split()
        for i in range(len(words) - 49):
            window = tuple(words[i : i + 50])
            if window in seen:
                repeated.setdefault(d, []).append(set(range(i, i + 50)))
            seen.add(window)
    assert len(repeated) > 20
    assert all(covered.get(d, set()) & window for d, windows in repeated.items() for window in windows)
    assert set(covered) == set(repeated)
