"""Every stage of the pipeline removes what it is for and leaves the rest, null, empty and repeated rows included.

All texts are made up for the test.
"""

from __future__ import annotations

import corpus_pipeline as pipeline
from tests.llm.rows import documents, prose

ITEM = "Then Alice walks 12 km to the old mill and Alice buys 30 apples for her mother before she goes home."


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


def run(spark, name, texts, folder="", doc_ids=None):
    return dict(pipeline.STAGES)[name](spark, documents(spark, texts, doc_ids), folder)


def test_quality_rules_keep_prose(spark):
    kept = run(spark, "quality rules", [prose(1, 80), None, "", "menu | home | about | jobs", prose(2, 90) + "\nAll rights reserved.", prose(1, 80)], doc_ids=[0, 1, 2, 3, 4, 0])
    assert ids(kept) == [0, 0, 4]
    assert {r.text for r in kept.where("doc_id = 4").collect()} == {prose(2, 90)}


def test_line_dedup_removes_later_passages(spark):
    passage = prose(3, 60)
    left = run(spark, "line dedup", [passage, f"{prose(4, 40)}\n{passage}", passage, None, "", prose(5, 20)])
    assert ids(left) == [0, 1, 3, 4, 5]
    assert {r.doc_id: r.text for r in left.collect()}[1].strip() == prose(4, 40)


def test_one_of_near_duplicates_stays(spark):
    text = prose(6, 900)
    kept = run(spark, "near duplicates", [text, text.upper(), text + " end", prose(7, 900), None, "", text], doc_ids=[5, 3, 4, 6, 8, 9, 5])
    assert ids(kept) == [3, 6, 8]


def test_leaks_go_with_the_whole_document(spark, scratch):
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = run(spark, "benchmark decontamination", [f"{prose(8, 50)} {ITEM}", ITEM.upper(), prose(9, 50), None, "", prose(9, 50)], scratch)
    assert ids(kept) == [2, 3, 4, 5]


def test_the_mix_meets_its_targets(spark):
    texts = [prose(i, 40) for i in range(90)] + [None, ""]
    mix = run(spark, "source mixing", texts).collect()
    taken = {}
    for r in mix:
        assert r.taken == r.copies * r["size"] and 0 < r.copies <= 2
        taken.setdefault((r.source, r.target), []).append(r.taken)
    assert all(abs(sum(t) - target) <= 40 for (_, target), t in taken.items())


def test_a_whole_run(spark, scratch):
    copied = prose(20, 300)
    texts = [prose(i, 200) for i in range(10, 20)] + [copied, copied.upper(), f"{prose(21, 100)} {ITEM}", None, "", "junk # # #"]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = ids(pipeline.run(spark, scratch))
    assert set(kept) <= set(range(11)) and len(kept) >= 6
