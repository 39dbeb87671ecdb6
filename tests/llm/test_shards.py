"""Shards are of equal counts, hold every row once and have the mixture of the whole."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from agora.llm.shards import interleaved_shards, write_shards
from tests.llm.rows import ODD_TEXTS, documents, prose


def rows_of(df):
    return Counter((r.doc_id, r.text, r.source, r.shard, r.slot, r.others.lang, r.others["size"]) for r in df.collect())


def many(spark, n=600):
    texts = [prose(i, 5) for i in range(n)] + ODD_TEXTS
    docs = documents(spark, texts)
    source = F.when(F.col("doc_id") % 10 < 6, "web").when(F.col("doc_id") % 10 < 9, "books")  # a tenth has none
    return docs.withColumn("source", source).unionByName(docs.where("doc_id < 5").withColumn("source", F.lit("web")))


def test_every_row_has_one_place_and_shards_have_the_mixture(spark):
    docs = many(spark)
    docs = docs.unionByName(docs.where("doc_id = 7")).unionByName(docs.where("doc_id = 7"))  # repeated rows
    placed = rows_of(interleaved_shards(docs, 8))
    assert Counter((r[0], r[1], r[2]) for r in placed.elements()) == Counter((r.doc_id, r.text, r.source) for r in docs.collect())
    slots = {}
    for r in placed.elements():
        slots.setdefault(r[3], []).append(r[4])
    sizes = [len(slots[i]) for i in range(8)]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_source = Counter((r[3], r[2]) for r in placed.elements())
    for source in ("web", "books", None):
        held = [by_source[i, source] for i in range(8)]
        assert max(held) - min(held) <= 2
    assert placed == rows_of(interleaved_shards(docs.repartition(5), 8))
    assert placed != rows_of(interleaved_shards(docs, 8, seed=1))


def test_files_hold_a_shard_in_slot_order(spark, scratch):
    shards = interleaved_shards(many(spark), 3)
    write_shards(shards, f"{scratch}/shards")
    for i in range(3):
        read = spark.read.parquet(f"{scratch}/shards/shard={i}").withColumn("file", F.input_file_name()).collect()
        files = {}
        for r in read:
            files.setdefault(r.file.rsplit("/", 1)[1], []).append(r.slot)
        assert [slot for name in sorted(files) for slot in files[name]] == list(range(len(read)))
    assert rows_of(spark.read.parquet(f"{scratch}/shards")) == rows_of(shards)


def test_few_or_no_documents(spark):
    assert sorted((r.shard, r.slot) for r in interleaved_shards(documents(spark, ["a", None]), 5).collect()) == [(0, 0), (2, 0)]
    assert interleaved_shards(documents(spark, ["a"]).limit(0), 5).count() == 0
