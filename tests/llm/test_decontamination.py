"""Benchmark questions are found in documents, verbatim or with other values filled in."""

from __future__ import annotations

import random

from agora.llm.decontamination import contaminated_documents
from tests.llm.rows import ODD_TEXTS, documents, prose

ITEM = "Then Alice walks 12 km to the old mill and Alice buys 30 apples for her mother before she goes home."


def test_leaks_are_found_and_other_texts_left(spark):
    other_values = ITEM.replace("Alice", "Robert").replace("12 km", "7 miles").replace("30", "4")
    mixed_names = ITEM.replace("Alice", "Robert", 1)
    texts = [
        prose(1, 70) + " " + ITEM + " " + prose(2, 70),
        prose(3, 30) + "\n" + other_values,
        mixed_names,
        ITEM[: len(ITEM) // 2],
        prose(4, 300),
        ITEM,
        *ODD_TEXTS,
    ]
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, "too short here"), (3, None), (None, prose(9, 20))], "item_id int, text string")
    got = {(r.doc_id, r.item_id): (r.share, r.verbatim) for r in contaminated_documents(documents(spark, texts), items).collect()}
    assert got == {(0, 1): (1.0, True), (1, 1): (1.0, False), (5, 1): (1.0, True)}
    assert contaminated_documents(documents(spark, texts), items.limit(0)).count() == 0
    assert contaminated_documents(documents(spark, texts).limit(0), items).count() == 0


def test_values_of_other_lengths_and_added_words_are_found(spark):
    texts = [ITEM.replace("Alice", "Mary Ann"), ITEM.replace("old mill", "old stone mill"), ITEM.replace("Alice", "Mary Ann", 1), "Bob " + ITEM]
    items = spark.createDataFrame([(1, ITEM)], "item_id int, text string")
    got = {r.doc_id: (r.share, r.verbatim) for r in contaminated_documents(documents(spark, texts), items).collect()}
    assert got == {0: (1.0, False), 1: (1.0, True), 3: (1.0, True)}


def test_copies_in_another_letter_case_are_found(spark):
    texts = [prose(5, 40) + " " + ITEM.lower(), ITEM.upper(), ITEM.lower().replace("alice", "robert", 1).replace("apples", "pears")]
    items = spark.createDataFrame([(1, ITEM)], "item_id int, text string")
    got = {r.doc_id: (r.share, r.verbatim) for r in contaminated_documents(documents(spark, texts), items).collect()}
    assert got == {0: (1.0, True), 1: (1.0, True)}


def plain_words(text):
    return "".join(c for c in text if c.isalnum() or c.isspace()).lower().split()


def test_every_verbatim_copy_is_found(spark):
    rng = random.Random(5)
    items = [ITEM, "What Is The Name Of The Longest River In South America?", "WHO WROTE THE FIRST NOVEL EVER PRINTED", "Sort 3 7 12 5 9 1", prose(50, 25)]
    items += [" ".join(rng.choice([str.title, str.lower, str.upper])(w) for w in prose(i, 5 + i).split()) for i in range(12)]
    said = [(i, text) for i, text in enumerate(items)]
    forms = (str, str.lower, str.upper, str.title, lambda t: t.replace(" ", "\n  "), lambda t: t.replace("?", "").replace(".", ""))
    texts = [f"{prose(100 + n, rng.randint(0, 60))} {form(text)} {prose(200 + n, rng.randint(0, 60))}" for n, (form, text) in enumerate((f, t) for f in forms for t in items)]
    held = {
        (d, i)
        for d, words in enumerate(map(plain_words, texts))
        for i, item in enumerate(map(plain_words, items))
        if any(words[at : at + len(item)] == item for at in range(len(words)))
    }
    assert len(held) >= len(texts)
    found = contaminated_documents(documents(spark, texts), spark.createDataFrame(said, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == held


def test_copies_in_scripts_without_spaces_are_found(spark):
    items = spark.createDataFrame([(1, "日本で一番高い山の名前は何ですか。"), (2, "เมืองหลวงของประเทศไทยชื่ออะไร")], "item_id int, text string")
    texts = ["質問：日本で一番高い山の名前は何ですか？答えは富士山です。", "日本で一番長い川を知っていますか。", "ถาม เมืองหลวงของประเทศไทยชื่ออะไร ตอบ"]
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(documents(spark, texts), items).collect()} == {(0, 1), (2, 2)}
