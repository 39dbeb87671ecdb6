"""CSV files with quoted line breaks give the same rows read in many tasks as in one.

All texts are made up for the test.
"""

from __future__ import annotations

import random

import pytest

from agora.model import SCHEMAS
from agora.sources.csv import READ_OPTIONS, read_csv, read_table_csv, write_csv
from agora.sources.records import read_quoted_csv
from tests.edge_tables import ts

REVIEWS = SCHEMAS["order_reviews"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def small_splits(spark):
    """Splits of about 1,000 bytes, so that many records reach over an end."""
    names = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "0"}
    before = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def reviews(spark, n):
    rng = random.Random(6)
    parts = ["\n", "\r\n", '"', '""', ",", "good", " ", "não", "\\", "\n\n", "x" * 40, '","', "\t"]
    texts = [None if rng.random() < 0.2 else "".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(n - 1)] + ["a\n" * 2_500]
    made = [(f"r{i}", f"o{i}", i % 5 + 1, rng.choice(texts[:-1]), text, ts("2018-01-01 00:00:00"), None) for i, text in enumerate(texts)]
    return spark.createDataFrame(made, REVIEWS).coalesce(1)


def test_one_file_is_read_by_many_tasks(spark, scratch, small_splits):
    given = reviews(spark, 600)
    write_csv(given, f"{scratch}/csv")
    read = read_quoted_csv(spark, f"{scratch}/csv", REVIEWS, READ_OPTIONS)
    assert read.rdd.getNumPartitions() > 20
    assert rows(read) == rows(read_csv(spark, f"{scratch}/csv", REVIEWS, multiline=True)) == rows(given)
    assert rows(read_table_csv(spark, "order_reviews", f"{scratch}/csv", multiline=True)) == rows(given)


def test_lines_that_are_records_are_parsed_where_they_are_read(spark, scratch, small_splits, capsys):
    texts = [None, "", " ", 'a "b", c', "\t", "não", '"', "\u2028", "x" * 40]
    given = spark.createDataFrame([(f"s{i}", i, texts[i % 9], "SP") for i in range(400)], SCHEMAS["sellers"]).repartition(2)
    write_csv(given, f"{scratch}/csv")
    read = read_table_csv(spark, "sellers", f"{scratch}/csv", multiline=True)
    read.explain()
    plan = capsys.readouterr().out
    assert "FileScan csv" in plan and "Exchange" not in plan and "MapInArrow" not in plan
    assert read.rdd.getNumPartitions() > 5
    assert rows(read) == rows(read_csv(spark, f"{scratch}/csv", "sellers", multiline=True)) == rows(given)


def test_several_files_and_line_ends(spark, scratch, small_splits):
    folder = f"{scratch}/csv"
    write_csv(reviews(spark, 90).repartition(3), folder)
    write_csv(spark.createDataFrame([], REVIEWS), f"{scratch}/empty")
    assert rows(read_quoted_csv(spark, folder, REVIEWS, READ_OPTIONS)) == rows(read_csv(spark, folder, REVIEWS, multiline=True))
    assert read_quoted_csv(spark, f"{scratch}/empty", REVIEWS, READ_OPTIONS).count() == 0
    with open(f"{scratch}/sellers.csv", "w", encoding="utf-8", newline="") as f:
        f.write('id,zip,city,state\r\ns1,1,"São\r\nPaulo",SP\r\n\r\ns2,2,"",\r\n' + 's3,3,"a ""b"" c",RJ')
    sellers = rows(read_quoted_csv(spark, f"{scratch}/sellers.csv", SCHEMAS["sellers"], READ_OPTIONS))
    assert sellers == [("s1", 1, "São\r\nPaulo", "SP"), ("s2", 2, "", None), ("s3", 3, 'a "b" c', "RJ")]


@pytest.mark.parametrize("record", ["s9,1,x", "s9,1,x,SP,more", "s9,one,x,SP", " \t", 's9,1,5" x,SP\ns8,1,6" y,SP', 's9,1,"x,SP'])
def test_malformed_records_fail(spark, scratch, record):
    with open(f"{scratch}/sellers.csv", "w", encoding="utf-8") as f:
        f.write(f"a,b,c,d\ns1,1,x,SP\n{record}\ns2,2,y,SP\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        read_quoted_csv(spark, f"{scratch}/sellers.csv", SCHEMAS["sellers"], READ_OPTIONS).collect()
