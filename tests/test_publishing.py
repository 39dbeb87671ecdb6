"""Jobs that publish tables and charts: whole results or none, also after failures and reruns.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agora.jobs import append, export
from agora.jobs.append import append_orders, insert_order_and_refresh, republish_charts_after_insert
from agora.jobs.clean_publish import clean_and_publish, published_tables, quarantined_rows, with_reason
from agora.jobs.export import export_bundle, export_reports
from agora.jobs.load import ingest_table_csv
from agora.model import LOAD_ORDER, TABLE_NAMES, Tables
from agora.plans import charts, reports
from agora.plans.quality import validation_summary
from agora.sources.commits import UnfinishedCommitError, commit, committed_versions
from agora.sources.csv import write_csv
from agora.sources.storage import Publisher, current_version, published_versions, read_current_parquet, replaced_versions
from tests.edge_tables import edge_tables, empty_tables, ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def store_of(t: Tables, root: str) -> str:
    for name in TABLE_NAMES:
        t.table(name).write.parquet(f"{root}/{name}")
    return root


def test_inserts_with_the_same_seed_add_one_order_each(spark, scratch):
    store = store_of(edge_tables(spark), f"{scratch}/store")
    before = dict(rows(charts.line_monthly_gmv(Tables.folder(spark, store))))
    for n in range(1, 4):
        after = dict(rows(insert_order_and_refresh(spark, store, as_of="2017-03-20 10:00:00", seed=5)))
        assert after == before | {dt.date(2017, 3, 1): before[dt.date(2017, 3, 1)] + 100 * n}


def test_a_failed_append_leaves_nothing_and_can_run_again(spark, scratch, monkeypatch):
    t = edge_tables(spark)
    store = store_of(t, f"{scratch}/store")
    batch = [t.table(n).where("order_id = 'o1'").withColumn("order_id", F.lit("new")) for n in append.APPENDED]

    def fails(*args):
        raise OSError("storage is away")

    with monkeypatch.context() as m:
        m.setattr(append, "commit", fails)
        with pytest.raises(OSError):
            append_orders(spark, store, *batch)
    assert rows(Tables.folder(spark, store).items) == rows(t.items)
    assert [r["accepted"] for r in append_orders(spark, store, *batch).collect()] == [True]
    assert Tables.folder(spark, store).items.where("order_id = 'new'").count() == 2
    assert Tables.folder(spark, store).payments.count() == t.payments.count() + 2


def test_one_of_two_clashing_batches_is_rejected(spark, scratch, monkeypatch):
    t = edge_tables(spark)
    store = store_of(t, f"{scratch}/store")
    batch = [t.table(n).where("order_id = 'o1'").withColumn("order_id", F.lit("new")) for n in append.APPENDED]
    other = [rows.withColumn("order_id", F.lit("other")) for rows in batch]
    check, during = append.batch_violations, [batch, other]

    def check_while_others_write(stored, checked):
        found = check(stored, checked)
        if during:  # another writer appends after this check and before its commit
            assert append_orders(spark, store, *during.pop()).first()["accepted"]
        return found

    monkeypatch.setattr(append, "batch_violations", check_while_others_write)
    third = [rows.withColumn("order_id", F.lit("third")) for rows in batch]
    assert append_orders(spark, store, *third).first()["accepted"]  # no clash: accepted at the second try
    last = [rows.withColumn("order_id", F.lit("last")) for rows in batch]
    during[:] = [last]
    assert not append_orders(spark, store, *last).first()["accepted"]  # both were free of errors when checked
    added = Tables.folder(spark, store).orders.where("order_id in ('new', 'other', 'third', 'last')")
    assert sorted(r["order_id"] for r in added.collect()) == ["last", "new", "other", "third"]


def test_an_unfinished_commit_is_not_passed(spark, scratch):
    assert commit(spark, scratch, "v1", 0) and not commit(spark, scratch, "v2", 0)
    open(f"{scratch}/log/{2:012d}", "w").close()  # a writer that died before it wrote the version
    assert committed_versions(spark, scratch) == ["v1"]
    with pytest.raises(UnfinishedCommitError):
        commit(spark, scratch, "v2", 1)


def test_a_small_batch_does_not_shuffle_the_stored_keys(spark, scratch, capsys):
    spark.range(300_000).select(F.md5(F.col("id").cast("string")).alias("order_id")).write.parquet(f"{scratch}/stored")
    spark.range(5).select(F.md5(F.col("id").cast("string")).alias("order_id")).write.parquet(f"{scratch}/batch")
    stored, batch = (spark.read.parquet(f"{scratch}/{n}") for n in ("stored", "batch"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100kb")
    try:
        check = append._repeated_keys(stored, batch, ["order_id"])
        check.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "LeftSemi, BuildRight" in plan and "SortMergeJoin" not in plan
    assert check.count() == 5


def test_publisher_retires_only_its_own_versions(spark, scratch):
    dest = f"{scratch}/totals"
    for first in (0, 10):  # two runs
        publisher = Publisher(dest, keep=1)
        for n in range(first, first + 3):
            publisher.write(spark.range(n, n + 1), "total")
            assert read_current_parquet(spark, dest, "total").first()[0] == n
    assert len(published_versions(spark, dest)) == 2
    assert replaced_versions(spark, dest) == published_versions(spark, dest)[:1]
    assert sorted(os.listdir(f"{dest}/data")) == published_versions(spark, dest)


def test_charts_are_republished_with_the_new_order(spark, scratch):
    store = store_of(edge_tables(spark), f"{scratch}/store")
    got = republish_charts_after_insert(spark, store, f"{scratch}/charts", as_of="2017-03-20 10:00:00")
    found = {(r["chart"], r["label"]): r["gmv"] for r in got.collect()}
    now = Tables.folder(spark, store)
    assert now.orders.count() == 9
    assert found[("line_monthly_gmv", "2017-03-01")] == dict(rows(charts.line_monthly_gmv(now)))[dt.date(2017, 3, 1)]
    for name, dataset in export.CHART_DATASETS:
        assert rows(read_current_parquet(spark, f"{scratch}/charts/{name}", name)) == rows(dataset(now))
        assert len(published_versions(spark, f"{scratch}/charts/{name}")) == 1


def test_charts_of_empty_tables_get_no_order(spark, scratch):
    store = store_of(empty_tables(spark), f"{scratch}/store")
    republish_charts_after_insert(spark, store, f"{scratch}/charts", as_of="2017-03-20 10:00:00").collect()
    assert Tables.folder(spark, store).orders.count() == 0


def test_reports_are_exported_with_their_rows_and_replace_the_last_run(spark, scratch):
    t = edge_tables(spark)
    dest = f"{scratch}/reports"
    want = [(name, report(t).count()) for name, report in export.BUSINESS_REPORTS]
    for _ in range(2):
        assert [tuple(r) for r in export_reports(t, dest).collect()] == want
    good = current_version(spark, dest)

    def broken(t):
        raise ValueError("no such column")

    with pytest.raises(ValueError):
        export_reports(t, dest, [("monthly_revenue", reports.monthly_revenue), ("broken", broken)])
    assert current_version(spark, dest) == good
    bundle = {r["name"]: r["n_rows"] for r in export_bundle(t, f"{scratch}/bundle").collect()}
    assert bundle == {name: dataset(t).count() for name, dataset in export.CHART_DATASETS}


def test_quoted_line_breaks_and_odd_text_survive_a_load(spark, scratch):
    texts = ['a\nb', 'a\r\nb', 'a\rb', ' "x", y ', "", None, "ção ☃\t", "\n", '"', "\\", '\\"', ",", "#x", "a\\"]
    reviews = spark.createDataFrame(
        [(f"r{i}", "o1", i % 5 + 1, text, text, ts("2018-01-01 00:00:00"), None) for i, text in enumerate(texts)] * 2,
        "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, "
        "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz",
    )
    write_csv(reviews, f"{scratch}/csv")
    assert rows(ingest_table_csv(spark, "order_reviews", f"{scratch}/csv", f"{scratch}/dest")) == rows(reviews)


@pytest.mark.parametrize("record", ["s9,1,x", "s9,1,x,SP,more", "s9,one,x,SP"])
def test_a_malformed_record_fails_the_load(spark, scratch, record):
    with open(f"{scratch}/sellers.csv", "w", encoding="utf-8") as f:
        f.write(f"a,b,c,d\ns1,1,x,SP\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        ingest_table_csv(spark, "sellers", f"{scratch}/sellers.csv", f"{scratch}/dest")
    assert current_version(spark, f"{scratch}/dest") is None


def _csv(t: Tables, root: str) -> dict[str, str]:
    for name in LOAD_ORDER:
        write_csv(t.table(name), f"{root}/{name}")
    return {name: f"{root}/{name}" for name in LOAD_ORDER}


def test_clean_publish_drops_copies_and_quarantines_whole_orders(spark, scratch):
    t = edge_tables(spark)
    dirty = t.replace(
        order_headers=t.orders.unionByName(t.orders.where("order_id = 'o1'"))  # a copy
        .unionByName(t.orders.where("order_id = 'o2'").withColumn("order_status", F.lit("created")))  # a conflict
        .withColumn("customer_id", F.when(F.col("order_id") == "o4", "gone").otherwise(F.col("customer_id"))),
        sellers=t.sellers.unionByName(t.sellers.limit(1).withColumn("seller_id", F.lit(None).cast("string"))),
        geolocation=t.geolocation.unionByName(t.geolocation),
    )
    dest = f"{scratch}/published"
    got = {r["table_name"]: tuple(r)[1:] for r in clean_and_publish(spark, _csv(dirty, f"{scratch}/csv"), dest).collect()}
    assert got["order_headers"] == (10, 1, 3, 6)
    assert got["order_items"] == (8, 0, 2, 6)
    assert got["sellers"] == (3, 0, 1, 2)
    assert got["geolocation"] == (4, 0, 0, 4)
    assert all(n == c + q + p for n, c, q, p in got.values())
    assert sum(r["n_bad_rows"] for r in validation_summary(published_tables(spark, dest)).collect()) == 0
    reasons = {(r["order_id"], r["reason"]) for r in quarantined_rows(spark, dest, "order_headers").collect()}
    assert reasons == {("o2", "key_conflict"), ("o4", "no_customer_id")}


def test_rows_stay_where_they_are_when_few_keys_are_broken(spark, scratch, capsys):
    id = F.md5(F.greatest(F.col("id"), F.lit(1)).cast("string")).alias("seller_id")  # the first two rows share a key
    spark.range(20_000).select(id, F.col("id").cast("int").alias("seller_zip_code_prefix")).write.parquet(f"{scratch}/sellers")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100kb")
    try:
        marked = with_reason(spark.read.parquet(f"{scratch}/sellers"), "sellers", empty_tables(spark))
        marked.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert rows(marked.where("reason is not null").select("seller_zip_code_prefix", "reason")) == [(0, "key_conflict"), (1, "key_conflict")]


def test_clean_publish_of_empty_tables(spark, scratch):
    got = clean_and_publish(spark, _csv(empty_tables(spark), f"{scratch}/csv"), f"{scratch}/published").collect()
    assert [tuple(r)[1:] for r in got] == [(0, 0, 0, 0)] * 8
    assert published_tables(spark, f"{scratch}/published").orders.count() == 0


def test_equal_amounts_are_kept_as_decimals(spark, scratch):
    charts_of = export_bundle(edge_tables(spark), f"{scratch}/bundle")
    assert charts_of.count() == 6
    line = spark.read.parquet(f"{scratch}/bundle/data/{current_version(spark, f'{scratch}/bundle')}/line_monthly_gmv")
    assert dict(rows(line))[dt.date(2017, 1, 1)] == Decimal("250.00")
