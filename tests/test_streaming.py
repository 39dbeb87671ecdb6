"""Streaming jobs fed with table rows landing in waves, with a restart between waves."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agora.model import SCHEMAS, Tables
from agora.operators.shares import share_of_total
from agora.plans import charts, reports
from agora.sources.buckets import BucketedTable
from agora.sources.csv import WRITE_OPTIONS
from agora.sources.storage import read_current_parquet
from agora.streaming import live
from agora.streaming.daily import start_daily_counts
from agora.streaming.dedup import start_line_dedup, stored_lines
from agora.streaming.enriched import enriched_lines, start_enriched_lines
from agora.streaming.ingest import ingest_summary, start_file_ingest


def small(data_root: str, spark) -> Tables:
    return Tables.parquet(spark, os.path.join(data_root, "sf0.001"))


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: str(r[key]))


def test_live_monthly_gmv_equals_batch_after_restart(spark, data_root, scratch):
    t = small(data_root, spark)
    landing = f"{scratch}/landing"
    for i, part in enumerate(t.items.randomSplit([1.0, 1.0, 1.0], 3)):
        part.write.parquet(f"{landing}/wave-{i}")
        stream = live.read_stream(spark, "order_items", f"{landing}/*", files_per_batch=1)
        result = live.live_monthly_gmv(t, stream, f"{scratch}/result", f"{scratch}/checkpoint")
    assert rows(result, 0) == rows(charts.line_monthly_gmv(t), 0)


def test_live_totals_read_only_the_buckets_of_a_batch(spark, data_root, scratch):
    t = small(data_root, spark)
    lookups = live.stored_lookups(t, f"{scratch}/lookups", rows_per_bucket=10)
    stored = t.orders.count()
    for n_lines in (1, 3):
        batch = t.items.orderBy("order_id", "order_item_id").limit(n_lines)
        needed = live.tables_for(batch, t, lookups, ("order_headers", "customers", "products"))
        for name in ("order_headers", "customers", "products"):
            assert needed.table(name).count() <= n_lines * 40 < stored
        assert rows(live.state_gmv_aggregate(batch, needed), 0) == rows(live.state_gmv_aggregate(batch, t), 0)
    wanted = {
        "monthly": (live.live_monthly_gmv, live.monthly_gmv_aggregate),
        "category": (live.live_category_gmv, live.category_gmv_aggregate),
        "state": (live.live_state_gmv, live.state_gmv_aggregate),
    }
    for i, part in enumerate(t.items.randomSplit([1.0, 1.0], 3)):
        part.coalesce(2).write.parquet(f"{scratch}/landing/wave-{i}")
        got = {}
        for name, (job, _) in wanted.items():
            stream = live.read_stream(spark, "order_items", f"{scratch}/landing/*", files_per_batch=1)
            got[name] = job(t, stream, f"{scratch}/{name}", f"{scratch}/checkpoint-{name}", lookups)
    for name, (_, aggregate) in wanted.items():
        assert rows(got[name], 0) == rows(aggregate(t.items, t), 0)


def test_totals_by_state_read_the_orders_of_a_batch_once(spark, data_root, scratch, monkeypatch):
    t = small(data_root, spark)
    lookups = live.stored_lookups(t, f"{scratch}/lookups", ("order_headers", "customers"))
    matching, n_read = BucketedTable.matching, spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    def matching_counted(table, rows):
        found = matching(table, rows)
        return found.mapInArrow(counted, found.schema) if table.name == "order_headers" else found

    monkeypatch.setattr(BucketedTable, "matching", matching_counted)
    # Lines without an order, without an order's id and sent twice.
    lines = t.items.limit(50).unionByName(t.items.limit(20))
    for made_up in (F.lit("no such order"), F.lit(None)):
        lines = lines.unionByName(t.items.limit(3).withColumn("order_id", made_up.cast("string")))
    lines.coalesce(1).write.parquet(f"{scratch}/landing")
    stream = live.read_stream(spark, "order_items", f"{scratch}/landing")
    got = live.live_state_gmv(t, stream, f"{scratch}/result", f"{scratch}/checkpoint", lookups)
    landed = spark.read.parquet(f"{scratch}/landing")
    assert rows(got, 0) == rows(live.state_gmv_aggregate(landed, t), 0)
    assert n_read.value == matching(lookups["order_headers"], landed).count() > 0


def test_a_batch_that_runs_again_is_counted_once(spark, data_root, scratch):
    t = small(data_root, spark)
    checkpoint = f"{scratch}/checkpoint"
    for i, part in enumerate(t.items.randomSplit([1.0, 1.0], 3)):
        part.coalesce(1).write.parquet(f"{scratch}/landing/wave-{i}")
        stream = live.read_stream(spark, "order_items", f"{scratch}/landing/*")
        live.live_monthly_gmv(t, stream, f"{scratch}/result", checkpoint)
    # As if the job had stopped after publishing the last batch and before noting that it was done.
    for name in ("1", ".1.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    stream = live.read_stream(spark, "order_items", f"{scratch}/landing/*")
    again = live.live_monthly_gmv(t, stream, f"{scratch}/result", checkpoint)
    assert rows(again, 0) == rows(charts.line_monthly_gmv(t), 0)


def test_orders_added_to_the_buckets_are_found(spark, data_root, scratch):
    t = small(data_root, spark)
    early, late = t.orders.where("order_id < '8'"), t.orders.where("order_id >= '8'")
    stored = BucketedTable.create(early, "order_headers", scratch, rows_per_bucket=50)
    stored.add(late)
    stored.add(late.limit(0))
    assert sorted(stored.matching(t.orders).collect(), key=str) == sorted(t.orders.collect(), key=str)
    assert stored.matching(t.orders.limit(0)).count() == 0
    with pytest.raises(FileNotFoundError):
        BucketedTable(spark, "order_headers", scratch, stored.n_buckets + 1).matching(t.orders)


def test_keys_in_every_bucket_bring_only_their_own_rows(spark, data_root, scratch):
    t = small(data_root, spark)
    stored = BucketedTable.create(t.orders, "order_headers", scratch, rows_per_bucket=100)
    batch = t.orders.where("order_id < '4'").select("order_id")
    found, wanted = stored.matching(batch), t.orders.where("order_id < '4'")
    assert batch.select(stored._bucket()).distinct().count() == stored.n_buckets > 1
    assert wanted.exceptAll(found).count() == 0
    assert found.count() <= wanted.count() + 2 < t.orders.count()


def test_live_payment_mix_equals_batch(spark, data_root, scratch):
    t = small(data_root, spark)
    landing = f"{scratch}/landing"
    for i, part in enumerate(t.payments.randomSplit([1.0, 1.0], 5)):
        part.write.parquet(f"{landing}/wave-{i}")
        stream = live.read_stream(spark, "order_payments", f"{landing}/*")
        result = live.live_payment_mix(stream, f"{scratch}/result", f"{scratch}/checkpoint")
    assert rows(result, 0) == rows(reports.payment_mix(t), 0)


def test_each_batch_updates_the_state_of_its_groups_once(spark, scratch):
    # Made-up payments: a missing type is a group of its own.
    types = ["voucher", "boleto", None, "voucher"]
    for i in range(2):
        payments = [(f"o{i}", n, kind, 1, None) for n, kind in enumerate(types)]
        spark.createDataFrame(payments, SCHEMAS["order_payments"]).write.parquet(f"{scratch}/landing/wave-{i}")
        counts = live.read_stream(spark, "order_payments", f"{scratch}/landing/*").groupBy("payment_type").count()
        query = live.run_complete(
            counts, f"{scratch}/result", f"{scratch}/checkpoint", lambda groups: share_of_total(groups, "count").orderBy("count")
        )
        query.awaitTermination()
        updated = [p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["numInputRows"]]
        assert updated == [3]
    got = {tuple(r) for r in read_current_parquet(spark, f"{scratch}/result", live.RESULT).collect()}
    assert got == {("voucher", 4, Decimal("50.00")), ("boleto", 2, Decimal("25.00")), (None, 2, Decimal("25.00"))}


def test_dedup_stores_each_distinct_line_once(spark, data_root, scratch):
    t = small(data_root, spark)
    landing = f"{scratch}/landing"
    # Every line is re-sent in the second wave.
    waves = [t.items, t.items]
    for i, part in enumerate(waves):
        part.write.parquet(f"{landing}/wave-{i}")
        start_line_dedup(
            live.read_stream(spark, "order_items", f"{landing}/*"), f"{scratch}/store", f"{scratch}/checkpoint"
        ).awaitTermination()
    stored = stored_lines(spark, f"{scratch}/store")
    assert stored.count() == t.items.distinct().count()
    assert stored.exceptAll(t.items.distinct()).count() == 0


def test_file_ingest_quarantines_bad_lines(spark, data_root, scratch):
    t = small(data_root, spark)
    landing = f"{scratch}/landing"
    t.items.coalesce(1).write.options(**WRITE_OPTIONS).csv(f"{landing}/good")
    for q in start_file_ingest(spark, f"{landing}/*", f"{scratch}/store", f"{scratch}/quarantine", f"{scratch}/ck"):
        q.awaitTermination()
    header = ",".join(f.name for f in SCHEMAS["order_items"].fields)
    os.makedirs(f"{landing}/bad")
    with open(f"{landing}/bad/lines.csv", "w", encoding="utf-8") as fh:
        # Made-up lines for the test: an unparsable price and an empty key.
        fh.write(f"{header}\nx1,1,p,s,2017-01-01 00:00:00,n/a,1.00\n,2,p,s,2017-01-01 00:00:00,1.00,1.00\n")
    for q in start_file_ingest(spark, f"{landing}/*", f"{scratch}/store", f"{scratch}/quarantine", f"{scratch}/ck"):
        q.awaitTermination()
    summary = ingest_summary(spark, f"{scratch}/store", f"{scratch}/quarantine").first()
    assert (summary["n_files"], summary["n_good"], summary["n_bad"]) == (2, t.items.count(), 2)
    stored = spark.read.parquet(f"{scratch}/store").drop("source_file")
    assert stored.exceptAll(t.items).count() == 0 and t.items.exceptAll(stored).count() == 0


def test_file_ingest_counts_empty_files_and_keeps_raw_lines(spark, scratch):
    header = ",".join(f.name for f in SCHEMAS["order_items"].fields)
    # Made-up lines for the test: a quoted empty key, too few fields, and a good line with a quoted comma.
    bad = ['"",003,"a,b",s,2017-01-01 00:00:00,1.0,1.00', "x1,1,p"]
    good = 'x2,001,"p,1",,2017-01-01 00:00:00,1.5,'
    files = {"header": [header], "lines": [header, *bad, good]}
    for name, lines in files.items():
        os.makedirs(f"{scratch}/landing/{name}")
        with open(f"{scratch}/landing/{name}/a.csv", "w", encoding="utf-8", newline="") as f:
            f.write("\r\n".join(lines) + "\r\n")
    for q in start_file_ingest(spark, f"{scratch}/landing/*", f"{scratch}/store", f"{scratch}/quarantine", f"{scratch}/ck"):
        q.awaitTermination()
    assert tuple(ingest_summary(spark, f"{scratch}/store", f"{scratch}/quarantine").first()) == (2, 1, 2)
    assert sorted(r["raw_line"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == sorted(bad)
    stored = spark.read.parquet(f"{scratch}/store").first()
    assert (stored["order_item_id"], stored["product_id"], stored["seller_id"], stored["freight_value"]) == (1, "p,1", None, None)


def test_a_new_checkpoint_replaces_the_result_of_the_old_one(spark, data_root, scratch):
    t = small(data_root, spark)
    t.items.write.parquet(f"{scratch}/landing/a")
    t.items.limit(5).write.parquet(f"{scratch}/landing/b")
    for name in "ab":
        lines = live.read_stream(spark, "order_items", f"{scratch}/landing/{name}")
        got = live.live_state_gmv(t, lines, f"{scratch}/result", f"{scratch}/checkpoint-{name}")
        again = spark.read.parquet(f"{scratch}/landing/{name}")
        per_state = live.state_gmv_aggregate(again, t)
        assert {r["state"]: r["gmv"] for r in got.collect()} == {r["state"]: r["gmv"] for r in per_state.collect()}


def test_lines_wait_for_their_order_and_orders_for_their_lines(spark, data_root, scratch):
    t = small(data_root, spark)
    first = t.orders.where("order_id < '8'")
    arrivals = [(t.items.where("order_id >= '4'"), first), (t.items.where("order_id < '4'"), t.orders.where("order_id >= '8'"))]
    for i, (lines, orders) in enumerate(arrivals):
        lines.write.parquet(f"{scratch}/lines/{i}")
        orders.write.parquet(f"{scratch}/orders/{i}")
        start_enriched_lines(
            live.read_stream(spark, "order_items", f"{scratch}/lines/*"),
            live.read_stream(spark, "order_headers", f"{scratch}/orders/*"),
            f"{scratch}/store",
            f"{scratch}/checkpoint",
        ).awaitTermination()
    got = enriched_lines(spark, f"{scratch}/store")
    want = t.items.join(t.orders, "order_id").select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_daily_counts_drop_rows_later_than_the_allowance(spark, scratch):
    schema = SCHEMAS["order_headers"]

    def orders(*times):
        return spark.createDataFrame(
            [(f"o{i}", "c", "delivered", dt.datetime.fromisoformat(x), None, None, None, None) for i, x in enumerate(times)],
            schema,
        )

    landing = f"{scratch}/landing"
    waves = [
        orders("2018-01-01 10:00:00", "2018-01-01 11:00:00", "2018-01-02 09:00:00"),
        orders("2018-01-06 00:00:00"),
        orders("2018-01-01 12:00:00", "2018-01-07 00:00:00"),  # the first is too late
        orders("2018-01-12 00:00:00"),
    ]
    for i, part in enumerate(waves):
        part.write.parquet(f"{landing}/wave-{i}")
        start_daily_counts(
            live.read_stream(spark, "order_headers", f"{landing}/*"), f"{scratch}/days", f"{scratch}/ck", "2 days"
        ).awaitTermination()
    got = {r["day"]: r["n_orders"] for r in spark.read.parquet(f"{scratch}/days").collect()}
    assert got[dt.date(2018, 1, 1)] == 2
    assert got[dt.date(2018, 1, 2)] == 1
