"""Load, ingest, append, merge, clean and export jobs on inputs written by the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agora.jobs.append import append_orders
from agora.jobs.clean import clean_fact_tables
from agora.jobs.export import export_csv, export_order_lines_by_month
from agora.jobs.load import ingest_table_csv, load_dataset
from agora.jobs.merge import merge_orders, publish_orders
from agora.jobs.seed import seed_orders
from agora.model import FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS, SCHEMAS, TABLE_NAMES, Tables
from agora.plans.charts import line_monthly_gmv
from agora.plans.quality import bad_row_counts
from agora.sources.csv import read_csv, write_csv
from agora.sources.storage import current_version
from tests.edge_tables import edge_tables, empty_tables


def write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_reading_rules(spark, scratch):
    path = write_text(
        f"{scratch}/sellers.csv",
        'seller_id,seller_zip_code_prefix,seller_city,seller_state\n'
        's1,01046,,SP\n'
        's2,2,"",\tsp \n'
        's3,3,"say ""hi""",RJ\n',
    )
    got = [tuple(r) for r in read_csv(spark, path, "sellers").orderBy("seller_id").collect()]
    assert got == [("s1", 1046, None, "SP"), ("s2", 2, "", "\tsp "), ("s3", 3, 'say "hi"', "RJ")]


def test_csv_round_trip_keeps_nulls_and_empty_text(spark, scratch):
    df = spark.createDataFrame(
        [("a", None, " x\t", Decimal("1.50")), ("b", "", 'q"q', None)],
        "k string, s string, t string, m decimal(12,2)",
    )
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_csv_ingest_fails_on_bad_value_and_publishes_nothing(spark, scratch):
    header = ",".join(f.name for f in SCHEMAS["order_headers"].fields)
    path = write_text(f"{scratch}/orders.csv", f"{header}\no1,c1,delivered,not a time,,,,\n")
    with pytest.raises(Exception):
        ingest_table_csv(spark, "order_headers", path, f"{scratch}/dest")
    assert current_version(spark, f"{scratch}/dest") is None


def test_csv_ingest_round_trip(spark, scratch):
    t = edge_tables(spark)
    write_csv(t.orders, f"{scratch}/orders")
    back = ingest_table_csv(spark, "order_headers", f"{scratch}/orders", f"{scratch}/dest")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, t.orders.collect()), key=str)


def _write_all_csv(t: Tables, root: str) -> dict[str, str]:
    sources = {}
    for name in LOAD_ORDER:
        sources[name] = f"{root}/{name}"
        write_csv(t.table(name), sources[name])
    return sources


def test_load_publishes_all_or_nothing(spark, scratch):
    t = edge_tables(spark)
    dest = f"{scratch}/published"
    first = {r["table_name"]: r for r in load_dataset(spark, _write_all_csv(t, f"{scratch}/good"), dest).collect()}
    assert all(r["published"] and r["n_bad_rows"] == 0 for r in first.values())
    assert first["order_items"]["n_rows"] == 8
    good_version = current_version(spark, dest)

    dirty = t.replace(order_items=t.items.unionByName(t.items.where(F.col("order_id") == "o2")))
    second = {r["table_name"]: r for r in load_dataset(spark, _write_all_csv(dirty, f"{scratch}/bad"), dest).collect()}
    assert second["order_items"]["n_bad_rows"] == 2
    assert not any(r["published"] for r in second.values())
    assert current_version(spark, dest) == good_version


def _random_keys(spark) -> Tables:
    """Made-up tables with keys that are null, shared or without a parent; all other columns are null."""
    rng, frames = random.Random(4), {}
    for name in LOAD_ORDER:
        columns = [*dict.fromkeys([*PRIMARY_KEYS.get(name, ()), *(fk.column for fk in FOREIGN_KEYS if fk.child == name)])]
        made = []
        for _ in range(60):
            ids = {c: rng.randint(1, 3) if c in ("order_item_id", "payment_sequential") else f"id{rng.randint(1, 60)}" for c in columns}
            made.append(tuple(None if rng.random() < 0.1 else ids.get(f.name) for f in SCHEMAS[name].fields))
        frames[name] = spark.createDataFrame(made, SCHEMAS[name])
    return Tables.of(spark, **frames)


def test_each_row_that_breaks_key_rules_counts_once(spark):
    t = _random_keys(spark)
    stored = {name: [r.asDict() for r in t.table(name).collect()] for name in LOAD_ORDER}
    for name, rows in stored.items():
        keys = [tuple(r[k] for k in PRIMARY_KEYS.get(name, ())) for r in rows]
        bad = [bool(key) and (None in key or keys.count(key) > 1) for key in keys]
        for fk in (fk for fk in FOREIGN_KEYS if fk.child == name):
            known = {None, *(r[fk.parent_column] for r in stored[fk.parent])}
            bad = [b or r[fk.column] not in known for b, r in zip(bad, rows, strict=True)]
        assert tuple(bad_row_counts(t, name).first()) == (name, 60, sum(bad))
        assert tuple(bad_row_counts(empty_tables(spark), name).first()) == (name, 0, 0)


def test_keys_of_parents_are_shuffled_once_for_all_checks(spark, scratch, capsys):
    stored = Tables.folder(spark, _store(spark, edge_tables(spark), scratch))
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        bad_row_counts(stored, "customers").union(bad_row_counts(stored, "order_headers")).explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    plan = capsys.readouterr().out
    # Customers by id, orders by customer and orders by id.
    assert plan.count("- Exchange hashpartitioning") == 3
    # Orders are counted per id after they have left the task that joins them.
    assert re.search(r"functions=\[partial_count\(1\), .*\n.*Exchange hashpartitioning\(order_id", plan)


def _store(spark, t: Tables, root: str) -> str:
    for name in TABLE_NAMES:
        t.table(name).write.parquet(f"{root}/{name}")
    return root


def test_append_accepts_then_rejects_repeats(spark, scratch):
    store = _store(spark, edge_tables(spark), f"{scratch}/store")
    stored = Tables.folder(spark, store)
    order = spark.createDataFrame(
        seed_orders(stored, n=1, as_of="2017-03-20 10:00:00", seed=1).collect(), SCHEMAS["order_headers"]
    )
    item = order.select(
        "order_id",
        F.lit(1).alias("order_item_id"),
        F.lit("p2").alias("product_id"),
        F.lit("s1").alias("seller_id"),
        F.col("order_purchase_timestamp").alias("shipping_limit_date"),
        F.lit(Decimal("100.00")).alias("price"),
        F.lit(Decimal("10.00")).alias("freight_value"),
    )
    pay = order.select(
        "order_id",
        F.lit(1).alias("payment_sequential"),
        F.lit("credit_card").alias("payment_type"),
        F.lit(1).alias("payment_installments"),
        F.lit(Decimal("110.00")).alias("payment_value"),
    )
    before = {r["month"]: r["gmv"] for r in line_monthly_gmv(Tables.folder(spark, store)).collect()}
    assert [r["accepted"] for r in append_orders(spark, store, order, item, pay).collect()] == [True]
    after = {r["month"]: r["gmv"] for r in line_monthly_gmv(Tables.folder(spark, store)).collect()}
    assert after[dt.date(2017, 3, 1)] == before[dt.date(2017, 3, 1)] + Decimal("100.00")

    # The same batch again repeats every key: rejected, nothing stored.
    assert [r["accepted"] for r in append_orders(spark, store, order, item, pay).collect()] == [False]
    assert Tables.folder(spark, store).orders.count() == 9

    unknown = item.withColumn("product_id", F.lit("no-such-product")).withColumn("order_id", F.lit("o9"))
    new_order = order.withColumn("order_id", F.lit("o9"))
    result = append_orders(spark, store, new_order, unknown, pay.withColumn("order_id", F.lit("o9"))).collect()
    assert [r["accepted"] for r in result] == [False]


def test_merge_replaces_inserts_and_is_idempotent(spark, scratch):
    t = edge_tables(spark)
    dest = f"{scratch}/orders"
    publish_orders(spark, dest, t.orders)
    shipped = t.orders.where(F.col("order_status") == "shipped").withColumn("order_status", F.lit("delivered"))
    batch = shipped.unionByName(shipped.withColumn("order_id", F.concat("order_id", F.lit("m"))))
    once = sorted(map(tuple, merge_orders(spark, dest, batch).collect()), key=str)
    twice = sorted(map(tuple, merge_orders(spark, dest, batch).collect()), key=str)
    assert once == twice
    assert len(once) == 9
    assert {r[0]: r[2] for r in once}["o4"] == "delivered"


def test_clean_fact_tables_law(spark, scratch):
    t = edge_tables(spark)
    items = (
        t.items.unionByName(t.items.where(F.col("order_id") == "o2"))  # an exact copy
        .unionByName(t.items.where(F.col("order_id") == "o3").withColumn("price", F.lit(Decimal("1.00"))))
        .unionByName(t.items.where(F.col("order_id") == "o4").withColumn("order_id", F.lit("o-missing")))
    )
    got = {r["table_name"]: r for r in clean_fact_tables(t.replace(order_items=items), f"{scratch}/clean").collect()}
    r = got["order_items"]
    assert (r["n_rows"], r["n_copies"], r["n_clean"], r["n_orphan"], r["n_key_conflict"]) == (11, 1, 7, 1, 2)
    p = got["order_payments"]
    assert p["n_rows"] == p["n_copies"] + p["n_clean"] + p["n_orphan"] + p["n_key_conflict"]


def test_export_keeps_header_for_empty_result(spark, scratch):
    empty = spark.createDataFrame([], "month date, revenue decimal(18,2)")
    back = export_csv(spark, "monthly_revenue", empty, f"{scratch}/exp")
    assert back.count() == 0
    files = [f for f in os.listdir(f"{scratch}/exp/data/{current_version(spark, f'{scratch}/exp')}/monthly_revenue")]
    part = next(f for f in files if f.endswith(".csv"))
    version = current_version(spark, f"{scratch}/exp")
    with open(f"{scratch}/exp/data/{version}/monthly_revenue/{part}", encoding="utf-8") as fh:
        assert fh.read().strip() == "month,revenue"


def test_partitioned_export_counts(spark, scratch):
    t = edge_tables(spark)
    got = {r["month"]: (r["n_rows"], r["gross"]) for r in export_order_lines_by_month(t, f"{scratch}/lines").collect()}
    assert got[dt.date(2017, 1, 1)] == (3, Decimal("270.00"))
    assert got[dt.date(2017, 3, 1)] == (4, Decimal("405.00"))
    assert sum(n for n, _ in got.values()) == 8
