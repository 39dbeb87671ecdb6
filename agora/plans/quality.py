"""Data-quality checks: key rules, column profiles, untranslated categories, payment gaps.

Key checks aggregate per key value first (a partial aggregate, so a value
repeated on a third of all rows is combined map-side), and foreign keys are
checked with an anti join of the per-value counts against the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.measures import MONEY, gross
from agora.model import FOREIGN_KEYS, PRIMARY_KEYS, TABLE_NAMES, ForeignKey, Tables
from agora.operators.profiles import null_profile


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _key_text(keys: tuple[str, ...]):
    return F.concat_ws("/", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def key_violations(df: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """Key values of ``df`` that have a null part or occur on more than one row."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(any_null | (F.col("n_rows") > 1)).select(
        F.lit(table).alias("table_name"), _key_text(keys).alias("key_value"), F.col("n_rows").cast("bigint")
    )


def orphans(t: Tables, fk: ForeignKey) -> DataFrame:
    """Non-null foreign-key values of ``fk.child`` without a parent row, with their row counts."""
    child = t.table(fk.child)
    parent_keys = t.table(fk.parent).select(F.col(fk.parent_column).alias("__parent"))
    counts = (
        child.where(F.col(fk.column).isNotNull())
        .groupBy(fk.column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    missing = counts.join(parent_keys, counts[fk.column] == parent_keys["__parent"], "left_anti")
    return missing.select(
        F.lit(fk.child).alias("child_table"),
        F.lit(fk.column).alias("fk_column"),
        F.col(fk.column).cast("string").alias("key_value"),
        F.col("n_rows").cast("bigint"),
    )


def primary_key_violations(t: Tables) -> DataFrame:
    """Every null or repeated primary-key value of the seven keyed tables."""
    return _union([key_violations(t.table(name), name, keys) for name, keys in PRIMARY_KEYS.items()]).orderBy(
        "table_name", "key_value"
    )


def foreign_key_violations(t: Tables) -> DataFrame:
    """Child rows whose non-null foreign key has no parent, per key and orphan value."""
    return _union([orphans(t, fk) for fk in FOREIGN_KEYS]).orderBy("child_table", "fk_column", "key_value")


def validation_summary(t: Tables) -> DataFrame:
    """Exactly one row per key rule with the number of rows breaking it (0 included)."""
    rows = []
    for name, keys in PRIMARY_KEYS.items():
        bad = key_violations(t.table(name), name, keys).agg(F.sum("n_rows").alias("n"))
        rows.append(
            bad.select(
                F.lit(f"pk:{name}").alias("rule"),
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_bad_rows"),
            )
        )
    for fk in FOREIGN_KEYS:
        bad = orphans(t, fk).agg(F.sum("n_rows").alias("n"))
        rows.append(
            bad.select(
                F.lit(f"fk:{fk.child}.{fk.column}").alias("rule"),
                F.lit(fk.child).alias("table_name"),
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_bad_rows"),
            )
        )
    return _union(rows)


def column_null_profile(t: Tables) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column of the eight tables."""
    return _union([null_profile(t.table(name), name) for name in TABLE_NAMES])


def untranslated_categories(t: Tables) -> DataFrame:
    """Product categories without an English name, with product and order-line counts."""
    translation = t.translation.select(
        F.col("product_category_name").alias("__name"),
        F.col("product_category_name_english").alias("__english"),
        F.lit(True).alias("__has_row"),
    )
    products = t.products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", F.col("product_category_name").alias("category")
    )
    lines = t.items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    per_product = products.join(lines, "product_id", "left")
    per_category = per_product.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )
    joined = per_category.join(translation, per_category["category"] == translation["__name"], "left")
    return (
        joined.where(F.col("__english").isNull())
        .select(
            "category",
            F.col("n_products").cast("bigint"),
            "n_lines",
            F.coalesce(F.col("__has_row"), F.lit(False)).alias("has_row"),
        )
        .orderBy(F.desc("n_lines"), "category")
    )


def payment_reconciliation(t: Tables) -> DataFrame:
    """Orders whose payments differ from their lines' gross by more than one cent."""
    lines = t.items.groupBy("order_id").agg(F.sum(gross()).alias("gross"))
    pays = t.payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    zero = F.lit(0).cast(MONEY)
    joined = (
        t.orders.select("order_id", "order_status")
        .join(lines, "order_id", "left")
        .join(pays, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            F.coalesce(F.col("gross"), zero).cast(MONEY).alias("gross"),
            F.coalesce(F.col("paid"), zero).cast(MONEY).alias("paid"),
        )
        .withColumn("diff", (F.col("paid") - F.col("gross")).cast(MONEY))
    )
    return joined.where(F.abs(F.col("diff")) > F.lit(0.01).cast("decimal(3,2)")).orderBy("order_id")


def _with_parents(rows: DataFrame, t: Tables, fk: ForeignKey) -> DataFrame:
    """``rows`` with the number of parent rows for ``fk``, null where there is none.

    Parents are counted the same way as for their own key check, so Spark reads and shuffles them once for both.
    """
    parents = t.table(fk.parent).groupBy(F.col(fk.parent_column).alias("__key")).agg(F.count(F.lit(1)).alias(f"__{fk.parent}"))
    return rows.join(parents, F.col(fk.column) == F.col("__key"), "left").drop("__key")


def _is_orphan(fk: ForeignKey) -> Column:
    return F.col(fk.column).isNotNull() & F.col(f"__{fk.parent}").isNull()


def bad_row_counts(t: Tables, name: str) -> DataFrame:
    """One row for table ``name``: its rows, and rows breaking a key rule.

    A row is bad when a primary-key part is null, its key is shared with
    another row, or a non-null foreign key has no parent.  Rows with a null in
    their key are counted where they are read.  The others are counted per key, together with
    those that lack a parent; foreign keys that are part of the primary key are checked once per key after that.
    """
    rows = t.table(name)
    keys = PRIMARY_KEYS.get(name, ())
    fks = [fk for fk in FOREIGN_KEYS if fk.child == name]
    if keys:
        no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        keyed, orphan = rows.where(~no_key), F.lit(False)
        for fk in fks:
            if fk.column not in keys:
                keyed = _with_parents(keyed, t, fk)
                orphan = orphan | _is_orphan(fk)
        if any(fk.column not in keys for fk in fks):
            # Most keys are unique: counting them before they are shuffled would only take memory beside the joins.
            keyed, orphan = keyed.select(*keys, orphan.alias("__orphan")).repartition(*keys), F.col("__orphan")
        per_key = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.count_if(orphan).alias("__orphans"))
        broken = F.col("__n") > 1
        for fk in fks:
            if fk.column in keys:
                per_key = _with_parents(per_key, t, fk)
                broken = broken | _is_orphan(fk)
        per_key = per_key.select("__n", F.when(broken, F.col("__n")).otherwise(F.col("__orphans")).alias("__bad"))
        counts = per_key.union(rows.where(no_key).agg(F.count(F.lit(1)), F.count(F.lit(1))))
    else:  # then there are no foreign keys either
        counts = rows.agg(F.count(F.lit(1)).alias("__n"), F.lit(0).alias("__bad"))
    return counts.agg(
        F.lit(name).alias("table_name"),
        F.sum("__n").cast("bigint").alias("n_rows"),
        F.sum("__bad").cast("bigint").alias("n_bad_rows"),
    )
