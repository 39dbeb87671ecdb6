"""Load the marketplace tables from CSV, set aside what breaks a key, and publish the rest together."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from agora.model import FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS, SCHEMAS, Tables
from agora.sources.csv import read_table_csv
from agora.sources.storage import current_path, data_path, new_version, publish, scratch_path, written_once

# Ids are random hex digits, which this codec halves.
PACKED = {"compression": "zstd"}
RESULT_SCHEMA = "table_name string, n_rows bigint, n_copies bigint, n_quarantined bigint, n_published bigint"
COPIES = "__copies"


def with_reason(rows: DataFrame, table: str, published: Tables) -> DataFrame:
    """Distinct ``rows`` of ``table`` with ``reason``, null for those that break no key.

    Otherwise it is ``null_key``, ``key_conflict`` (another distinct row has the
    same key) or ``no_`` and the column whose parent is not among the ``published`` tables.
    Only conflicting keys and missing parents are joined back to the rows, so
    clean data meets two or three nearly empty tables.  These are written first: Spark then
    knows how small they are and leaves the rows where they lie.
    """
    spark, keys = rows.sparkSession, list(PRIMARY_KEYS[table])
    conflicts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    marked = rows.join(written_once(spark, conflicts, "key_conflicts").withColumn("__conflict", F.lit(True)), keys, "left")
    reason = F.when(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]), F.lit("null_key"))
    reason = reason.when(F.col("__conflict"), F.lit("key_conflict"))
    for fk in (fk for fk in FOREIGN_KEYS if fk.child == table):
        parents = published.table(fk.parent).select(F.col(fk.parent_column).alias(fk.column))
        named = rows.where(F.col(fk.column).isNotNull()).select(fk.column).distinct()
        missing = written_once(spark, named.join(parents, fk.column, "left_anti"), "missing_parents")
        marked = marked.join(missing.withColumn(f"__no_{fk.column}", F.lit(True)), fk.column, "left")
        reason = reason.when(F.col(f"__no_{fk.column}"), F.lit(f"no_{fk.column}"))
    return marked.select(*rows.columns, reason.alias("reason"))


def _written(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(StructType([*SCHEMAS[name].fields, StructField("reason", StringType())])).parquet(f"{root}/{name}")


def _published(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, loader=lambda name: _written(spark, root, name).where("reason is null").drop("reason"))


def clean_and_publish(spark: SparkSession, sources: Mapping[str, str], dest: str, multiline: bool = True) -> DataFrame:
    """Load every table from its CSV file, drop re-sent copies, quarantine broken rows and publish all tables together.

    ``sources`` maps each table name to its CSV path.  An unparsable value fails the job
    before anything is published, and the set published before stays current.  Parents
    are cleaned before their children, so a quarantined order takes its lines and
    payments along.  Geolocation has no key and is published whole.

    Returns one row per table; ``n_rows = n_copies + n_quarantined + n_published``.
    """
    version = new_version()
    root, staged = data_path(dest, version), scratch_path(spark, "clean_publish")
    results = []
    for name in LOAD_ORDER:
        given = read_table_csv(spark, name, sources[name], multiline)
        if name not in PRIMARY_KEYS:
            given.withColumn("reason", F.lit(None).cast("string")).write.partitionBy("reason").parquet(f"{root}/{name}", **PACKED)
            n_rows = n_distinct = _written(spark, root, name).count()
        else:
            # One row per distinct row, with how often it came: parses and shuffles the file once.
            given.groupBy(*given.columns).agg(F.count(F.lit(1)).alias(COPIES)).write.parquet(f"{staged}/{name}", **PACKED)
            once = spark.read.schema(StructType([*given.schema.fields, StructField(COPIES, LongType())])).parquet(f"{staged}/{name}")
            n_rows, n_distinct = once.agg(F.coalesce(F.sum(COPIES), F.lit(0)), F.count(F.lit(1))).first()
            classified = with_reason(once.drop(COPIES), name, _published(spark, root))
            classified.write.partitionBy("reason").parquet(f"{root}/{name}", **PACKED)
        n_published = _published(spark, root).table(name).count()
        results.append((name, n_rows, n_rows - n_distinct, n_distinct - n_published, n_published))
    publish(spark, dest, version)
    return spark.createDataFrame(results, RESULT_SCHEMA)


def published_tables(spark: SparkSession, dest: str) -> Tables:
    """The tables that the latest successful run published under ``dest``."""
    return _published(spark, current_path(spark, dest))


def quarantined_rows(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """The rows of table ``name`` that the latest successful run set aside, each with its ``reason``."""
    return _written(spark, current_path(spark, dest), name).where("reason is not null")
