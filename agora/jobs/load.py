"""Load the eight tables from CSV, check their keys, publish all of them or none."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from agora.model import LOAD_ORDER, Tables
from agora.plans.quality import bad_row_counts
from agora.sources.csv import read_table_csv
from agora.sources.storage import data_path, new_version, publish

RESULT_SCHEMA = "table_name string, n_rows bigint, n_bad_rows bigint, published boolean"


def load_dataset(spark: SparkSession, sources: Mapping[str, str], dest: str, multiline: bool = True) -> DataFrame:
    """Load every table from its CSV file into a new version under ``dest``.

    ``sources`` maps each table name to its CSV path.  Every column of every
    file is parsed while it is written to Parquet, so one bad value fails the
    whole load (nothing is published).  Keys are then checked on the written
    copy; the version is published only when no table has a bad row, so the
    previously published set stays current otherwise.  Returns one row per
    table with its row count, bad-row count and whether the set was published.

    Quoted fields may hold line breaks.  Pass ``multiline=False`` for files known to have none:
    that saves counting their quotes first.
    """
    missing = [name for name in LOAD_ORDER if name not in sources]
    if missing:
        raise ValueError(f"no source for tables {missing}")
    version = new_version()
    root = data_path(dest, version)
    for name in LOAD_ORDER:
        read_table_csv(spark, name, sources[name], multiline).write.mode("errorifexists").parquet(f"{root}/{name}")

    written = Tables.folder(spark, root)
    counts = reduce(DataFrame.unionByName, [bad_row_counts(written, name) for name in LOAD_ORDER])
    rows = counts.collect()  # one row per table
    clean = all(r["n_bad_rows"] == 0 for r in rows)
    if clean:
        publish(spark, dest, version)
    return spark.createDataFrame(
        [(r["table_name"], r["n_rows"], r["n_bad_rows"], clean) for r in rows], RESULT_SCHEMA
    )


def ingest_table_csv(spark: SparkSession, table: str, path: str, dest: str, multiline: bool = True) -> DataFrame:
    """Read one table's CSV with its fixed schema into Parquet under ``dest``; fail on any bad value.

    Writing every column forces every field to be parsed, so ``FAILFAST``
    rejects the whole file on the first unparsable value and nothing is
    published.  Returns the table read back from the published version.
    ``multiline`` is as for :func:`load_dataset`.
    """
    version = new_version()
    out = f"{data_path(dest, version)}/{table}"
    read_table_csv(spark, table, path, multiline).write.mode("errorifexists").parquet(out)
    publish(spark, dest, version)
    return spark.read.parquet(out)
