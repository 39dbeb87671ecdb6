"""CSV in and out with fixed schemas and the usual database text rules.

Reading binds fields by position to a fixed schema (never inferred), fails on
the first unparsable value, reads an unquoted empty field as null and a
quoted empty field (``""``) as the empty string, and keeps every space, tab
and accent.  Writing mirrors it: null is an empty field, the empty string is
``""``, quotes are doubled, and white space is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.model import SCHEMAS
from agora.sources.records import read_quoted_csv

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
# A marker no real field holds, so that only unquoted empty fields become null.
_NULL_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL_MARKER,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    multiline: bool = False,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read CSV at ``path`` with a fixed ``schema`` (a table name or a StructType).

    ``FAILFAST`` only fails for values that are actually parsed, so callers
    that must validate every field write all columns somewhere (see
    :func:`agora.jobs.load.load_dataset`).  ``multiline`` allows quoted line
    breaks but stops Spark from splitting files.
    """
    struct = SCHEMAS[schema] if isinstance(schema, str) else schema
    return (
        spark.read.schema(struct)
        .options(**READ_OPTIONS)
        .option("mode", mode)
        .option("multiLine", str(multiline).lower())
        .csv(path)
    )


def read_table_csv(spark: SparkSession, table: str, path: str, multiline: bool = False) -> DataFrame:
    """Read one marketplace table from CSV with its fixed schema.

    With ``multiline``, quoted fields may hold line breaks.  Files larger than a
    split are then read by :func:`~agora.sources.records.read_quoted_csv` in many tasks, smaller ones in one task each.
    """
    if multiline and _largest_file(spark, path) > _split_bytes(spark):
        return read_quoted_csv(spark, path, SCHEMAS[table], READ_OPTIONS)
    return read_csv(spark, path, table, multiline)


def _largest_file(spark: SparkSession, path: str) -> int:
    # Only the files' lengths are read, not their content.
    return spark.read.format("binaryFile").load(path).agg(F.coalesce(F.max("length"), F.lit(0))).first()[0]


def _split_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header into the new folder ``path`` (which must not exist).

    ``single_file`` funnels the data through one task; use it only for small
    results such as finished reports.  An empty result still gets a header.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
