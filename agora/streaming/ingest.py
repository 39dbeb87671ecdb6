"""Ingest order-line CSV files as they land, quarantining bad lines, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from agora.model import SCHEMAS
from agora.sources.csv import READ_OPTIONS

CORRUPT = "_corrupt_record"
TABLE = "order_items"
LINE = T.StructType([T.StructField("line", T.StringType())])
# Read as CSV with one column: no character of a line separates or quotes, and each file's header line is left out.
WHOLE_LINES = {"header": "true", "sep": "\u0001", "quote": "", "escape": "\u0002", "nullValue": "\u0003", "lineSep": "\n"}


def landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the lines of the CSV files under ``landing`` (a folder or glob), parsed with a fixed schema.

    Fields bind by position.  Parsing is permissive so one bad line does not
    stop the stream: a line with an unparsable field has ``_corrupt_record``.
    Each row carries its ``line`` as it came and the file it came from.
    """
    schema = T.StructType([*SCHEMAS[TABLE].fields, T.StructField(CORRUPT, T.StringType())])
    reader = spark.readStream.schema(LINE).options(**WHOLE_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.csv(landing).select(F.regexp_replace("line", "\r$", "").alias("line"), F.col("_metadata.file_path").alias("source_file"))
    options = {k: v for k, v in READ_OPTIONS.items() if k not in ("header", "encoding", "enforceSchema")}
    parsed = F.from_csv("line", schema.toDDL(), options | {"columnNameOfCorruptRecord": CORRUPT})
    return lines.select("line", "source_file", parsed.alias("p")).select("p.*", "line", "source_file")


def split_good_bad(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good lines (all fields parsed, both key parts present) and bad lines with their raw text."""
    bad = F.col(CORRUPT).isNotNull() | F.coalesce("order_id", F.lit("")).eqNullSafe("") | F.col("order_item_id").isNull()
    good = rows.where(~bad).select(*[f.name for f in SCHEMAS[TABLE].fields], "source_file")
    return good, rows.where(bad).select("source_file", F.col("line").alias("raw_line"))


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Stream one row per file under ``landing``, also for files that hold no line; contents are not read."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return spark.readStream.format("binaryFile").schema(schema).load(landing).select("path", "length")


def start_file_ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the ingest: good lines append to ``store``, bad lines to ``quarantine``.

    The names of all ingested files, also of those without a line, go to ``{store}_files``.

    Three file-sink queries, each with its own checkpoint, read the landing
    files; each sink commits every batch exactly once, and after a restart
    the checkpoints skip files already ingested.  Repeated lines in the files
    are kept, one stored row per occurrence.
    """
    good, bad = split_good_bad(landing_stream(spark, landing))
    queries = []
    files = landed_files(spark, landing)
    for frame, path, name in ((good, store, "good"), (bad, quarantine, "bad"), (files, _files(store), "files")):
        writer = (
            frame.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(path))
    return queries


def _files(store: str) -> str:
    return f"{store.rstrip('/')}_files"


def ingest_summary(spark: SparkSession, store: str, quarantine: str) -> DataFrame:
    """One row: files ingested, good lines stored and lines quarantined so far."""
    places = {"n_files": (_files(store), "path string"), "n_good": (store, SCHEMAS[TABLE]), "n_bad": (quarantine, "raw_line string")}
    counts = [spark.read.schema(schema).parquet(path).agg(F.count(F.lit(1))).scalar().alias(n) for n, (path, schema) in places.items()]
    return spark.range(1).select(*counts)
