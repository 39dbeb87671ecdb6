"""Read large CSV files with quoted line breaks in many tasks.

A line break ends a record only if an even number of quotes stands before it in
the file.  So the quotes of every split of a file are counted first, and each split then knows from
the sum of those before it whether it begins inside a quoted field.  Records that reach over a split's end are put together afterwards.
Where the count finds that every line is a record, Spark's own reader takes the lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE = "file string, split long, place int, text string"
PIECE_SCHEMA = pa.schema([("file", pa.string()), ("split", pa.int64()), ("place", pa.int32()), ("text", pa.string())])
# Places of pieces: a whole record; the rest of one that began before the split; the begin of one that ends after it.
WHOLE, REST, BEGIN = 0, 1, 2
# A record in which every quote opens, closes or is doubled within a quoted field.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\n]*+)'
WELL_QUOTED = rf"^{FIELD}(?:,{FIELD})*+\r?$"
# Spark's reader of single lines passes over blank ones, also before the header, and ends a line at a carriage return too.
BLANK = r"^[\x00-\x20]*$"


class _Split:
    """Takes the lines of one split in order and gives back its records, and the pieces of those that reach over its ends."""

    def __init__(self, file: str, start: int, inside: bool):
        self.file, self.start = file, start
        self.carried = self.quoted = inside
        self.header = start == 0
        self.held: list[str] = []  # lines of a record that has not ended

    def pieces(self, texts: pa.Array, places: list[int]) -> pa.RecordBatch:
        same = [pa.repeat(pa.scalar(value, kind), len(texts)) for value, kind in ((self.file, pa.string()), (self.start, pa.int64()))]
        return pa.record_batch([*same, pa.array(places, pa.int32()), texts], schema=PIECE_SCHEMA)

    def take(self, lines: pa.Array) -> pa.RecordBatch:
        ends = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + self.quoted) % 2 == 0
        single = ends & np.concatenate(([not self.quoted], ends[:-1]))
        several, places = [], []
        for i in np.flatnonzero(~single).tolist():
            self.held.append(lines[i].as_py())
            if ends[i]:
                several.append("\n".join(self.held))
                places.append(REST if self.carried else WHOLE)
                self.held, self.carried = [], False
        self.quoted = not ends[-1]
        if self.header and ends.any():
            self.header = False
            if single[0]:
                single[0] = False
            else:
                several, places = several[1:], places[1:]
        alone = lines.filter(pa.array(single))
        return self.pieces(pa.concat_arrays([alone, pa.array(several, pa.string())]), [WHOLE] * len(alone) + places)

    def end(self) -> pa.RecordBatch:
        left = ["\n".join(self.held)] if self.held else []
        return self.pieces(pa.array(left, pa.string()), [REST if self.carried else BEGIN] * len(left))


def _pieces(batches: Iterator[pa.RecordBatch], inside: Mapping[tuple[str, int], bool]) -> Iterator[pa.RecordBatch]:
    """The records of each split; ``inside`` says which splits begin within quotes."""
    now = None
    for batch in batches:
        # The lines of a split follow each other.
        splits = pa.Table.from_batches([batch]).group_by(["file", "split"], use_threads=False).aggregate([([], "count_all")]).to_pylist()
        first = 0
        for split in splits:
            if now is None or (split["file"], split["split"]) != (now.file, now.start):
                if now:
                    yield now.end()
                now = _Split(split["file"], split["split"], inside[split["file"], split["split"]])
            yield now.take(batch["value"].slice(first, split["count_all"]))
            first += split["count_all"]
    if now:
        yield now.end()


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType, options: Mapping[str, str]) -> DataFrame:
    """The records of the CSV files at ``path``, which have a header each, with quoted line breaks as they are.

    A field that cannot be parsed fails the job, and so does a record over several lines with a quote in an unquoted field.
    Lines end with LF or CR LF; empty lines are passed over.
    """
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    is_record = (quotes % 2 == 0) & ~F.contains("value", F.lit("\r")) & ~F.col("value").rlike(BLANK)
    before = F.coalesce(F.sum("n").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = lines.groupBy("file", "split").agg(F.sum(quotes).alias("n"), F.bool_and(is_record).alias("by_line"))
    splits = counted.select("file", "split", "by_line", (before % 2 == 1).alias("inside")).collect()  # one row per split
    if all(r["by_line"] for r in splits):
        return spark.read.schema(schema).options(**{**options, "mode": "FAILFAST", "multiLine": "false"}).csv(path)
    inside = {(r["file"], r["split"]): r["inside"] for r in splits}

    pieces = lines.mapInArrow(lambda batches: _pieces(batches, inside), PIECE)
    begun = F.sum((F.col("place") == BEGIN).cast("int")).over(Window.partitionBy("file").orderBy("split", "place"))
    joined = (
        pieces.where(F.col("place") != WHOLE)
        .withColumn("record", begun)
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("split", "place", "text"))).alias("parts"))
        .select(F.array_join("parts.text", "\n").alias("text"))
    )
    records = pieces.where(F.col("place") == WHOLE).select("text").union(joined).where("text not in ('', '\r')")
    in_doubt = F.contains("text", F.lit("\n")) | ((F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))) % 2 == 1)
    misquoted = F.raise_error(F.concat(F.lit("MALFORMED record, a quote stands outside quoted fields: "), F.substring("text", 1, 200)))
    text = F.when(in_doubt & ~F.col("text").rlike(WELL_QUOTED), misquoted.cast("string")).otherwise(F.regexp_replace("text", "\r$", ""))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv(text, columns, {**options, "mode": "FAILFAST", "multiLine": "true"})
    return records.select(parsed.alias("r")).select("r.*")
