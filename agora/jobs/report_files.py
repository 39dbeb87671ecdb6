"""Write the business reports to one CSV file each, at paths that never change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from agora.jobs.export import BUSINESS_REPORTS, Report
from agora.model import Tables
from agora.sources.csv import READ_OPTIONS, WRITE_OPTIONS, read_csv, write_csv
from agora.sources.storage import file_at, new_version

VALUES = ("value_1", "value_2", "value_3")
REPLACED = "replaced"


def _write_part(df: DataFrame, path: str) -> None:
    """Write ``df`` with a header as one CSV part.  In a single column Spark would leave nulls out, so these lines are written as text."""
    if len(df.columns) > 1:
        write_csv(df, path, single_file=True)
        return
    header = df.sparkSession.createDataFrame([(df.columns[0],)], "value string").coalesce(1)
    value = F.col(f"`{df.columns[0]}`")
    lines = df.select(F.when(value.isNull(), "").otherwise(F.to_csv(F.struct(value), WRITE_OPTIONS)).alias("value"))
    header.unionAll(lines).coalesce(1).write.text(path)


def _put_in_place(t: Tables, part_folder: str, folder: str, name: str) -> None:
    """Give the one part in ``part_folder`` the path ``folder/name.csv`` in a single step, after copying the file there to ``folder/replaced``."""
    files, beside = file_at(t.spark, part_folder)
    part = next(f.getPath() for f in files.listStatus(beside) if f.getPath().getName().startswith("part-"))
    target = file_at(t.spark, f"{folder}/{name}.csv")[1]
    jvm = t.spark._jvm
    if files.exists(target):
        kept = file_at(t.spark, f"{folder}/{REPLACED}/{name}-{new_version()}.csv")[1]
        jvm.org.apache.hadoop.fs.FileUtil.copy(files, target, files, kept, False, t.spark._jsc.hadoopConfiguration())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(part.toUri(), t.spark._jsc.hadoopConfiguration())
    overwrite = t.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(part, target, overwrite)
    files.delete(beside, True)


def write_report_files(t: Tables, folder: str, report_list: Sequence[tuple[str, Report]] = BUSINESS_REPORTS) -> DataFrame:
    """Run the reports in order and write each to ``folder/<report name>.csv``; return the files' rows.

    A report is written beside its file and takes the file's place by one rename, so readers find the previous
    file or the new one, never a part of it.  Replaced files are kept in ``folder/replaced``.  A failing report raises: later ones are not run, and
    their files stay as they were.

    Returns ``report_name``, ``row_no`` (from 1, in file order) and the fields as text in ``value_1`` to ``value_3``, null
    for a null and where a report has fewer columns.
    """
    root = folder.rstrip("/")
    written = []
    for name, report in report_list:
        df = report(t)
        beside = f"{root}/_{name}-{new_version()}"
        _write_part(df, beside)
        _put_in_place(t, beside, root, name)
        written.append(_file_rows(t, name, f"{root}/{name}.csv", df.columns))
    rows = written[0]
    for more in written[1:]:
        rows = rows.unionByName(more)
    return rows


def _file_rows(t: Tables, name: str, path: str, columns: list[str]) -> DataFrame:
    """The rows of one report file as text; finished reports are small and are read by one task.

    In a file of one column an empty line is a null, and a value must hold no line break.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    if len(columns) > 1:
        text = read_csv(t.spark, path, schema, multiline=True)
    else:
        lines = t.spark.read.text(path).withColumn("at", F.monotonically_increasing_id()).where("at > 0")
        options = {k: v for k, v in READ_OPTIONS.items() if k != "header"}
        field = F.from_csv("value", schema.toDDL(), options)[columns[0]]
        text = lines.select(F.when(F.col("value") != "", field).alias(columns[0]))
    values = [F.col(f"`{c}`") for c in columns] + [F.lit(None).cast("string")] * (len(VALUES) - len(columns))
    return text.select(
        F.lit(name).alias("report_name"),
        *[v.alias(f"value_{i + 1}") for i, v in enumerate(values)],
        F.monotonically_increasing_id().alias("at"),
    ).select("report_name", (F.rank().over(Window.partitionBy("report_name").orderBy("at"))).alias("row_no"), *VALUES)
