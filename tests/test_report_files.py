"""Reports written to files at fixed paths."""

from __future__ import annotations

import os
import sys

import pytest

from agora import __main__, catalog
from agora.jobs.export import BUSINESS_REPORTS
from agora.jobs.report_files import write_report_files
from agora.model import Tables


def read(folder: str, name: str) -> str:
    with open(f"{folder}/{name}.csv", encoding="utf-8", newline="") as fh:
        return fh.read()


def test_files_hold_the_reports_and_a_rerun_replaces_them(spark, data_root, scratch):
    t = Tables.parquet(spark, os.path.join(data_root, "sf0.001"))
    write_report_files(t, scratch)
    got = write_report_files(t, scratch).collect()
    for name, report in BUSINESS_REPORTS:
        want = [tuple(None if v is None else str(v) for v in r) for r in report(t).collect()]
        rows = sorted((r for r in got if r["report_name"] == name), key=lambda r: r["row_no"])
        assert [r["row_no"] for r in rows] == list(range(1, len(want) + 1))
        assert [tuple(r)[2 : 2 + len(want[0])] for r in rows] == want
    files = {f"{name}.csv" for name, _ in BUSINESS_REPORTS}
    assert {f for f in os.listdir(scratch) if not f.startswith(".")} == files | {"replaced"}
    assert len([f for f in os.listdir(f"{scratch}/replaced") if not f.startswith(".")]) == len(files)


def test_nulls_empty_texts_and_line_breaks_come_back(spark, scratch):
    two = spark.createDataFrame([("a,\"b\"\nc", None), ("", " x ")], "word string, other string").coalesce(1)
    one = spark.createDataFrame([(None,), ("",), ("a,b",)], "word string").coalesce(1)
    none = two.limit(0)
    t = Tables.of(spark)
    got = write_report_files(t, scratch, [("two", lambda t: two), ("one", lambda t: one), ("none", lambda t: none)])
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[1])) == [
        ("one", 1, None, None, None),
        ("one", 2, "", None, None),
        ("one", 3, "a,b", None, None),
        ("two", 1, "a,\"b\"\nc", None, None),
        ("two", 2, "", " x ", None),
    ]
    assert read(scratch, "one") == 'word\n\n""\n"a,b"\n'
    assert read(scratch, "none") == "word,other\n"


def test_a_failing_report_stops_the_run_and_leaves_later_files(spark, scratch):
    def rows(word):
        return lambda t: spark.createDataFrame([(word, word)], "a string, b string")

    def fails(t):
        raise ValueError("no such table")

    t = Tables.of(spark)
    write_report_files(t, scratch, [("first", rows("old")), ("last", rows("old"))])
    with pytest.raises(ValueError, match="no such table"):
        write_report_files(t, scratch, [("first", rows("new")), ("broken", fails), ("last", rows("new"))])
    assert read(scratch, "first") == "a,b\nnew,new\n"
    assert read(scratch, "last") == "a,b\nold,old\n"


def test_the_command_line_writes_to_a_chosen_folder(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(__main__, "build_session", lambda name: spark)
    folder = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(sys, "argv", ["agora", "report_files", folder, "--to", scratch])
    __main__.main()
    assert read(scratch, "monthly_revenue").count("\n") == catalog.monthly_revenue(spark, folder).count() + 1
    monkeypatch.setattr(sys, "argv", ["agora", "monthly_revenue", folder, "--to", scratch])
    with pytest.raises(SystemExit):
        __main__.main()
