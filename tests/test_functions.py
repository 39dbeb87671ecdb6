"""Column functions on odd values built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from agora.functions.geo import haversine_km
from agora.functions.measures import duration_micros, month_of
from agora.functions.text import fold_city, fold_state


def test_fold_city_merges_spellings(spark):
    df = spark.createDataFrame(
        [("São Paulo",), ("  SAO\tPAULO  ",), ("sao paulo - sp",), ("Sao Paulo-SP",), ("   ",), (None,), ("bom jesus",)],
        "c string",
    )
    got = [r[0] for r in df.select(fold_city("c")).collect()]
    assert got == ["sao paulo"] * 4 + [None, None, "bom jesus"]


def test_fold_state(spark):
    df = spark.createDataFrame([(" sp",), ("SP",), (None,)], "s string")
    assert [r[0] for r in df.select(fold_state("s")).collect()] == ["SP", "SP", None]


def test_durations_ignore_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame(
            [(dt.datetime(2017, 10, 15, 0, 30), dt.datetime(2017, 10, 15, 12, 30, 0, 500000))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        row = df.select(duration_micros("a", "b").alias("us"), month_of("a").alias("m")).first()
        assert row["us"] == 43_200_500_000
        assert row["m"] == dt.date(2017, 10, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_haversine_quarter_meridian(spark):
    df = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(90.0), F.lit(0.0)).alias("km"))
    assert abs(df.first()["km"] - 6371.0 * 3.141592653589793 / 2) < 1e-6
