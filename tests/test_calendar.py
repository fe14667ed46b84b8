"""Calendar expressions against plain Python date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.calendar import (
    archive_month,
    archive_name,
    days_in_month,
    lagged_month,
    month_key_from_text,
    month_range,
    window_end,
    window_hours,
    window_start,
)

DATES = [
    dt.date(2024, 1, 1),
    dt.date(2024, 1, 31),
    dt.date(2024, 2, 29),
    dt.date(2024, 3, 10),
    dt.date(2024, 3, 31),
    dt.date(2023, 12, 15),
    dt.date(2025, 5, 31),
    dt.date(2000, 2, 1),
]


def _minus_months(d: dt.date, n: int) -> int:
    y, m = d.year, d.month - n
    while m < 1:
        y, m = y - 1, m + 12
    return y * 100 + m


def _window(d: dt.date) -> tuple[dt.date, dt.date]:
    first = d.replace(day=1)
    k = _minus_months(d, 2)
    start = dt.date(k // 100, k % 100, 1) - dt.timedelta(days=1)
    return start, first


def test_lags_and_windows_match_python(spark):
    df = spark.createDataFrame([(d,) for d in DATES], "d date")
    rows = df.select(
        "d",
        lagged_month("d", 1).alias("m1"),
        lagged_month("d", 2).alias("m2"),
        archive_name(lagged_month("d", 1)).alias("name"),
        window_start("d").alias("ws"),
        window_end("d").alias("we"),
        window_hours("d").alias("wh"),
    ).collect()
    for r in rows:
        assert r["m1"] == _minus_months(r["d"], 1)
        assert r["m2"] == _minus_months(r["d"], 2)
        assert r["name"] == f"{_minus_months(r['d'], 1)}-tripdata.zip"
        ws, we = _window(r["d"])
        assert (r["ws"], r["we"]) == (ws, we)
        assert r["wh"] == ((we - ws).days + 1) * 24


def test_month_key_from_text_defaults_to_epoch_month(spark):
    df = spark.createDataFrame([("2024-02-29 23:59:59",), ("",), (None,), ("1999-12-01 00:00:00.5",)], "t string")
    got = [r[0] for r in df.select(month_key_from_text("t")).collect()]
    assert got == [202402, 197001, 197001, 199912]


def test_archive_month_and_days_in_month(spark):
    df = spark.createDataFrame([("landing/trips/2024-03-05/202402-tripdata.zip", 202402), ("202312-tripdata.zip", 202312)], "p string, m int")
    got = df.select(archive_month("p").alias("am"), days_in_month("m").alias("dm")).collect()
    assert [(r["am"], r["dm"]) for r in got] == [(202402, 29), (202312, 31)]


def test_month_range_crosses_years():
    assert month_range(202311, 202402) == [202311, 202312, 202401, 202402]
    assert month_range(202402, 202401) == []
