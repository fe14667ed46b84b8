"""Typing landed trip text: cuts, defaults and failures, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.operators.conform import fill_trip_defaults, trip_line_failures, type_trips
from tidemark.schemas import TRIP_COLUMNS, TRIP_TEXT_SCHEMA


def _line(**values):
    return tuple(values.get(c) for c in TRIP_COLUMNS)


def _lines(spark, rows):
    return spark.createDataFrame([_line(**r) for r in rows], TRIP_TEXT_SCHEMA)


def test_times_are_cut_not_rounded(spark):
    df = _lines(spark, [dict(ride_id="a", started_at="2024-01-31 23:59:59.9996", ended_at="2024-02-01 00:00:00")])
    ms = type_trips(df, "millisecond").first()
    s = type_trips(df, "second").first()
    assert ms["started_at"] == dt.datetime(2024, 1, 31, 23, 59, 59, 999000)
    assert s["started_at"] == dt.datetime(2024, 1, 31, 23, 59, 59)
    assert ms["yyyymm"] == s["yyyymm"] == 202401


def test_coordinates_truncate_toward_zero(spark):
    df = _lines(spark, [dict(ride_id="a", start_lat="40.12345678", start_lng="-74.0000009", end_lat="", end_lng=None)])
    r = type_trips(df).first()
    assert r["start_lat"] == Decimal("40.123456")
    assert r["start_lng"] == Decimal("-74.000000")
    assert r["end_lat"] == Decimal("0") and r["end_lng"] == Decimal("0")


def test_missing_values_take_defaults(spark):
    df = _lines(spark, [dict(ride_id=None, started_at="", ended_at=None)])
    r = type_trips(df).first()
    assert r["ride_id"] == "" and r["member_casual"] == ""
    assert r["started_at"] == dt.datetime(1970, 1, 1) and r["yyyymm"] == 197001
    filled = fill_trip_defaults(df).first()
    assert filled["started_at"] == "1970-01-01 00:00:00" and filled["start_lat"] == "0" and filled["ride_id"] == ""


def test_malformed_value_fails_the_batch(spark):
    df = _lines(spark, [dict(ride_id="ok", started_at="2024-01-01 00:00:00"), dict(ride_id="bad", started_at="01/02/2024 10:00")])
    with pytest.raises(PySparkException):
        type_trips(df).collect()


def test_line_failures_list_each_bad_value(spark):
    df = _lines(
        spark,
        [
            dict(ride_id="ok", started_at="2024-01-01 00:00:00", start_lat="40.5"),
            dict(ride_id="bad", started_at="2024-02-30 00:00:00", start_lat="north", end_lng="1234.5"),
            dict(ride_id="blank", started_at="", start_lat=None),
        ],
    )
    got = sorted(tuple(r) for r in trip_line_failures(df.withColumn("archive_path", F.lit("a")).withColumn("member", F.lit("m"))).collect())
    assert got == [
        ("a", "m", "bad", "end_lng", "1234.5"),
        ("a", "m", "bad", "start_lat", "north"),
        ("a", "m", "bad", "started_at", "2024-02-30 00:00:00"),
    ]
