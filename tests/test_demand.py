"""The demand forecast: what it learns from, its error against the plain mean, and missing data."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.plans.demand import READINGS, forecast, hourly_demand_forecast
from tidemark.plans.trip_weather import hourly_rides

SCHEMA = "location_id bigint, observation_time timestamp_ntz, rides bigint, " + ", ".join(f"{c} float" for c in READINGS)


def _errors(hourly, found, month):
    """Squared error of the forecast and of the mean of the same location and hour of the day."""
    rows = [(r["location_id"], r["observation_time"], r["rides"]) for r in hourly.collect()]
    seen: dict = {}
    for place, time, rides in rows:
        if time < dt.datetime(month // 100, month % 100, 1):
            seen.setdefault((place, time.hour), []).append(rides)
    plain = {k: sum(v) / len(v) for k, v in seen.items()}
    return (
        sum((r["expected_rides"] - r["rides"]) ** 2 for r in found),
        sum((plain.get((r["location_id"], r["observation_time"].hour), 0) - r["rides"]) ** 2 for r in found),
    )


@pytest.mark.parametrize("which", ["small", "odd"])
def test_no_worse_than_the_plain_mean(spark, request, which):
    folder = request.getfixturevalue(which)
    hourly = hourly_rides(spark, folder)
    found = hourly_demand_forecast(spark, folder).collect()
    wanted = hourly.where("date_format(observation_time, 'yyyyMM') = '202402'").select("location_id", "observation_time", "rides")
    assert sorted(map(tuple, wanted.collect())) == sorted(tuple(r)[:3] for r in found)
    assert all(math.isfinite(r["expected_rides"]) and r["expected_rides"] >= 0 for r in found)
    error, plain = _errors(hourly, found, 202402)
    assert error <= 1.01 * plain


@pytest.fixture(scope="module")
def weather_driven(spark):
    """Made-up hours: rides double on warm days and grow from month to month."""
    rows = []
    start = dt.datetime(2024, 1, 1)
    for hour in range(24 * 120):
        at = start + dt.timedelta(hours=hour)
        warm = (hour // 24) % 3 == 0
        for place in (1, 2):
            rides = place * (5 + at.hour) * (2 if warm else 1) * (1 + at.month / 10)
            rows.append((place, at, round(rides), 20.0 if warm else 5.0, 20.0 if warm else 5.0, None, 0.0, float("nan")))
    rows.append((3, dt.datetime(2024, 4, 2, 5), 9, *[None] * len(READINGS)))
    return spark.createDataFrame(rows, SCHEMA)


def test_learns_from_weather_and_earlier_months_only(spark, weather_driven):
    found = forecast(weather_driven, 202404).collect()
    error, plain = _errors(weather_driven, found, 202404)
    assert error < 0.5 * plain
    assert [r["expected_rides"] for r in found if r["location_id"] == 3] == [0.0]
    later = F.when(F.col("observation_time") >= F.lit("2024-04-01").cast("timestamp_ntz"), F.lit(1000)).otherwise(F.col("rides"))
    changed = forecast(weather_driven.withColumn("rides", later.cast("bigint")), 202404).collect()
    before, after = ({tuple(r)[:2]: r["expected_rides"] for r in rows} for rows in (found, changed))
    assert after == pytest.approx(before)


def test_without_earlier_rows_nothing_is_expected(spark, weather_driven):
    assert forecast(weather_driven.limit(0), 202404).count() == 0
    assert {r["expected_rides"] for r in forecast(weather_driven, 202401).collect()} == {0.0}
