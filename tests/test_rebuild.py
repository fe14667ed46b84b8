"""Rebuilding the database from everything landed, and what a reset refuses to drop."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from tidemark.plans.rebuild import all_deliveries, create_database, drop_database, rebuild_database
from tidemark.plans.trips import stored_trips
from tidemark.plans.weather import weather_backfill


@pytest.fixture
def name():
    return f"rebuilt_{uuid.uuid4().hex[:8]}"


def test_reset_loads_what_landed_and_nothing_else(spark, small, name):
    trips, _ = create_database(spark, name)
    trips.append(stored_trips(spark, small))
    stored = rebuild_database(spark, small, name, reset=False).collect()
    assert sum(r["n_rows"] for r in stored) == stored_trips(spark, small).count()

    first = rebuild_database(spark, small, name).collect()
    assert Counter(first) == Counter(rebuild_database(spark, small, name).collect())
    weather = weather_backfill(spark, small).groupBy("yyyymm").count().collect()
    assert {r["yyyymm"]: r["n_rows"] for r in first if r["table_name"] == "raw_weather"} == {r["yyyymm"]: r["count"] for r in weather}
    assert {r["yyyymm"] for r in first if r["table_name"] == "raw_trips"} == set(trips.months())


def test_deliveries_are_merged_in_landing_order(spark, small):
    """Against one delivery after another, applied with plain dictionaries."""
    lines = spark.read.parquet(f"{small}/trip_rows.parquet")
    rows = lines.where("member LIKE '%.csv' AND member NOT LIKE '\\\\_\\\\_MACOSX/%'").collect()
    kept: dict = {}
    for path in sorted({r["archive_path"] for r in rows}, key=lambda p: (max(r["landed_at"] for r in rows if r["archive_path"] == p), p)):
        touched = set()
        for r in (r for r in rows if r["archive_path"] == path):
            key = ((r["started_at"] or "1970-01")[:7].replace("-", ""), r["ride_id"] or "")
            version = (r["landed_at"], r["rideable_type"] or "", r["started_at"] or "", r["ended_at"] or "", r["start_station_name"] or "", r["start_station_id"] or "", r["end_station_name"] or "", r["end_station_id"] or "")
            kept[key] = max(kept.get(key, version), version)
            touched.add(key)
        for key in touched:
            if not key[1] or not kept[key][-1]:
                del kept[key]
    got = all_deliveries(lines).selectExpr("CAST(yyyymm AS STRING)", "ride_id", "end_station_id").collect()
    assert Counter(map(tuple, got)) == Counter((m, ride, v[-1]) for (m, ride), v in kept.items())


def test_databases_of_others_are_not_dropped(spark, name):
    spark.sql(f"CREATE DATABASE {name}")
    spark.sql(f"CREATE TABLE {name}.precious AS SELECT 1 AS x")
    with pytest.raises(PermissionError):
        drop_database(spark, name)
    assert spark.table(f"{name}.precious").count() == 1
    drop_database(spark, f"{name}_missing")
