"""Deliveries with a malformed value are refused as a whole, and later runs go on.  All lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators.tables import MonthTable
from tidemark.plans.trip_ingest import Run, TripIngest
from tidemark.schemas import TRIP_COLUMNS, TRIPS
from tidemark.workspace import new_database, new_workspace


def _line(month, **changes):
    day = f"2025-{month:02d}-03"
    line = dict.fromkeys(TRIP_COLUMNS, "x") | {
        "ride_id": f"R{month}", "started_at": f"{day} 08:00:00.000", "ended_at": f"{day} 08:10:00.000",
        "start_lat": "40.7", "start_lng": "-74.0", "end_lat": "40.8", "end_lng": "-74.1",
    } | changes
    return (f"a/2025{month:02d}-tripdata.zip", "m.csv", *(line[c] for c in TRIP_COLUMNS), dt.datetime(2025, month + 1, 5))


@pytest.mark.parametrize("change", [{"end_lat": "40,8"}, {"ended_at": "2025-02-30 08:15:00"}, {"started_at": "soon"}])
def test_malformed_delivery_is_an_error_run(spark, change):
    text = ", ".join(f"{c} string" for c in ("archive_path", "member", *TRIP_COLUMNS))
    rows = [_line(3), _line(3, ride_id="R3b", **change), _line(5)]
    lines = spark.createDataFrame(rows, f"{text}, landed_at timestamp")
    listing = lines.selectExpr("archive_path", "substring(archive_path, 3) archive_name", "member", "landed_at").distinct()
    db = new_database(spark, new_workspace(spark, "malformed"))
    table = MonthTable(spark, f"{db}.trips", TRIPS).create()
    ingest = TripIngest(table, lines, listing, f"{db}.progress")
    late = dt.datetime(2026, 1, 1)
    ingest.resume([Run(1, dt.date(2025, 4, 10), late, 1), Run(2, dt.date(2025, 6, 10), late, 2)])
    assert [r["outcome"] for r in ingest.report().collect()] == ["error", "loaded"]
    assert [r["ride_id"] for r in table.read().collect()] == ["R5"]
