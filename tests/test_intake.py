"""Deliveries of another operator, on a few made-up lines, and the balance of stations against its SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest
from tidemark.plans.stations import STATION_HOURLY_BALANCE_SQL, station_hourly_balance
from tidemark.schemas import TRIP_COLUMNS


@pytest.fixture(scope="module")
def lines(spark):
    def line(path, ride, member="m.csv", **changes):
        sound = dict.fromkeys(TRIP_COLUMNS, "1") | {"ride_id": ride, "started_at": "2025-03-03 08:00:00", "ended_at": "2025-03-03 08:10:00.5"}
        return (path, member, *(({**sound, **changes})[c] for c in TRIP_COLUMNS), dt.datetime(2025, 4, 5))

    rows = [
        line("a", "r1"), line("a", "r2", end_station_id=""), line("a", "r3", start_lat=None),
        line("b", "r1"), line("b", "r1"), line("b", "r4", started_at=""),
        line("c", "r5"), line("c", "r6", start_lat="1000", end_lng=" "), line("c", "r7", start_lat="-1e3"), line("c", "r7", start_lat="-1e3"),
        line("d", "r8", ended_at="2025-02-30 00:00:00"),
        line("e", "r9", member="notes.txt", start_lat="x"),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("archive_path", "member", *TRIP_COLUMNS)) + ", landed_at timestamp")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_station_balance_matches_its_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW trip_store AS SELECT * FROM read_parquet('{folder}/trip_store.parquet')")
    got = [tuple(r) for r in station_hourly_balance(spark, folder).collect()]
    assert got and Counter(got) == Counter(con.execute(STATION_HOURLY_BALANCE_SQL).fetchall())
