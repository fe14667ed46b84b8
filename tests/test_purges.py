"""Quality purges: which months they rewrite and what they count; trip runs after a purge that empties a month."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators.tables import MonthTable
from tidemark.plans.quality import merge_and_purge, months_to_merge
from tidemark.plans.trip_ingest import Run, TripIngest
from tidemark.schemas import TRIP_COLUMNS, TRIPS
from tidemark.workspace import new_database, new_workspace


@pytest.fixture
def table(spark):
    return MonthTable(spark, f"{new_database(spark, new_workspace(spark, 'purges'))}.trips", TRIPS).create()


def _trip(ride, month, station, loaded):
    return (ride, station, dt.datetime(2025, month, 2), dt.datetime(2025, 1, loaded))


def test_purge_counts_after_merging_and_leaves_sound_months_alone(spark, table):
    rows = [
        _trip("a", 1, "s", 1), _trip("b", 1, "s", 1),  # nothing to do
        _trip("c", 2, "", 1), _trip("c", 2, "s", 2),  # an older version fails, the newest doesn't
        _trip("d", 3, "s", 1), _trip("d", 3, "", 2), _trip("", 3, "", 1), _trip("", 3, "s", 1),
        _trip("e", 4, "", 1),  # the month is left empty
    ]
    table.append(spark.createDataFrame(rows, "ride_id string, end_station_id string, started_at timestamp_ntz, loaded_at timestamp_ntz"))
    assert months_to_merge(table) == [202502, 202503, 202504]
    told = []
    assert merge_and_purge(table, report=told.append) == {"ride_id": 1, "end_station": 2} == told[0]
    assert sorted(r["ride_id"] for r in table.read().collect()) == ["a", "b", "c"]
    assert months_to_merge(table) == [] and merge_and_purge(table) == {"ride_id": 0, "end_station": 0}


def _delivery(path, month, landed, station):
    line = dict.fromkeys(TRIP_COLUMNS, "1") | {"ride_id": f"R{month}", "started_at": f"2025-{month:02d}-03 08:00:00", "ended_at": f"2025-{month:02d}-03 08:10:00", "end_station_id": station}
    return (path, f"2025{month:02d}-tripdata.zip", "m.csv", *(line[c] for c in TRIP_COLUMNS), dt.datetime(2025, landed, 5))


def test_runs_are_planned_again_when_a_purge_empties_a_month(spark, table):
    """The first delivery of March holds no ride worth keeping, so the next run loads March again."""
    names = ", ".join(f"{c} string" for c in ("archive_path", "archive_name", "member", *TRIP_COLUMNS))
    rows = [_delivery("first", 3, 4, ""), _delivery("second", 3, 5, "s"), _delivery("april", 4, 5, "s")]
    lines = spark.createDataFrame(rows, f"{names}, landed_at timestamp")
    runs = [Run(i, dt.date(2025, month, 10), dt.datetime(2025, month, 10), i) for i, month in enumerate((4, 5, 5, 6))]

    def replay(together):
        name = f"{table.name}_{together}"
        ingest = TripIngest(MonthTable(spark, name, TRIPS).create(), lines, lines, f"{name}_progress")
        if together:
            ingest.resume(runs)
        else:
            for n in range(len(runs)):
                ingest.resume(runs[: n + 1])
        return [tuple(r) for r in ingest.report().collect()], sorted(tuple(r) for r in ingest.table.read().collect())

    report, left = replay(True)
    assert [(r[2], r[3], r[4], r[8]) for r in report] == [
        ("loaded", 202503, "first", 1), ("loaded", 202504, "april", 0), ("loaded", 202503, "second", 0), ("skipped", None, None, 0),
    ]
    assert len(left) == 2
    assert (report, left) == replay(False)
