"""End stations recovered from end points, against a comparison with every station."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from tidemark.operators.tables import MonthTable
from tidemark.plans.recovery import RECOVER_END_STATIONS_SQL, recover_and_purge, recover_end_stations, stations_within
from tidemark.schemas import TRIPS
from tidemark.workspace import new_database, new_workspace


@pytest.mark.parametrize("which", ["small", "odd"])
def test_equals_comparison_with_every_station(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "trip_store.parquet*")):
        con.execute(f"CREATE VIEW trip_store AS SELECT * FROM '{path}'")
    cursor = con.execute(RECOVER_END_STATIONS_SQL)
    names = [c[0] for c in cursor.description]
    want = {(r["yyyymm"], r["ride_id"]): r for r in (dict(zip(names, row)) for row in cursor.fetchall())}
    rows = recover_end_stations(spark, folder).collect()
    got = {(r["yyyymm"], r["ride_id"]): r.asDict() for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, row in got.items():
        metres, expected = row.pop("recovered_m"), want[key].pop("recovered_m")
        assert row == want[key]
        assert metres == (expected if expected is None else pytest.approx(expected, abs=1e-3))


def test_search_reaches_over_cells_the_date_line_and_near_a_pole(spark):
    stations = spark.createDataFrame(
        [("b", "B", 40.0, -74.0), ("a", "A", 40.0, -74.0), ("c", "C", -17.0, 179.9999), ("d", "D", 89.9999, 10.0), ("e", "E", 40.0013, -74.0)],
        "station_id string, name string, lat double, lng double",
    )
    points = spark.createDataFrame(
        [(40.0005, -74.0,), (40.0, -74.0017), (40.0, -74.0018), (-17.0, -179.9999), (89.9999, -170.0), (40.0013, -74.0), (-40.0, 74.0)],
        "lat double, lng double",
    )
    found = {(r["lat"], r["lng"]): r["station"]["station_id"] for r in stations_within(points, stations).collect()}
    assert found == {
        (40.0005, -74.0): "a", (40.0, -74.0017): "a", (-17.0, -179.9999): "c", (89.9999, -170.0): "d", (40.0013, -74.0): "e",
    }


def test_only_changing_months_are_rewritten_and_a_second_run_finds_nothing(spark):
    table = MonthTable(spark, f"{new_database(spark, new_workspace(spark, 'recovery'))}.trips", TRIPS).create()
    names = "ride_id string, start_station_id string, end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, started_at timestamp_ntz, loaded_at timestamp_ntz"
    jan, feb, load = dt.datetime(2025, 1, 2), dt.datetime(2025, 2, 2), dt.datetime(2025, 3, 1)
    rows = [
        ("a", "s", "s", 40.0, -74.0, 40.0, -74.0, jan, load),  # places the station; its month stays as it is
        ("b", "", "", 0.0, 0.0, 40.0001, -74.0, feb, load),  # near the station
        ("c", "", "", 0.0, 0.0, 41.0, -74.0, feb, load),  # far from it
        ("", "", "", 0.0, 0.0, 40.0, -74.0, feb, load),  # near, but without a ride id
        ("d", "", "", 0.0, 0.0, 0.0, 0.0, feb, load),  # no end point
    ]
    table.append(spark.createDataFrame(rows, names))
    before = {f for f in table.read([202501]).inputFiles() if "202501" in f}
    after, counts = recover_and_purge(table)
    assert counts == {"recovered": 1, "dropped": 3}
    left = {r["ride_id"]: (r["end_station_id"], r["recovered_m"]) for r in after.read().collect()}
    assert left == {"a": ("s", None), "b": ("s", pytest.approx(11.12, abs=0.01))}
    assert before == {f for f in after.read([202501]).inputFiles() if "202501" in f}
    again, counts = recover_and_purge(after)
    assert counts == {"recovered": 0, "dropped": 0} and again.read().count() == 2
