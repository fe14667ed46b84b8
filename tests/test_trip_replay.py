"""The replay of requested trip runs against a brute-force replay in DuckDB.

The brute force applies the runs one at a time exactly as the rules read:
guard on the two previous months, pick the latest visible delivery of the
first open month, type and append its lines, then merge versions over the
whole table and purge missing ride ids and end stations.  The Spark replay
stages and rewrites only the months each run touches; both must leave the
same table and report the same outcome per run.
"""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tidemark.plans import maintenance, trip_ingest, trips

STORED = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
    "loaded_at",
    "yyyymm",
]


def _lag(d, n: int) -> int:
    y, m = d.year, d.month - n
    while m <= 0:
        y, m = y - 1, m + 12
    return y * 100 + m


def brute_force_replay(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    con.execute("CREATE TABLE t AS SELECT * FROM trip_store")
    merged_sql = maintenance.MERGED_STORE_SQL.replace("FROM trip_store", "FROM t")
    typed_sql = trips.TYPED_TRIPS_MILLIS_SQL.replace("SELECT archive_path, member,", "SELECT archive_path, member, landed_at,")
    runs = con.execute(
        "SELECT run_id, run_date, requested_at FROM run_requests WHERE job = 'trip_ingest' ORDER BY requested_at, run_id"
    ).fetchall()
    report = {}
    for run_id, run_date, requested_at in runs:
        loaded = {r[0] for r in con.execute("SELECT DISTINCT yyyymm FROM t").fetchall()}
        m1, m2 = _lag(run_date, 1), _lag(run_date, 2)
        rep = {"outcome": None, "yyyymm": None, "archive_path": None, "n_members": 0, "n_rows": 0}
        for m in (m1, m2):
            if m in loaded:
                continue
            pick = con.execute(
                "SELECT archive_path FROM trip_members WHERE archive_name = ? AND landed_at <= ? "
                "GROUP BY archive_path ORDER BY max(landed_at) DESC, archive_path DESC LIMIT 1",
                [f"{m:06d}-tripdata.zip", requested_at],
            ).fetchone()
            if pick is None:
                continue
            path = pick[0]
            n_members = con.execute(
                "SELECT count(DISTINCT member) FROM trip_members WHERE archive_path = ? "
                "AND member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')",
                [path],
            ).fetchone()[0]
            if n_members == 0:
                rep.update(outcome="error", archive_path=path)
                break
            batch = typed_sql.replace("FROM trip_rows", f"FROM (SELECT * FROM trip_rows WHERE archive_path = '{path}')")
            n_rows = con.execute(f"SELECT count(*) FROM ({batch})").fetchone()[0]
            con.execute(
                f"INSERT INTO t SELECT {', '.join(c if c != 'loaded_at' else 'landed_at' for c in STORED)} FROM ({batch})"
            )
            rep.update(outcome="loaded", yyyymm=m, archive_path=path, n_members=n_members, n_rows=n_rows)
            break
        if rep["outcome"] is None:
            rep["outcome"] = "skipped" if (m1 in loaded or m2 in loaded) else "error"
        purged = (0, 0)
        if rep["outcome"] != "error":
            con.execute(f"CREATE OR REPLACE TABLE m AS {merged_sql} SELECT * FROM merged")
            purged = con.execute(
                "SELECT count_if(ride_id = ''), count_if(ride_id <> '' AND end_station_id = '') FROM m"
            ).fetchone()
            con.execute("CREATE OR REPLACE TABLE t AS SELECT * FROM m WHERE ride_id <> '' AND end_station_id <> ''")
        rep.update(purged_ride_id=purged[0], purged_end_station=purged[1])
        report[run_id] = rep
    table = con.execute(f"SELECT {', '.join(STORED)} FROM t").fetchall()
    return table, report


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    return v


@pytest.mark.parametrize("which", ["small", "odd"])
def test_replay_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    want_table, want_report = brute_force_replay(folder)
    ingest = trip_ingest.replay(spark, folder)
    got_table = ingest.table.read().select(*STORED).collect()
    assert Counter(tuple(_norm(v) for v in r) for r in got_table) == Counter(
        tuple(_norm(v) for v in r) for r in want_table
    )
    got_report = {r["run_id"]: r.asDict() for r in ingest.report().collect()}
    assert set(got_report) == set(want_report)
    for run_id, want in want_report.items():
        got = got_report[run_id]
        assert {k: got[k] for k in want} == want, run_id


def test_reports_by_month_and_delivery(spark, small):
    """Lineage of months and rides left behind, from the brute-force replay's table and report."""
    table, report = brute_force_replay(small)
    months = {r["yyyymm"]: r for r in trip_ingest.trip_ingest_report_by_month(spark, small).collect()}
    assert set(months) == {row[-1] for row in table}
    loads = {rep["yyyymm"]: (run_id, rep["archive_path"]) for run_id, rep in report.items() if rep["outcome"] == "loaded"}
    assert {m: (r["run_id"], r["archive_path"]) for m, r in months.items()} == {m: loads.get(m, (None, None)) for m in months}
    for rule in ("purged_ride_id", "purged_end_station"):
        assert sum(r[rule] for r in months.values()) == sum(rep[rule] for rep in report.values())

    con = duckdb.connect()
    lines = con.execute(
        f"""SELECT archive_path, CAST(left(replace(started_at, '-', ''), 6) AS INT), ride_id, max(landed_at)
            FROM read_parquet('{small}/trip_rows.parquet')
            WHERE member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/') AND ride_id <> '' AND end_station_id <> ''
            GROUP BY ALL"""
    ).fetchall()
    stored = {(row[-1], row[0]): row[-2] for row in table}
    want = {path: [0, 0, 0] for path, in con.execute(f"SELECT DISTINCT archive_path FROM read_parquet('{small}/trip_members.parquet')").fetchall()}
    for path, month, ride, landed in lines:
        held = stored.get((month, ride))
        want[path][0] += 1
        want[path][1] += held is None
        want[path][2] += held is not None and held < landed
    runs = {rep["archive_path"]: run_id for run_id, rep in report.items() if rep["outcome"] == "loaded"}
    got = {r["archive_path"]: (r["run_id"], [r["n_rides"], r["n_absent"], r["n_outdated"]]) for r in trip_ingest.unloaded_rides_by_delivery(spark, small).collect()}
    assert got == {path: (runs.get(path), counts) for path, counts in want.items()}
