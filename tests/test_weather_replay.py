"""Weather jobs against a brute-force, one-document-at-a-time replay in DuckDB.

The brute force follows the refresh rules literally: documents in
(fetched_at, doc_path) order, invalid ones skipped, each valid one unpacked,
limited to its run window, and applied by deleting its location's stored
hours between its least and greatest hour and appending its rows.  The
backfill computes the same table in one pass; the refresh and the range
replacement apply real partition rewrites.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
import pytest

from tidemark.plans import weather

READINGS = [
    ("temperature_2m", "temperature"),
    ("apparent_temperature", "apparent_temperature"),
    ("relative_humidity_2m", "relative_humidity_2m"),
    ("precipitation_probability", "precipitation_probability"),
    ("precipitation", "precipitation_mm"),
    ("cloud_cover", "cloud_coverage"),
    ("uv_index", "uv_index"),
    ("wind_speed_10m", "wind_speed_10m"),
    ("wind_direction_10m", "wind_direction_deg"),
]
COLUMNS = ["location_id", "observation_time", *[b for _, b in READINGS], "loaded_at", "yyyymm"]


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def brute_force(folder: str, docs_where: str = "TRUE", start_where: str | None = None):
    """Apply documents matching ``docs_where`` in fetch order; ``start_where`` ones first as history."""
    con = _connect(folder)
    con.execute(
        "CREATE TABLE t (location_id BIGINT, observation_time TIMESTAMP, "
        + ", ".join(f"{b} FLOAT" for _, b in READINGS)
        + ", loaded_at TIMESTAMP, yyyymm INT)"
    )
    valid = " AND ".join(
        ["hourly IS NOT NULL", "hourly.time IS NOT NULL"]
        + [f"hourly.{a} IS NOT NULL AND len(hourly.{a}) = len(hourly.time)" for a, _ in READINGS]
    )
    docs = con.execute(
        f"SELECT doc_path FROM weather_docs WHERE {docs_where} AND {valid} ORDER BY fetched_at, doc_path"
    ).fetchall()
    readings = ", ".join(f"CAST(coalesce(hourly.{a}[i], 0) AS FLOAT) AS {b}" for a, b in READINGS)
    for (path,) in docs:
        con.execute(
            f"""
            CREATE OR REPLACE TABLE b AS
            WITH x AS (
              SELECT location_id, fetched_at, run_date, hourly, unnest(range(1, len(hourly.time) + 1)) AS i
              FROM weather_docs WHERE doc_path = ?),
            r AS (
              SELECT location_id, CAST(strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS observation_time,
                     {readings}, fetched_at AS loaded_at,
                     date_trunc('month', run_date - INTERVAL 2 MONTH) - INTERVAL 1 DAY AS w_lo,
                     date_trunc('month', run_date) + INTERVAL 1 DAY AS w_hi
              FROM x)
            SELECT location_id, observation_time, {", ".join(b for _, b in READINGS)}, loaded_at,
                   CAST(year(observation_time) * 100 + month(observation_time) AS INT) AS yyyymm
            FROM r WHERE observation_time >= w_lo AND observation_time < w_hi
            """,
            [path],
        )
        con.execute(
            "DELETE FROM t USING (SELECT location_id, min(observation_time) lo, max(observation_time) hi "
            "FROM b GROUP BY location_id) AS k "
            "WHERE t.location_id = k.location_id AND t.observation_time BETWEEN k.lo AND k.hi"
        )
        con.execute("INSERT INTO t SELECT * FROM b")
    return con.execute(f"SELECT {', '.join(COLUMNS)} FROM t").fetchall()


def _rows(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.fixture(scope="module")
def mid(data_dir) -> str:
    return os.path.join(data_dir, "sf0.1")


@pytest.mark.parametrize("which", ["small", "odd", "mid"])
def test_backfill_matches_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    got = weather.weather_backfill(spark, folder).select(*COLUMNS).collect()
    want = brute_force(folder)
    assert len(want) > 0
    assert _rows(got) == _rows(want)


def _run_dates(folder: str) -> list[dt.date]:
    con = _connect(folder)
    return [r[0] for r in con.execute("SELECT DISTINCT run_date FROM weather_docs ORDER BY 1").fetchall()]


@pytest.mark.parametrize("which", ["odd", "mid"])
def test_refresh_matches_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    dates = _run_dates(folder)
    for run_date in {dates[len(dates) // 2], dates[-1]}:
        got = weather.weather_refresh(spark, folder, run_date).select(*COLUMNS).collect()
        last = f"(SELECT max(fetched_at) FROM weather_docs WHERE run_date = DATE '{run_date}')"
        want = brute_force(folder, f"fetched_at <= {last}")
        assert _rows(got) == _rows(want), run_date


def test_range_replacement_matches_sequential_replay(spark, mid):
    run_date = _run_dates(mid)[-2]
    got = weather.replace_weather_range(spark, mid, run_date).select(*COLUMNS).collect()
    history = brute_force(mid, f"run_date < DATE '{run_date}'")
    # The batch replaces its range in the history built from earlier run dates.
    con = _connect(mid)
    con.execute(
        "CREATE TABLE t (location_id BIGINT, observation_time TIMESTAMP, "
        + ", ".join(f"{b} FLOAT" for _, b in READINGS)
        + ", loaded_at TIMESTAMP, yyyymm INT)"
    )
    con.executemany(f"INSERT INTO t VALUES ({', '.join('?' for _ in COLUMNS)})", history)
    batch = brute_force(mid, f"run_date = DATE '{run_date}'")
    con.execute(
        "CREATE TABLE b (location_id BIGINT, observation_time TIMESTAMP, "
        + ", ".join(f"{b} FLOAT" for _, b in READINGS)
        + ", loaded_at TIMESTAMP, yyyymm INT)"
    )
    con.executemany(f"INSERT INTO b VALUES ({', '.join('?' for _ in COLUMNS)})", batch)
    con.execute(
        "DELETE FROM t USING (SELECT location_id, min(observation_time) lo, max(observation_time) hi "
        "FROM b GROUP BY location_id) AS k "
        "WHERE t.location_id = k.location_id AND t.observation_time BETWEEN k.lo AND k.hi"
    )
    con.execute("INSERT INTO t SELECT * FROM b")
    want = con.execute(f"SELECT {', '.join(COLUMNS)} FROM t").fetchall()
    assert _rows(got) == _rows(want)
