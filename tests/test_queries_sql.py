"""Queries over the test tables against their SQL statements run by DuckDB.

Each query is compared row for row (as multisets) on the smallest tables
and on the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tidemark.plans import  trips, weather


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def test_trailing_window_of_a_covered_run(spark, small):
    """A run date whose window the documents cover: 2025-07-31 to 2025-10-01, 1,512 hours."""
    import datetime as dt

    df = weather.trailing_window_query(spark, small, run_date=dt.date(2025, 10, 10))
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(
        tuple(_norm(v) for v in r)
        for r in _duck(small, weather.TRAILING_WINDOW_FILTER_SQL.replace("2025-03-10", "2025-10-10"))
    )
    assert got == want
    hours = {r["observation_time"] for r in df.select("observation_time").distinct().collect()}
    assert min(hours) == dt.datetime(2025, 7, 31, 0, 0)
    assert max(hours) == dt.datetime(2025, 10, 1, 23, 0)
    assert len(hours) == 1512


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_rides_within_five_percent(spark, request, which):
    """The estimate per month lies within 5% of the exact distinct count of non-empty ride ids.

    Lines without a start time count in 197001, the month of the epoch default.
    """
    folder = request.getfixturevalue(which)
    got = {r["yyyymm"]: r["approx_rides"] for r in trips.approx_rides_per_month(spark, folder).collect()}
    exact = dict(
        _duck(
            folder,
            """
            SELECT CAST(substr(coalesce(nullif(started_at, ''), '1970-01'), 1, 4) AS INT) * 100
                   + CAST(substr(coalesce(nullif(started_at, ''), '1970-01'), 6, 2) AS INT),
                   count(DISTINCT ride_id) FILTER (WHERE coalesce(ride_id, '') <> '')
            FROM trip_rows
            WHERE member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')
              AND coalesce(ride_id, '') <> ''
            GROUP BY 1
            """,
        )
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month
