"""Properties of the version merge and the month rewrites, and what their plans and files show.

Hypothesis draws small tables with nulls, repeated rows and a hot key; each
property holds for every draw.  The plan and file checks confirm that a
month read is a partition filter and that a rewrite leaves the files of
untouched months as they were.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.tables import MonthTable
from tidemark.operators.versions import latest_version
from tidemark.schemas import WEATHER, WEATHER_READINGS

SCHEMA = "yyyymm int, ride_id string, loaded_at timestamp_ntz, station string"
BASE = dt.datetime(2024, 1, 1)

row = st.tuples(
    st.sampled_from([202401, 202402, 202403]),
    st.sampled_from(["", "", "", "r1", "r2", "x"]),
    st.integers(0, 3).map(lambda h: BASE + dt.timedelta(hours=h)),
    st.sampled_from(["A", "B", " ", "", None]),
)
tables = st.lists(row, min_size=0, max_size=40).map(lambda rows: rows + rows[:5])
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@SETTINGS
@given(rows=tables)
def test_merge_is_idempotent_and_keeps_one_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = latest_version(df, ["yyyymm", "ride_id"])
    twice = latest_version(once, ["yyyymm", "ride_id"])
    assert _bag(once.collect()) == _bag(twice.collect())
    keys = [(r[0], r[1]) for r in once.collect()]
    assert len(keys) == len(set(keys)) == len({(r[0], r[1]) for r in rows})


@SETTINGS
@given(rows=tables)
def test_merge_ignores_input_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    a = latest_version(df.repartition(1), ["yyyymm", "ride_id"]).collect()
    b = latest_version(df.repartition(5, "station"), ["yyyymm", "ride_id"]).collect()
    assert _bag(a) == _bag(b)


def _weather_rows(spark, spec):
    data = []
    for loc, start, hours, value in spec:
        for i in range(hours):
            t = start + dt.timedelta(hours=i)
            reading = None if value is None else float(value)
            data.append((loc, t, *[reading] * len(WEATHER_READINGS), BASE, t.year * 100 + t.month))
    return spark.createDataFrame(data, WEATHER.schema)


def _table(spark, rows):
    table = MonthTable(spark, f"weather_{uuid.uuid4().hex[:8]}", WEATHER).create()
    table.append(rows)
    return table


@SETTINGS
@given(cut=st.floats(min_value=-1.0, max_value=12.0))
def test_kept_plus_deleted_equals_input(spark, cut):
    rows = _weather_rows(
        spark, [(1, dt.datetime(2024, 1, 30), 72, 3.0), (2, dt.datetime(2024, 2, 28), 48, 9.0), (1, dt.datetime(2024, 3, 5), 5, None)]
    )
    table = _table(spark, rows)
    before = _bag(table.read().collect())
    predicate = F.col("temperature") > F.lit(cut)
    deleted = table.delete_where(predicate)
    kept = table.read().collect()
    assert deleted + len(kept) == len(before)
    assert all(not (r["temperature"] is not None and r["temperature"] > cut) for r in kept)
    assert table.delete_where(predicate) == 0


def test_month_read_is_a_partition_filter(spark):
    table = _table(spark, _weather_rows(spark, [(1, dt.datetime(2024, 1, 30), 72, 1.0)]))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        table.read([202402]).explain()
    plan = out.getvalue()
    assert "PartitionFilters: [" in plan and "yyyymm" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_delete_leaves_untouched_month_files_unchanged(spark):
    table = _table(
        spark, _weather_rows(spark, [(1, dt.datetime(2024, 1, 1), 48, 1.0), (1, dt.datetime(2024, 2, 1), 48, 5.0)])
    )

    def files(month):
        paths = [r[0] for r in table.read([month]).select(F.col("_metadata.file_path")).distinct().collect()]
        return {p: os.stat(p.removeprefix("file:")).st_mtime_ns for p in paths}

    january = files(202401)
    assert table.delete_where(F.col("temperature") > 3) == 48
    assert files(202401) == january
    assert table.months() == [202401]
