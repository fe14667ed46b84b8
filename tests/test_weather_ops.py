"""Weather documents: validation, unpacking and the one-pass replay of range replacements.

The documents are made up for the tests: small hourly series at two
locations, fetched at overlapping times, plus broken ones.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tidemark.operators.weather import (
    arrays_to_rows,
    document_rows,
    range_replacement_history,
    stored_weather,
    validate_documents,
)
from tidemark.schemas import WEATHER_DOC_SCHEMA, WEATHER_MEASURES

MEASURES = [src for src, _ in WEATHER_MEASURES]


def _doc(path, loc, run_date, fetched, start, hours, value, short=None, missing=None):
    times = [(start + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M") for i in range(hours)]
    arrays = {"time": times}
    for m in MEASURES:
        arrays[m] = [float(value)] * hours
    if short:
        arrays[short] = arrays[short][:-1]
    if missing:
        arrays[missing] = None
    hourly = tuple(arrays[f] for f in ["time", *MEASURES])
    return (path, loc, 40.7, -74.0, 10.0, "GMT", run_date, fetched, hourly)


def _docs(spark, docs):
    return spark.createDataFrame(docs, WEATHER_DOC_SCHEMA)


RUN = dt.date(2025, 3, 10)  # window: 2024-12-31 through 2025-03-01


def _sample(spark):
    t0 = dt.datetime(2025, 1, 1)
    return _docs(
        spark,
        [
            _doc("a", 1, RUN, dt.datetime(2025, 3, 10, 1), t0, 72, 1.0),
            _doc("b", 1, RUN, dt.datetime(2025, 3, 10, 2), t0 + dt.timedelta(hours=24), 12, 2.0),
            _doc("c", 2, RUN, dt.datetime(2025, 3, 10, 1), t0, 48, 3.0),
            # same fetch time as "b": the greater path is applied later
            _doc("d", 1, RUN, dt.datetime(2025, 3, 10, 2), t0 + dt.timedelta(hours=30), 2, 4.0),
            # an hour outside the run window is dropped before loading
            _doc("e", 2, RUN, dt.datetime(2025, 3, 11), dt.datetime(2024, 12, 30, 23), 3, 5.0),
            _doc("bad", 1, RUN, dt.datetime(2025, 3, 12), t0, 5, 6.0, short="uv_index"),
            _doc("gone", 1, RUN, dt.datetime(2025, 3, 12), t0, 5, 6.0, missing="precipitation"),
        ],
    )


def _replay(rows):
    """Apply each document in fetch order: delete its closed range, then append."""
    table = {}
    docs = {}
    for r in rows:
        docs.setdefault((r["fetched_at"], r["doc_path"]), []).append(r)
    for _, batch in sorted(docs.items()):
        loc = batch[0]["location_id"]
        lo = min(r["observation_time"] for r in batch)
        hi = max(r["observation_time"] for r in batch)
        table = {k: v for k, v in table.items() if not (k[0] == loc and lo <= k[1] <= hi)}
        for r in batch:
            table[(loc, r["observation_time"])] = r["temperature"]
    return table


def test_validation_reasons(spark):
    got = {r["doc_path"]: (r["valid"], r["reason"]) for r in validate_documents(_sample(spark)).collect()}
    assert got["a"] == (True, None)
    assert got["bad"] == (False, "length_mismatch")
    assert got["gone"] == (False, "missing_array")


def test_strict_unpacking_refuses_short_arrays(spark):
    with pytest.raises(PySparkException):
        arrays_to_rows(_sample(spark)).collect()


def test_unpacking_zips_by_position(spark):
    docs = _sample(spark).where("doc_path = 'c'")
    rows = arrays_to_rows(docs).orderBy("observation_time").collect()
    assert len(rows) == 48
    assert rows[0]["observation_time"] == dt.datetime(2025, 1, 1)
    assert {r["temperature"] for r in rows} == {3.0}


def test_history_equals_sequential_replay(spark):
    rows = document_rows(_sample(spark))
    expected = _replay(rows.collect())
    got = {(r["location_id"], r["observation_time"]): r["temperature"] for r in stored_weather(range_replacement_history(rows)).collect()}
    assert got == expected
    # the window keeps 2024-12-31 but not 2024-12-30
    assert (2, dt.datetime(2024, 12, 30, 23)) not in got
    assert got[(2, dt.datetime(2024, 12, 31, 0))] == 5.0
