"""Weather jobs: validation, unpacking, refresh by range replacement, backfill, coverage.

The stored weather table holds one row per location and hour, partitioned
by month.  A refresh applies documents one at a time in fetch order, each
replacing its location's closed time range; the history before a refresh is
built in one pass with the closed form of that replay
(:func:`tidemark.operators.weather.range_replacement_history`), and the
refresh's own documents are then applied as real partition rewrites.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import days_in_month, month_range
from tidemark.functions.casts import ntz_literal
from tidemark.operators.filters import trailing_window_filter
from tidemark.operators.tables import MonthTable
from tidemark.operators.versions import latest_version
from tidemark.operators.weather import (
    arrays_to_rows,
    batch_bounds,
    document_rows,
    loadable_documents,
    range_replacement_history,
    rejected_documents,
    stored_weather,
    validate_documents,
)
from tidemark.schemas import WEATHER, WEATHER_READINGS, WEATHER_DOC_SCHEMA
from tidemark.sources.tables import read_input
from tidemark.workspace import new_database, new_workspace


def weather_documents(spark: SparkSession, folder: str, name: str = "weather_docs") -> DataFrame:
    """Landed weather documents bound to the document schema by name."""
    df = read_input(spark, folder, name)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in WEATHER_DOC_SCHEMA.fields])


# Hourly rows of every document whose arrays are all present and as long as
# ``time``; the statements below build on it.
_WEATHER_ROWS_SQL = """
WITH docs AS (
  SELECT * FROM weather_docs
  WHERE hourly IS NOT NULL AND hourly.time IS NOT NULL
    AND hourly.temperature_2m IS NOT NULL AND len(hourly.temperature_2m) = len(hourly.time)
    AND hourly.apparent_temperature IS NOT NULL AND len(hourly.apparent_temperature) = len(hourly.time)
    AND hourly.relative_humidity_2m IS NOT NULL AND len(hourly.relative_humidity_2m) = len(hourly.time)
    AND hourly.precipitation_probability IS NOT NULL AND len(hourly.precipitation_probability) = len(hourly.time)
    AND hourly.precipitation IS NOT NULL AND len(hourly.precipitation) = len(hourly.time)
    AND hourly.cloud_cover IS NOT NULL AND len(hourly.cloud_cover) = len(hourly.time)
    AND hourly.uv_index IS NOT NULL AND len(hourly.uv_index) = len(hourly.time)
    AND hourly.wind_speed_10m IS NOT NULL AND len(hourly.wind_speed_10m) = len(hourly.time)
    AND hourly.wind_direction_10m IS NOT NULL AND len(hourly.wind_direction_10m) = len(hourly.time)),
idx AS (SELECT *, unnest(range(1, len(hourly.time) + 1)) AS i FROM docs),
rows AS (
  SELECT doc_path, location_id, fetched_at,
         CAST(strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS observation_time,
         CAST(hourly.temperature_2m[i] AS FLOAT) AS temperature,
         CAST(hourly.apparent_temperature[i] AS FLOAT) AS apparent_temperature,
         CAST(hourly.relative_humidity_2m[i] AS FLOAT) AS relative_humidity_2m,
         CAST(hourly.precipitation_probability[i] AS FLOAT) AS precipitation_probability,
         CAST(hourly.precipitation[i] AS FLOAT) AS precipitation_mm,
         CAST(hourly.cloud_cover[i] AS FLOAT) AS cloud_coverage,
         CAST(hourly.uv_index[i] AS FLOAT) AS uv_index,
         CAST(hourly.wind_speed_10m[i] AS FLOAT) AS wind_speed_10m,
         CAST(hourly.wind_direction_10m[i] AS FLOAT) AS wind_direction_deg
  FROM idx)"""

_READINGS_SQL = "temperature, apparent_temperature, relative_humidity_2m, precipitation_probability, precipitation_mm, cloud_coverage, uv_index, wind_speed_10m, wind_direction_deg"

WEATHER_ARRAYS_TO_ROWS_SQL = _WEATHER_ROWS_SQL + f"""
SELECT doc_path, location_id, observation_time, {_READINGS_SQL} FROM rows
"""

WEATHER_BATCH_BOUNDS_SQL = _WEATHER_ROWS_SQL + """
SELECT d.doc_path, d.location_id, min(r.observation_time) AS lo, max(r.observation_time) AS hi,
       CAST(count(r.observation_time) AS INT) AS n_hours
FROM docs d LEFT JOIN rows r USING (doc_path)
GROUP BY d.doc_path, d.location_id
"""

TRAILING_WINDOW_FILTER_SQL = _WEATHER_ROWS_SQL + f"""
SELECT doc_path, location_id, observation_time, {_READINGS_SQL} FROM rows
WHERE observation_time >= date_trunc('month', DATE '2025-03-10' - INTERVAL 2 MONTH) - INTERVAL 1 DAY
  AND observation_time < date_trunc('month', DATE '2025-03-10') + INTERVAL 1 DAY
"""

LATEST_WEATHER_VERSION_SQL = _WEATHER_ROWS_SQL + """
SELECT location_id, observation_time,
       CAST(coalesce(temperature, 0) AS FLOAT) AS temperature,
       CAST(coalesce(apparent_temperature, 0) AS FLOAT) AS apparent_temperature,
       CAST(coalesce(relative_humidity_2m, 0) AS FLOAT) AS relative_humidity_2m,
       CAST(coalesce(precipitation_probability, 0) AS FLOAT) AS precipitation_probability,
       CAST(coalesce(precipitation_mm, 0) AS FLOAT) AS precipitation_mm,
       CAST(coalesce(cloud_coverage, 0) AS FLOAT) AS cloud_coverage,
       CAST(coalesce(uv_index, 0) AS FLOAT) AS uv_index,
       CAST(coalesce(wind_speed_10m, 0) AS FLOAT) AS wind_speed_10m,
       CAST(coalesce(wind_direction_deg, 0) AS FLOAT) AS wind_direction_deg,
       fetched_at AS loaded_at,
       CAST(year(observation_time) * 100 + month(observation_time) AS INT) AS yyyymm
FROM rows
QUALIFY row_number() OVER (PARTITION BY location_id, observation_time ORDER BY fetched_at DESC, doc_path DESC) = 1
"""


WEATHER_DOC_VALIDATION_SQL = """
SELECT doc_path,
       reason IS NULL AS valid,
       reason,
       CAST(coalesce(len(hourly.time), 0) AS INT) AS n_hours
FROM (
  SELECT doc_path, hourly,
         CASE
           WHEN hourly IS NULL OR hourly.time IS NULL OR hourly.temperature_2m IS NULL
                OR hourly.apparent_temperature IS NULL OR hourly.relative_humidity_2m IS NULL
                OR hourly.precipitation_probability IS NULL OR hourly.precipitation IS NULL
                OR hourly.cloud_cover IS NULL OR hourly.uv_index IS NULL
                OR hourly.wind_speed_10m IS NULL OR hourly.wind_direction_10m IS NULL
             THEN 'missing_array'
           WHEN len(hourly.temperature_2m) <> len(hourly.time)
                OR len(hourly.apparent_temperature) <> len(hourly.time)
                OR len(hourly.relative_humidity_2m) <> len(hourly.time)
                OR len(hourly.precipitation_probability) <> len(hourly.time)
                OR len(hourly.precipitation) <> len(hourly.time)
                OR len(hourly.cloud_cover) <> len(hourly.time)
                OR len(hourly.uv_index) <> len(hourly.time)
                OR len(hourly.wind_speed_10m) <> len(hourly.time)
                OR len(hourly.wind_direction_10m) <> len(hourly.time)
             THEN 'length_mismatch'
           WHEN len(hourly.time) = 0 THEN 'empty'
         END AS reason
  FROM weather_docs)
"""

WEATHER_REFETCH_CHANGES_SQL = _WEATHER_ROWS_SQL + """,
per_hour AS (
  SELECT location_id, observation_time, count(DISTINCT doc_path) AS n_docs,
         arg_min(rows, (fetched_at, doc_path)) AS f, arg_max(rows, (fetched_at, doc_path)) AS l
  FROM rows GROUP BY location_id, observation_time HAVING count(DISTINCT doc_path) >= 2)
SELECT location_id, observation_time, CAST(n_docs AS BIGINT) AS n_docs,
       CAST(f.temperature AS DOUBLE) AS first_temperature,
       CAST(l.temperature AS DOUBLE) AS last_temperature,
       CAST(l.temperature AS DOUBLE) - CAST(f.temperature AS DOUBLE) AS delta_temperature,
       CAST((f.temperature IS DISTINCT FROM l.temperature)::INT
            + (f.apparent_temperature IS DISTINCT FROM l.apparent_temperature)::INT
            + (f.relative_humidity_2m IS DISTINCT FROM l.relative_humidity_2m)::INT
            + (f.precipitation_probability IS DISTINCT FROM l.precipitation_probability)::INT
            + (f.precipitation_mm IS DISTINCT FROM l.precipitation_mm)::INT
            + (f.cloud_coverage IS DISTINCT FROM l.cloud_coverage)::INT
            + (f.uv_index IS DISTINCT FROM l.uv_index)::INT
            + (f.wind_speed_10m IS DISTINCT FROM l.wind_speed_10m)::INT
            + (f.wind_direction_deg IS DISTINCT FROM l.wind_direction_deg)::INT AS INT) AS n_changed
FROM per_hour
"""


COMPACT_WEATHER_MONTHS_SQL = _WEATHER_ROWS_SQL + """,
filled AS (
  SELECT location_id, observation_time,
         CAST(coalesce(temperature, 0) AS FLOAT) AS temperature,
         CAST(coalesce(apparent_temperature, 0) AS FLOAT) AS apparent_temperature,
         CAST(coalesce(relative_humidity_2m, 0) AS FLOAT) AS relative_humidity_2m,
         CAST(coalesce(precipitation_probability, 0) AS FLOAT) AS precipitation_probability,
         CAST(coalesce(precipitation_mm, 0) AS FLOAT) AS precipitation_mm,
         CAST(coalesce(cloud_coverage, 0) AS FLOAT) AS cloud_coverage,
         CAST(coalesce(uv_index, 0) AS FLOAT) AS uv_index,
         CAST(coalesce(wind_speed_10m, 0) AS FLOAT) AS wind_speed_10m,
         CAST(coalesce(wind_direction_deg, 0) AS FLOAT) AS wind_direction_deg,
         fetched_at AS loaded_at,
         CAST(year(observation_time) * 100 + month(observation_time) AS INT) AS yyyymm
  FROM rows)
SELECT * FROM filled
QUALIFY row_number() OVER (
  PARTITION BY location_id, observation_time
  ORDER BY loaded_at DESC, temperature DESC, apparent_temperature DESC, relative_humidity_2m DESC,
           precipitation_probability DESC, precipitation_mm DESC, cloud_coverage DESC, uv_index DESC,
           wind_speed_10m DESC, wind_direction_deg DESC) = 1
"""

# Hours left by applying every document in fetch order, each replacing its
# location's hours between its first and last in-window hour: an hour of a
# document survives unless a later document of that location covers it.
_WEATHER_KEPT_SQL = _WEATHER_ROWS_SQL + """,
windowed AS (
  SELECT r.* FROM rows r JOIN docs d USING (doc_path)
  WHERE r.observation_time >= date_trunc('month', d.run_date - INTERVAL 2 MONTH) - INTERVAL 1 DAY
    AND r.observation_time < date_trunc('month', d.run_date) + INTERVAL 1 DAY),
bounds AS (
  SELECT doc_path, location_id, fetched_at, min(observation_time) AS lo, max(observation_time) AS hi
  FROM windowed GROUP BY doc_path, location_id, fetched_at),
kept AS (
  SELECT w.* FROM windowed w
  WHERE NOT EXISTS (
    SELECT 1 FROM bounds b
    WHERE b.location_id = w.location_id
      AND (b.fetched_at > w.fetched_at OR (b.fetched_at = w.fetched_at AND b.doc_path > w.doc_path))
      AND w.observation_time BETWEEN b.lo AND b.hi))"""

WEATHER_BACKFILL_SQL = _WEATHER_KEPT_SQL + """
SELECT location_id, observation_time,
       CAST(coalesce(temperature, 0) AS FLOAT) AS temperature,
       CAST(coalesce(apparent_temperature, 0) AS FLOAT) AS apparent_temperature,
       CAST(coalesce(relative_humidity_2m, 0) AS FLOAT) AS relative_humidity_2m,
       CAST(coalesce(precipitation_probability, 0) AS FLOAT) AS precipitation_probability,
       CAST(coalesce(precipitation_mm, 0) AS FLOAT) AS precipitation_mm,
       CAST(coalesce(cloud_coverage, 0) AS FLOAT) AS cloud_coverage,
       CAST(coalesce(uv_index, 0) AS FLOAT) AS uv_index,
       CAST(coalesce(wind_speed_10m, 0) AS FLOAT) AS wind_speed_10m,
       CAST(coalesce(wind_direction_deg, 0) AS FLOAT) AS wind_direction_deg,
       fetched_at AS loaded_at,
       CAST(year(observation_time) * 100 + month(observation_time) AS INT) AS yyyymm
FROM kept
"""

WEATHER_HOUR_COVERAGE_SQL = _WEATHER_KEPT_SQL + """,
per_month AS (
  SELECT location_id, CAST(year(observation_time) * 100 + month(observation_time) AS INT) AS yyyymm,
         count(DISTINCT observation_time) AS hours_present,
         min(observation_time) AS first_hour, max(observation_time) AS last_hour
  FROM kept GROUP BY ALL)
SELECT location_id, yyyymm, CAST(hours_present AS BIGINT) AS hours_present,
       CAST(24 * day(last_day(make_date(yyyymm // 100, yyyymm % 100, 1))) AS BIGINT) AS hours_expected,
       CAST(24 * day(last_day(make_date(yyyymm // 100, yyyymm % 100, 1))) - hours_present AS BIGINT) AS hours_missing,
       first_hour, last_hour
FROM per_month
"""


def weather_doc_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its first failing check, or valid."""
    return validate_documents(weather_documents(spark, folder))


def weather_arrays_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows of the valid documents; an invalid document reaching the unpacker raises."""
    docs = loadable_documents(weather_documents(spark, folder))
    return arrays_to_rows(docs, keep=("doc_path", "location_id"), strict=True)


def weather_batch_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last observation hour of each loadable document (null for an empty one)."""
    docs = loadable_documents(weather_documents(spark, folder))
    times = F.transform(F.col("hourly.time"), lambda t: F.to_timestamp_ntz(t, F.lit("yyyy-MM-dd'T'HH:mm")))
    return docs.select(
        "doc_path",
        "location_id",
        F.array_min(times).alias("lo"),
        F.array_max(times).alias("hi"),
        F.size("hourly.time").cast("int").alias("n_hours"),
    )


def trailing_window_query(spark: SparkSession, folder: str, run_date: _dt.date = _dt.date(2025, 3, 10)) -> DataFrame:
    """Hourly rows of all valid documents inside ``run_date``'s trailing window."""
    rows = weather_arrays_to_rows(spark, folder)
    return trailing_window_filter(rows, run_date)


def latest_weather_version(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and hour, the reading of the most recently fetched document; no hour is lost."""
    rows = document_rows(weather_documents(spark, folder), in_window=False)
    merged = latest_version(rows, ["location_id", "observation_time"], "fetched_at", order=["doc_path"])
    return stored_weather(merged)


def weather_history(docs: DataFrame) -> DataFrame:
    """The table that applying ``docs`` in fetch order would leave, in stored form."""
    return stored_weather(range_replacement_history(document_rows(docs)))


def new_weather_table(spark: SparkSession, purpose: str) -> MonthTable:
    ws = new_workspace(spark, purpose)
    db = new_database(spark, ws, "weather")
    return MonthTable(spark, f"{db}.raw_weather", WEATHER).create()


def weather_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Build the hourly weather table from scratch from every landed document.

    Refused documents are written to a quarantine table beside it, with path
    and reason.  The table is partitioned by month.
    """
    docs = weather_documents(spark, folder)
    table = new_weather_table(spark, "weather-backfill")
    table.append(weather_history(docs))
    rejected_documents(docs).write.mode("overwrite").saveAsTable(table.name.replace("raw_weather", "rejected_documents"))
    return table.read()


def apply_documents(table: MonthTable, docs: DataFrame) -> None:
    """Apply documents to the table in fetch order, each as a range replacement, in one rewrite.

    What the table holds is older than all of them: a stored hour stays unless some document of its
    location covers it, and the documents' own hours are those that no later one covers.  Refused
    documents change nothing.
    """
    bounds = batch_bounds(document_rows(docs), group=["location_id", "doc_path"])
    span = bounds.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    if span["lo"] is not None:
        months = month_range(*(t.year * 100 + t.month for t in span))
        table.replace_range(weather_history(docs), bounds, ["location_id"], months)


def latest_weather_run(spark: SparkSession, folder: str) -> _dt.date:
    """The latest run date that has landed documents (the default refresh)."""
    return weather_documents(spark, folder).agg(F.max("run_date")).first()[0]


def weather_refresh(spark: SparkSession, folder: str, run_date: _dt.date | None = None) -> DataFrame:
    """One weather run: unpack the run's documents and replace their time ranges.

    The table starts empty; every document fetched up to the run's last
    fetch is applied in fetch order.  Documents before the run's first one
    form the history (one pass); the run's documents, and any fetched among
    them, are applied together in one rewrite of the months they touch.  Refused
    documents of the run and its history are listed beside the table, with
    path and reason.
    """
    run_date = run_date or latest_weather_run(spark, folder)
    docs = weather_documents(spark, folder)
    own = docs.where(F.col("run_date") == F.lit(run_date))
    last = own.agg(F.max("fetched_at")).first()[0]
    table = new_weather_table(spark, "weather-refresh")
    if last is None:
        return table.read()
    first = own.agg(F.min(F.struct("fetched_at", "doc_path"))).first()[0]
    upto = docs.where(F.col("fetched_at") <= ntz_literal(last))
    t0, p0 = ntz_literal(first["fetched_at"]), F.lit(first["doc_path"])
    before = (F.col("fetched_at") < t0) | ((F.col("fetched_at") == t0) & (F.col("doc_path") < p0))
    table.append(weather_history(upto.where(before)))
    rejected_documents(upto).write.mode("overwrite").saveAsTable(table.name.replace("raw_weather", "rejected_documents"))
    pending = upto.where(~before)
    apply_documents(table, pending)
    return table.read()


def replace_weather_range(spark: SparkSession, folder: str, run_date: _dt.date | None = None) -> DataFrame:
    """Replace the time range of the documents of ``run_date`` in a table of all earlier runs."""
    run_date = run_date or latest_weather_run(spark, folder)
    docs = weather_documents(spark, folder)
    table = new_weather_table(spark, "weather-replace")
    table.append(weather_history(docs.where(F.col("run_date") < F.lit(run_date))))
    batch = docs.where(F.col("run_date") == F.lit(run_date))
    apply_documents(table, batch)
    return table.read()


def unmerged_weather(docs: DataFrame) -> DataFrame:
    """Every hourly row of every valid document, repeats across documents kept."""
    return stored_weather(document_rows(docs, in_window=False))


def compact_weather_months(spark: SparkSession, folder: str, months: list[int] | None = None) -> DataFrame:
    """Merge chosen months of an unmerged weather table to one row per location and hour."""
    table = new_weather_table(spark, "weather-compact")
    table.append(unmerged_weather(weather_documents(spark, folder)))
    table.compact(months, key=["yyyymm", "location_id", "observation_time"])
    return table.read()


def weather_hour_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and month of the backfilled table: hours present, expected and missing."""
    table = weather_history(weather_documents(spark, folder))
    per = table.groupBy("location_id", "yyyymm").agg(
        F.countDistinct("observation_time").cast("bigint").alias("hours_present"),
        F.min("observation_time").alias("first_hour"),
        F.max("observation_time").alias("last_hour"),
    )
    expected = (days_in_month("yyyymm") * 24).cast("bigint")
    return per.select(
        "location_id",
        "yyyymm",
        "hours_present",
        expected.alias("hours_expected"),
        (expected - F.col("hours_present")).alias("hours_missing"),
        "first_hour",
        "last_hour",
    )


def weather_refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For hours covered by several documents: how the readings changed from first to last fetch."""
    docs = loadable_documents(weather_documents(spark, folder))
    rows = arrays_to_rows(docs, keep=("doc_path", "location_id", "fetched_at"), strict=False)
    readings = F.struct(*[F.col(c).cast("double").alias(c) for c in WEATHER_READINGS])
    tagged = rows.select(
        "location_id", "observation_time", "doc_path", F.struct("fetched_at", "doc_path", readings.alias("r")).alias("v")
    )
    per = tagged.groupBy("location_id", "observation_time").agg(
        F.countDistinct("doc_path").cast("bigint").alias("n_docs"),
        F.min("v").alias("first"),
        F.max("v").alias("last"),
    ).where(F.col("n_docs") >= 2)
    changed = sum(
        F.when(~F.col(f"first.r.{c}").eqNullSafe(F.col(f"last.r.{c}")), 1).otherwise(0) for c in WEATHER_READINGS
    )
    return per.select(
        "location_id",
        "observation_time",
        "n_docs",
        F.col("first.r.temperature").alias("first_temperature"),
        F.col("last.r.temperature").alias("last_temperature"),
        (F.col("last.r.temperature") - F.col("first.r.temperature")).alias("delta_temperature"),
        changed.cast("int").alias("n_changed"),
    )
