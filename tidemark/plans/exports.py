"""Exports of one batch as a month-stamped header CSV folder, and the manual CSV load.

An export writes a folder of header CSV parts named by the batch's month
label, replacing an earlier folder of that name, and reads it back so the
caller sees exactly what a downstream reader gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import archive_month, month_label, window_start
from tidemark.operators.conform import align_trip_columns, stamp_load_time, trip_member_lines, type_trips
from tidemark.operators.counts import labelled_row_count
from tidemark.operators.tables import MonthTable
from tidemark.operators.versions import latest_version
from tidemark.plans.trips import first_archive_path
from tidemark.plans.weather import _WEATHER_ROWS_SQL, weather_documents
from tidemark.operators.weather import document_rows, loadable_documents
from tidemark.schemas import TRIP_COLUMNS, TRIPS, WEATHER_READINGS
from tidemark.sources.csv_scan import read_written_csv, write_header_csv
from tidemark.sources.tables import read_input
from tidemark.workspace import new_database, new_workspace


def export_trip_batch(lines: DataFrame, out_dir: str, label: str) -> DataFrame:
    """Write trip lines as text (null as ``''``) under ``<out_dir>/<label>-tripdata`` and read them back."""
    text = align_trip_columns(lines).select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TRIP_COLUMNS])
    path = f"{out_dir.rstrip('/')}/{label}-tripdata"
    write_header_csv(text, path)
    return read_written_csv(lines.sparkSession, path, TRIP_COLUMNS).select(F.lit(label).alias("label"), *TRIP_COLUMNS)


# The earliest delivery holding CSV members, as text with null as '', labelled
# with the archive's month.
EXPORT_TRIP_BATCH_CSV_SQL = """
WITH first_delivery AS (
  SELECT archive_path FROM trip_members
  WHERE member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')
  GROUP BY archive_path ORDER BY min(landed_at), archive_path LIMIT 1)
SELECT regexp_extract(archive_path, '([0-9]{6})-tripdata[.]zip$', 1) AS label,
       coalesce(ride_id, '') AS ride_id, coalesce(rideable_type, '') AS rideable_type,
       coalesce(started_at, '') AS started_at, coalesce(ended_at, '') AS ended_at,
       coalesce(start_station_name, '') AS start_station_name, coalesce(start_station_id, '') AS start_station_id,
       coalesce(end_station_name, '') AS end_station_name, coalesce(end_station_id, '') AS end_station_id,
       coalesce(start_lat, '') AS start_lat, coalesce(start_lng, '') AS start_lng,
       coalesce(end_lat, '') AS end_lat, coalesce(end_lng, '') AS end_lng,
       coalesce(member_casual, '') AS member_casual
FROM trip_rows
WHERE archive_path = (SELECT archive_path FROM first_delivery)
  AND member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')
"""


def export_trip_batch_csv(spark: SparkSession, folder: str, archive_path: str | None = None) -> DataFrame:
    """Export one delivery's trip lines to a month-stamped CSV folder and read it back."""
    path = archive_path or first_archive_path(spark, folder)
    lines = trip_member_lines(read_input(spark, folder, "trip_rows")).where(F.col("archive_path") == path)
    label = spark.range(1).select(F.lpad(archive_month(F.lit(path)).cast("string"), 6, "0")).first()[0]
    return export_trip_batch(lines, new_workspace(spark, "trip-export"), label)


# The earliest valid, non-empty document's in-window hours, null readings as
# 0, labelled with the month of its window's first day.  Readings pass through
# the float's shortest text, as the written CSV holds them.
EXPORT_WEATHER_BATCH_CSV_SQL = _WEATHER_ROWS_SQL + """,
chosen AS (
  SELECT doc_path, run_date FROM docs WHERE len(hourly.time) > 0
  ORDER BY fetched_at, doc_path LIMIT 1),
bounds AS (
  SELECT doc_path,
         date_trunc('month', run_date - INTERVAL 2 MONTH) - INTERVAL 1 DAY AS lo,
         date_trunc('month', run_date) + INTERVAL 1 DAY AS hi
  FROM chosen)
SELECT strftime(b.lo, '%Y%m') AS label,
       strftime(r.observation_time, '%Y-%m-%d %H:%M:%S') AS observation_time,
       CAST(CAST(CAST(coalesce(temperature, 0) AS FLOAT) AS VARCHAR) AS DOUBLE) AS temperature,
       CAST(CAST(CAST(coalesce(apparent_temperature, 0) AS FLOAT) AS VARCHAR) AS DOUBLE) AS apparent_temperature,
       CAST(CAST(CAST(coalesce(relative_humidity_2m, 0) AS FLOAT) AS VARCHAR) AS DOUBLE) AS relative_humidity_2m,
       CAST(CAST(CAST(coalesce(precipitation_probability, 0) AS FLOAT) AS VARCHAR) AS DOUBLE) AS precipitation_probability,
       CAST(CAST(CAST(coalesce(precipitation_mm, 0) AS FLOAT) AS VARCHAR) AS DOUBLE) AS precipitation_mm,
       CAST(CAST(CAST(coalesce(cloud_coverage, 0) AS FLOAT) AS VARCHAR) AS DOUBLE) AS cloud_coverage,
       CAST(CAST(CAST(coalesce(uv_index, 0) AS FLOAT) AS VARCHAR) AS DOUBLE) AS uv_index,
       CAST(CAST(CAST(coalesce(wind_speed_10m, 0) AS FLOAT) AS VARCHAR) AS DOUBLE) AS wind_speed_10m,
       CAST(CAST(CAST(coalesce(wind_direction_deg, 0) AS FLOAT) AS VARCHAR) AS DOUBLE) AS wind_direction_deg
FROM rows r JOIN bounds b USING (doc_path)
WHERE r.observation_time >= b.lo AND r.observation_time < b.hi
"""


def export_weather_batch_csv(spark: SparkSession, folder: str, doc_path: str | None = None) -> DataFrame:
    """Export one document's hourly rows to ``<label>-weather`` and read them back.

    The label is the ``yyyyMM`` of the first day of the document's window.
    """
    docs = loadable_documents(weather_documents(spark, folder)).where(F.size("hourly.time") > 0)
    if doc_path is None:
        doc_path = docs.agg(F.min(F.struct("fetched_at", "doc_path"))).first()[0]["doc_path"]
    doc = docs.where(F.col("doc_path") == doc_path)
    label = doc.select(month_label(window_start("run_date"))).first()[0]
    rows = document_rows(doc).select(
        F.date_format("observation_time", "yyyy-MM-dd HH:mm:ss").alias("observation_time"), *WEATHER_READINGS
    )
    out = f"{new_workspace(spark, 'weather-export')}/{label}-weather"
    write_header_csv(rows, out)
    back = read_written_csv(spark, out, ["observation_time", *WEATHER_READINGS])
    return back.select(
        F.lit(label).alias("label"), "observation_time", *[F.col(c).cast("double").alias(c) for c in WEATHER_READINGS]
    )


def load_and_verify(spark: SparkSession, csv_path: str, label: str = "raw_trips", database: str | None = None) -> DataFrame:
    """Load one header CSV of trips into a trip table with whole-second times, merge, and count.

    The file is read by header names, all fields as text; the table is
    created if missing; versions are merged to one row per (month, ride).
    Returns one row ``(table_name, rows)``.
    """
    from tidemark.sources.csv_scan import read_header_csv

    if database is None:
        database = new_database(spark, new_workspace(spark, "load-verify"), "manual")
    table = MonthTable(spark, f"{database}.{label}", TRIPS).create()
    lines = read_header_csv(spark, csv_path, TRIP_COLUMNS)
    typed = stamp_load_time(type_trips(lines, "second"))
    table.append(typed)
    months = table.months()
    if months:
        table.rewrite_months(latest_version(table.read(months), TRIPS.merge_key, "loaded_at"), months)
    return labelled_row_count(table.read(), label)
