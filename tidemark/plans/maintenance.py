"""Maintenance jobs on a stored trip table: append, delete, compact, purge, layout, layers.

Each job copies the landed snapshot of the stored table into a fresh
catalog table under the shared folder and then changes it with the
partition-rewrite operators, so the result shows what the job leaves behind.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.predicates import is_missing
from tidemark.operators.conform import trip_batch
from tidemark.operators.counts import labelled_row_count
from tidemark.operators.tables import MonthTable, layout, range_layout
from tidemark.plans.quality import merge_and_purge, merged_trips, purge_rules
from tidemark.plans.trips import LATEST_TRIP_VERSION_SQL, first_archive_path, stored_trips
from tidemark.schemas import TRIPS
from tidemark.sources.tables import read_input
from tidemark.workspace import new_database, new_workspace


def new_trip_table(spark: SparkSession, purpose: str, name: str = "raw_trips") -> MonthTable:
    """An empty trip table in a new database under the shared folder."""
    db = new_database(spark, new_workspace(spark, purpose), "trips")
    return MonthTable(spark, f"{db}.{name}", TRIPS).create()


def stored_copy(spark: SparkSession, folder: str, purpose: str) -> MonthTable:
    """A trip table holding the landed snapshot of the stored table."""
    table = new_trip_table(spark, purpose)
    table.append(stored_trips(spark, folder))
    return table


def delivery_batch(spark: SparkSession, folder: str, archive_path: str) -> DataFrame:
    """One delivery's trip lines, typed, versioned by the delivery's landing time."""
    rows = read_input(spark, folder, "trip_rows").where(F.col("archive_path") == archive_path)
    return trip_batch(rows, loaded_at="landed_at")


# The stored table merged to one row per (yyyymm, ride_id): the greatest
# loaded_at, ties to the greatest remaining columns in table order.
MERGED_STORE_SQL = """
WITH merged AS (
  SELECT * FROM trip_store
  QUALIFY row_number() OVER (
    PARTITION BY yyyymm, ride_id
    ORDER BY loaded_at DESC, rideable_type DESC, started_at DESC, ended_at DESC,
             start_station_name DESC, start_station_id DESC, end_station_name DESC,
             end_station_id DESC, start_lat DESC, start_lng DESC, end_lat DESC, end_lng DESC,
             member_casual DESC) = 1)"""

# The stored table plus the earliest delivery holding CSV members, typed as
# stored, each line versioned by its landing time; nothing merged.
APPEND_TRIPS_BY_NAME_SQL = """
WITH first_delivery AS (
  SELECT archive_path FROM trip_members
  WHERE member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')
  GROUP BY archive_path ORDER BY min(landed_at), archive_path LIMIT 1),
typed AS (
  SELECT coalesce(ride_id, '') AS ride_id,
         coalesce(rideable_type, '') AS rideable_type,
         CAST(coalesce(nullif(left(started_at, 23), ''), '1970-01-01 00:00:00') AS TIMESTAMP) AS started_at,
         CAST(coalesce(nullif(left(ended_at, 23), ''), '1970-01-01 00:00:00') AS TIMESTAMP) AS ended_at,
         coalesce(start_station_name, '') AS start_station_name,
         coalesce(start_station_id, '') AS start_station_id,
         coalesce(end_station_name, '') AS end_station_name,
         coalesce(end_station_id, '') AS end_station_id,
         CAST(coalesce(nullif(regexp_extract(start_lat, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS start_lat,
         CAST(coalesce(nullif(regexp_extract(start_lng, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS start_lng,
         CAST(coalesce(nullif(regexp_extract(end_lat, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS end_lat,
         CAST(coalesce(nullif(regexp_extract(end_lng, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS end_lng,
         coalesce(member_casual, '') AS member_casual,
         landed_at AS loaded_at
  FROM trip_rows
  WHERE archive_path = (SELECT archive_path FROM first_delivery)
    AND member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/'))
SELECT * FROM trip_store
UNION ALL
SELECT *, CAST(year(started_at) * 100 + month(started_at) AS INT) AS yyyymm FROM typed
"""

# Rewriting the layout changes no row.
SORTED_MONTH_LAYOUT_SQL = "SELECT * FROM trip_store"

MATERIALIZE_LAYERS_SQL = MERGED_STORE_SQL + """,
silver AS (SELECT * FROM merged WHERE ride_id <> '' AND end_station_id <> '')
SELECT 'bronze' AS layer, 'trips' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM trip_store
UNION ALL
SELECT 'silver', 'trips', CAST(count(*) AS BIGINT) FROM silver
UNION ALL
SELECT 'gold', 'trips_by_month', CAST(count(DISTINCT yyyymm) AS BIGINT) FROM silver
"""


def append_trips_by_name(spark: SparkSession, folder: str, archive_path: str | None = None) -> DataFrame:
    """Append one typed delivery to the stored table by column name; nothing is merged."""
    path = archive_path or first_archive_path(spark, folder)
    table = stored_copy(spark, folder, "append")
    table.append(delivery_batch(spark, folder, path))
    return table.read()


DELETE_TRIPS_WHERE_SQL = """
SELECT * FROM trip_store WHERE NOT coalesce(end_station_id = '', false)
"""


def delete_trips_where(spark: SparkSession, folder: str, predicate: Column | None = None) -> DataFrame:
    """Delete stored trips matching ``predicate`` (default: empty end station id)."""
    predicate = predicate if predicate is not None else (F.col("end_station_id") == "")
    table = stored_copy(spark, folder, "delete")
    deleted = table.delete_where(predicate)
    labelled_row_count(table.read(), "deleted").withColumn("rows", F.lit(deleted).cast("bigint")).write.mode(
        "overwrite"
    ).saveAsTable(f"{table.name}_delete_report")
    return table.read()


# Compacting every month leaves the table merged: the latest version per ride and month.
COMPACT_TRIP_MONTHS_SQL = LATEST_TRIP_VERSION_SQL


def compact_trip_months(spark: SparkSession, folder: str, months: Iterable[int] | None = None) -> DataFrame:
    """Rewrite the chosen months (default all) merged to one version per ride; others untouched."""
    table = stored_copy(spark, folder, "compact")
    table.compact(months)
    return table.read()


def sorted_month_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored table by month, each file sorted by ride id then load time.

    The table layout range-partitions on ``(yyyymm, ride_id, loaded_at)``, so
    files of a month hold disjoint ride id ranges and Parquet min/max
    statistics can skip files on a key lookup; see
    :func:`tidemark.operators.tables.range_layout`.
    """
    table = new_trip_table(spark, "layout")
    range_layout(table.conform(stored_trips(spark, folder)), TRIPS).write.insertInto(table.name)
    return table.read()


PURGE_MISSING_RIDE_ID_SQL = MERGED_STORE_SQL + """
SELECT * FROM merged WHERE coalesce(ride_id, '') <> ''
"""

PURGE_MISSING_END_STATION_SQL = MERGED_STORE_SQL + """
SELECT * FROM merged WHERE coalesce(end_station_id, '') <> ''
"""

TRIP_QUALITY_PURGE_SQL = MERGED_STORE_SQL + """
SELECT * FROM merged WHERE coalesce(ride_id, '') <> '' AND coalesce(end_station_id, '') <> ''
"""


def _purge_one(spark: SparkSession, folder: str, rule: tuple[str, Column], purpose: str) -> DataFrame:
    table = stored_copy(spark, folder, purpose)
    merge_and_purge(table, rules=[rule], report=lambda counts: _store_counts(table, counts))
    return table.read()


def _store_counts(table: MonthTable, counts: dict) -> None:
    """Store the rows that fail each rule beside the table."""
    rows = table.spark.createDataFrame(list(counts.items()), "rule string, n_rows bigint")
    rows.write.mode("overwrite").saveAsTable(f"{table.name}_violations")


def purge_missing_ride_id(spark: SparkSession, folder: str) -> DataFrame:
    """Merge versions, then count and delete rows without a ride id (no rewrite when none)."""
    return _purge_one(spark, folder, ("ride_id", is_missing("ride_id")), "purge-ride")


def purge_missing_end_station(spark: SparkSession, folder: str) -> DataFrame:
    """Merge versions, then count and delete rows whose end station id is empty."""
    return _purge_one(spark, folder, ("end_station", is_missing("end_station_id")), "purge-end")


def trip_quality_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge, count both rules, and delete failing rows in one rewrite of the touched months."""
    table = stored_copy(spark, folder, "quality")
    merge_and_purge(table, report=lambda counts: _store_counts(table, counts))
    return table.read()


def materialize_layers(spark: SparkSession, folder: str, layers: tuple[str, str, str] = ("bronze", "silver", "gold")) -> DataFrame:
    """Store raw trips, merged and purged trips, and monthly counts in one database per layer."""
    ws = new_workspace(spark, "layers")
    bronze, silver, gold = layers
    for db in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{ws}/{db}.db'")
    raw = stored_trips(spark, folder)
    layout(raw, TRIPS).write.mode("overwrite").partitionBy("yyyymm").saveAsTable(f"{bronze}.trips")
    bad = F.lit(False)
    for _, p in purge_rules():
        bad = bad | p
    clean = merged_trips(spark.table(f"{bronze}.trips")).where(~bad)
    layout(clean, TRIPS).write.mode("overwrite").partitionBy("yyyymm").saveAsTable(f"{silver}.trips")
    spark.table(f"{silver}.trips").groupBy("yyyymm").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).write.mode(
        "overwrite"
    ).saveAsTable(f"{gold}.trips_by_month")
    counts = [
        (bronze, "trips", spark.table(f"{bronze}.trips").count()),
        (silver, "trips", spark.table(f"{silver}.trips").count()),
        (gold, "trips_by_month", spark.table(f"{gold}.trips_by_month").count()),
    ]
    return spark.createDataFrame(counts, "layer string, table_name string, rows bigint")


# The first delivery of 202408 holding CSV members, overlaid with the month's
# latest delivery: lines typed as stored (milliseconds kept, coordinates cut
# toward zero to six decimals), latest version per ride and month, then the purge.
REDELIVERY_MERGE_SQL = """
WITH d AS (
  SELECT archive_path, max(landed_at) AS landed_at FROM trip_members
  WHERE archive_name = '202408-tripdata.zip'
    AND member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')
  GROUP BY archive_path),
picked AS (
  (SELECT archive_path FROM d ORDER BY landed_at, archive_path LIMIT 1)
  UNION
  (SELECT archive_path FROM d ORDER BY landed_at DESC, archive_path DESC LIMIT 1)),
typed AS (
  SELECT coalesce(ride_id, '') AS ride_id,
         coalesce(rideable_type, '') AS rideable_type,
         CAST(coalesce(nullif(left(started_at, 23), ''), '1970-01-01 00:00:00') AS TIMESTAMP) AS started_at,
         CAST(coalesce(nullif(left(ended_at, 23), ''), '1970-01-01 00:00:00') AS TIMESTAMP) AS ended_at,
         coalesce(start_station_name, '') AS start_station_name,
         coalesce(start_station_id, '') AS start_station_id,
         coalesce(end_station_name, '') AS end_station_name,
         coalesce(end_station_id, '') AS end_station_id,
         CAST(coalesce(nullif(regexp_extract(start_lat, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS start_lat,
         CAST(coalesce(nullif(regexp_extract(start_lng, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS start_lng,
         CAST(coalesce(nullif(regexp_extract(end_lat, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS end_lat,
         CAST(coalesce(nullif(regexp_extract(end_lng, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS end_lng,
         coalesce(member_casual, '') AS member_casual,
         landed_at AS loaded_at
  FROM trip_rows
  WHERE archive_path IN (SELECT archive_path FROM picked)
    AND member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')),
keyed AS (SELECT *, CAST(year(started_at) * 100 + month(started_at) AS INT) AS yyyymm FROM typed),
merged AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (
    PARTITION BY yyyymm, ride_id
    ORDER BY loaded_at DESC, rideable_type DESC, started_at DESC, ended_at DESC,
             start_station_name DESC, start_station_id DESC, end_station_name DESC,
             end_station_id DESC, start_lat DESC, start_lng DESC, end_lat DESC, end_lng DESC,
             member_casual DESC) = 1)
SELECT * FROM merged WHERE ride_id <> '' AND end_station_id <> ''
"""


def redelivery_merge(spark: SparkSession, folder: str, yyyymm: int = 202408) -> DataFrame:
    """Apply a month's corrected redelivery over its first full delivery, then purge.

    Corrected rides replace older versions; rides left out of the
    redelivery keep their stored row.  Only months present in either
    delivery are rewritten.
    """
    from tidemark.plans.archives import deliveries

    d = deliveries(spark, folder).where((F.col("yyyymm") == yyyymm) & F.col("has_csv")).orderBy("landed_at", "archive_path").collect()
    table = new_trip_table(spark, "redelivery")
    if not d:
        return table.read()
    table.append(delivery_batch(spark, folder, d[0]["archive_path"]))
    batch = delivery_batch(spark, folder, d[-1]["archive_path"]) if len(d) > 1 else None
    merge_and_purge(table, months=table.months(), extra=batch)
    return table.read()
