"""Trip queries over the landed lines and the stored trip table.

Each public function of ``(spark, folder)`` reads the landed tables from
``folder`` and returns a lazy DataFrame; the operators it calls live in
``tidemark.operators`` and ``tidemark.functions``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import archive_month, micros_since_epoch, month_key_from_text, month_range
from tidemark.functions.predicates import is_missing
from tidemark.operators.conform import (
    align_trip_columns,
    fill_trip_defaults,
    stamp_load_time,
    trip_line_failures,
    trip_member_lines,
    type_trips,
)
from tidemark.operators.counts import labelled_row_count, month_row_counts, rule_counts, trip_violation_rules
from tidemark.operators.filters import month_filter, time_range_filter
from tidemark.operators.versions import latest_version, pending_versions
from tidemark.schemas import TRIP_STORED_SCHEMA, TRIPS
from tidemark.sources.tables import read_input


def stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The stored trip table snapshot, bound to the stored schema by name."""
    df = read_input(spark, folder, "trip_store")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TRIP_STORED_SCHEMA.fields])


def landed_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines of trip CSV members only (``.csv``, not ``__MACOSX/``)."""
    return trip_member_lines(read_input(spark, folder, "trip_rows"))


# -- the headline question -------------------------------------------------

CLEAN_TRIPS_BY_MONTH_SQL = """
WITH lines AS (
  SELECT CAST(substr(coalesce(nullif(started_at, ''), '1970-01'), 1, 4) AS INT) * 100
           + CAST(substr(coalesce(nullif(started_at, ''), '1970-01'), 6, 2) AS INT) AS yyyymm,
         coalesce(ride_id, '') AS ride_id, end_station_id, landed_at
  FROM trip_rows
  WHERE member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')),
latest AS (
  SELECT yyyymm, ride_id,
         max_by(coalesce(end_station_id, '') <> '', landed_at) AS has_end
  FROM (SELECT yyyymm, ride_id, end_station_id, landed_at,
               max(landed_at) OVER (PARTITION BY yyyymm, ride_id) AS top
        FROM lines) WHERE landed_at = top
  GROUP BY yyyymm, ride_id)
SELECT CAST(yyyymm AS INT) AS yyyymm, CAST(count(*) AS BIGINT) AS n_rows
FROM latest WHERE ride_id <> '' AND has_end GROUP BY yyyymm
"""


def clean_trips_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How many valid trips each month holds after every delivery.

    Later deliveries replace earlier versions of a ride within its month
    (late rides count in the month they started); rides without an id or
    end station are then dropped.  One aggregate merges the versions and a
    second counts per month, both with map-side partial aggregation.

    The newest version is found with ``max`` over one ``bigint``: the landing
    time in microseconds, doubled, plus 1 when the line has an end station.
    The greatest landing time wins and, among lines landed together, one
    with an end station; a fixed-width buffer keeps both aggregates
    hash-based instead of sorting every line.
    """
    lines = landed_trip_lines(spark, folder).select(
        month_key_from_text("started_at").alias("yyyymm"),
        F.coalesce(F.col("ride_id"), F.lit("")).alias("ride_id"),
        (micros_since_epoch("landed_at") * 2 + (~is_missing("end_station_id")).cast("long")).alias("version"),
    )
    latest = lines.groupBy("yyyymm", "ride_id").agg(F.max("version").alias("version"))
    valid = latest.where((F.col("ride_id") != "") & (F.col("version") % 2 == 1))
    return valid.groupBy("yyyymm").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


# -- typing and defaults ---------------------------------------------------


# Landed trip CSV lines with the stored types.  Times are cut by shortening
# the text to {cut} characters (23 keeps milliseconds, 19 whole seconds);
# coordinates are cut toward zero by keeping six digits after the point.
_TYPED_TRIPS_SQL = """
WITH typed AS (
  SELECT archive_path, member,
         coalesce(ride_id, '') AS ride_id,
         coalesce(rideable_type, '') AS rideable_type,
         CAST(coalesce(nullif(left(started_at, {cut}), ''), '1970-01-01 00:00:00') AS TIMESTAMP) AS started_at,
         CAST(coalesce(nullif(left(ended_at, {cut}), ''), '1970-01-01 00:00:00') AS TIMESTAMP) AS ended_at,
         coalesce(start_station_name, '') AS start_station_name,
         coalesce(start_station_id, '') AS start_station_id,
         coalesce(end_station_name, '') AS end_station_name,
         coalesce(end_station_id, '') AS end_station_id,
         CAST(coalesce(nullif(regexp_extract(start_lat, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS start_lat,
         CAST(coalesce(nullif(regexp_extract(start_lng, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS start_lng,
         CAST(coalesce(nullif(regexp_extract(end_lat, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS end_lat,
         CAST(coalesce(nullif(regexp_extract(end_lng, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS end_lng,
         coalesce(member_casual, '') AS member_casual
  FROM trip_rows
  WHERE member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/'))
SELECT *, CAST(year(started_at) * 100 + month(started_at) AS INT) AS yyyymm FROM typed
"""

TYPED_TRIPS_MILLIS_SQL = _TYPED_TRIPS_SQL.replace("{cut}", "23")
TYPED_TRIPS_SECONDS_SQL = _TYPED_TRIPS_SQL.replace("{cut}", "19")

FILL_DEFAULTS_SQL = """
SELECT archive_path, member,
       coalesce(ride_id, '') AS ride_id,
       coalesce(rideable_type, '') AS rideable_type,
       coalesce(nullif(started_at, ''), '1970-01-01 00:00:00') AS started_at,
       coalesce(nullif(ended_at, ''), '1970-01-01 00:00:00') AS ended_at,
       coalesce(start_station_name, '') AS start_station_name,
       coalesce(start_station_id, '') AS start_station_id,
       coalesce(end_station_name, '') AS end_station_name,
       coalesce(end_station_id, '') AS end_station_id,
       coalesce(nullif(start_lat, ''), '0') AS start_lat,
       coalesce(nullif(start_lng, ''), '0') AS start_lng,
       coalesce(nullif(end_lat, ''), '0') AS end_lat,
       coalesce(nullif(end_lng, ''), '0') AS end_lng,
       coalesce(member_casual, '') AS member_casual
FROM trip_rows
WHERE member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')
"""


def typed_trips_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines cast to the stored types, times cut to milliseconds."""
    return type_trips(landed_trip_lines(spark, folder), "millisecond", keep=["archive_path", "member"])


def typed_trips_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines cast as the manual load does: times cut to whole seconds."""
    return type_trips(landed_trip_lines(spark, folder), "second", keep=["archive_path", "member"])


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines as text with missing values replaced by the stored defaults."""
    lines = align_trip_columns(landed_trip_lines(spark, folder), keep=["archive_path", "member"])
    return fill_trip_defaults(lines)


def first_archive_path(spark: SparkSession, folder: str) -> str:
    """The earliest landed delivery that holds trip CSV members (a default batch)."""
    row = (
        trip_member_lines(read_input(spark, folder, "trip_members"))
        .groupBy("archive_path")
        .agg(F.min("landed_at").alias("landed_at"))
        .orderBy("landed_at", "archive_path")
        .first()
    )
    return row["archive_path"]


def stamp_load_time_batch(
    spark: SparkSession, folder: str, archive_path: str | None = None, stamp: _dt.datetime | None = None
) -> DataFrame:
    """One delivery's lines as text plus one ``loaded_at`` stamp for the whole batch."""
    path = archive_path or first_archive_path(spark, folder)
    lines = landed_trip_lines(spark, folder).where(F.col("archive_path") == path)
    return stamp_load_time(align_trip_columns(lines, keep=["member"]), stamp)


# A line fails per column whose non-empty value does not type: a time that is
# not a valid 'yyyy-MM-dd HH:mm:ss' with an optional 1-9 digit fraction, or a
# coordinate that is not a plain decimal or, cut to six decimals, is 1000 or more.
TRIP_BATCH_VALIDATION_SQL = """
WITH lines AS (
  SELECT * FROM trip_rows WHERE member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')),
vals AS (
  SELECT archive_path, member, ride_id, 'started_at' AS "column", started_at AS value, 'time' AS kind FROM lines
  UNION ALL SELECT archive_path, member, ride_id, 'ended_at', ended_at, 'time' FROM lines
  UNION ALL SELECT archive_path, member, ride_id, 'start_lat', start_lat, 'coord' FROM lines
  UNION ALL SELECT archive_path, member, ride_id, 'start_lng', start_lng, 'coord' FROM lines
  UNION ALL SELECT archive_path, member, ride_id, 'end_lat', end_lat, 'coord' FROM lines
  UNION ALL SELECT archive_path, member, ride_id, 'end_lng', end_lng, 'coord' FROM lines)
SELECT archive_path, member, ride_id, "column", value FROM vals
WHERE coalesce(value, '') <> ''
  AND CASE kind
        WHEN 'time' THEN NOT regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?')
                         OR try_cast(left(value, 23) AS TIMESTAMP) IS NULL
        ELSE NOT regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             OR abs(try_cast(regexp_extract(value, '^[+-]?[0-9]*([.][0-9]{0,6})?') AS DECIMAL(38,6))) >= 1000
             OR try_cast(regexp_extract(value, '^[+-]?[0-9]*([.][0-9]{0,6})?') AS DECIMAL(38,6)) IS NULL
      END
"""


def trip_batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every failing value of the landed lines, one row per line and column."""
    return trip_line_failures(landed_trip_lines(spark, folder))


# -- stored-table reads ----------------------------------------------------


MONTH_FILTER_SQL = "SELECT * FROM trip_store WHERE yyyymm = 202311"

TIME_RANGE_FILTER_SQL = """
SELECT * FROM trip_store
WHERE started_at BETWEEN TIMESTAMP '2023-09-30 00:00:00' AND TIMESTAMP '2023-11-01 00:00:00'
"""


def month_filter_query(spark: SparkSession, folder: str, yyyymm: int = 202311) -> DataFrame:
    """Stored trips of one month, read from that month only."""
    return month_filter(stored_trips(spark, folder), yyyymm)


def time_range_query(
    spark: SparkSession,
    folder: str,
    lo: _dt.datetime = _dt.datetime(2023, 9, 30),
    hi: _dt.datetime = _dt.datetime(2023, 11, 1),
) -> DataFrame:
    """Stored trips starting in the closed range ``[lo, hi]``."""
    return time_range_filter(stored_trips(spark, folder), lo, hi)


MONTH_ROW_COUNTS_SQL = """
WITH months AS (
  SELECT CAST((2023 + (i + 4) // 12) * 100 + (i + 4) % 12 + 1 AS INT) AS yyyymm FROM range(12) AS r(i))
SELECT m.yyyymm, CAST(count(s.yyyymm) AS BIGINT) AS n_rows
FROM months m LEFT JOIN trip_store s ON s.yyyymm = m.yyyymm
GROUP BY m.yyyymm
"""


def month_row_counts_query(spark: SparkSession, folder: str, months: Iterable[int] | None = None) -> DataFrame:
    """Stored rows per listed month (default 202305 to 202404), zero where absent."""
    months = list(months) if months is not None else month_range(202305, 202404)
    return month_row_counts(stored_trips(spark, folder), months)


TABLE_ROW_COUNT_SQL = """
SELECT 'raw_trips' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM trip_store
"""


def table_row_count(spark: SparkSession, folder: str, label: str = "raw_trips") -> DataFrame:
    """The stored table's label and row count, one row even when empty."""
    return labelled_row_count(stored_trips(spark, folder), label)


VIOLATION_COUNTS_SQL = """
SELECT * FROM (VALUES
  ('ride_id_null', (SELECT count(*) FROM trip_store WHERE ride_id IS NULL)),
  ('ride_id_missing', (SELECT count(*) FROM trip_store WHERE coalesce(ride_id, '') = '')),
  ('end_station_null', (SELECT count(*) FROM trip_store WHERE end_station_id IS NULL)),
  ('end_station_missing', (SELECT count(*) FROM trip_store WHERE coalesce(end_station_id, '') = ''))
) AS t(rule, n_rows)
"""


def violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each quality rule over the unmerged stored table, in one pass."""
    return rule_counts(stored_trips(spark, folder), trip_violation_rules())


LATEST_TRIP_VERSION_SQL = """
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
       loaded_at, yyyymm
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY yyyymm, ride_id
    ORDER BY loaded_at DESC NULLS LAST, rideable_type DESC NULLS LAST, started_at DESC NULLS LAST,
             ended_at DESC NULLS LAST, start_station_name DESC NULLS LAST, start_station_id DESC NULLS LAST,
             end_station_name DESC NULLS LAST, end_station_id DESC NULLS LAST, start_lat DESC NULLS LAST,
             start_lng DESC NULLS LAST, end_lat DESC NULLS LAST, end_lng DESC NULLS LAST,
             member_casual DESC NULLS LAST) AS rn
  FROM trip_store)
WHERE rn = 1
"""


def latest_trip_version(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (month, ride id): the most recently loaded version."""
    return latest_version(stored_trips(spark, folder), TRIPS.merge_key, "loaded_at", order=[c for c in TRIPS.columns if c != "loaded_at"])


PENDING_VERSIONS_BY_MONTH_SQL = """
WITH rows_ AS (
  SELECT yyyymm, ride_id, loaded_at, count(*) AS copies
  FROM trip_store
  GROUP BY ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
           end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
           loaded_at, yyyymm),
per_version AS (
  SELECT yyyymm, ride_id, loaded_at, sum(copies) AS n, sum(copies - 1) AS rep, count(*) AS variants
  FROM rows_ GROUP BY yyyymm, ride_id, loaded_at),
per_key AS (
  SELECT yyyymm, ride_id, sum(n) AS n, sum(rep) AS rep, arg_max(variants, loaded_at) AS top_variants
  FROM per_version GROUP BY yyyymm, ride_id)
SELECT CAST(yyyymm AS INT) AS yyyymm, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS n_redundant, CAST(sum(rep) AS BIGINT) AS n_repeats,
       CAST(count(*) FILTER (WHERE top_variants >= 2) AS BIGINT) AS n_tied_keys
FROM per_key GROUP BY yyyymm
"""


def pending_versions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored month, how many rows a merge would remove and why."""
    return pending_versions(stored_trips(spark, folder))


CROSS_MONTH_RIDE_IDS_SQL = """
SELECT ride_id, list(yyyymm ORDER BY yyyymm) AS months, CAST(sum(n) AS BIGINT) AS n_rows
FROM (SELECT ride_id, yyyymm, count(*) AS n FROM trip_store WHERE ride_id <> '' GROUP BY ride_id, yyyymm)
GROUP BY ride_id HAVING count(*) >= 2
"""


def cross_month_ride_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ride ids stored under two or more months, which a per-month merge keeps twice.

    Rows are first reduced to one per (ride_id, yyyymm) so the per-ride
    aggregate sees at most one row per month.
    """
    per_month = (
        stored_trips(spark, folder)
        .where(F.col("ride_id") != "")
        .groupBy("ride_id", "yyyymm")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_ride = per_month.groupBy("ride_id").agg(
        F.sort_array(F.collect_list("yyyymm")).alias("months"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )
    return per_ride.where(F.size("months") >= 2)


ARCHIVE_MONTH_ROUTING_SQL = """
WITH lines AS (
  SELECT archive_path,
         CAST(substr(coalesce(nullif(started_at, ''), '1970-01'), 1, 4) AS INT) * 100
           + CAST(substr(coalesce(nullif(started_at, ''), '1970-01'), 6, 2) AS INT) AS yyyymm,
         CAST(substr(regexp_extract(archive_path, '([^/]*)$', 1), 1, 6) AS INT) AS archive_month
  FROM trip_rows
  WHERE member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/'))
SELECT archive_path, CAST(yyyymm AS INT) AS yyyymm, archive_month, CAST(count(*) AS BIGINT) AS n_rows,
       yyyymm < archive_month AS is_late
FROM lines GROUP BY archive_path, yyyymm, archive_month
"""


def archive_month_routing(spark: SparkSession, folder: str) -> DataFrame:
    """How each archive's lines spread over month partitions; late rides are flagged."""
    lines = landed_trip_lines(spark, folder).select(
        "archive_path", month_key_from_text("started_at").alias("yyyymm")
    )
    counts = lines.groupBy("archive_path", "yyyymm").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return counts.select(
        "archive_path",
        "yyyymm",
        archive_month("archive_path").alias("archive_month"),
        "n_rows",
        (F.col("yyyymm") < archive_month("archive_path")).alias("is_late"),
    )


def approx_rides_per_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty ride ids per month over all landed lines (HyperLogLog++).

    With ``rsd = 0.01`` the relative standard error is 1%, so a 5% error
    bound holds far beyond two standard deviations; the sketch is merged
    map-side, so no ride id list is ever shuffled.
    """
    lines = landed_trip_lines(spark, folder).where(~is_missing("ride_id"))
    return lines.groupBy(month_key_from_text("started_at").alias("yyyymm")).agg(
        F.approx_count_distinct("ride_id", rsd).cast("bigint").alias("approx_rides")
    )


UNION_MEMBERS_BY_NAME_SQL = """
WITH first_delivery AS (
  SELECT archive_path FROM trip_members
  WHERE member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')
  GROUP BY archive_path ORDER BY min(landed_at), archive_path LIMIT 1)
SELECT member, ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
FROM trip_rows
WHERE archive_path = (SELECT archive_path FROM first_delivery)
  AND member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')
"""


def union_members_by_name(spark: SparkSession, folder: str, archive_path: str | None = None) -> DataFrame:
    """One delivery's CSV members stacked by column name, repeats kept."""
    path = archive_path or first_archive_path(spark, folder)
    lines = landed_trip_lines(spark, folder).where(F.col("archive_path") == path)
    return align_trip_columns(lines, keep=["member"])

