"""How bikes gather at stations over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.maintenance import TRIP_QUALITY_PURGE_SQL
from tidemark.plans.quality import failed_rule, merged_trips
from tidemark.plans.trips import stored_trips

STATION_HOURLY_BALANCE_SQL = f"""
WITH trips AS ({TRIP_QUALITY_PURGE_SQL}),
moves AS (
  SELECT start_station_id AS station_id, started_at AS moved_at, 1 AS departures, 0 AS arrivals FROM trips
  UNION ALL SELECT end_station_id, ended_at, 0, 1 FROM trips),
hours AS (
  SELECT station_id, date_trunc('hour', moved_at) AS hour, sum(departures) AS departures, sum(arrivals) AS arrivals
  FROM moves WHERE station_id <> '' AND moved_at <> TIMESTAMP '1970-01-01' GROUP BY ALL)
SELECT station_id, CAST(hour AS TIMESTAMP) AS hour, CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals,
       CAST(sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY hour) AS BIGINT) AS balance
FROM hours
"""


def station_hourly_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Departures, arrivals and running balance of bikes, per station and local hour with either.

    Trips are merged and purged first.  Moves without a station or a time are left out.  The running
    sum orders one row per station and hour, never trips.
    """
    trips = merged_trips(stored_trips(spark, folder)).where(failed_rule().isNull())
    leave = F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(1).alias("departures"), F.lit(0).alias("arrivals"))
    reach = F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(0).alias("departures"), F.lit(1).alias("arrivals"))
    moves = trips.select(F.explode(F.array(leave, reach)).alias("m")).select("m.*")
    moves = moves.where((F.col("station_id") != "") & (F.col("at") != F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    hour = F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour")
    hours = moves.groupBy("station_id", hour).agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    so_far = F.sum(F.col("arrivals") - F.col("departures")).over(Window.partitionBy("station_id").orderBy("hour"))
    return hours.withColumn("balance", so_far)
