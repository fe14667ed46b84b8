"""Stored trips enriched with the hourly weather of their start hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.enrich import attach_hourly_weather, gmt_hour, has_point, with_nearest_location
from tidemark.plans.quality import failed_rule, merged_trips
from tidemark.plans.trips import stored_trips
from tidemark.plans.weather import weather_documents, weather_history
from tidemark.schemas import WEATHER_READINGS
from tidemark.workspace import new_workspace

#: Trip times are local to this zone; weather times are GMT.
TRIP_ZONE = "America/New_York"


def weather_locations(docs: DataFrame) -> DataFrame:
    """``location_id, lat, lng`` of every location, from its latest document."""
    latest = F.max_by(F.struct("latitude", "longitude"), F.struct("fetched_at", "doc_path")).alias("at")
    known = docs.where("location_id is not null").groupBy("location_id").agg(latest)
    return known.select("location_id", F.col("at.latitude").alias("lat"), F.col("at.longitude").alias("lng")).dropna()


def trips_with_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored trip with the readings of its start hour at the nearest weather location.

    The weather side is the hourly table that replaying every landed
    document would leave (one row per location and hour, latest fetch
    wins inside each document's range); trips whose start hour it does not
    cover keep null readings.
    """
    docs = weather_documents(spark, folder)
    locations = weather_locations(docs)
    hourly = weather_history(docs)
    return attach_hourly_weather(stored_trips(spark, folder), hourly, locations, readings=WEATHER_READINGS, zone=TRIP_ZONE)


def trip_weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored month: trips, trips whose start hour has weather, and their share.

    A trip lacks weather when the backfilled hourly table has no row for its
    start hour at its nearest location -- months before the first document,
    or hours that range replacement left uncovered.  One aggregate over the
    join, combined map-side.
    """
    joined = trips_with_hourly_weather(spark, folder)
    per_month = joined.groupBy("yyyymm").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"),
        F.count("temperature").cast("bigint").alias("n_with_weather"),
    )
    return per_month.withColumn("share_with_weather", F.col("n_with_weather") / F.col("n_trips"))


def hourly_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Rides started per weather location and GMT hour, beside that hour's readings.

    Trips are merged and purged first, and those without a start point left out.  Hours with weather
    but no ride count zero; hours with rides but no weather have null readings.
    """
    docs = weather_documents(spark, folder, "area_weather_docs")
    trips = merged_trips(stored_trips(spark, folder)).where(failed_rule().isNull())
    trips = trips.where(has_point(F.col("start_lat"), F.col("start_lng"))).select("started_at", "start_lat", "start_lng")
    located = with_nearest_location(trips, weather_locations(docs))
    rides = located.groupBy(F.col("weather_location_id").alias("location_id"), gmt_hour(F.col("started_at"), TRIP_ZONE).alias("observation_time")).agg(
        F.count("*").alias("rides")
    )
    hourly = weather_history(docs).select("location_id", "observation_time", *WEATHER_READINGS)
    return hourly.join(rides, ["location_id", "observation_time"], "full").select(
        "location_id", "observation_time", F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"), *WEATHER_READINGS
    )


def hourly_rides_with_weather(spark: SparkSession, folder: str, layer: str = "gold") -> DataFrame:
    """Store :func:`hourly_rides` as a table of the ``layer`` database and return the table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{new_workspace(spark, 'layers')}/{layer}.db'")
    hourly_rides(spark, folder).write.mode("overwrite").saveAsTable(f"{layer}.hourly_rides_with_weather")
    return spark.table(f"{layer}.hourly_rides_with_weather")
