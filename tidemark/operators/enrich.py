"""Attaching hourly weather to trips.

A trip takes the weather of its start hour at the weather location nearest to
its start point.  Start points are gathered in small squares, of which a city has
few however many trips it has.  Each square finds the locations that can be nearest
to a point in it on a grid: it is joined only to the locations of its own and the
neighbouring cells, and goes on to a coarser grid if they are not near enough.  A
trip is then compared with the locations of its square.  The hourly weather is
joined on location and hour; Spark chooses how.  Trip times are local, weather
times GMT.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import new_workspace

EARTH_KM = 6371.0088
#: Width in degrees of the squares that start points are gathered in, about half a kilometre.
SQUARE = 0.005
#: Cell sizes in degrees, tried in turn.  The last grid has few cells, so any location lies in or beside them.
CELLS = (0.02, 0.2, 2.0, 20.0, 180.0)


def has_point(lat: Column, lng: Column) -> Column:
    """Whether there is a start point; a missing one is stored as (0, 0)."""
    return lat.isNotNull() & lng.isNotNull() & ~((lat == 0) & (lng == 0))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in kilometres."""
    half_lat, half_lng = F.radians(lat2 - lat1) / 2, F.radians(lng2 - lng1) / 2
    a = F.sin(half_lat) * F.sin(half_lat) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lng) * F.sin(half_lng)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cell(degrees: Column, size: float) -> Column:
    return F.floor(degrees.cast("double") / size)


def near_locations(points: DataFrame, locations: DataFrame) -> DataFrame:
    """Per square of start points, the locations that can be the nearest of a point in it: ``px, py, near``.

    ``near`` holds ``location_id, lat, lng``.  A location can only be the nearest somewhere in a square
    if it is at most the square's width further from its centre than the centre's nearest one.
    """
    spark = points.sparkSession
    folder = new_workspace(spark, "nearest")
    squares = points.where(has_point(F.col("lat"), F.col("lng"))).select(_cell(F.col("lng"), SQUARE).alias("px"), _cell(F.col("lat"), SQUARE).alias("py"))
    squares.distinct().write.parquet(f"{folder}/open0")
    places = locations.groupBy(F.col("lat").cast("double").alias("y"), F.col("lng").cast("double").alias("x")).agg(F.min("location_id").alias("location_id"))
    x, y = ((F.col(c) + 0.5) * SQUARE for c in ("px", "py"))
    across = 1.01 * math.sqrt(2) * math.radians(SQUARE) * EARTH_KM
    reach = F.min("km").over(Window.partitionBy("px", "py")) + across
    for level, size in enumerate(CELLS):
        squares = spark.read.parquet(f"{folder}/open{level}")
        if squares.isEmpty():
            break
        # Copies a turn away let cells meet across the date line.
        turned = places.withColumn("gx", F.explode(F.array(F.col("x") - 360, F.col("x"), F.col("x") + 360)))
        around = [F.explode(F.sequence(_cell(F.col(c), size) - 1, _cell(F.col(c), size) + 1)) for c in ("gx", "y")]
        cells = turned.withColumn("cx", around[0]).withColumn("cy", around[1]).drop("gx").distinct()
        met = squares.withColumn("cx", _cell(x, size)).withColumn("cy", _cell(y, size)).join(cells, ["cx", "cy"])
        met = met.withColumn("km", great_circle_km(y, x, F.col("y"), F.col("x"))).withColumn("reach", reach)
        # Any location outside these cells is at least this far away; outside the last ones there is none.
        narrowest = F.cos(F.radians(F.least(F.abs(y) + size, F.lit(90.0))))
        safe = F.lit(size == CELLS[-1]) | (F.col("reach") <= narrowest * (0.98 * math.radians(size) * EARTH_KM))
        near = F.collect_set(F.struct("location_id", F.col("y").alias("lat"), F.col("x").alias("lng"))).alias("near")
        met.where(safe & (F.col("km") <= F.col("reach"))).groupBy("px", "py").agg(near).write.parquet(f"{folder}/found/level={level}")
        found = spark.read.parquet(f"{folder}/found/level={level}")
        squares.join(found, ["px", "py"], "left_anti").write.parquet(f"{folder}/open{level + 1}")
    schema = "px long, py long, near array<struct<location_id:long,lat:double,lng:double>>"
    return spark.read.schema(schema).parquet(f"{folder}/found") if level else spark.createDataFrame([], schema)


def with_nearest_location(trips: DataFrame, locations: DataFrame, lat: str = "start_lat", lng: str = "start_lng") -> DataFrame:
    """Add ``weather_location_id``, null for trips without a start point.

    ``locations`` has ``location_id, lat, lng``.  Distance is along the great circle; ties go to the
    smaller id.  Trips meet the few locations near their square as one list, so no trip is repeated
    and none has to be moved while the squares fit in memory.
    """
    near = near_locations(trips.select(F.col(lat).alias("lat"), F.col(lng).alias("lng")), locations)
    known = has_point(F.col(lat), F.col(lng))
    y, x = F.col(lat).cast("double"), F.col(lng).cast("double")
    located = trips.withColumn("px", F.when(known, _cell(x, SQUARE))).withColumn("py", F.when(known, _cell(y, SQUARE))).join(near, ["px", "py"], "left")
    by_distance = F.transform("near", lambda at: F.struct(great_circle_km(y, x, at["lat"], at["lng"]).alias("km"), at["location_id"].alias("id")))
    nearest = F.when(F.size("near") == 1, F.col("near")[0]["location_id"]).otherwise(F.array_min(by_distance)["id"])
    return located.select(*trips.columns, nearest.alias("weather_location_id"))


def nearest_locations(points: DataFrame, locations: DataFrame) -> DataFrame:
    """The nearest location of every distinct ``lat, lng``: ``lat, lng, location_id``.

    Without locations the result is empty.
    """
    located = with_nearest_location(points.select("lat", "lng").distinct(), locations, "lat", "lng")
    return located.withColumnRenamed("weather_location_id", "location_id").dropna()


def gmt_hour(time: Column, zone: str) -> Column:
    """The GMT hour of a local time; a repeated local hour is the first, a skipped one moves an hour on."""
    return F.date_trunc("hour", F.convert_timezone(F.lit(zone), F.lit("UTC"), time)).cast("timestamp_ntz")


def attach_hourly_weather(
    trips: DataFrame,
    hourly: DataFrame,
    locations: DataFrame,
    time_column: str = "started_at",
    readings: list[str] | tuple[str, ...] = (),
    zone: str = "UTC",
) -> DataFrame:
    """Every trip, left-joined to the weather of its start hour at its nearest location.

    ``hourly`` holds one row per ``(location_id, observation_time)`` in GMT, while trips are timed in
    ``zone``; trips without a start point or
    a matching hour keep null readings.  No trip is dropped or repeated.
    """
    keyed = with_nearest_location(trips, locations)
    keyed = keyed.withColumn("weather_hour", gmt_hour(F.col(time_column), zone))
    cols = list(readings) or [c for c in hourly.columns if c not in ("location_id", "observation_time", "loaded_at", "yyyymm")]
    side = hourly.select(
        F.col("location_id").alias("weather_location_id"),
        F.col("observation_time").alias("weather_hour"),
        *cols,
    )
    return keyed.join(side, ["weather_location_id", "weather_hour"], "left")
