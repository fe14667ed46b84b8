"""Give trips without an end station the station that their end point shows.

Trips whose end station is missing are lost to the quality purge, though many of
them ended beside a station.  Stations are placed from the trips that start at
them; a trip then takes the nearest one within a few metres of where it ended.
The search runs once per distinct end point, on a grid whose cells are as wide as
the search reaches, so each point meets the stations around it only.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.enrich import has_point
from tidemark.operators.tables import MonthTable
from tidemark.plans.maintenance import MERGED_STORE_SQL, stored_copy
from tidemark.plans.quality import RULE_COLUMN, failed_rule, months_to_merge, stage_merge
from tidemark.schemas import TRIPS
from tidemark.workspace import new_workspace

EARTH_M = 6_371_000.0
#: A trip ended at a station if it ended at most this many metres from it.
REACH_M = 150.0
RECOVERED = "recovered_m"

#: Every end point is compared with every station.
RECOVER_END_STATIONS_SQL = MERGED_STORE_SQL + f""",
named AS (
  SELECT start_station_id AS id, start_station_name AS name FROM merged
  WHERE start_station_id <> '' AND NOT (start_lat = 0 AND start_lng = 0) GROUP BY start_station_id, start_station_name
  QUALIFY row_number() OVER (PARTITION BY start_station_id ORDER BY count(*) DESC, start_station_name) = 1),
placed AS (
  SELECT start_station_id AS id, median(CAST(start_lat AS DOUBLE)) AS lat, median(CAST(start_lng AS DOUBLE)) AS lng FROM merged
  WHERE start_station_id <> '' AND NOT (start_lat = 0 AND start_lng = 0) GROUP BY ALL),
measured AS (
  SELECT m.yyyymm, m.ride_id, s.id, named.name,
         2 * {EARTH_M} * asin(sqrt(least(1, sin(radians(s.lat - m.end_lat) / 2) ** 2
           + cos(radians(s.lat)) * cos(radians(m.end_lat)) * sin(radians(s.lng - m.end_lng) / 2) ** 2))) AS metres
  FROM merged m, placed s JOIN named USING (id)
  WHERE m.end_station_id = '' AND NOT (m.end_lat = 0 AND m.end_lng = 0)),
nearest AS (
  SELECT * FROM measured WHERE metres <= {REACH_M}
  QUALIFY row_number() OVER (PARTITION BY yyyymm, ride_id ORDER BY metres, id) = 1)
SELECT m.* REPLACE (coalesce(n.id, m.end_station_id) AS end_station_id, coalesce(n.name, m.end_station_name) AS end_station_name),
       n.metres AS recovered_m
FROM merged m LEFT JOIN nearest n USING (yyyymm, ride_id)
WHERE m.ride_id <> '' AND coalesce(n.id, m.end_station_id) <> ''
"""


def station_places(trips: DataFrame) -> DataFrame:
    """``station_id, name, lat, lng`` of every station that trips with a start point start at.

    A station lies at the median of those points and has their most frequent name, ties to the
    smaller.
    """
    starts = trips.where((F.col("start_station_id") != "") & has_point(F.col("start_lat"), F.col("start_lng")))
    return starts.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.mode("start_station_name", True).alias("name"),
        F.median(F.col("start_lat").cast("double")).alias("lat"),
        F.median(F.col("start_lng").cast("double")).alias("lng"),
    )


def _metres(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    lat, lng = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lng2 - lng1) / 2)
    a = lat * lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lng * lng
    return 2 * EARTH_M * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def stations_within(points: DataFrame, stations: DataFrame, reach_m: float = REACH_M) -> DataFrame:
    """The nearest station at most ``reach_m`` metres from every distinct ``lat, lng``, ties to the smaller id.

    Returns ``lat, lng`` and ``station``, a struct of ``metres, station_id, name``; points without a
    station in reach are left out.
    """
    height = math.degrees(reach_m / EARTH_M) * 1.001
    half = math.sin(min(reach_m / EARTH_M, math.pi) / 2)

    def column(lng: Column, band: Column) -> Column:
        """Cells of a band are as wide as the reach is at its neighbours' edge nearest to a pole."""
        edge = F.least(F.greatest(F.abs(band - 1), F.abs(band + 2)) * height, F.lit(90.0))
        width = F.degrees(2 * F.asin(F.least(half / F.greatest(F.cos(F.radians(edge)), F.lit(1e-12)), F.lit(1.0)))) * 1.001
        return F.floor(lng / width)

    y, x = F.col("lat").cast("double"), F.col("lng").cast("double")
    ends = points.select("lat", "lng").distinct().withColumn("band", F.floor(y / height))
    ends = ends.withColumn("cell", column(x, F.col("band")))
    band = F.floor(F.col("s_lat") / height)
    # Copies a turn away let cells meet across the date line.
    turns = F.explode(F.array(*(F.col("s_lng") + turn for turn in (-360, 0, 360))))
    around = stations.select("station_id", "name", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    around = around.withColumn("band", F.explode(F.sequence(band - 1, band + 1))).withColumn("turned", turns)
    cell = column(F.col("turned"), F.col("band"))
    around = around.withColumn("cell", F.explode(F.sequence(cell - 1, cell + 1)))
    near = ends.join(around, ["band", "cell"]).withColumn("metres", _metres(y, x, F.col("s_lat"), F.col("s_lng")))
    near = near.where(F.col("metres") <= reach_m)
    return near.groupBy("lat", "lng").agg(F.min(F.struct("metres", "station_id", "name")).alias("station"))


def recover_and_purge(table: MonthTable, reach_m: float = REACH_M) -> tuple[MonthTable, dict]:
    """Merge versions, recover end stations, then purge; only months that change are rewritten.

    The stored table gets a column ``recovered_m``: the distance to the station found, null for all
    other trips.  Returns the table with that column, and the numbers of trips ``recovered`` and
    ``dropped``.
    """
    spark = table.spark
    months = months_to_merge(table)
    if RECOVERED not in table.read().columns:
        spark.sql(f"ALTER TABLE {table.name} ADD COLUMNS ({RECOVERED} double)")
    fields = [f for f in table.spec.schema.fields if f.name not in (RECOVERED, table.spec.partition)]
    partition = table.spec.schema[table.spec.partition]
    table = MonthTable(spark, table.name, replace(table.spec, schema=T.StructType([*fields, T.StructField(RECOVERED, T.DoubleType()), partition])))
    if not months:
        return table, {"recovered": 0, "dropped": 0}

    stage = f"{table.name}_recovery"
    stage_merge(table, months, stage)
    merged = spark.table(stage).drop(RULE_COLUMN)
    # All other months hold one sound version per trip already.
    sound = table.read().where(~F.col(table.spec.partition).isin(months))
    places = station_places(sound.unionByName(merged))
    has_end = has_point(F.col("end_lat"), F.col("end_lng"))
    lost = merged.where((F.col("end_station_id") == "") & has_end).select(F.col("end_lat").alias("lat"), F.col("end_lng").alias("lng"))
    path = new_workspace(spark, "recovery")
    stations_within(lost, places, reach_m).write.parquet(path)

    found = spark.read.parquet(path).withColumnsRenamed({"lat": "end_lat", "lng": "end_lng"})
    station = F.when(F.col("end_station_id") == "", F.col("station"))
    trips = merged.join(found, ["end_lat", "end_lng"], "left").withColumn("station", station)
    trips = trips.withColumns(
        {
            "end_station_id": F.coalesce("station.station_id", "end_station_id"),
            "end_station_name": F.coalesce("station.name", "end_station_name"),
            RECOVERED: F.coalesce("station.metres", RECOVERED),
        }
    ).drop("station")
    failed = failed_rule().isNotNull()
    counts = trips.agg(
        F.count_if(~failed & F.col(RECOVERED).isNotNull()).alias("recovered"), F.count_if(failed).alias("dropped")
    ).first()
    table.rewrite_months(trips.where(~failed), months)
    spark.sql(f"DROP TABLE {stage}")
    return table, counts.asDict()


def recover_end_stations(spark: SparkSession, folder: str, reach_m: float = REACH_M) -> DataFrame:
    """The stored trips after recovery and purge, with the metres to each recovered end station.

    The numbers of recovered and of dropped trips are stored beside the table.
    """
    table, counts = recover_and_purge(stored_copy(spark, folder, "recover"), reach_m)
    report = spark.createDataFrame([(counts["recovered"], counts["dropped"])], "recovered bigint, dropped bigint")
    report.write.mode("overwrite").saveAsTable(f"{table.name}_recovery_report")
    return table.read().select(*TRIPS.columns, RECOVERED)
