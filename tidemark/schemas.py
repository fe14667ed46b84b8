"""Table specs and schemas of the trip and weather tables.

A :class:`TableSpec` names what the generic operators need to know about a
stored table: its columns in order, the key, the version column, the time
column and the month partition column.  Trips and weather are two specs, so
merging, purging and range replacement run unchanged on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The thirteen columns of a trip line, in the stored table's order.
TRIP_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]

TRIP_TEXT_COLUMNS = [
    "ride_id",
    "rideable_type",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "member_casual",
]
TRIP_TIME_COLUMNS = ["started_at", "ended_at"]
TRIP_COORD_COLUMNS = ["start_lat", "start_lng", "end_lat", "end_lng"]

COORD_TYPE = T.DecimalType(9, 6)


def _trip_field(name: str) -> T.StructField:
    if name in TRIP_TIME_COLUMNS:
        return T.StructField(name, T.TimestampNTZType())
    if name in TRIP_COORD_COLUMNS:
        return T.StructField(name, COORD_TYPE)
    return T.StructField(name, T.StringType())


# Text form of a trip line: every column a string, as landed.
TRIP_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRIP_COLUMNS])

# The stored trip table: typed columns, the version stamp and the month key.
TRIP_STORED_SCHEMA = T.StructType(
    [_trip_field(c) for c in TRIP_COLUMNS]
    + [
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("yyyymm", T.IntegerType()),
    ]
)

# Measures of an hourly weather document: (field in the document, stored column).
WEATHER_MEASURES = [
    ("temperature_2m", "temperature"),
    ("apparent_temperature", "apparent_temperature"),
    ("relative_humidity_2m", "relative_humidity_2m"),
    ("precipitation_probability", "precipitation_probability"),
    ("precipitation", "precipitation_mm"),
    ("cloud_cover", "cloud_coverage"),
    ("uv_index", "uv_index"),
    ("wind_speed_10m", "wind_speed_10m"),
    ("wind_direction_10m", "wind_direction_deg"),
]
WEATHER_READINGS = [stored for _, stored in WEATHER_MEASURES]

HOURLY_SCHEMA = T.StructType(
    [T.StructField("time", T.ArrayType(T.StringType()))]
    + [T.StructField(src, T.ArrayType(T.DoubleType())) for src, _ in WEATHER_MEASURES]
)

# A landed hourly-forecast document.
WEATHER_DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_path", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("hourly", HOURLY_SCHEMA),
    ]
)

# The stored weather table, one row per location and hour.
WEATHER_STORED_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("observation_time", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.FloatType()) for c in WEATHER_READINGS]
    + [
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("yyyymm", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """What the generic table operators need to know about a stored table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    version: str = "loaded_at"
    time_column: str = ""
    partition: str = "yyyymm"
    sort_key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def merge_key(self) -> list[str]:
        """Versions collapse per month and key: the same key in two months stays twice."""
        return [self.partition, *[k for k in self.key if k != self.partition]]


TRIPS = TableSpec(
    name="raw_trips",
    schema=TRIP_STORED_SCHEMA,
    key=("ride_id",),
    time_column="started_at",
    sort_key=("ride_id", "loaded_at"),
)

WEATHER = TableSpec(
    name="raw_weather",
    schema=WEATHER_STORED_SCHEMA,
    key=("location_id", "observation_time"),
    time_column="observation_time",
    sort_key=("location_id", "observation_time"),
)
