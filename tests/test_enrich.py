"""Trips joined to hourly weather, against a brute-force nearest-point lookup."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from tidemark.operators.enrich import attach_hourly_weather, near_locations, nearest_locations

LOCATIONS = [(1, 40.70, -74.00), (2, 40.80, -73.90), (3, 40.72, -74.05)]


def _km(lat1, lng1, lat2, lng2):
    a, b, c, d = map(math.radians, (lat1, lng1, lat2, lng2))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return math.asin(math.sqrt(min(1.0, h)))


def _located(spark, rows):
    return spark.createDataFrame(rows, "location_id long, lat double, lng double")


def test_nearest_location_matches_brute_force_among_many(spark):
    """More than 10,000 made-up locations; points beside, between and far from them, and none at all."""
    grid = [(i * 120 + j, 40 + i * 0.01, -75 + j * 0.013) for i in range(100) for j in range(120)]
    places = grid + [(90001, 10.0, 179.95), (90002, -60.0, 20.0), (90003, 10.0, 179.95)]
    pts = [(40.3 + i * 0.0171, -74.2 + i * 0.0093) for i in range(30)] + [(10.0, -179.99), (-89.0, 3.0), (5.0, -30.0), (0.0, 12.0)]
    df = spark.createDataFrame([(Decimal(f"{a:.6f}"), Decimal(f"{b:.6f}")) for a, b in pts] + [(None, None), (Decimal(0), Decimal(0))], "lat decimal(9,6), lng decimal(9,6)")
    got = {(float(r["lat"]), float(r["lng"])): r["location_id"] for r in nearest_locations(df, _located(spark, places)).collect()}
    want = {(round(a, 6), round(b, 6)): min(places, key=lambda p: (_km(round(a, 6), round(b, 6), p[1], p[2]), p[0]))[0] for a, b in pts}
    assert got == want


def test_points_of_a_square_share_a_short_list_of_locations(spark):
    """Made-up city: 400 locations 5 km apart and 2,000 points in four squares; points don't meet all locations."""
    places = [(i, 40 + i // 20 * 0.05, -75 + i % 20 * 0.06) for i in range(400)]
    points = spark.range(2000).selectExpr("40.5001 + id % 2 * 0.1 + id * 0.000002 AS lat", "-74.4999 + id % 4 div 2 * 0.1 + id * 0.000002 AS lng")
    lists = [r["near"] for r in near_locations(points, _located(spark, places)).collect()]
    assert len(lists) == 4
    assert all(1 <= len(near) <= 4 for near in lists)


def test_every_trip_kept_once_with_its_start_hour(spark):
    trips = spark.createDataFrame(
        [
            ("t1", dt.datetime(2025, 1, 1, 8, 59, 59), Decimal("40.700100"), Decimal("-74.000100")),
            ("t2", dt.datetime(2025, 1, 1, 9, 0, 0), Decimal("40.800000"), Decimal("-73.900000")),
            ("t3", dt.datetime(2025, 1, 2, 9, 0, 0), Decimal("40.700000"), Decimal("-74.000000")),
            ("t3", dt.datetime(2025, 1, 2, 9, 0, 0), Decimal("40.700000"), Decimal("-74.000000")),
            ("t4", dt.datetime(2025, 1, 1, 8, 30, 0), None, None),
            ("t5", dt.datetime(2025, 1, 1, 8, 30, 0), Decimal(0), Decimal(0)),
        ],
        "ride_id string, started_at timestamp_ntz, start_lat decimal(9,6), start_lng decimal(9,6)",
    )
    hourly = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 1, 1, 8), 1.5),
            (1, dt.datetime(2025, 1, 1, 9), 2.5),
            (2, dt.datetime(2025, 1, 1, 9), 9.5),
        ],
        "location_id long, observation_time timestamp_ntz, temperature float",
    )
    got = sorted(
        (r["ride_id"], r["weather_location_id"], r["temperature"])
        for r in attach_hourly_weather(trips, hourly, _located(spark, LOCATIONS), readings=["temperature"]).collect()
    )
    assert got == [("t1", 1, 1.5), ("t2", 2, 9.5), ("t3", 1, None), ("t3", 1, None), ("t4", None, None), ("t5", None, None)]


def test_weather_is_that_of_the_gmt_hour(spark):
    """New York is four hours behind GMT in summer and five in winter; swapped coordinates find the nearest place too."""
    lat, lng = Decimal("40.700000"), Decimal("-74.000000")
    trips = spark.createDataFrame(
        [
            ("summer", dt.datetime(2025, 7, 1, 22, 30), lat, lng),
            ("winter", dt.datetime(2025, 1, 1, 22, 30), lat, lng),
            ("swapped", dt.datetime(2025, 1, 1, 22, 30), lng, lat),
        ],
        "ride_id string, started_at timestamp_ntz, start_lat decimal(9,6), start_lng decimal(9,6)",
    )
    hours = [dt.datetime(2025, 7, 2, 2), dt.datetime(2025, 1, 2, 3), dt.datetime(2025, 7, 1, 22), dt.datetime(2025, 1, 1, 22)]
    hourly = spark.createDataFrame([(k, h, float(i)) for k in (1, 2, 3) for i, h in enumerate(hours)], "location_id long, observation_time timestamp_ntz, temperature float")
    joined = attach_hourly_weather(trips, hourly, _located(spark, LOCATIONS), readings=["temperature"], zone="America/New_York")
    nearest = min(LOCATIONS, key=lambda p: (_km(-74, 40.7, p[1], p[2]), p[0]))[0]
    got = {r["ride_id"]: (r["weather_location_id"], r["temperature"]) for r in joined.collect()}
    assert got == {"summer": (1, 0.0), "winter": (1, 1.0), "swapped": (nearest, 1.0)}


def test_weather_coverage_matches_brute_force(spark, data_dir):
    """Trips per month whose start hour has a backfilled weather row at the nearest location."""
    import glob
    import os

    import duckdb

    from tidemark.plans.trip_weather import trip_weather_coverage
    from tidemark.plans.weather import WEATHER_BACKFILL_SQL

    folder = os.path.join(data_dir, "sf0.1")
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE TABLE hourly AS {WEATHER_BACKFILL_SQL}")
    con.execute("CREATE TABLE locs AS SELECT DISTINCT location_id, latitude, longitude FROM weather_docs")
    want = con.execute(
        """
        WITH keyed AS (
          SELECT t.yyyymm, date_trunc('hour', t.started_at AT TIME ZONE 'America/New_York' AT TIME ZONE 'UTC') AS hour,
                 (SELECT l.location_id FROM locs l
                  ORDER BY ((l.longitude - CAST(t.start_lng AS DOUBLE))
                              * cos(radians((l.latitude + CAST(t.start_lat AS DOUBLE)) / 2))) ** 2
                           + (l.latitude - CAST(t.start_lat AS DOUBLE)) ** 2,
                           l.location_id
                  LIMIT 1) AS loc
          FROM trip_store t)
        SELECT k.yyyymm, count(*), count(h.location_id)
        FROM keyed k LEFT JOIN hourly h ON h.location_id = k.loc AND h.observation_time = k.hour
        GROUP BY k.yyyymm
        """
    ).fetchall()
    got = {r["yyyymm"]: (r["n_trips"], r["n_with_weather"]) for r in trip_weather_coverage(spark, folder).collect()}
    assert got == {m: (n, w) for m, n, w in want}
    assert sum(w for _, _, w in want) > 0
