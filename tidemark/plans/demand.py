"""Forecast of the rides of every weather location and hour of a month.

The starting point is the mean of the same location and hour of the day.  A
regression scales that mean by what the days before showed: weather, weekends and
how busy the last month was.  How far its correction is trusted is measured on the
last month before the forecast, which the regression for that purpose never saw.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.trip_weather import hourly_rides
from tidemark.workspace import new_workspace

#: Readings that scale the demand of an hour.
READINGS = ("temperature", "apparent_temperature", "relative_humidity_2m", "precipitation_mm", "wind_speed_10m")
FEATURES = ("usual", "busy", "weekend", *READINGS)
_KEY = ("location_id", "observation_time")


def _month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def _features(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``rows`` with the usual rides of their location and hour, and that number scaled by each influence.

    Everything is learned from ``history``: usual rides, how busy each month was, and the mean and
    spread of every reading.  A missing reading counts as average.
    """
    usual = history.groupBy("location_id", F.hour("observation_time").alias("hour")).agg(F.avg("rides").alias("usual"))
    overall = history.agg(
        F.avg("rides").alias("mean"),
        *(F.avg(c).alias(f"{c}_mean") for c in READINGS),
        *(F.stddev_pop(c).alias(f"{c}_spread") for c in READINGS),
    )
    # A row per month: how busy the one before it was.
    months = history.groupBy((_month(F.col("observation_time")) + 1).alias("month")).agg(F.avg("rides").alias("before"))
    keyed = rows.withColumns({"hour": F.hour("observation_time"), "month": _month(F.col("observation_time"))})
    joined = keyed.join(F.broadcast(months), "month", "left").join(usual, ["location_id", "hour"], "left").join(F.broadcast(overall))
    base = F.coalesce("usual", F.lit(0.0))

    def scaled(reading: str) -> Column:
        value = F.when(F.isnan(reading), None).otherwise(F.col(reading)) - F.col(f"{reading}_mean")
        return base * F.coalesce(F.try_divide(value, F.col(f"{reading}_spread")), F.lit(0.0))

    return joined.select(
        *_KEY,
        F.col("rides").cast("double").alias("rides"),
        base.alias("usual"),
        (base * F.coalesce(F.try_divide(F.col("before"), F.col("mean")) - 1, F.lit(0.0))).alias("busy"),
        F.when(F.dayofweek("observation_time").isin(1, 7), base).otherwise(0.0).alias("weekend"),
        *(scaled(c).alias(c) for c in READINGS),
    )


def _regression(history: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``usual`` rides and the ``predicted`` ones, learned from ``history``."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    fit = LinearRegression(labelCol="rides", predictionCol="predicted", fitIntercept=False, regParam=0.01, solver="normal")
    model = fit.fit(vectors.transform(_features(history, history)))
    predicted = model.transform(vectors.transform(_features(rows, history)))
    return predicted.select(*_KEY, "rides", "usual", F.greatest("predicted", F.lit(0.0)).alias("predicted"))


def forecast(hourly: DataFrame, month: int) -> DataFrame:
    """``expected_rides`` beside the ``rides`` of every location and GMT hour of ``month`` (as 202402).

    ``hourly`` has one row per ``location_id, observation_time`` with ``rides`` and readings.  Only
    rows before the month are learned from.  The forecast is never negative or null: a location
    without earlier rows gets 0, and a missing reading counts as average.
    """
    target = (month // 100) * 12 + month % 100
    at = _month(F.col("observation_time"))
    before, wanted = hourly.where(at < target), hourly.where(at == target)
    last = before.agg(F.max(at)).first()[0]
    trust = 0.0
    if last is not None and not before.where(at < last).isEmpty():
        tried = _regression(before.where(at < last), before.where(at == last))
        step, missed = F.col("predicted") - F.col("usual"), F.col("rides") - F.col("usual")
        best = tried.agg(F.try_divide(F.sum(step * missed), F.sum(step * step))).first()[0]
        trust = min(max(best or 0.0, 0.0), 1.0)
    if trust:
        rows = _regression(before, wanted)
    else:
        rows = _features(wanted, before).withColumn("predicted", F.col("usual"))
    expected = F.col("usual") + trust * (F.col("predicted") - F.col("usual"))
    return rows.select(*_KEY, F.col("rides").cast("bigint").alias("rides"), expected.alias("expected_rides"))


def hourly_demand_forecast(spark: SparkSession, folder: str, month: int = 202402) -> DataFrame:
    """Rides and expected rides per weather location and hour of ``month``."""
    path = new_workspace(spark, "demand")  # read once for each step of the forecast
    hourly_rides(spark, folder).write.parquet(path)
    return forecast(spark.read.parquet(path), month)
