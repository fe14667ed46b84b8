"""Creating the database of both tables, and building it anew from everything that has landed.

A database is marked with the Spark application that creates it.  A reset drops it with
all it holds, so only databases with the mark of the running application are dropped:
one made by other means, or by an earlier run, has to be dropped by its owner first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.tables import MonthTable
from tidemark.plans.trip_ingest import delivery_versions, fold_runs
from tidemark.plans.weather import weather_documents, weather_history
from tidemark.schemas import TRIPS, WEATHER
from tidemark.sources.tables import read_input
from tidemark.workspace import new_workspace

MARK = "tidemark.application"


def create_database(spark: SparkSession, name: str) -> tuple[MonthTable, MonthTable]:
    """The trip table and the weather table of a database; what is missing is created, the rest keeps its rows."""
    if not spark.catalog.databaseExists(name):
        mark = spark.sparkContext.applicationId
        spark.sql(f"CREATE DATABASE {name} LOCATION '{new_workspace(spark, 'database')}/{name}.db' WITH DBPROPERTIES ('{MARK}' = '{mark}')")
    return MonthTable(spark, f"{name}.{TRIPS.name}", TRIPS).create(), MonthTable(spark, f"{name}.{WEATHER.name}", WEATHER).create()


def drop_database(spark: SparkSession, name: str) -> None:
    """Drop a database with all it holds, if the running application created it."""
    if not spark.catalog.databaseExists(name):
        return
    facts = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED {name}").collect()}
    if f"({MARK},{spark.sparkContext.applicationId})" not in facts.get("Properties", ""):
        raise PermissionError(f"database {name} was not created by this application; drop it yourself to rebuild it")
    spark.sql(f"DROP DATABASE {name} CASCADE")


def all_deliveries(lines: DataFrame) -> DataFrame:
    """The trips that loading every sound delivery in landing order leaves, merged and purged after each."""
    return fold_runs(delivery_versions(lines)).where("kept").select(*TRIPS.columns)


def rebuild_database(spark: SparkSession, folder: str, name: str, reset: bool = True) -> DataFrame:
    """Drop the database, create it again and load all landed trips and weather; return ``database_months``.

    Without ``reset`` nothing is dropped or loaded: missing tables are created, the others keep their rows.
    """
    if reset:
        drop_database(spark, name)
    trips, weather = create_database(spark, name)
    if reset:
        trips.append(all_deliveries(read_input(spark, folder, "trip_rows")))
        weather.append(weather_history(weather_documents(spark, folder)))
    return database_months(trips, weather)


def database_months(*tables: MonthTable) -> DataFrame:
    """Rows and latest load time per table and month."""
    out = None
    for table in tables:
        months = table.read().groupBy("yyyymm").agg(F.count("*").alias("n_rows"), F.max("loaded_at").alias("last_loaded_at"))
        months = months.select(F.lit(table.spec.name).alias("table_name"), "yyyymm", "n_rows", "last_loaded_at")
        out = months if out is None else out.union(months)
    return out
