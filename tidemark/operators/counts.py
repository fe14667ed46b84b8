"""Counts over stored tables: labelled totals, per-month counts, rule violations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def labelled_row_count(df: DataFrame, label: str) -> DataFrame:
    """Exactly one row ``(table_name, rows)``, also for an empty table."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(label).alias("table_name"), "rows"
    )


def month_row_counts(df: DataFrame, months: Iterable[int], partition: str = "yyyymm") -> DataFrame:
    """Rows per listed month, zero where a month has none; unlisted months are absent.

    The month filter sits on the partition column, so only the listed
    months are scanned; the candidate list is a handful of literals.
    """
    months = sorted(set(int(m) for m in months))
    spark = df.sparkSession
    candidates = spark.createDataFrame([(m,) for m in months], T.StructType([T.StructField(partition, T.IntegerType())]))
    counts = df.where(F.col(partition).isin(months)).groupBy(partition).agg(F.count(F.lit(1)).alias("n"))
    return candidates.join(counts, partition, "left").select(
        F.col(partition), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per rule ``(rule, n_rows)``, all rules counted in a single pass."""
    agg = df.agg(*[F.count_if(p).alias(f"r{i}") for i, (_, p) in enumerate(rules)])
    stack = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").cast("bigint").alias("n_rows")) for i, (name, _) in enumerate(rules)]
    )
    return agg.select(F.inline(stack))


def trip_violation_rules() -> list[tuple[str, Column]]:
    """The four quality rules of the stored trip table."""
    ride, end = F.col("ride_id"), F.col("end_station_id")
    return [
        ("ride_id_null", ride.isNull()),
        ("ride_id_missing", ride.isNull() | (ride == "")),
        ("end_station_null", end.isNull()),
        ("end_station_missing", end.isNull() | (end == "")),
    ]
