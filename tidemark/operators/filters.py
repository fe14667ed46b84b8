"""Row filters that reach the month partitions.

A predicate on a timestamp alone prunes no partition, so each filter here
adds the equivalent bound on the stored ``yyyymm`` column; Catalyst turns
that into a ``PartitionFilters`` entry and lists only those folders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import window_end, window_start
from tidemark.functions.casts import ntz_literal


def _key(t: _dt.datetime | _dt.date) -> int:
    return t.year * 100 + t.month


def month_filter(df: DataFrame, yyyymm: int, partition: str = "yyyymm") -> DataFrame:
    """Rows of one month partition (trips that *started* in the month)."""
    return df.where(F.col(partition) == F.lit(int(yyyymm)))


def time_range_filter(
    df: DataFrame,
    lo: _dt.datetime,
    hi: _dt.datetime,
    time_column: str = "started_at",
    partition: str = "yyyymm",
) -> DataFrame:
    """Rows with ``lo <= t <= hi`` (both ends included), reading only the months in range."""
    t = F.col(time_column)
    lo_lit = ntz_literal(lo)
    hi_lit = ntz_literal(hi)
    return df.where(F.col(partition).between(_key(lo), _key(hi))).where((t >= lo_lit) & (t <= hi_lit))


def run_window_condition(t: Column, run_date: Column) -> Column:
    """``t`` lies in the run's window: the last day of M-3 through the first day of M, whole days."""
    start = window_start(run_date).cast("timestamp_ntz")
    end_excl = F.date_add(window_end(run_date), 1).cast("timestamp_ntz")
    return (t >= start) & (t < end_excl)


def trailing_window_filter(df: DataFrame, run_date: _dt.date, time_column: str = "observation_time") -> DataFrame:
    """Rows inside the trailing window of ``run_date``, end day included."""
    return df.where(run_window_condition(F.col(time_column), F.lit(run_date).cast("date")))
