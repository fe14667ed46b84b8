"""Conforming landed trip lines to the stored table: typing, defaults, stamps.

All steps are narrow projections over the scan, so they fuse into one
whole-stage-codegen span with the read and never shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import month_key
from tidemark.functions.casts import (
    DECIMAL_PATTERN,
    EPOCH_TEXT,
    TIMESTAMP_PATTERN,
    decimal_or_fail,
    is_missing_text,
    ntz_literal,
    parse_decimal_text,
    parse_timestamp_text,
    text_or_empty,
    timestamp_or_fail,
)
from tidemark.functions.predicates import is_trip_member
from tidemark.schemas import (
    TRIP_COLUMNS,
    TRIP_COORD_COLUMNS,
    TRIP_STORED_SCHEMA,
    TRIP_TEXT_COLUMNS,
    TRIP_TIME_COLUMNS,
)


def trip_member_lines(rows: DataFrame, member_col: str = "member") -> DataFrame:
    """Keep the lines of archive members that are trip CSV files."""
    return rows.where(is_trip_member(F.col(member_col)))


def align_trip_columns(df: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Select ``keep`` plus the thirteen trip columns by name; absent ones become null text."""
    present = set(df.columns)
    cols = [F.col(c) for c in keep]
    for c in TRIP_COLUMNS:
        cols.append(F.col(c) if c in present else F.lit(None).cast("string").alias(c))
    return df.select(*cols)


def typed_trip_columns(precision: str = "millisecond") -> list[Column]:
    """The thirteen typed trip columns, from the text columns of the same names."""
    out = []
    for c in TRIP_COLUMNS:
        if c in TRIP_TIME_COLUMNS:
            out.append(timestamp_or_fail(c, precision, c).alias(c))
        elif c in TRIP_COORD_COLUMNS:
            out.append(decimal_or_fail(c, c).alias(c))
        else:
            out.append(text_or_empty(c).alias(c))
    return out


def type_trips(lines: DataFrame, precision: str = "millisecond", keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Cast text trip lines to the stored types and add the month key.

    ``precision`` is ``"millisecond"`` (the scheduled load) or ``"second"``
    (the manual load).  The cut happens before the month is taken, so it
    never moves a ride to another month.  Malformed values fail the batch.
    """
    typed = lines.select(*[F.col(c) for c in keep], *typed_trip_columns(precision))
    return typed.withColumn("yyyymm", month_key("started_at"))


def fill_trip_defaults(lines: DataFrame) -> DataFrame:
    """Replace missing values with the stored defaults, keeping every column as text.

    Text: null becomes ``''``.  Coordinates: null or ``''`` becomes ``'0'``.
    Times: null or ``''`` becomes the epoch.  Other values stay byte-identical.
    """
    exprs = []
    for c in lines.columns:
        if c in TRIP_TEXT_COLUMNS:
            exprs.append(text_or_empty(c).alias(c))
        elif c in TRIP_COORD_COLUMNS:
            exprs.append(F.when(is_missing_text(c), F.lit("0")).otherwise(F.col(c)).alias(c))
        elif c in TRIP_TIME_COLUMNS:
            exprs.append(F.when(is_missing_text(c), F.lit(EPOCH_TEXT)).otherwise(F.col(c)).alias(c))
        else:
            exprs.append(F.col(c))
    return lines.select(*exprs)


def load_stamp(stamp: _dt.datetime | None = None) -> Column:
    """One version stamp for a whole batch: ``stamp`` if given, else now (no zone)."""
    if stamp is None:
        stamp = _dt.datetime.now()
    return ntz_literal(stamp)


def stamp_load_time(df: DataFrame, stamp: _dt.datetime | Column | None = None) -> DataFrame:
    """Add ``loaded_at``: the same value on every row of the batch.

    The stamp is computed once on the driver and inlined as a literal, so
    retried or re-planned tasks cannot give rows of one batch different stamps.
    """
    value = stamp if isinstance(stamp, Column) else load_stamp(stamp)
    return df.withColumn("loaded_at", value)


def to_stored_trips(typed: DataFrame) -> DataFrame:
    """Select the stored trip columns in table order, binding by name."""
    return typed.select(*[F.col(f.name).cast(f.dataType) for f in TRIP_STORED_SCHEMA.fields])


def trip_batch(
    rows: DataFrame,
    loaded_at: Column | str = "landed_at",
    precision: str = "millisecond",
) -> DataFrame:
    """Landed lines of trip CSV members as stored rows, versioned by ``loaded_at``."""
    lines = trip_member_lines(rows)
    version = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    typed = type_trips(lines.withColumn("__version", version.cast("timestamp_ntz")), precision, keep=["__version"])
    return to_stored_trips(typed.withColumnRenamed("__version", "loaded_at"))


def failing_values() -> Column:
    """Column names and values of a trip line that do not type correctly, as an array."""
    checks = []
    for c in TRIP_TIME_COLUMNS:
        bad = ~is_missing_text(c) & (~F.col(c).rlike(TIMESTAMP_PATTERN) | parse_timestamp_text(c, "millisecond").isNull())
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))))
    for c in TRIP_COORD_COLUMNS:
        bad = ~is_missing_text(c) & (~F.col(c).rlike(DECIMAL_PATTERN) | parse_decimal_text(c).isNull())
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def trip_batch_months(rows: DataFrame) -> DataFrame:
    """Per line of a trip CSV member: its archive, whether it is malformed, and the month it is stored in."""
    started = F.coalesce(parse_timestamp_text("started_at", "millisecond"), F.lit(EPOCH_TEXT).cast("timestamp_ntz"))
    return trip_member_lines(rows).select(
        "archive_path", (F.size(failing_values()) > 0).alias("failed"), month_key(started).alias("yyyymm")
    )


def trip_line_failures(lines: DataFrame, keep: list[str] | tuple[str, ...] = ("archive_path", "member", "ride_id")) -> DataFrame:
    """One row per line and failing column: ``(*keep, column, value)``.

    A non-empty time must be ``yyyy-MM-dd HH:mm:ss`` with an optional fraction
    of 1 to 9 digits and a valid calendar date; a non-empty coordinate must be
    a decimal number that, cut to six decimals, fits DECIMAL(9,6).  Missing
    values are not failures.  No row means the batch is loadable.
    """
    failures = failing_values()
    return (
        lines.select(*[F.col(c) for c in keep], F.explode(failures).alias("f"))
        .select(*keep, "f.column", "f.value")
    )
