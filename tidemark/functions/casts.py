"""Casts from landed text to the stored types, all as native column expressions.

Landed values are read as strings and never inferred, so ``5905.10`` stays
``5905.10``.  The casts below are exact and time-zone free:

* timestamps are cut (never rounded) to milliseconds or whole seconds by
  shortening the text before the cast, so no session time zone is involved;
* coordinates are cut toward zero to six decimals by shortening the digits
  after the point, then cast to ``DECIMAL(9,6)``; too many integer digits is
  an overflow and fails;
* missing values (null or ``''``) take the stored defaults: ``''`` for text,
  ``0.000000`` for coordinates and the epoch for timestamps.

A malformed non-empty value raises, which fails the whole batch before the
table changes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import COORD_TYPE

# Landed time text: date, time to the second, optional fraction of 1 to 9 digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
# A plain decimal number with an optional sign.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# Sign, integer digits, and at most six digits after the point.
DECIMAL_CUT_PATTERN = r"^([+-]?\d*(\.\d{0,6})?)"

EPOCH_TEXT = "1970-01-01 00:00:00"
PRECISION_CHARS = {"millisecond": 23, "second": 19}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True where the value is null or exactly ``''`` (no trimming)."""
    x = _col(c)
    return x.isNull() | (x == F.lit(""))


def text_or_empty(c: Column | str) -> Column:
    """Text column with null replaced by ``''``; other values unchanged."""
    return F.coalesce(_col(c), F.lit(""))


def parse_timestamp_text(c: Column | str, precision: str = "millisecond") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f]`` as TIMESTAMP_NTZ cut to ``precision``.

    Returns null where the text does not parse; see :func:`timestamp_or_fail`.
    """
    x = _col(c)
    cut = F.substring(x, 1, PRECISION_CHARS[precision])
    return F.when(x.rlike(TIMESTAMP_PATTERN), cut.try_cast("timestamp_ntz"))


def timestamp_or_fail(c: Column | str, precision: str = "millisecond", name: str = "") -> Column:
    """Stored timestamp: missing becomes the epoch, malformed text raises."""
    x = _col(c)
    parsed = parse_timestamp_text(x, precision)
    epoch = F.lit(EPOCH_TEXT).cast("timestamp_ntz")
    return (
        F.when(is_missing_text(x), epoch)
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"malformed timestamp in {name or 'column'}: "), x))
            .cast("timestamp_ntz")
        )
    )


def parse_decimal_text(c: Column | str) -> Column:
    """Decimal text cut toward zero to six decimals, as DECIMAL(9,6); null if invalid."""
    x = _col(c)
    cut = F.regexp_extract(x, DECIMAL_CUT_PATTERN, 1)
    return F.when(x.rlike(DECIMAL_PATTERN), cut.try_cast(COORD_TYPE))


def decimal_or_fail(c: Column | str, name: str = "") -> Column:
    """Stored coordinate: missing becomes 0.000000, malformed or overflowing text raises."""
    x = _col(c)
    parsed = parse_decimal_text(x)
    return (
        F.when(is_missing_text(x), F.lit(0).cast(COORD_TYPE))
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"malformed coordinate in {name or 'column'}: "), x))
            .cast(COORD_TYPE)
        )
    )


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a Python datetime or date, free of any time zone.

    The wall-clock text is cast, so neither the Python process's zone nor
    the session's can shift the value.
    """
    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    else:
        text = f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def parse_hour_text(c: Column | str) -> Column:
    """Weather time text ``yyyy-MM-dd'T'HH:mm`` as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(_col(c), F.lit("yyyy-MM-dd'T'HH:mm"))
