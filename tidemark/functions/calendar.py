"""Calendar arithmetic as column expressions: month keys, lags, windows, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_SUFFIX = "-tripdata.zip"


def month_key(ts: Column | str) -> Column:
    """``year * 100 + month`` of a timestamp or date, as INT (the partition key)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(t) * 100 + F.month(t)).cast("int")


def month_key_from_text(text: Column | str, default: str = "1970-01") -> Column:
    """Month key read from the first seven characters of ``yyyy-MM-...`` text.

    Null or empty text counts as ``default`` (the epoch month), matching the
    default a missing timestamp takes when it is stored.
    """
    t = F.col(text) if isinstance(text, str) else text
    t = F.coalesce(F.nullif(t, F.lit("")), F.lit(default))
    return (F.substring(t, 1, 4).cast("int") * 100 + F.substring(t, 6, 2).cast("int")).cast("int")


def lagged_month(run_date: Column | str, lag: Column | int) -> Column:
    """Month key of ``run_date`` minus ``lag`` calendar months."""
    d = F.col(run_date) if isinstance(run_date, str) else run_date
    n = F.lit(lag) if isinstance(lag, int) else lag
    return month_key(F.add_months(d, -n))


def archive_name(yyyymm: Column | str, suffix: str = ARCHIVE_SUFFIX, prefix: str = "") -> Column:
    """Archive file name of a month: ``<prefix><yyyymm><suffix>``."""
    m = F.col(yyyymm) if isinstance(yyyymm, str) else yyyymm
    return F.concat(F.lit(prefix), F.lpad(m.cast("string"), 6, "0"), F.lit(suffix))


def archive_month(name: Column | str) -> Column:
    """The six digits that start an archive's file name, as INT."""
    c = F.col(name) if isinstance(name, str) else name
    base = F.regexp_extract(c, r"([^/]*)$", 1)
    return F.substring(base, 1, 6).cast("int")


def window_start(run_date: Column | str) -> Column:
    """First day of a weather run's window: the last day of month M-3."""
    d = F.col(run_date) if isinstance(run_date, str) else run_date
    return F.date_sub(F.trunc(F.add_months(d, -2), "MM"), 1)


def window_end(run_date: Column | str) -> Column:
    """Last day of a weather run's window: the first day of month M."""
    d = F.col(run_date) if isinstance(run_date, str) else run_date
    return F.trunc(d, "MM")


def window_hours(run_date: Column | str) -> Column:
    """Hours in the window, both end days included."""
    return ((F.datediff(window_end(run_date), window_start(run_date)) + 1) * 24).cast("int")


def month_label(d: Column | str) -> Column:
    """``yyyyMM`` text of a date, used to stamp exported batches."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyyMM")


def days_in_month(yyyymm: Column | str) -> Column:
    """Number of days of the month given as a month key."""
    m = F.col(yyyymm) if isinstance(yyyymm, str) else yyyymm
    first = F.make_date((m / 100).cast("int"), (m % 100).cast("int"), F.lit(1))
    return F.dayofmonth(F.last_day(first))


def month_range(lo_key: int, hi_key: int) -> list[int]:
    """All month keys from ``lo_key`` to ``hi_key`` inclusive (plain Python)."""
    out = []
    y, m = divmod(lo_key, 100)
    while y * 100 + m <= hi_key:
        out.append(y * 100 + m)
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ, free of the session time zone.

    A fixed-width sort key: aggregates over it stay hash-based, unlike
    aggregates over a struct.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t.cast("timestamp_ntz"))
