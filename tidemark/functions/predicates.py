"""Predicates used by member filters and quality rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METADATA_PREFIX = "__MACOSX/"
CSV_SUFFIX = ".csv"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_trip_member(member: Column | str) -> Column:
    """Archive entry to read: ends in ``.csv`` (case-sensitive), not under ``__MACOSX/``."""
    m = _col(member)
    return m.endswith(CSV_SUFFIX) & ~m.startswith(METADATA_PREFIX)


def member_reason(member: Column | str) -> Column:
    """Why an entry is read or ignored: ``read``, ``metadata`` or ``not_csv``."""
    m = _col(member)
    return (
        F.when(m.startswith(METADATA_PREFIX), F.lit("metadata"))
        .when(m.endswith(CSV_SUFFIX), F.lit("read"))
        .otherwise(F.lit("not_csv"))
    )


def is_null(c: Column | str) -> Column:
    """The literal ``IS NULL`` rule."""
    return _col(c).isNull()


def is_missing(c: Column | str) -> Column:
    """Null or exactly ``''``; ``' '`` is not missing (no trimming)."""
    x = _col(c)
    return F.coalesce(x, F.lit("")) == F.lit("")


def is_true(p: Column) -> Column:
    """A predicate that is false where ``p`` is null, for safe negation."""
    return F.coalesce(p, F.lit(False))
