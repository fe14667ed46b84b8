"""Row versions: keep the latest version per key, and measure what merging would remove.

The merge is an aggregate, not a window: ``max(struct(version, *rest))`` per
key.  Struct ordering compares field by field, so the greatest version wins
and ties go to the greatest remaining columns in table order; verbatim repeats
collapse to one row.  As an aggregate it gets a partial (map-side) step, so a
hot key -- say ``ride_id = ''`` holding a third of a month -- is reduced inside
every map task before the shuffle instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame,
    key: Sequence[str],
    version: str = "loaded_at",
    order: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the greatest ``version``, ties to the greatest ``order`` columns.

    ``order`` defaults to every non-key column in the frame's order.  The
    output keeps the input's column order.
    """
    cols = df.columns
    key = list(key)
    if order is None:
        order = [c for c in cols if c not in key and c != version]
    order = [c for c in order if c not in key and c != version]
    rest = [c for c in cols if c not in key and c != version and c not in order]
    ranked = [version, *order, *rest]
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("__best")
    merged = df.groupBy(*key).agg(best)
    return merged.select(*key, *[F.col("__best").getField(c).alias(c) for c in ranked]).select(*cols)


def pending_versions(df: DataFrame, partition: str = "yyyymm", key: str = "ride_id", version: str = "loaded_at") -> DataFrame:
    """Per month: rows, keys, rows merging would remove, verbatim repeats and tied keys.

    ``n_repeats`` counts rows equal to an earlier row in every column
    (k identical rows give k-1).  ``n_tied_keys`` counts keys with two or
    more different rows sharing their greatest version.  All three levels
    are aggregates, so each shuffle carries at most one row per distinct row,
    per (key, version) and per key.
    """
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_version = distinct_rows.groupBy(partition, key, version).agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.count(F.lit(1)).alias("variants"),
    )
    per_key = per_version.groupBy(partition, key).agg(
        F.sum("rows").alias("rows"),
        F.sum("repeats").alias("repeats"),
        F.max_by("variants", version).alias("top_variants"),
    )
    return per_key.groupBy(partition).agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("n_redundant"),
        F.sum("repeats").cast("bigint").alias("n_repeats"),
        F.count(F.when(F.col("top_variants") >= 2, True)).cast("bigint").alias("n_tied_keys"),
    )
