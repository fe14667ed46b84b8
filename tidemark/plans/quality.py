"""Quality gates of the stored trip table: merge versions, count violations, purge.

The order is fixed: merge to one version per (month, ride), then purge, so a
ride whose newest version fails a rule disappears even if an older version
would pass.

Merged rows are first written to a stage table, flagged with the rule they
fail; counts are read from the stage, and the survivors are then copied over
the touched months.  The stage cuts the lineage (a lost executor recomputes
from the stage, not from files about to be replaced), makes every count an
exact aggregate of stored data, and lets an interrupted copy be finished
from the stage after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.predicates import is_missing
from tidemark.operators.tables import MonthTable, layout
from tidemark.operators.versions import latest_version
from tidemark.schemas import TRIPS

# Purge rules in the order they are counted, as (rule name, column that must not be
# missing): a row failing both counts under the first.
RULE_COLUMNS = [("ride_id", "ride_id"), ("end_station", "end_station_id")]
RULE_COLUMN = "failed_rule"


def purge_rules() -> list[tuple[str, Column]]:
    """The purge rules as ``(name, predicate)``, built when a session is active."""
    return [(name, is_missing(column)) for name, column in RULE_COLUMNS]


def merged_trips(df: DataFrame) -> DataFrame:
    """One row per (yyyymm, ride_id): greatest ``loaded_at``, ties to the greatest remaining columns."""
    return latest_version(df, TRIPS.merge_key, "loaded_at", order=[c for c in TRIPS.columns if c != "loaded_at"])


def failed_rule(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Name of the first rule a row fails, or null."""
    rules = rules or purge_rules()
    out = None
    for name, p in reversed(rules):
        out = F.when(p, F.lit(name)) if out is None else F.when(p, F.lit(name)).otherwise(out)
    return out


def months_to_merge(table: MonthTable, rules: list[tuple[str, Column]] | None = None) -> list[int]:
    """Months that merging or purging would change: those with a repeated key or a row that fails a rule.

    Only the keys and the columns of the rules are read, and no rows are merged.
    """
    failed = failed_rule(rules or purge_rules()).isNotNull()
    keys = table.read().groupBy(*TRIPS.merge_key).agg(F.count("*").alias("n"), F.max(failed).alias("failed"))
    changed = keys.where((F.col("n") > 1) | F.col("failed")).select("yyyymm").distinct()
    return sorted(r["yyyymm"] for r in changed.collect())


def stage_merge(
    table: MonthTable,
    months: Iterable[int],
    stage: str,
    extra: DataFrame | None = None,
    rules: list[tuple[str, Column]] | None = None,
) -> dict:
    """Write the merged, rule-flagged contents of ``months`` (plus ``extra`` rows) to ``stage``.

    Returns the rows failing each rule, counted after merging.
    """
    rules = rules or purge_rules()
    months = sorted(set(months))
    source = table.read(months)
    if extra is not None:
        source = source.unionByName(table.conform(extra))
    merged = merged_trips(source).withColumn(RULE_COLUMN, failed_rule(rules))
    layout(merged, table.spec).write.mode("overwrite").partitionBy("yyyymm").saveAsTable(stage)
    counts = dict(
        table.spark.table(stage).where(F.col(RULE_COLUMN).isNotNull()).groupBy(RULE_COLUMN).count().collect()
    )
    return {name: int(counts.get(name, 0)) for name, _ in rules}


def commit_stage(table: MonthTable, stage: str, months: Iterable[int]) -> dict:
    """Copy the stage's passing rows over ``months``; months left empty are dropped.  Idempotent."""
    table.spark.catalog.refreshTable(stage)
    survivors = table.spark.table(stage).where(F.col(RULE_COLUMN).isNull()).drop(RULE_COLUMN)
    return table.rewrite_months(survivors, months)


def merge_and_purge(
    table: MonthTable,
    months: Iterable[int] | None = None,
    extra: DataFrame | None = None,
    stage: str | None = None,
    rules: list[tuple[str, Column]] | None = None,
    report: Callable[[dict], None] = lambda counts: None,
) -> dict:
    """Merge and purge ``months`` of ``table`` (default: only months that change), with ``extra`` rows.

    Returns the rows removed by each rule, counted after merging; ``report``
    gets the counts before anything is deleted.  Without ``months`` the whole table is checked and only months
    with redundant versions or violations are rewritten.
    """
    rules = rules or purge_rules()
    stage = stage or f"{table.name}_stage"
    if months is None:
        months = months_to_merge(table, rules)
        if extra is None and not months:
            counts = {name: 0 for name, _ in rules}
            report(counts)
            return counts
    if extra is not None:
        months = sorted(set(months) | set(r[0] for r in extra.select("yyyymm").distinct().collect()))
    counts = stage_merge(table, months, stage, extra, rules)
    report(counts)
    commit_stage(table, stage, months)
    table.spark.sql(f"DROP TABLE IF EXISTS {stage}")
    return counts
