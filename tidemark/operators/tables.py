"""Month-partitioned Parquet tables and their row-level maintenance.

Plain Parquet tables reject ``DELETE`` and ``MERGE``, so row-level changes are
partition rewrites: find the months a change touches, compute their new
contents, and overwrite exactly those months with dynamic partition
overwrite.  Months left without rows are dropped with ``ALTER TABLE ... DROP
PARTITION`` (a dynamic overwrite keeps the old files of a month that receives
no rows).  Untouched months are never read or written, so their files stay
byte-for-byte the same.

One routine, :meth:`MonthTable.rewrite_months`, serves delete-by-predicate,
range replacement and compaction.  A failed task leaves the table as it was:
the writer stages output and commits only when every task succeeded.  Only a
driver lost during the commit itself can leave months to be written again.
Concurrent writers to one table are not supported; DataFrames made before a
rewrite must be re-read after it.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import month_key
from tidemark.functions.predicates import is_true
from tidemark.operators.conform import load_stamp
from tidemark.operators.versions import latest_version
from tidemark.schemas import TableSpec


#: Values of omitted columns by type; numbers are 0.
_DEFAULTS = {"string": "", "timestamp_ntz": "1970-01-01 00:00:00"}


@contextlib.contextmanager
def dynamic_overwrite(spark: SparkSession):
    """Session-level dynamic partition overwrite for the duration of a write."""
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def layout(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows clustered by month and sorted by the spec's sort key within each file.

    Spark rebalances the months by their size: small ones share a task, large
    ones are split over several, whatever their keys.  So the number of files
    follows the data, not tasks times months.
    """
    sort_cols = [spec.partition, *spec.sort_key]
    return df.hint("rebalance", spec.partition).sortWithinPartitions(*sort_cols)


def range_layout(df: DataFrame, spec: TableSpec) -> DataFrame:
    """As :func:`layout`, but files of a month hold disjoint, contiguous key ranges.

    Range partitioning on ``(month, *sort_key)`` lets Parquet min/max
    statistics skip files on a key lookup.  The row hash is the last range
    column, so a hot key can still be cut into several tasks.  The range
    bounds come from a sampling pass over the input, so this layout is for
    explicit layout rewrites, not for every month rewrite.
    """
    sort_cols = [spec.partition, *spec.sort_key]
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartitionByRange(*[F.col(c) for c in sort_cols], spread).sortWithinPartitions(*sort_cols)


class MonthTable:
    """A catalog table of Parquet files partitioned by a month key."""

    def __init__(self, spark: SparkSession, name: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        self.spec = spec

    # -- definition ---------------------------------------------------------
    def create(self, reset: bool = False) -> MonthTable:
        """Create the table if missing; with ``reset`` drop it first."""
        if reset:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spec.schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet PARTITIONED BY ({self.spec.partition})"
        )
        return self

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    # -- reading ------------------------------------------------------------
    def months(self) -> list[int]:
        """Months present in the table, from the catalog (no data is read)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        out = []
        for r in rows:
            for part in r[0].split("/"):
                k, _, v = part.partition("=")
                if k == self.spec.partition and v not in ("", "__HIVE_DEFAULT_PARTITION__"):
                    out.append(int(v))
        return sorted(set(out))

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """The table, or only the given months (pruned to those partitions)."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if months is not None:
            df = df.where(F.col(self.spec.partition).isin(sorted(set(months))))
        return df

    def conform(self, df: DataFrame) -> DataFrame:
        """Bind ``df`` to the table by column name, in table order, with table types.

        Omitted columns take their defaults: empty text, zero or the epoch; the month follows from
        the time column and the version is the time of the load.
        """
        have = set(df.columns)
        columns = []
        for f in self.spec.schema.fields:
            if f.name in have:
                value = F.col(f.name)
            elif f.name == self.spec.version:
                value = load_stamp()
            elif f.name == self.spec.partition:
                value = month_key(self.spec.time_column) if self.spec.time_column in have else F.lit(197001)
            else:
                value = F.lit(_DEFAULTS.get(f.dataType.typeName(), 0))
            columns.append(value.cast(f.dataType).alias(f.name))
        return df.select(*columns)

    # -- writing ------------------------------------------------------------
    def append(self, df: DataFrame) -> None:
        """Append rows; only months present in ``df`` receive files."""
        layout(self.conform(df), self.spec).write.insertInto(self.name, overwrite=False)

    def drop_months(self, months: Iterable[int]) -> None:
        for m in sorted(set(months)):
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({self.spec.partition}={int(m)})")

    def rewrite_months(self, new_rows: DataFrame, months: Iterable[int], sort: bool = True) -> dict:
        """Replace the contents of ``months`` with ``new_rows``.

        ``new_rows`` must only hold rows of ``months`` (it is usually derived
        from them).  Months of ``months`` that receive no rows are dropped.
        Returns ``{"rows": written, "months": months written}``.
        """
        months = sorted(set(int(m) for m in months))
        if not months:
            return {"rows": 0, "months": []}
        part = F.col(self.spec.partition)
        rows = self.conform(new_rows)
        rows = rows.withColumn(
            self.spec.partition,
            F.when(part.isin(months), part).otherwise(
                F.raise_error(F.lit(f"row outside the months being rewritten in {self.name}")).cast("int")
            ),
        )
        if sort:
            rows = layout(rows, self.spec)
        obs = Observation(f"rewrite_{abs(hash((self.name, tuple(months))))}")
        rows = rows.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(part).alias("months"))
        with dynamic_overwrite(self.spark):
            rows.write.insertInto(self.name, overwrite=True)
        metrics = obs.get
        written = sorted(int(m) for m in (metrics.get("months") or []))
        self.drop_months(set(months) - set(written))
        self.spark.catalog.refreshTable(self.name)
        return {"rows": int(metrics.get("rows") or 0), "months": written}

    # -- maintenance operators ----------------------------------------------
    def delete_where(self, predicate: Column) -> int:
        """Delete rows where ``predicate`` is true (null counts as false); return the count.

        Matches are counted per month first; only months with matches are
        rewritten, and months left empty are dropped.  Deleting again with the
        same predicate finds nothing and rewrites nothing.
        """
        hit = is_true(predicate)
        counts = (
            self.read()
            .groupBy(self.spec.partition)
            .agg(F.count_if(hit).alias("hits"))
            .where(F.col("hits") > 0)
            .collect()
        )
        if not counts:
            return 0
        months = [r[0] for r in counts]
        keep = self.read(months).where(~hit)
        self.rewrite_months(keep, months)
        return int(sum(r[1] for r in counts))

    def compact(self, months: Iterable[int] | None = None, key: Sequence[str] | None = None) -> list[int]:
        """Merge the given months (default all) to one row per key, latest version first.

        The merged rows are stored first and then put in place month by month, so the table is complete
        after each month.  If the driver is lost while a month is replaced, the store holds its only full
        copy; the next compaction puts that month in place before it does anything else.  Until then
        nothing else should write to the table.
        """
        stage = f"{self.name}_compacted"
        if self.spark.catalog.tableExists(stage):
            open_month = self.spark.sql(f"SHOW TBLPROPERTIES {stage}").where("key = 'replacing'").first()
            if open_month:
                self._put_in_place(stage, int(open_month["value"]))
            self.spark.sql(f"DROP TABLE {stage}")
        present = self.months()
        months = present if months is None else sorted(set(months) & set(present))
        if not months:
            return []
        key = list(key) if key is not None else self.spec.merge_key
        merged = layout(latest_version(self.read(months), key, self.spec.version), self.spec)
        merged.write.partitionBy(self.spec.partition).saveAsTable(stage)
        for month in months:
            self.spark.sql(f"ALTER TABLE {stage} SET TBLPROPERTIES ('replacing' = '{month}')")
            self._put_in_place(stage, month)
        self.spark.sql(f"DROP TABLE {stage}")
        return months

    def _put_in_place(self, stage: str, month: int) -> None:
        self.rewrite_months(self.spark.table(stage).where(F.col(self.spec.partition) == month), [month])

    def replace_range(self, batch: DataFrame, bounds: DataFrame, group: Sequence[str], months: Iterable[int]) -> dict:
        """Delete stored rows inside each group's closed ``[lo, hi]`` and append ``batch``.

        ``bounds`` holds ``(*group, lo, hi)``; ``months`` lists every month from
        the least ``lo`` to the greatest ``hi``, so that stored rows of the edge
        months outside the range are carried over.  Not an upsert: a stored
        row inside the range but absent from the batch is lost.
        """
        t = self.spec.time_column
        months = sorted(set(months))
        stored = self.read(months).alias("s")
        b = bounds.select(*group, "lo", "hi").alias("b")
        cond = [F.col(f"s.{g}") == F.col(f"b.{g}") for g in group]
        cond += [F.col(f"s.{t}") >= F.col("b.lo"), F.col(f"s.{t}") <= F.col("b.hi")]
        kept = stored.join(b, cond, "left_anti")
        return self.rewrite_months(kept.unionByName(self.conform(batch)), months)
