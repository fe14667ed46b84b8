"""The monthly trip ingest, one run at a time or as a resumable replay of requested runs.

A run for run date R:

1. **Guard.** Candidates are the months of R minus one and minus two.  A
   month is loaded if the table has any row in it (read from the catalog's
   partition list, no data scanned).  Loaded candidates are dropped (mode
   ``per_month``); mode ``any`` skips the run when either month is loaded.
2. **Select.** The first remaining candidate, by lag, whose archive
   ``<yyyymm>-tripdata.zip`` has a delivery landed by the as-of time; the
   latest such delivery is used.  None left: skip if a candidate is loaded,
   else error.  A delivery without trip CSV members is an error.
3. **Load.** The delivery's lines are typed (milliseconds kept) and
   versioned by the landing time.  One aggregate over the batch validates
   every value and finds the batch's months before the table changes; a
   malformed value makes the run an error.
4. **Merge and purge.** The touched months (all months on the first run
   that completes) are merged to one version per (month, ride) and rows
   missing a ride id or end station are dropped -- also on a skipped run.

Any number of runs is applied in one pass.  The runs are planned first, on the
assumption that every loaded delivery leaves rows in all of its months.  Then each
ride's versions are folded in run order: every run keeps the newer version, or
purges the ride.  The fold also tells which months really had rows before each run.
If a guard would have seen other months than planned, the runs from there on are
planned again and the pass is repeated.  Only purges that empty a whole month do that.

The outcomes are recorded in a progress table in two phases: ``staged`` once the new
month contents are durable in a stage table, ``done`` once they replaced the months.
A replay restarted after an interruption finishes staged runs from their stage (the
copy is idempotent), recomputes unstaged ones from the untouched table, and never
applies a done run again.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import month_key
from tidemark.functions.casts import EPOCH_TEXT, parse_timestamp_text
from tidemark.functions.predicates import is_missing, is_trip_member
from tidemark.operators.conform import trip_batch_months, trip_member_lines, type_trips
from tidemark.operators.tables import MonthTable, layout
from tidemark.plans.maintenance import new_trip_table
from tidemark.plans.quality import RULE_COLUMNS
from tidemark.plans.trips import stored_trips
from tidemark.schemas import TRIPS
from tidemark.sources.tables import read_input

PROGRESS_SCHEMA = (
    "run_id bigint, seq int, phase string, run_date date, outcome string, yyyymm int, archive_path string, "
    "n_members bigint, n_rows bigint, purged_ride_id bigint, purged_end_station bigint, months array<int>, "
    "purges array<struct<yyyymm:int,ride_id:bigint,end_station:bigint>>, stage string, recorded_at timestamp_ntz"
)
REPORT_COLUMNS = [
    "run_id",
    "run_date",
    "outcome",
    "yyyymm",
    "archive_path",
    "n_members",
    "n_rows",
    "purged_ride_id",
    "purged_end_station",
]


def _lag(run_date: _dt.date, lag: int) -> int:
    y, m = run_date.year, run_date.month - lag
    while m <= 0:
        y, m = y - 1, m + 12
    return y * 100 + m


@dataclass
class Run:
    run_id: int
    run_date: _dt.date
    as_of: _dt.datetime
    seq: int = 0


@dataclass
class Delivery:
    archive_path: str
    archive_name: str
    landed_at: _dt.datetime
    members: list[str] = field(default_factory=list)


def delivery_index(listing: DataFrame) -> dict[str, list[Delivery]]:
    """Deliveries by archive name, with their trip CSV members (one row per landed archive)."""
    rows = (
        listing.dropDuplicates(["archive_path", "member"])
        .groupBy("archive_path")
        .agg(
            F.first("archive_name").alias("archive_name"),
            F.max("landed_at").cast("timestamp_ntz").alias("landed_at"),
            F.sort_array(F.collect_list(F.when(is_trip_member("member"), F.col("member")))).alias("members"),
        )
        .collect()
    )
    out: dict[str, list[Delivery]] = {}
    for r in rows:
        out.setdefault(r["archive_name"], []).append(
            Delivery(r["archive_path"], r["archive_name"], r["landed_at"], list(r["members"] or []))
        )
    return out


@dataclass
class Content:
    """What the trip lines of one archive hold."""

    lines: int = 0
    failures: int = 0
    months: list[int] = field(default_factory=list)


class TripIngest:
    """Applies trip runs to a stored table, recording progress so a replay can resume."""

    def __init__(
        self,
        table: MonthTable,
        lines: DataFrame,
        listing: DataFrame,
        progress: str,
        mode: str = "per_month",
        archive_suffix: str = "-tripdata.zip",
    ):
        self.spark: SparkSession = table.spark
        self.table = table
        self.lines = lines
        self.deliveries = delivery_index(listing)
        self.progress = progress
        self.mode = mode
        self.suffix = archive_suffix
        self._contents: dict[str, Content] = {}
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {progress} ({PROGRESS_SCHEMA}) USING parquet")

    # -- progress record ----------------------------------------------------
    def records(self) -> list[dict]:
        self.spark.catalog.refreshTable(self.progress)
        return [r.asDict() for r in self.spark.table(self.progress).collect()]

    def _record(self, phase: str, reports: list[dict]) -> None:
        names = [f.name for f in self.spark.table(self.progress).schema]
        rows = [{**{n: rep.get(n) for n in names}, "phase": phase, "recorded_at": _dt.datetime.now()} for rep in reports]
        self.spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.insertInto(self.progress)

    def report(self) -> DataFrame:
        """One row per finished run, in the order applied."""
        self.spark.catalog.refreshTable(self.progress)
        done = self.spark.table(self.progress).where(F.col("phase") == "done")
        return done.orderBy("seq").select(*REPORT_COLUMNS)

    # -- planning -----------------------------------------------------------
    def contents(self, paths: Iterable[str]) -> dict[str, Content]:
        """Lines, malformed lines and months of the given archives; only those are read, each once."""
        new = sorted(set(paths) - set(self._contents))
        if new:
            lines = self.lines.where(F.col("archive_path").isin(new))
            rows = trip_batch_months(lines).groupBy("archive_path").agg(
                F.count("*").alias("lines"), F.count_if("failed").alias("failures"), F.collect_set("yyyymm").alias("months")
            )
            self._contents |= {path: Content() for path in new}
            self._contents |= {r["archive_path"]: Content(r["lines"], r["failures"], sorted(r["months"])) for r in rows.collect()}
        return self._contents

    def _delivery(self, month: int, as_of: _dt.datetime) -> Delivery | None:
        """The latest delivery of a month's archive that had landed by then."""
        visible = [d for d in self.deliveries.get(f"{month:06d}{self.suffix}", []) if d.landed_at <= as_of]
        return max(visible, key=lambda d: (d.landed_at, d.archive_path), default=None)

    def decide(self, run: Run, loaded: set[int]) -> dict:
        """Guard and archive selection of a run that finds the months ``loaded`` in the table."""
        candidates = _lag(run.run_date, 1), _lag(run.run_date, 2)
        report = {"run_id": run.run_id, "seq": run.seq, "run_date": run.run_date, "n_members": 0, "n_rows": 0}
        any_loaded = not loaded.isdisjoint(candidates)
        if self.mode == "any" and any_loaded:
            return {**report, "outcome": "skipped"}
        picks = ((m, self._delivery(m, run.as_of)) for m in candidates if m not in loaded)
        month, pick = next(((m, d) for m, d in picks if d), (None, None))
        if pick is None:
            return {**report, "outcome": "skipped" if any_loaded else "error"}
        if not pick.members:
            return {**report, "outcome": "error", "archive_path": pick.archive_path}
        content = self.contents([pick.archive_path])[pick.archive_path]
        if content.failures:  # a malformed value fails the whole batch
            return {**report, "outcome": "error"}
        found = {"yyyymm": month, "archive_path": pick.archive_path, "n_members": len(pick.members), "n_rows": content.lines}
        return {**report, "outcome": "loaded", **found}

    def plan(self, runs: list[Run], seen: list[set[int]]) -> tuple[list[dict], list[set[int]]]:
        """Outcome of every run, and the months that each is expected to find.

        ``seen`` holds what the first runs are known to find, one set at least.
        """
        reports, expected = [], []
        for i, run in enumerate(runs):
            loaded = set(seen[i]) if i < len(seen) else loaded
            expected.append(set(loaded))
            reports.append(self.decide(run, loaded))
            if reports[-1]["outcome"] == "loaded":
                loaded |= set(self._contents[reports[-1]["archive_path"]].months)
        return reports, expected

    # -- applying -----------------------------------------------------------
    def _versions(self, reports: list[dict], months: list[int], stored_run: int) -> DataFrame:
        """Stored rows of ``months`` and the lines of all loaded deliveries, each with the number of its ``run``."""
        stored = self.table.read(months).withColumn("run", F.lit(stored_run))
        loads = [(r["archive_path"], i) for i, r in enumerate(reports) if r["outcome"] == "loaded"]
        if not loads:
            return stored
        lines = trip_member_lines(self.lines.where(F.col("archive_path").isin(sorted({path for path, _ in loads}))))
        runs = self.spark.createDataFrame(loads, "archive_path string, run int")
        lines = lines.withColumn("version", F.col("landed_at").cast("timestamp_ntz")).join(F.broadcast(runs), "archive_path")  # a row per run
        typed = type_trips(lines, keep=["version", "run"]).withColumnRenamed("version", "loaded_at")
        return stored.unionByName(typed.select(*stored.columns))

    def stage(self, runs: list[Run]) -> list[dict]:
        """Plan the runs and write the months they leave to a stage table; record ``staged``."""
        start = set(self.table.months())
        merged = any(r["phase"] == "done" and r["outcome"] != "error" for r in self.records())
        if len(runs) > 1:  # read all archives that may be needed at once
            wanted = {(m, run.as_of) for run in runs for m in (_lag(run.run_date, 1), _lag(run.run_date, 2)) if m not in start}
            self.contents(d.archive_path for d in (self._delivery(*w) for w in wanted) if d and d.members)
        stage = f"{self.table.name}_stage_{runs[0].run_id}_{runs[0].seq}"
        seen = [start]
        while True:
            reports, expected = self.plan(runs, seen)
            months = {m for r in reports if r["outcome"] == "loaded" for m in self._contents[r["archive_path"]].months}
            first = next((i for i, r in enumerate(reports) if r["outcome"] != "error"), None)
            if not merged and first is not None:
                months |= start
            changes = []
            if months:
                # The first run that completes also merges what was stored; later ones find it merged.
                versions = self._versions(reports, sorted(months), -1 if merged else first)
                layout(fold_runs(versions), self.table.spec).write.mode("overwrite").partitionBy("yyyymm").saveAsTable(stage)
                changes = run_changes(self.spark.table(stage)).collect()  # a row per month and run
            found = [start if not merged and i <= (first or 0) else months_before(i, start - months, changes) for i in range(len(runs))]
            wrong = [i for i, run in enumerate(runs) if any((_lag(run.run_date, n) in expected[i]) != (_lag(run.run_date, n) in found[i]) for n in (1, 2))]
            if not wrong:
                break
            seen = found[: wrong[0] + 1]
        for i, report in enumerate(reports):
            purges = [{"yyyymm": c["yyyymm"], **{n: c[n] for n, _ in RULE_COLUMNS}} for c in changes if c["run"] == i and any(c[n] for n, _ in RULE_COLUMNS)]
            report.update({f"purged_{n}": sum(p[n] for p in purges) for n, _ in RULE_COLUMNS}, purges=purges)
            report.update(months=sorted(months), stage=stage if months else None)
        self._record("staged", reports)
        return reports

    def commit(self, reports: list[dict]) -> None:
        """Copy the months of staged runs into the table (idempotent) and record ``done``."""
        stage, months = reports[0]["stage"], reports[0]["months"]
        if stage:
            self.spark.catalog.refreshTable(stage)
            self.table.rewrite_months(self.spark.table(stage).where("kept"), months)
        self._record("done", reports)
        if stage:
            self.spark.sql(f"DROP TABLE IF EXISTS {stage}")

    def apply(self, *runs: Run) -> list[dict]:
        """Apply runs in the given order; return what each did."""
        reports = self.stage(list(runs))
        self.commit(reports)
        return reports

    def resume(self, runs: list[Run], limit: int | None = None) -> int:
        """Apply ``runs`` in order, skipping done ones and finishing staged ones; return runs applied."""
        records = self.records()
        done = {(r["run_id"], r["seq"]) for r in records if r["phase"] == "done"}
        staged = sorted((r for r in records if r["phase"] == "staged" and (r["run_id"], r["seq"]) not in done), key=lambda r: r["seq"])
        if staged:
            self.commit(staged)
            done |= {(r["run_id"], r["seq"]) for r in staged}
        left = [run for run in runs if (run.run_id, run.seq) not in done][:limit]
        if left:
            self.apply(*left)
        return len(staged) + len(left)


def fold_runs(versions: DataFrame) -> DataFrame:
    """What a sequence of runs leaves of every ride: the stored columns, ``kept`` and ``changes``.

    ``versions`` holds stored rows with the number of the ``run`` that brings them.  Each run keeps the
    greatest version among its own and the one before, or purges the ride if that one fails a rule.
    ``changes`` lists, per run that changed something, by how much the number of rows grew and the rule
    that purged one.  Versions of a run are combined before rows are moved, so a ride id that many rows
    share brings one row per task and run.
    """
    rest = ["loaded_at", *(c for c in versions.columns if c not in ("run", "loaded_at", *TRIPS.merge_key))]
    best = versions.groupBy(*TRIPS.merge_key, "run").agg(F.max(F.struct(*rest)).alias("row"))
    rule = F.coalesce(*(F.when(is_missing(c if c in TRIPS.merge_key else f"row.{c}"), F.lit(name)) for name, c in RULE_COLUMNS))
    per_ride = best.withColumn("rule", rule).groupBy(*TRIPS.merge_key).agg(F.sort_array(F.collect_list(F.struct("run", "row", "rule"))).alias("v"))
    row_type = best.schema["row"].dataType.simpleString()
    none = F.lit(None).cast(f"struct<row:{row_type},changes:array<struct<run:int,grown:int,rule:string>>>")
    start = F.struct(none["row"].alias("row"), F.array().cast("array<struct<run:int,grown:int,rule:string>>").alias("changes"))

    def apply(before: Column, new: Column) -> Column:
        failed = F.when(before["row"].isNull() | (new["row"] > before["row"]), new["rule"])
        row = F.when(failed.isNull(), F.greatest(before["row"], new["row"]))
        grown = row.isNotNull().cast("int") - before["row"].isNotNull().cast("int")
        change = F.struct(new["run"].alias("run"), grown.alias("grown"), failed.alias("rule"))
        return F.struct(row.alias("row"), F.concat(before["changes"], F.array(change)).alias("changes"))

    folded = per_ride.select(*TRIPS.merge_key, F.aggregate("v", start, apply).alias("end"))
    return folded.select(
        *(F.col(c) if c in TRIPS.merge_key else F.col(f"end.row.{c}").alias(c) for c in versions.columns if c != "run"),
        F.col("end.row").isNotNull().alias("kept"),
        F.col("end.changes").alias("changes"),
    )


def delivery_states(lines: DataFrame) -> DataFrame:
    """Per delivery: when it landed (``at``), whether a trip line is malformed (``failed``) and the ``months`` of its trips.

    The last two are null for a delivery without trip lines.
    """
    checked = trip_batch_months(lines).groupBy("archive_path").agg(F.max("failed").alias("failed"), F.collect_set("yyyymm").alias("months"))
    return lines.groupBy("archive_path").agg(F.max("landed_at").alias("at")).join(checked, "archive_path", "left")


def delivery_versions(lines: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Typed trips of all deliveries without malformed values, for ``fold_runs``: each delivery is a run, by landing time.

    ``states`` are the deliveries' :func:`delivery_states`, if they are known already.
    """
    sound = (delivery_states(lines) if states is None else states).where("NOT failed")
    runs = sound.select("archive_path", F.row_number().over(Window.orderBy("at", "archive_path")).alias("run"))
    numbered = trip_member_lines(lines).withColumn("version", F.col("landed_at").cast("timestamp_ntz")).join(F.broadcast(runs), "archive_path")  # a row per delivery
    typed = type_trips(numbered, keep=["version", "run"]).withColumnRenamed("version", "loaded_at")
    return typed.select(*TRIPS.columns, "run")


def run_changes(folded: DataFrame) -> DataFrame:
    """Per month and run: growth in rows, and rows purged by each rule."""
    changes = folded.select("yyyymm", F.explode("changes").alias("c")).select("yyyymm", "c.*")
    purged = [F.count_if(F.coalesce(F.col("rule") == name, F.lit(False))).alias(name) for name, _ in RULE_COLUMNS]
    return changes.groupBy("yyyymm", "run").agg(F.sum("grown").alias("grown"), *purged)


def months_before(run: int, untouched: set[int], changes: list[Row]) -> set[int]:
    """Months that had rows when the run began."""
    rows: Counter[int] = Counter()
    for change in changes:
        if change["run"] < run:
            rows[change["yyyymm"]] += change["grown"]
    return untouched | {month for month, n in rows.items() if n > 0}


def requested_trip_runs(spark: SparkSession, folder: str) -> list[Run]:
    """Requested trip runs in request order (then run id), as-of their request time."""
    rows = (
        read_input(spark, folder, "run_requests")
        .where(F.col("job") == "trip_ingest")
        .select("run_id", F.col("run_date").cast("date"), F.col("requested_at").cast("timestamp_ntz"))
        .orderBy("requested_at", "run_id")
        .collect()
    )
    return [Run(r[0], r[1], r[2], seq=i) for i, r in enumerate(rows)]


def new_ingest(spark: SparkSession, folder: str, purpose: str, mode: str = "per_month") -> TripIngest:
    """A trip table holding the stored snapshot, with its progress table and the landed inputs."""
    table = new_trip_table(spark, purpose)
    table.append(stored_trips(spark, folder))
    return TripIngest(
        table,
        read_input(spark, folder, "trip_rows"),
        read_input(spark, folder, "trip_members"),
        progress=f"{table.name}_progress",
        mode=mode,
    )


def latest_trip_run_date(spark: SparkSession, folder: str) -> _dt.date:
    return (
        read_input(spark, folder, "run_requests").where(F.col("job") == "trip_ingest").agg(F.max("run_date")).first()[0]
    )


# One run for the latest requested run date R, as of R 00:00, over the stored
# table: guard and archive choice, the chosen delivery's lines typed and
# versioned by their landing time, then the whole table merged and purged.  An
# error (no candidate and none loaded, or a delivery without CSV members)
# leaves the stored table as it was.
MONTHLY_TRIP_INGEST_SQL = """
WITH run AS (
  SELECT max(run_date) AS run_date, CAST(max(run_date) AS TIMESTAMP) AS as_of
  FROM run_requests WHERE job = 'trip_ingest'),
loaded AS (SELECT DISTINCT yyyymm FROM trip_store),
cands AS (
  SELECT l.lag, CAST(strftime(run.run_date - to_months(l.lag), '%Y%m') AS INT) AS yyyymm, run.as_of
  FROM run CROSS JOIN (VALUES (1), (2)) AS l(lag)),
open AS (SELECT * FROM cands WHERE yyyymm NOT IN (SELECT yyyymm FROM loaded)),
visible AS (
  SELECT o.lag, m.archive_path, max(m.landed_at) AS landed_at
  FROM open o JOIN trip_members m
    ON m.archive_name = printf('%06d-tripdata.zip', o.yyyymm) AND m.landed_at <= o.as_of
  GROUP BY o.lag, m.archive_path),
pick AS (SELECT archive_path FROM visible ORDER BY lag, landed_at DESC, archive_path DESC LIMIT 1),
pick_members AS (
  SELECT count(*) AS n FROM trip_members
  WHERE archive_path IN (SELECT archive_path FROM pick)
    AND member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')),
outcome AS (
  SELECT CASE
           WHEN (SELECT count(*) FROM pick) = 1 AND (SELECT n FROM pick_members) = 0 THEN 'error'
           WHEN (SELECT count(*) FROM pick) = 1 THEN 'loaded'
           WHEN (SELECT count(*) FROM cands WHERE yyyymm IN (SELECT yyyymm FROM loaded)) > 0 THEN 'skipped'
           ELSE 'error'
         END AS o),
batch AS (
  SELECT coalesce(ride_id, '') AS ride_id,
         coalesce(rideable_type, '') AS rideable_type,
         CAST(coalesce(nullif(left(started_at, 23), ''), '1970-01-01 00:00:00') AS TIMESTAMP) AS started_at,
         CAST(coalesce(nullif(left(ended_at, 23), ''), '1970-01-01 00:00:00') AS TIMESTAMP) AS ended_at,
         coalesce(start_station_name, '') AS start_station_name,
         coalesce(start_station_id, '') AS start_station_id,
         coalesce(end_station_name, '') AS end_station_name,
         coalesce(end_station_id, '') AS end_station_id,
         CAST(coalesce(nullif(regexp_extract(start_lat, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS start_lat,
         CAST(coalesce(nullif(regexp_extract(start_lng, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS start_lng,
         CAST(coalesce(nullif(regexp_extract(end_lat, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS end_lat,
         CAST(coalesce(nullif(regexp_extract(end_lng, '^-?[0-9]*([.][0-9]{0,6})?'), ''), '0') AS DECIMAL(9,6)) AS end_lng,
         coalesce(member_casual, '') AS member_casual,
         landed_at AS loaded_at
  FROM trip_rows
  WHERE archive_path IN (SELECT archive_path FROM pick)
    AND member LIKE '%.csv' AND NOT starts_with(member, '__MACOSX/')
    AND (SELECT o FROM outcome) = 'loaded'),
combined AS (
  SELECT * FROM trip_store
  UNION ALL
  SELECT *, CAST(year(started_at) * 100 + month(started_at) AS INT) AS yyyymm FROM batch),
merged AS (
  SELECT * FROM combined
  QUALIFY row_number() OVER (
    PARTITION BY yyyymm, ride_id
    ORDER BY loaded_at DESC, rideable_type DESC, started_at DESC, ended_at DESC,
             start_station_name DESC, start_station_id DESC, end_station_name DESC,
             end_station_id DESC, start_lat DESC, start_lng DESC, end_lat DESC, end_lng DESC,
             member_casual DESC) = 1)
SELECT * FROM merged
WHERE (SELECT o FROM outcome) <> 'error' AND ride_id <> '' AND end_station_id <> ''
UNION ALL
SELECT * FROM trip_store WHERE (SELECT o FROM outcome) = 'error'
"""


def monthly_trip_ingest(
    spark: SparkSession, folder: str, run_date: _dt.date | None = None, as_of: _dt.datetime | None = None
) -> DataFrame:
    """One monthly trip run against the stored table; returns the table it leaves."""
    run_date = run_date or latest_trip_run_date(spark, folder)
    as_of = as_of or _dt.datetime.combine(run_date, _dt.time())
    ingest = new_ingest(spark, folder, "trip-ingest")
    ingest.apply(Run(0, run_date, as_of))
    return ingest.table.read()


def replay(spark: SparkSession, folder: str) -> TripIngest:
    """Replay every requested trip run in request order against the stored table."""
    ingest = new_ingest(spark, folder, "trip-backfill")
    ingest.resume(requested_trip_runs(spark, folder))
    return ingest


def trip_ingest_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after replaying every requested trip run."""
    return replay(spark, folder).table.read()


def trip_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested trip run: what the replay did with it."""
    return replay(spark, folder).report()


def trip_ingest_report_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of the table that the replay leaves: the last run that loaded it, from which delivery, and all purges."""
    ingest = replay(spark, folder)
    done = spark.table(ingest.progress).where("phase = 'done'")
    purged = done.select(F.explode("purges").alias("p")).groupBy("p.yyyymm").agg(
        F.sum("p.ride_id").alias("purged_ride_id"), F.sum("p.end_station").alias("purged_end_station")
    )
    loads = done.where("outcome = 'loaded'").groupBy("yyyymm").agg(F.max_by(F.struct("run_id", "archive_path"), "seq").alias("last"))
    months = ingest.table.read().select("yyyymm").distinct()
    return months.join(loads, "yyyymm", "left").join(purged, "yyyymm", "left").select(
        "yyyymm",
        "last.run_id",
        "last.archive_path",
        F.coalesce("purged_ride_id", F.lit(0)).alias("purged_ride_id"),
        F.coalesce("purged_end_station", F.lit(0)).alias("purged_end_station"),
    )


def unloaded_rides_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed delivery: its rides, and those that the replayed table lacks or holds in an older version.

    Only keys and times are compared.  Rides that the quality rules refuse don't count.
    """
    ingest = replay(spark, folder)
    started = F.coalesce(parse_timestamp_text("started_at", "millisecond"), F.lit(EPOCH_TEXT).cast("timestamp_ntz"))
    lines = trip_member_lines(read_input(spark, folder, "trip_rows")).where(~is_missing("ride_id") & ~is_missing("end_station_id"))
    rides = lines.select("archive_path", month_key(started).alias("yyyymm"), "ride_id", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
    rides = rides.groupBy("archive_path", "yyyymm", "ride_id").agg(F.max("landed_at").alias("landed_at"))
    compared = rides.join(ingest.table.read().select("yyyymm", "ride_id", "loaded_at"), ["yyyymm", "ride_id"], "left")
    counts = compared.groupBy("archive_path").agg(
        F.count("*").alias("n_rides"),
        F.count_if(F.col("loaded_at").isNull()).alias("n_absent"),
        F.count_if(F.coalesce(F.col("loaded_at") < F.col("landed_at"), F.lit(False))).alias("n_outdated"),
    )
    done = spark.table(ingest.progress).where("phase = 'done' AND outcome = 'loaded'")
    runs = done.groupBy("archive_path").agg(F.max_by("run_id", "seq").alias("run_id"))
    landed = read_input(spark, folder, "trip_members").select("archive_path").distinct()
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rides", "n_absent", "n_outdated")]
    return landed.join(runs, "archive_path", "left").join(counts, "archive_path", "left").select("archive_path", "run_id", *zero)


__all__ = [
    "Run",
    "TripIngest",
    "monthly_trip_ingest",
    "new_ingest",
    "replay",
    "requested_trip_runs",
    "trip_ingest_backfill",
    "trip_ingest_report",
]
