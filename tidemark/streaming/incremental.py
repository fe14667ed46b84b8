"""Incremental ingest of landed files with Structured Streaming.

A file stream over the landing folder picks up each new file exactly once:
the stream's checkpoint records which files were taken, so a stopped and
restarted query continues with the files that landed since.  The trigger
is ``availableNow`` -- each start processes everything landed so far and
stops -- which is how a scheduled monthly job runs as a stream.

The stream lists files (``binaryFile``, path only, no content), oldest first, up
to ``FILES`` per micro-batch; the ``foreachBatch`` callback applies them
together: trip deliveries as a fold over each ride's versions in landing order,
weather documents as range replacements in fetch order.  Each micro-batch rewrites
the months it touches once.  Both callbacks are idempotent, because
``foreachBatch`` may replay a batch after a failure: merging a delivery twice keeps
the same versions, and replacing a range with the same rows twice leaves the same
table.  Files that cannot be loaded are recorded with the reason, not retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.conform import load_stamp
from tidemark.operators.tables import MonthTable, layout
from tidemark.operators.weather import rejected_documents
from tidemark.plans.trip_ingest import delivery_states, delivery_versions, fold_runs
from tidemark.plans.weather import apply_documents
from tidemark.sources.weather_json import read_weather_documents

# The fixed schema of Spark's binary file source; only path and time are selected, so no content is read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
#: Files applied in one micro-batch; bounds the list of paths on the driver.
FILES = 1000


def landed_file_stream(spark: SparkSession, landing: str, glob: str) -> DataFrame:
    """Stream of newly landed file paths under ``landing``, oldest first.

    The folder must exist when the stream starts; it may be empty.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", FILES)
        .option("maxFileAge", "36500d")
        .load(landing)
        .select("path", "modificationTime")
    )


def _record_skips(skipped: DataFrame, table_name: str, batch_id: int) -> None:
    """Store the ``path`` and ``reason`` of what was not loaded."""
    stamped = skipped.select("path", "reason", F.lit(int(batch_id)).cast("bigint").alias("batch_id"), load_stamp().alias("recorded_at"))
    stamped.write.mode("append").saveAsTable(table_name)


def _paths(batch: DataFrame) -> list[str]:
    return [r["path"] for r in batch.orderBy("modificationTime", "path").collect()]


class TripStream:
    """Applies each landed trip delivery file (Parquet lines with member names) to a trip table."""

    def __init__(self, table: MonthTable, landing: str, checkpoint: str, glob: str = "*.parquet"):
        self.table = table
        self.landing = landing
        self.checkpoint = checkpoint
        self.glob = glob
        self.skipped = f"{table.name}_skipped_deliveries"
        self.merged_marker = f"{table.name}_stream_state"

    def _first_batch(self, spark: SparkSession) -> bool:
        return not spark.catalog.tableExists(self.merged_marker)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.table.spark  # the batch has a session of its own, with other settings
        lines = spark.read.parquet(*_paths(batch))
        # The lines are checked once; what is known of each delivery is a row per file.
        states = delivery_states(lines)
        found = states.collect()
        states = spark.createDataFrame(found, states.schema)
        reason = F.when(F.col("failed").isNull(), "no_csv_members").when(F.col("failed"), "malformed values")
        _record_skips(states.select(F.col("archive_path").alias("path"), reason.alias("reason")).dropna(), self.skipped, batch_id)

        versions = delivery_versions(lines, states)
        months = {month for r in found if r["failed"] is False for month in r["months"]}
        if not months:
            return
        # The first deliveries are merged with what was stored before, which may never have been merged.
        first = self._first_batch(spark)
        months |= set(self.table.months()) if first else set()
        stored = self.table.read(months).withColumn("run", F.lit(1 if first else 0))
        stage = f"{self.table.name}_stream_stage"
        folded = fold_runs(stored.unionByName(versions)).where("kept").drop("kept", "changes")
        layout(folded, self.table.spec).write.mode("overwrite").partitionBy("yyyymm").saveAsTable(stage)
        self.table.rewrite_months(spark.table(stage), months)
        spark.sql(f"DROP TABLE {stage}")
        if first:
            spark.createDataFrame([(int(batch_id),)], "first_batch bigint").write.saveAsTable(self.merged_marker)

    def run_available(self) -> None:
        """Process every file landed so far, then stop (one scheduled run)."""
        spark = self.table.spark
        q = (
            landed_file_stream(spark, self.landing, self.glob)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        spark.catalog.refreshTable(self.table.name)


class WeatherStream:
    """Applies landed weather document files as range replacements."""

    def __init__(self, table: MonthTable, landing: str, checkpoint: str, glob: str = "*.json"):
        self.table = table
        self.landing = landing
        self.checkpoint = checkpoint
        self.glob = glob
        self.skipped = f"{table.name}_rejected_documents"

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        docs = read_weather_documents(self.table.spark, _paths(batch))
        _record_skips(rejected_documents(docs).withColumnRenamed("doc_path", "path"), self.skipped, batch_id)
        apply_documents(self.table, docs)

    def run_available(self) -> None:
        """Process every document landed so far, in landing order, then stop."""
        spark = self.table.spark
        q = (
            landed_file_stream(spark, self.landing, self.glob)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        spark.catalog.refreshTable(self.table.name)
