"""Scan of ZIP archives of header CSV members, distributed by member.

Spark reads a ZIP only as one binary value, and a member cannot be split, so
the scan is planned in two steps.  First the archives' central directories
are listed on the executors (a few hundred bytes per archive), giving one
row per ``(archive, member)``; members are filtered by name (trip CSV files
only) and spread over tasks.  Then each task opens its members and streams
them through Arrow's CSV reader in record batches, so memory holds one batch,
not one archive.  Each member's own header binds its columns by name; a
column the member lacks is null.  Parallelism is the number of members,
which grows with the data as large months are split into more members.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.predicates import is_trip_member
from tidemark.sources.csv_scan import list_files
from tidemark.sources.files import open_binary

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("member_bytes", T.LongType()),
    ]
)
BATCH_BYTES = 4 << 20


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        archives, members, sizes = [], [], []
        for path in batch.column("path").to_pylist():
            with open_binary(path) as fh, zipfile.ZipFile(fh) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    archives.append(path)
                    members.append(info.filename)
                    sizes.append(info.file_size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(archives, pa.string()), pa.array(members, pa.string()), pa.array(sizes, pa.int64())],
            names=["archive", "member", "member_bytes"],
        )


def list_archive_entries(spark: SparkSession, paths: Sequence[str] | str, glob: str = "*.zip") -> DataFrame:
    """One row per entry of every archive under ``paths``: ``archive, member, member_bytes``."""
    files = list_files(spark, paths, glob)
    return files.repartition(max(1, spark.sparkContext.defaultParallelism)).mapInArrow(_list_entries, ENTRY_SCHEMA)


def _member_reader(columns: Sequence[str]):
    out_names = ["archive", "member", "line_no", *columns]
    out_schema = pa.schema([(n, pa.int64() if n == "line_no" else pa.string()) for n in out_names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, member in zip(batch.column("archive").to_pylist(), batch.column("member").to_pylist()):
                yield from _read_member(archive, member, columns, out_schema)

    return read


def _read_member(archive: str, member: str, columns: Sequence[str], out_schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    with open_binary(archive) as fh, zipfile.ZipFile(fh) as zf:
        with zf.open(member) as raw:
            first = raw.readline().decode("utf-8").rstrip("\r\n")
        header = next(csv.reader(io.StringIO(first)), []) if first else []
        if not header:
            return
        types = {name: pa.string() for name in header}
        with zf.open(member) as raw:
            reader = pacsv.open_csv(
                raw,
                read_options=pacsv.ReadOptions(block_size=BATCH_BYTES, use_threads=False),
                parse_options=pacsv.ParseOptions(quote_char='"', double_quote=True, escape_char=False),
                convert_options=pacsv.ConvertOptions(
                    column_types=types, strings_can_be_null=False, quoted_strings_can_be_null=False
                ),
            )
            line = 0
            for rb in reader:
                n = rb.num_rows
                if n == 0:
                    continue
                arrays = [
                    pa.array([archive] * n, pa.string()),
                    pa.array([member] * n, pa.string()),
                    pa.array(range(line + 1, line + n + 1), pa.int64()),
                ]
                for c in columns:
                    arrays.append(rb.column(c).cast(pa.string()) if c in header else pa.nulls(n, pa.string()))
                line += n
                yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)


def refused_archives(spark: SparkSession, paths: Sequence[str] | str, glob: str = "*.zip") -> DataFrame:
    """Archives that hold no trip CSV member, with the error of each: ``archive, error``."""
    entries = list_archive_entries(spark, paths, glob)
    usable = F.max(is_trip_member("member").cast("int"))
    found = entries.groupBy("archive").agg(usable.alias("ok")).where("ok = 0")
    return found.select("archive", F.lit("no trip CSV member").alias("error"))


def dealt_by_size(members: DataFrame, tasks: int) -> DataFrame:
    """Members over ``tasks`` partitions: the largest first, one each, then back in the opposite order, and so on."""
    place = F.row_number().over(Window.orderBy(F.desc("member_bytes"), "archive", "member")) - 1  # one row per member
    across = place % tasks
    task = F.when(F.floor(place / tasks) % 2 == 0, across).otherwise(tasks - 1 - across)
    return members.withColumn("task", task.cast("int")).repartitionById(tasks, "task").drop("task")


def read_trip_archives(
    spark: SparkSession,
    paths: Sequence[str] | str,
    columns: Sequence[str],
    glob: str = "*.zip",
) -> DataFrame:
    """Text rows of every trip CSV member of the archives under ``paths``.

    Output: ``archive, member, line_no, *columns``.  Entries not ending in
    ``.csv`` (case-sensitive) or under ``__MACOSX/`` are ignored.  An archive
    with no matching entry gives no rows; :func:`refused_archives` lists it.
    """
    entries = list_archive_entries(spark, paths, glob)
    members = entries.where(is_trip_member("member")).select("archive", "member", "member_bytes")
    n = 4 * max(1, spark.sparkContext.defaultParallelism)
    schema = T.StructType(
        [T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()), T.StructField("line_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    return dealt_by_size(members, n).mapInArrow(_member_reader(list(columns)), schema)
