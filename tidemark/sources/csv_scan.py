"""Header CSV scan that aligns columns by name across files of different layouts.

Spark's CSV reader takes the column names of one file and binds every other
file by position, which silently swaps columns when files order them
differently.  This scan peeks at each file's header on the executors,
groups the files by layout, reads each group with a schema in that layout's
order, and stacks the groups by name.  Every field is read as text, never
inferred; a quoted empty field reads as ``''`` and an absent column as null.

Line numbers come from the file splits: each split's rows are counted, the
counts are summed per file in byte-offset order, and a row's number is the
rows before its split plus its position inside it.  No window over a whole
file is needed, so one huge file does not become one task.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.files import open_binary

# Null marker that never occurs in data: only unquoted empty fields read as null.
NULL_MARKER = "\u0000"
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "quoteAll": "true",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def _first_line(path: str) -> str | None:
    with open_binary(path) as fh:
        line = fh.readline()
    if not line:
        return None
    return line.decode("utf-8").rstrip("\r\n")


def parse_header(line: str | None) -> list[str]:
    """Column names of a CSV header line, unquoted."""
    if line is None:
        return []
    return next(csv.reader(io.StringIO(line)), [])


def _peek(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame(
            {"path": pdf["path"], "columns": [parse_header(_first_line(p)) for p in pdf["path"]]}
        )


def list_files(spark: SparkSession, paths: Sequence[str] | str, glob: str = "*.csv") -> DataFrame:
    """Paths of the files under ``paths`` (recursively), without reading their content."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path")
    )


def header_layouts(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``(path, columns)`` for every file, read on the executors one line per file."""
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("columns", T.ArrayType(T.StringType()))])
    return files.repartition(max(1, spark.sparkContext.defaultParallelism)).mapInPandas(_peek, schema)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``line_no`` (1 for the first data line of each file)."""
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
    )
    chunks = tagged.groupBy("source_file", "__block").agg(
        F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy("source_file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    out = tagged.join(chunks, ["source_file", "__block"])
    return out.withColumn("line_no", (F.col("__before") + F.col("__id") - F.col("__first") + 1).cast("bigint")).drop(
        "__block", "__id", "__first", "__n", "__before"
    )


def read_header_csv(
    spark: SparkSession,
    paths: Sequence[str] | str,
    columns: Sequence[str],
    glob: str = "*.csv",
) -> DataFrame:
    """Read header CSV files as text, aligned to ``columns`` by header name.

    Output: ``source_file, line_no, *columns``.  Columns a file lacks are
    null; columns outside ``columns`` are ignored.  A malformed line fails
    the read.
    """
    layouts = header_layouts(spark, list_files(spark, paths, glob))
    groups = layouts.groupBy("columns").agg(F.collect_list("path").alias("paths")).collect()
    parts = []
    for g in groups:
        names = list(g["columns"])
        if not names:
            continue
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        df = spark.read.options(**READ_OPTIONS).schema(schema).csv(list(g["paths"]))
        df = with_line_numbers(df)
        parts.append(
            df.select(
                "source_file",
                "line_no",
                # A column the file has is never null: an unquoted empty field is empty text too.
                *[(F.coalesce(c, F.lit("")) if c in names else F.lit(None).cast("string")).alias(c) for c in columns],
            )
        )
    if not parts:
        schema = "source_file string, line_no bigint, " + ", ".join(f"`{c}` string" for c in columns)
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_header_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV under ``path``, replacing an earlier copy.

    Every field is quoted with quotes doubled, so commas, quotes, spaces and
    empty strings read back unchanged; nulls are written as unquoted empty
    fields.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_written_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read back a folder written by :func:`write_header_csv`, every field as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
