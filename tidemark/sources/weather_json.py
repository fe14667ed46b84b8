"""Scan of landed hourly-forecast JSON documents with a fixed schema.

Each file is one multi-line JSON object.  The schema is given, never
inferred, so only the named fields are decoded and a malformed file fails
the read (``FAILFAST``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import HOURLY_SCHEMA, WEATHER_MEASURES

# Fields of a landed document file; the file's own path names the document.
DOCUMENT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("hourly", HOURLY_SCHEMA),
    ]
)
JSON_OPTIONS = {
    "multiLine": "true",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
}


def read_weather_documents(spark: SparkSession, paths: Sequence[str] | str, root: str | None = None) -> DataFrame:
    """One row per document file: ``doc_path`` (relative to ``root`` when given) and its fields."""
    df = spark.read.options(**JSON_OPTIONS).schema(DOCUMENT_FILE_SCHEMA).json(paths)
    path = F.col("_metadata.file_path")
    if root:
        prefix = root.rstrip("/") + "/"
        path = F.regexp_replace(path, r"^file:(//)?", "")
        path = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(path)
    return df.select(path.alias("doc_path"), *[F.col(f.name) for f in DOCUMENT_FILE_SCHEMA.fields])


def array_lengths(docs: DataFrame) -> DataFrame:
    """Per document: length of ``time``, least and greatest measure length, null arrays."""
    def size_or_null(name: str):
        a = F.col("hourly").getField(name)
        return F.when(a.isNull(), F.lit(None)).otherwise(F.size(a))

    measures = [size_or_null(src) for src, _ in WEATHER_MEASURES]
    arrays = ["time", *[src for src, _ in WEATHER_MEASURES]]
    n_null = sum(F.when(F.col("hourly").getField(a).isNull(), 1).otherwise(0) for a in arrays)
    return docs.select(
        "doc_path",
        "location_id",
        "run_date",
        "fetched_at",
        size_or_null("time").cast("int").alias("n_time"),
        F.least(*measures).cast("int").alias("n_min"),
        F.greatest(*measures).cast("int").alias("n_max"),
        n_null.cast("int").alias("n_null_arrays"),
    )
