"""Exact duplicates by progressive refinement.

Texts are compared in three steps, each over what the step before left: byte
length, then a hash of the first bytes, then a hash of the whole text.  Only
texts that share length and prefix with another text are read in full.

Two texts are equal when they are identical after lower-casing A-Z; other
letters keep their case.  A null text counts as empty.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.sources.tables import read_input
from tidemark.workspace import new_workspace

PREFIX_CHARS = 128


@F.arrow_udf(StringType())
def _digest(texts: pa.Array) -> pa.Array:
    """SHA-256 (hex) of each text with A-Z lower-cased; bytes.lower() touches nothing else."""
    raw = texts.cast(pa.binary())
    return pa.array([hashlib.sha256((x.as_py() or b"").lower()).hexdigest() for x in raw], pa.string())


def text_digest(text):
    """Column with the SHA-256 (lower-case hex) of a text after lower-casing A-Z."""
    return _digest(F.coalesce(text, F.lit("")))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts; of each group the row with the largest id stays.

    Returns one row per input row with a copy: ``id``, ``keep_id``, ``group_size``.
    Rows whose text occurs once are not in the result.  Ids are taken to be unique.
    An empty table gives an empty result; further columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    keyed = rows.select(
        "id",
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64(F.translate(F.left("text", F.lit(PREFIX_CHARS)), _UPPER, _LOWER)).alias("prefix"),
    )
    folder = new_workspace(spark, "copies")
    keyed.write.parquet(f"{folder}/keys")
    keyed = spark.read.parquet(f"{folder}/keys")

    lengths = keyed.groupBy("n_bytes").count().where("count > 1")
    same_length = keyed.join(lengths, "n_bytes", "left_semi")
    prefixes = same_length.groupBy("n_bytes", "prefix").count().where("count > 1")
    same_length.join(prefixes, ["n_bytes", "prefix"], "left_semi").select("id").write.parquet(f"{folder}/suspects")
    suspects = spark.read.parquet(f"{folder}/suspects")

    hashed = rows.join(suspects, "id", "left_semi").select("id", _digest("text").alias("digest"))
    hashed.write.parquet(f"{folder}/hashed")
    hashed = spark.read.parquet(f"{folder}/hashed")
    groups = (
        hashed.groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return hashed.join(groups, "digest").select("id", "keep_id", "group_size")


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = _UPPER.lower()


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and its text's digest."""
    docs = read_input(spark, folder, "documents")
    copies = find_copies(docs)
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(copies.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
