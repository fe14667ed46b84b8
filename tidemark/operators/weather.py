"""Hourly weather documents: validation, unpacking, bounds and range-replacement history.

A document carries one ``time`` array and nine measure arrays that are
parallel: element *i* of each belongs to ``time[i]``.  Unpacking zips them by
position; validation refuses documents whose arrays are missing or of
unequal length, because zipping would pad them with nulls.

Applying documents one at a time in fetch order -- each deleting its
location's stored hours in ``[lo, hi]`` and appending its rows -- has a
closed form (:func:`range_replacement_history`): an hour of document *d*
survives exactly when no later document of the same location has a range
containing that hour.  That turns a sequential replay into one anti-join,
bucketed by month so that it shuffles on ``(location_id, yyyymm)`` with a
fan-out bounded by the few windows that overlap a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.calendar import month_key
from tidemark.functions.casts import parse_hour_text
from tidemark.operators.filters import run_window_condition
from tidemark.schemas import WEATHER_MEASURES, WEATHER_READINGS

DOC_ORDER = ["fetched_at", "doc_path"]


def _arr(name: str) -> Column:
    return F.col("hourly").getField(name)


def validation_reason() -> Column:
    """First failing check of a document: ``missing_array``, ``length_mismatch``, ``empty`` or null."""
    arrays = ["time", *[src for src, _ in WEATHER_MEASURES]]
    missing = F.lit(False)
    for a in arrays:
        missing = missing | _arr(a).isNull()
    mismatch = F.lit(False)
    for src, _ in WEATHER_MEASURES:
        mismatch = mismatch | (F.size(_arr(src)) != F.size(_arr("time")))
    return (
        F.when(F.col("hourly").isNull() | missing, F.lit("missing_array"))
        .when(mismatch, F.lit("length_mismatch"))
        .when(F.size(_arr("time")) == 0, F.lit("empty"))
    )


def validate_documents(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_path, valid, reason, n_hours``; empty documents are not loadable but not errors."""
    reason = validation_reason()
    n = F.when(_arr("time").isNull(), F.lit(0)).otherwise(F.size(_arr("time")))
    return docs.select(
        "doc_path",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        n.cast("int").alias("n_hours"),
    )


def loadable_documents(docs: DataFrame) -> DataFrame:
    """Documents whose arrays are present and of equal length (empty ones included)."""
    reason = validation_reason()
    return docs.where(reason.isNull() | (reason == "empty"))


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Quarantine list: ``doc_path, location_id, fetched_at, reason`` of refused documents."""
    reason = validation_reason()
    return docs.where(reason.isNotNull() & (reason != "empty")).select(
        "doc_path", "location_id", "fetched_at", reason.alias("reason")
    )


def arrays_to_rows(docs: DataFrame, keep: list[str] | tuple[str, ...] = ("doc_path", "location_id"), strict: bool = True) -> DataFrame:
    """One row per document and position: ``observation_time`` and the nine renamed readings.

    Readings are cast to float; null readings stay null.  With ``strict``, a
    document with a missing or short array raises instead of being padded.
    """
    if strict:
        reason = validation_reason()
        guard = F.when(
            reason.isNotNull() & (reason != "empty"),
            F.raise_error(F.concat(F.lit("invalid weather document "), F.col("doc_path"), F.lit(": "), reason)),
        )
        docs = docs.withColumn("__guard", guard).where(F.col("__guard").isNull())
    zipped = F.arrays_zip(
        _arr("time").alias("time"),
        *[_arr(src).alias(dst) for src, dst in WEATHER_MEASURES],
    )
    exploded = docs.select(*keep, F.inline(zipped))
    return exploded.select(
        *keep,
        parse_hour_text("time").alias("observation_time"),
        *[F.col(c).cast("float").alias(c) for c in WEATHER_READINGS],
    )


def fill_readings(df: DataFrame) -> DataFrame:
    """Missing readings become 0, as the stored table has no nulls."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(0.0).cast("float")).alias(c) if c in WEATHER_READINGS else F.col(c)
            for c in df.columns
        ]
    )


def document_rows(docs: DataFrame, in_window: bool = True) -> DataFrame:
    """Stored-form rows of loadable documents, with the document's order columns.

    Columns: ``doc_path, location_id, fetched_at, observation_time, readings..., loaded_at, yyyymm``.
    With ``in_window`` only hours inside the document's run window are kept.
    """
    rows = arrays_to_rows(loadable_documents(docs), keep=("doc_path", "location_id", "fetched_at", "run_date"), strict=False)
    if in_window:
        rows = rows.where(run_window_condition(F.col("observation_time"), F.col("run_date")))
    rows = fill_readings(rows)
    return rows.select(
        "doc_path",
        "location_id",
        "fetched_at",
        "observation_time",
        *WEATHER_READINGS,
        F.col("fetched_at").alias("loaded_at"),
        month_key("observation_time").alias("yyyymm"),
    )


def batch_bounds(rows: DataFrame, group: list[str] | tuple[str, ...] = ("doc_path", "location_id", "fetched_at")) -> DataFrame:
    """Least and greatest ``observation_time`` per group of rows: the range a batch replaces."""
    return rows.groupBy(*group).agg(
        F.min("observation_time").alias("lo"),
        F.max("observation_time").alias("hi"),
        F.count(F.lit(1)).alias("n_hours"),
    )


def _months_between(lo: Column, hi: Column) -> Column:
    """Array of month keys from the month of ``lo`` to the month of ``hi``."""
    seq = F.sequence(F.trunc(lo.cast("date"), "MM"), F.trunc(hi.cast("date"), "MM"), F.expr("INTERVAL 1 MONTH"))
    return F.transform(seq, lambda d: (F.year(d) * 100 + F.month(d)).cast("int"))


def range_replacement_history(rows: DataFrame) -> DataFrame:
    """The table left by applying each document's rows as a range replacement, in fetch order.

    ``rows`` are :func:`document_rows`.  A row survives when no later
    document (greater ``(fetched_at, doc_path)``) of its location has
    ``lo <= observation_time <= hi``.  Each document's bounds are spread over
    the months they touch, and the anti-join runs on ``(location_id,
    yyyymm)``; Spark broadcasts the bounds only when its size estimate allows.
    """
    bounds = batch_bounds(rows)
    spread = bounds.select(
        "location_id",
        F.explode(_months_between(F.col("lo"), F.col("hi"))).alias("yyyymm"),
        F.col("fetched_at").alias("b_fetched_at"),
        F.col("doc_path").alias("b_doc_path"),
        "lo",
        "hi",
    )
    r = rows.alias("r")
    b = spread.alias("b")
    later = (F.col("b.b_fetched_at") > F.col("r.fetched_at")) | (
        (F.col("b.b_fetched_at") == F.col("r.fetched_at")) & (F.col("b.b_doc_path") > F.col("r.doc_path"))
    )
    cond = [
        F.col("r.location_id") == F.col("b.location_id"),
        F.col("r.yyyymm") == F.col("b.yyyymm"),
        later,
        F.col("r.observation_time") >= F.col("b.lo"),
        F.col("r.observation_time") <= F.col("b.hi"),
    ]
    return r.join(b, cond, "left_anti")


def stored_weather(rows: DataFrame) -> DataFrame:
    """Rows in the stored weather table's columns and order."""
    return rows.select("location_id", "observation_time", *WEATHER_READINGS, "loaded_at", "yyyymm")
