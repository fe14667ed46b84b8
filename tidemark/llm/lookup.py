"""Small constant tables that every task can look up inside built-in expressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a table of marks.
MARK_BYTES = 1 << 18


def byte_table(rows: DataFrame, size: int) -> bytes:
    """``slot, value`` rows (values 1 to 127, one per slot) as a table of ``size`` bytes.

    This is all that reaches the driver: at most one row per slot, however large the corpus.
    """
    found = rows.select(F.col("slot").cast("int"), F.col("value").cast("int")).toArrow()
    table = np.zeros(size, np.uint8)
    table[found["slot"].to_numpy()] = found["value"].to_numpy()
    return table.tobytes()


def look_up(table: Column, slot: Column) -> Column:
    """The byte at ``slot``; zero where there was no row."""
    return F.ascii(F.substring(table, slot + 1, 1).cast("string"))


def may_be_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``wanted``, before a join moves the rest.

    Keys are marked by hash, so every wanted row stays, and a few others.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(MARK_BYTES)).cast("int")
    marks = byte_table(wanted.select(slot.alias("slot"), F.lit(1).alias("value")).distinct(), MARK_BYTES)
    # As the result of a subquery the table stays out of the plan's text, which Spark keeps for every step.
    table = rows.sparkSession.createDataFrame([(marks,)], "marks binary").scalar()
    return rows.where(look_up(table, slot) == 1)
