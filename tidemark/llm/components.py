"""Connected components of a graph given by its edges, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Label every node of the ``a, b`` edges with the smallest node it is connected to: ``node, label``.

    Each step links the neighbours of a node to the smallest of them, first the larger ones, then
    the smaller ones, until only stars are left; long chains take a logarithmic number of steps.
    Every step is stored under ``folder``, so lost executors cost one step at most.
    """
    spark = edges.sparkSession
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges.where("a != b").select(larger, smaller).distinct().write.parquet(f"{folder}/0")
    step, before = 0, None
    while True:
        links = spark.read.parquet(f"{folder}/{step}")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.selectExpr("a AS node", "b AS label").union(links.selectExpr("b AS node", "b AS label").distinct())
        before, step = state, step + 1

        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(root, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        down.union(root).distinct().write.parquet(f"{folder}/{step}")
