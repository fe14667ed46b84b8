"""From raw documents to packed training sequences, in five stored stages.

Each stage takes the documents that the one before kept and returns documents with
the same columns; the last returns packed token pieces.  ``run`` writes every
stage's result as Parquet under ``spark.checkpoint.dir`` and reads it back, so a
failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import line_dedup, ngram_join, packing, quality_rules, toxicity
from tidemark.sources.tables import read_input
from tidemark.workspace import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels in ``sf_dir``, does not call toxic."""
    rows = docs.select(F.struct("*").alias("row"))  # keeps a column of theirs called score
    scored = toxicity.score(rows, toxicity.toxicity_model(spark, sf_dir), text_col="row.text")
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    refused = quality_rules.judge(docs).where("not kept").select("doc_id")
    return docs.join(refused, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those with no line left go."""
    own = {c: f"own_{c}" for c in ("n_lines", "n_removed") if c in docs.columns}
    cleaned = line_dedup.drop_repeated_lines(docs.withColumnsRenamed(own))
    left = cleaned.where((F.col("n_removed") == 0) | F.rlike("text", F.lit(r"[^\x20\x09-\x0D]"))).drop("n_lines", "n_removed")
    left = left.withColumnsRenamed({renamed: c for c, renamed in own.items()})
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    later = ngram_join.similar_groups(docs).where("id != group_id").select(F.col("id").alias("doc_id"))
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their place in sequences of 2048 tokens."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    folder = new_workspace(spark, "corpus")
    docs = read_input(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
