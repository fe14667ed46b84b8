"""Toxicity scores from a sparse linear model over hashed word n-grams.

The model is a logistic regression trained with FTRL-proximal: every weight has
its own learning rate, and the L1 term keeps all but the telling features at
zero, so the trained weights are a small table that is sent to every task.
Features are the presence of words, word pairs and pairs that skip one word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import PUNCTUATION, WHITE_SPACE, WordHasher, mix
from tidemark.sources.tables import read_input

#: Learning reads at most about this many labelled texts, chosen by a hash of their id.
MAX_EXAMPLES = 24_000
#: Score from which a document counts as toxic.
THRESHOLD = 0.7


@dataclass(frozen=True)
class Training:
    """Settings of the learner; ``bits`` bounds the number of weights, and so the broadcast."""

    bits: int = 20
    rate: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    #: Weight of a toxic example; they are the rarer ones.
    positive: float = 4.0
    #: Few examples are read again until so many steps are made.
    steps: int = 60_000
    least_passes: int = 8
    #: Examples that one task learns from.
    shard_rows: int = 8_000


def features(words: np.ndarray, bits: int) -> np.ndarray:
    """Feature numbers of one text, from the hashes of its words; some may repeat."""
    one, two = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
    pairs = mix(words[:-1] * one + words[1:])
    skips = mix(words[:-2] * two + words[2:])
    return (np.concatenate([words, pairs, skips]) >> np.uint64(64 - bits)).astype(np.int64)


def _hasher() -> WordHasher:
    return WordHasher(WHITE_SPACE + PUNCTUATION)


def _texts_of(batch: pa.RecordBatch | pa.Array) -> Iterator[np.ndarray]:
    for _, words, bounds in _hasher().texts(batch):
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield words[a:b]


def _weights(z: np.ndarray, n: np.ndarray, how: Training) -> np.ndarray:
    """The FTRL-proximal weights for gradient sums ``z`` and squared gradient sums ``n``."""
    shrunk = np.sign(z) * how.l1 - z
    return np.where(np.abs(z) <= how.l1, 0.0, shrunk / ((how.beta + np.sqrt(n)) / how.rate + how.l2))


def learn(examples: Iterable[np.ndarray], labels: np.ndarray, how: Training) -> np.ndarray:
    """Weights of all features, the constant term last, after a few passes over the examples.

    Examples are taken one by one and kept in short form.
    """
    size = 1 << how.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(7)
    examples = [np.append(np.unique(x), size).astype(np.int32) for x in examples]
    for _ in range(max(how.least_passes, min(100, how.steps // max(1, len(examples))))):
        for i in order.permutation(len(examples)):
            x = examples[i].astype(np.int64)
            zx, nx = z[x], n[x]
            w = _weights(zx, nx, how)
            w[-1] = -zx[-1] / ((how.beta + np.sqrt(nx[-1])) / how.rate)  # the constant is not shrunk
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            g *= how.positive if labels[i] else 1.0
            step = (np.sqrt(nx + g * g) - np.sqrt(nx)) / how.rate
            z[x] += g - step * w
            n[x] = nx + g * g
    weights = _weights(z, n, how)
    weights[-1] = -z[-1] / ((how.beta + np.sqrt(n[-1])) / how.rate)
    return weights


def train(labelled: DataFrame, how: Training = Training(), max_examples: int = MAX_EXAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model to rows of ``id, text, label``; return feature numbers and weights.

    Rows are dealt over tasks by a hash of their id; each learns from its share and the weights
    are averaged.  At most about ``max_examples`` rows are used, again by hash, which bounds a
    task's memory.  Rows without a label are skipped; no rows give no weights, and every text
    then scores 0.5.
    """
    labelled = labelled.where("label is not null").select("text", "label", F.xxhash64("id").alias("h"))
    rows = labelled.count()
    share = min(1.0, max_examples / max(1, rows))
    shards = -(-int(rows * share) // how.shard_rows) or 1
    chosen = labelled.where(F.pmod("h", F.lit(1_000_000)) < round(share * 1_000_000))
    dealt = chosen.withColumn("shard", F.pmod(F.shiftright("h", 20), F.lit(shards)))

    def fit(shard: pa.Table) -> pa.Table:
        order = np.argsort(shard["h"].to_numpy())
        labels = shard["label"].to_numpy()[order].astype(float)
        few = (shard["text"].take(pa.array(order[i : i + 256])).combine_chunks() for i in range(0, len(order), 256))
        weights = learn((features(words, how.bits) for texts in few for words in _texts_of(texts)), labels, how)
        at = np.flatnonzero(weights)
        return pa.table({"feature": at, "weight": weights[at]})

    found = dealt.groupBy("shard").applyInArrow(fit, "feature long, weight double")
    rows = found.groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).toPandas().sort_values("feature")
    return rows["feature"].to_numpy(np.int64), rows["weight"].to_numpy(float)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], how: Training = Training(), text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1; higher: likelier toxic) to every row, from its whole text alone.

    A null or empty text has only the constant term.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        at, weights = shared.value
        table = np.zeros((1 << how.bits) + 1)
        table[at] = weights
        telling = table != 0
        out = np.full(len(texts), table[-1])
        for i, words in enumerate(_texts_of(texts)):
            found = features(words, how.bits)
            out[i] += table[np.unique(found[telling[found]])].sum()
        return pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return docs.withColumn("score", scores(F.col(text_col)))


def _held_out(doc_id):
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """The model learned from the labelled documents that are not held out."""
    docs, labels = (read_input(spark, folder, t) for t in ("documents", "labels"))
    known = labels.where("toxic is not null").where(~_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    return train(docs.join(known, "doc_id").select(F.col("doc_id").alias("id"), "text", "label"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept from the learner."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return score(docs, toxicity_model(spark, folder)).select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
