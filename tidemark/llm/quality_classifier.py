"""Quality scores of texts from their passages, by attention-based multiple-instance learning.

Labels say whether a document is good, not which part of it decides.  So every passage
of 64 words is encoded on its own, a gated attention learns which passages matter, and
the score is read from the passages' average under that attention.  All weights are
learned together from document labels.

A passage is described by how often pairs of neighbouring bytes occur in it, which
shows symbols, shouting, markup and endless repetition in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import WHITE_SPACE
from tidemark.sources.tables import read_input

#: Learning reads at most about so many labelled texts and characters, chosen by a hash of the id.
MAX_EXAMPLES = 6_000
MAX_CHARS = 40_000_000
#: Score from which a document counts as good.
THRESHOLD = 0.5

PASSAGE_WORDS = 64
PAIRS = 512
#: Passages of about so many bytes or fewer say little, and are drawn towards an empty one.
FEW_BYTES = 64
#: Inputs of a passage: frequencies of byte pairs, and how much a few of them prevail.
INPUTS = PAIRS + 1
HIDDEN = 32
GATES = 16
#: Shapes of the weights, in the order in which they are stored.
SHAPES = {"encode": (INPUTS, HIDDEN), "offset": (HIDDEN,), "mark": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,), "judge": (HIDDEN,), "bias": (1,)}
#: Bytes encoded at once.  A longer text is cut here, between words where it has any.
SLICE = 1 << 20

_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_FIRST, _SECOND = np.random.default_rng(11).integers(0, PAIRS, (2, 256))


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (number of the first text, bytes, bounds of the texts in them); a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + SLICE, "right")) - 1
        if end > at:
            yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end
            continue
        start, stop = offsets[at], offsets[at + 1]
        while start < stop:
            cut = min(start + SLICE, stop)
            spaces = np.flatnonzero(_SPACE[data[start:cut]]) if cut < stop else []
            cut = start + int(spaces[-1]) + 1 if len(spaces) else cut
            yield at, data[start:cut], np.array([0, cut - start])
            start = cut
        at += 1


def encode_passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (number of the text, inputs) of all passages; a text without words has one."""
    for first, data, bounds in _slices(texts):
        count = len(bounds) - 1
        space = _SPACE[data]
        opens = ~space
        opens[1:] &= space[:-1]
        starts = bounds[:-1][np.diff(bounds) > 0]
        opens[starts] = ~space[starts]
        words = np.append(0, np.cumsum(opens))
        passages = np.maximum(1, -(-np.diff(words[bounds]) // PASSAGE_WORDS))
        base = np.cumsum(passages) - passages
        text = np.repeat(np.arange(count), np.diff(bounds))
        passage = base[text] + np.maximum(0, words[1:] - 1 - words[bounds[text]]) // PASSAGE_WORDS
        before = np.append(np.uint8(32), data[:-1]) if len(data) else data
        before[starts] = 32
        pair = (_FIRST[before] + _SECOND[data]) % PAIRS
        seen = np.bincount(passage * PAIRS + pair, minlength=passages.sum() * PAIRS).reshape(-1, PAIRS)
        share = seen / (FEW_BYTES + seen.sum(axis=1, keepdims=True))
        prevail = np.sqrt((share**2).sum(axis=1, keepdims=True))
        yield first + np.repeat(np.arange(count), passages), np.hstack([np.sqrt(share), 4 * prevail]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _attention(w: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Encoded passages, their marks and gates, and their attention before it is shared out within a text.

    Marks and gates lie between -1 and 1, so the exponent needs no shift.
    """
    h = np.tanh(x @ w["encode"] + w["offset"])
    mark, gate = np.tanh(h @ w["mark"]), _sigmoid(h @ w["gate"])
    return h, mark, gate, np.exp((mark * gate) @ w["attend"])


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weighted log loss over texts whose passages start at ``starts``."""
    owner = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(x)))
    h, mark, gate, raw = _attention(w, x)
    a = raw / np.add.reduceat(raw, starts)[owner]
    text = np.add.reduceat(a[:, None] * h, starts)
    error = (_sigmoid(text @ w["judge"] + w["bias"]) - labels) * weight / len(starts)

    to_text = (error[:, None] * w["judge"])[owner]
    to_a = (to_text * h).sum(axis=1)
    to_raw = a * (to_a - np.add.reduceat(a * to_a, starts)[owner])
    to_both = to_raw[:, None] * w["attend"]
    to_mark, to_gate = to_both * gate * (1 - mark**2), to_both * mark * gate * (1 - gate)
    to_h = (a[:, None] * to_text + to_mark @ w["mark"].T + to_gate @ w["gate"].T) * (1 - h**2)
    return {
        "encode": x.T @ to_h,
        "offset": to_h.sum(axis=0),
        "mark": h.T @ to_mark,
        "gate": h.T @ to_gate,
        "attend": (mark * gate).T @ to_raw,
        "judge": text.T @ error,
        "bias": error.sum(keepdims=True),
    }


def learn(bags: list[np.ndarray], labels: np.ndarray, steps: int = 3000, batch: int = 64, rate: float = 3e-3, decay: float = 1e-3) -> dict[str, np.ndarray]:
    """Weights fitted to texts, given as the inputs of their passages, and their labels (0 or 1).

    Both labels count alike in total, up to a factor of three for the rarer one.
    """
    draw = np.random.default_rng(7)
    w = {name: draw.normal(0, 1 / np.sqrt(shape[0]), shape) for name, shape in SHAPES.items()}
    w["offset"][:] = w["bias"][:] = 0
    first = {name: np.zeros(shape) for name, shape in SHAPES.items()}
    second = {name: np.zeros(shape) for name, shape in SHAPES.items()}
    good = labels.mean()
    weight = np.where(labels == 1, min(3.0, max(1.0, (1 - good) / max(good, 1e-9))), min(3.0, max(1.0, good / max(1 - good, 1e-9))))
    for step in range(1, steps + 1):
        chosen = draw.integers(0, len(bags), batch)
        some = [bags[i] for i in chosen]
        starts = np.cumsum([0, *map(len, some[:-1])])
        slopes = _gradients(w, np.concatenate(some), starts, labels[chosen], weight[chosen])
        pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for name, slope in slopes.items():  # Adam
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.001 * (slope**2 - second[name])
            w[name] -= pace * (first[name] / (np.sqrt(second[name]) + 1e-8) + decay * w[name])
    return w


def some_labels(labels: DataFrame, id_col: str = "doc_id", most: int = MAX_EXAMPLES) -> DataFrame:
    """At most about ``most`` labels, chosen by a hash of the id, so that they can be sent to every task."""
    share = min(1.0, most / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64(F.lit("label"), id_col), F.lit(1_000_000)) < round(share * 1_000_000))


def train(labelled: DataFrame, max_examples: int = MAX_EXAMPLES, max_chars: int = MAX_CHARS) -> dict[str, np.ndarray] | None:
    """Fit the classifier to rows of ``id, text, label``, in one task.

    At most about ``max_examples`` texts and ``max_chars`` characters are read, which bounds the
    task's memory; they are chosen by a hash of the id.  Rows without a label are skipped; without
    any left there is no model.
    """
    labelled = labelled.where("label is not null").select("text", F.col("label").cast("double").alias("label"), F.xxhash64("id").alias("h"))
    rows, chars = labelled.agg(F.count("*"), F.sum(F.length("text"))).first()
    share = min(1.0, max_examples / max(1, rows), max_chars / max(1, chars or 0))
    chosen = labelled.where(F.pmod("h", F.lit(1_000_000)) < round(share * 1_000_000)).withColumn("model", F.lit(1))

    def fit(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["h", "text"])
        parts: list[list[np.ndarray]] = [[] for _ in range(len(found))]
        for owner, x in encode_passages(pa.array(found["text"], pa.large_string())):
            numbers, starts = np.unique(owner, return_index=True)
            for i, part in zip(numbers, np.split(x, starts[1:])):
                parts[i].append(part)
        w = learn([np.concatenate(p) for p in parts], found["label"].to_numpy(float))
        return pd.DataFrame({"weights": [np.concatenate([w[name].ravel() for name in SHAPES])]})

    fitted = chosen.groupBy("model").applyInPandas(fit, "weights array<double>").collect()
    if not fitted:
        return None
    cuts = np.cumsum([int(np.prod(shape)) for shape in SHAPES.values()])[:-1]
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(np.array(fitted[0]["weights"]), cuts))}


def score(docs: DataFrame, model: dict[str, np.ndarray] | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1; higher: likelier good) of every row, from its whole text alone.

    A null or empty text counts as one passage without words.  Without a model all score 0.5.
    """

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(texts), 0.5))
        w = {name: part.astype(np.float32) for name, part in model.items()}
        total, text = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN))
        for owner, x in encode_passages(texts):
            h, _, _, raw = _attention(w, x)
            numbers, starts = np.unique(owner, return_index=True)
            total[numbers] += np.add.reduceat(raw, starts)
            text[numbers] += np.add.reduceat(raw[:, None] * h, starts)
        return pa.array(_sigmoid(text @ w["judge"] / np.maximum(total, 1e-30) + w["bias"]))

    # Long texts are cut into slices, so memory follows the batch, not its passages.
    return docs.select(F.col(id_col).alias("id"), scores(F.col(text_col)).alias("score"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, and whether its label was kept from the learner."""
    docs, labels = (read_input(spark, folder, t) for t in ("documents", "labels"))
    known = labels.where("quality is not null").where(~_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("label"))
    # Only the texts to learn from are needed, so the few labels go to the documents.
    model = train(docs.join(F.broadcast(some_labels(known)), "doc_id").select(F.col("doc_id").alias("id"), "text", "label"))
    return score(docs, model).select(
        F.col("id").alias("doc_id"),
        _held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
