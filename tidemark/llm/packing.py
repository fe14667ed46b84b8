"""Packing of tokenised documents into fixed-length training sequences.

A sequence has three capacities: tokens, pieces and attention cost (the sum of
squared piece lengths).  Pieces are placed longest first.  Of the open
sequences with room in every dimension, the one chosen leaves the smallest
weighted residual (``rule="norm"``) or matches the piece's needs best
(``rule="dot"``).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import text_encoder
from tidemark.sources.tables import read_input
from tidemark.workspace import new_workspace

#: Pieces that one task packs together.  Each task leaves a few sequences part-filled.
PIECES_PER_TASK = 25_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and the weight of each dimension in the choice of a sequence."""

    tokens: int = 2048
    pieces: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut every document's token ids, ended by ``end_id``, into pieces of at most ``max_tokens``.

    Returns ``doc_id, piece, start, length, ids_crc32``.  Only longer documents are cut;
    all pieces but the first are then full.  A null text counts as empty and gives one
    piece that holds ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoder.ids(text.as_py() or ""), end_id).astype("<u4")
                n = len(ids)
                start, piece = 0, 0
                while start < n:
                    length = (n - start) % max_tokens or max_tokens
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start : start + length])))
                    start, piece = start + length, piece + 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, given longest first; return each one's sequence number and offset."""
    limits = np.array([capacity.tokens, capacity.pieces, capacity.attention], float)
    weights = np.array(capacity.weights) / limits**2
    room = np.empty((3, len(lengths)))
    number = np.empty(len(lengths), np.int64)
    shortest = lengths[-1] if len(lengths) else 0
    least = np.array([shortest, 1, shortest**2], float)
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n_open = n_all = 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1, length * length], float)
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
        best = -1
        if n_open:
            left = room[:, :n_open] - need[:, None]
            fits = left.min(axis=0) >= 0
            if fits.any():
                if capacity.rule == "dot":
                    cost = -((weights * need) @ room[:, :n_open])
                else:
                    cost = weights @ (left * left)
                best = int(np.where(fits, cost, np.inf).argmin())
        if best < 0:
            best, n_open, n_all = n_open, n_open + 1, n_all + 1
            room[:, best], number[best] = limits, n_all - 1
        sequence[i], offset[i] = number[best], capacity.tokens - room[0, best]
        room[:, best] -= need
        if (room[:, best] < least).any():  # nothing more fits: the last open sequence takes its place
            n_open -= 1
            room[:, best], number[best] = room[:, n_open], number[n_open]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to the token capacity.

    Rows are spread evenly over tasks whatever their document or source, and each task packs
    its share.  An empty table stays empty.  Earlier places, in columns of the same names, are replaced.  ``pieces`` should be stored: it is counted first.
    """
    pieces = pieces.drop("sequence_id", "offset")
    n_tasks = -(-pieces.count() // pieces_per_task) or 1
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = list(batches)
        if not share:
            return
        rows = pa.Table.from_batches(share)
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        sequence += TaskContext.get().partitionId() << 32
        rows = rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from rows.to_batches()

    spread = pieces.repartition(n_tasks, F.xxhash64(*columns)).sortWithinPartitions(F.desc("length"), *columns)
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return spread.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of at most 2048 tokens, packed into as few sequences as best fit finds."""
    return pack_texts(read_input(spark, folder, "documents"), tokenizer_dir)


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack ``doc_id, text`` rows; the pieces are stored between the two steps."""
    spark = docs.sparkSession
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = new_workspace(spark, "pieces")
    token_pieces(docs, path).write.parquet(stored)
    return pack(spark.read.parquet(stored))
