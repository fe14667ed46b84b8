"""Byte pair encoding and decoding with a segment tree over adjacent pairs.

The leaves of the tree hold the merge rank of each symbol and its right
neighbour.  The root gives the lowest rank, and a walk down, left first, the
leftmost pair that has it.  A merge changes three leaves, so a word of n
characters takes O(n log n) steps however long it is.

Vocabularies are ``tokenizers`` files of the kind that lower-cases, drops white
space and marks word ends with a suffix.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.tokens import byte_characters
from tidemark.sources.tables import read_input

#: Rank of a pair that does not merge.
NEVER = 1 << 60
#: Words remembered per Python worker (about 250 bytes each).
MAX_WORDS = 700_000
#: Rows per Arrow batch handed back to Spark.
ROWS_OUT = 1_000

#: Latin-1 words, where these patterns split as the vocabulary's own rules do.
_LATIN = re.compile("[!-~¡-ÿ]+")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[^\\W\\d_¹²³¼½¾]+|[\\d¹²³¼½¾]|(?:[^\\w]|_)+")
#: Beyond Latin-1, and a full stop or comma after a word: both are pieces of their own.
_WIDE = re.compile("[^\x00-ÿ]")
_WORD_END = re.compile("(?<=[a-z])([.,])(?=[ \n])")


def merge_pairs(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the leftmost pair of lowest rank until none is left.

    ``merges`` maps a pair of symbols to its rank and the symbol it becomes.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    symbols = symbols.copy()
    size = 1 << (n - 2).bit_length() if n > 2 else 1
    none = (NEVER, -1)
    tree = [NEVER] * (2 * size)
    tree[size : size + n - 1] = [merges.get(pair, none)[0] for pair in zip(symbols, symbols[1:])]
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def put(at: int, rank: int) -> None:
        at += size
        tree[at] = rank
        while at > 1:
            at >>= 1
            tree[at] = min(tree[2 * at], tree[2 * at + 1])

    while (lowest := tree[1]) != NEVER:
        at = 1
        while at < size:
            at *= 2
            at += tree[at] != lowest
        left = at - size
        right = after[left]
        symbols[left] = merges[symbols[left], symbols[right]][1]
        symbols[right] = -1
        following = after[left] = after[right]
        if right < n - 1:
            put(right, NEVER)
        if following < n:
            before[following] = left
            put(left, merges.get((symbols[left], symbols[following]), none)[0])
        else:
            put(left, NEVER)
        if (previous := before[left]) >= 0:
            put(previous, merges.get((symbols[previous], symbols[left]), none)[0])
    return [s for s in symbols if s >= 0]


class PairCoder:
    """Encodes and decodes whole texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            loaded = json.load(file)
        vocab = loaded["model"]["vocab"]
        self.suffix = loaded["model"]["end_of_word_suffix"] or ""
        self.merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(loaded["model"]["merges"])
        }
        characters = byte_characters()
        self.inner = [vocab[characters[b]] for b in range(256)]
        self.last = [vocab[characters[b] + self.suffix] for b in range(256)]
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.any_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.names = {i: t for t, i in (vocab | self.special).items()}
        rules = Tokenizer.from_file(path)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.byte_of = {c: b for b, c in characters.items()}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str, raw: Callable[[], list[int]]) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            data = raw()
            symbols = [*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]]
            ids = np.array(merge_pairs(symbols, self.merges), "<u4").tobytes()
            if len(self.pieces) >= MAX_WORDS:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if _LATIN.fullmatch(word):
            return b"".join([self._piece(p, lambda p=p: list(p.encode())) for p in _PIECES.findall(word.lower())])
        parts = [p for p, _ in self.split(self.normalize(word))]
        return b"".join([self._piece(f" {p}", lambda p=p: [self.byte_of[c] for c in p]) for p in parts])

    def _plain(self, text: str) -> bytes:
        words, out = self.words, []
        if not _WIDE.search(text):  # fewer different words to encode
            text = _WORD_END.sub(r" \1", text.lower())
        for word in text.replace("\n", " ").split(" "):
            ids = words.get(word)
            if ids is None:
                if len(words) >= MAX_WORDS:
                    words.clear()
                ids = words[word] = self._word(word)
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not self.any_special or "<" not in text:
            return self._plain(text)
        parts = self.any_special.split(text)
        return b"".join(
            np.array([self.special[p]], "<u4").tobytes() if i % 2 else self._plain(p) for i, p in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, special ones included, joined by spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_CODERS: dict[str, PairCoder] = {}


def pair_coder(path: str) -> PairCoder:
    """The worker's coder for a vocabulary file; kept between tasks."""
    if path not in _CODERS:
        _CODERS[path] = PairCoder(path)
    return _CODERS[path]


def _map_column(rows: DataFrame, source: str, target: str, kind: str, function: Callable) -> DataFrame:
    """Replace columns ``source`` and ``target`` by ``target = function(value)``; nulls are passed on as None."""
    kept = [c for c in rows.columns if c not in (source, target)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_OUT):
                batch = whole.slice(start, ROWS_OUT)
                values = pa.array([function(v.as_py()) for v in batch[source]], pa.binary() if kind == "binary" else pa.string())
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), values], [*kept, target])

    schema = rows.select(*kept, F.lit(None).cast(kind).alias(target)).schema
    return rows.mapInArrow(run, schema)


def encode_texts(rows: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``ids``: packed little-endian unsigned 32-bit integers.

    A null or empty text gives no ids.  All other columns stay, but for one that is called ``ids``.
    """
    return _map_column(rows, text_col, "ids", "binary", lambda text: pair_coder(vocabulary).encode(text or ""))


def decode_ids(rows: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """Replace a column of packed ids by ``decoded``, the tokens joined by spaces."""
    return _map_column(rows, ids_col, "decoded", "string", lambda ids: pair_coder(vocabulary).decode(ids or b""))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(read_input(spark, folder, "documents").select("doc_id", "text"), path)
    digested = encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    return decode_ids(digested, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
