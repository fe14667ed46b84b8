"""Near-duplicate documents by a chosen-path join over word n-grams.

A text is the set of its runs of five words.  Texts whose sets have a Jaccard
similarity of 0.8 or more are linked.

Each set picks a few of its n-grams by a shared random hash, so similar sets tend
to pick the same; those that do meet in a bucket.  Buckets too large to compare
are split again by further n-grams.  One such run finds a linked pair with a known
probability, and runs are repeated until the target recall is reached.  Inside
buckets, texts are compared by short sketches; what these suggest is then verified
on the full sets, group by group.

Texts with equal sets are compared once, as one text.  No pair leaves a task:
tasks return the number of links of each text and the group it belongs to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.hashing import WordHasher, mix, windows
from tidemark.llm.lookup import may_be_in
from tidemark.sources.tables import read_input
from tidemark.workspace import new_workspace

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99
#: Levels of splitting, and the size up to which a bucket is compared as it is.
DEPTH = 3
BUCKET = 512
#: Rows and n-grams that one task holds at a time, twice over for two blocks of a bucket.
BLOCK = 8192
BLOCK_NGRAMS = 1 << 21
#: Rows of a task that are compared with all its others at once.
TILE = 512
#: Places in a sketch, and how far below the threshold a sketch's estimate may lie (five deviations).
PLACES = 64
MARGIN = 0.25


def runs_needed(recall: float, depth: int) -> int:
    """Runs after which a pair just at the threshold has met in a bucket of the last level.

    Two such sets pick at least one common n-gram on average, so one level finds them with
    1 - 1/e, and each further level with 1 - exp(-what the one before left).
    """
    met = 1.0
    for _ in range(depth):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of every text's word n-grams; fewer words than that make one n-gram."""
    for _, words, bounds in WordHasher().texts(texts):
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(mix(windows(words[a:b], WORDS)))


def sketch(ngrams: np.ndarray) -> bytes:
    """The smallest hash in each of 64 equal ranges, cut to 16 bits; zero where a range is empty."""
    edges = np.arange(PLACES, dtype=np.uint64) << np.uint64(64 - 6)
    at = np.searchsorted(ngrams, edges)
    full = at < np.append(at[1:], len(ngrams))
    out = np.zeros(PLACES, np.uint16)
    out[full] = (ngrams[at[full]] >> np.uint64(16)).astype(np.uint16) | np.uint16(1)
    return out.tobytes()


def chosen_paths(ngrams: np.ndarray, seeds: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """N-grams picked under each seed: (number of the seed, path they lead to)."""
    limit = np.uint64(min(2**64 - 1, int(2**64 / (threshold * len(ngrams)))))
    parents, paths = [], []
    factors, onward = seeds | np.uint64(1), seeds * np.uint64(3)
    for i, factor in enumerate(factors):  # one product per n-gram scrambles the high bits that decide
        picked = ngrams[ngrams * factor <= limit]
        parents.append(np.full(len(picked), i))
        paths.append(mix(picked + onward[i]))
    return np.concatenate(parents), np.concatenate(paths)


def sketches(docs: DataFrame, runs: int) -> DataFrame:
    """Per text with words: ``id, n, same`` (hash of the whole set), its sketch and its paths by level."""
    first = mix(np.arange(1, runs + 1, dtype=np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ngrams in zip(batch["id"].to_pylist(), ngram_sets(batch["text"])):
                if not len(ngrams):
                    continue
                levels, seeds = [], first
                for level in range(DEPTH):
                    parents, paths = chosen_paths(ngrams, seeds, THRESHOLD) if len(seeds) else (first[:0], first[:0])
                    above = seeds[parents.astype(int)] if level else paths
                    levels += [{"level": level, "above": a, "path": p} for a, p in zip(above.view(np.int64).tolist(), paths.view(np.int64).tolist())]
                    seeds = paths
                same = int(mix(np.array([np.bitwise_xor.reduce(mix(ngrams + np.uint64(len(ngrams))))], np.uint64)).view(np.int64)[0])
                rows.append((doc_id, len(ngrams), same, sketch(ngrams), levels))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["id", "n", "same", "sketch", "paths"]
    path = pa.struct([("level", pa.int32()), ("above", pa.int64()), ("path", pa.int64())])
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(path)]
    schema = "id long, n long, same long, sketch binary, paths array<struct<level:int,above:long,path:long>>"
    return docs.mapInArrow(describe, schema)


def in_blocks(rows: DataFrame, weight: Column) -> DataFrame:
    """Send the rows of each ``bucket`` to tasks that compare one or two blocks of it.

    ``weight`` says how many blocks the whole bucket fills; nearly all fit in one, where each row is
    sent once.  In a larger one every row meets every other in exactly one task.
    """
    blocks = F.greatest(F.ceil(weight), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    spread = rows.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    keyed = spread.withColumn("task", F.xxhash64("bucket", low, high)).withColumn("side", F.when(low == high, 0).when(F.col("_own") == low, 1).otherwise(2))
    return keyed.drop("_own", "_other", "bucket", "size", "total").repartition("task").sortWithinPartitions("task", "id")


def _tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows of equal ``task``, two or more."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        task = table["task"].to_numpy()
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                yield table.slice(a, b - a)
        rest = table.slice(cuts[-1])
    if rest is not None and rest.num_rows > 1:
        yield rest


class Groups:
    """The first row that each of some rows is connected to, as links come in."""

    def __init__(self, count: int):
        self.first = np.arange(count)

    def join(self, row: int, linked: np.ndarray) -> None:
        """Connect ``row`` with the rows marked in ``linked``."""
        found = self.first[linked]
        low = min(found.min(), self.first[row])
        if self.first[row] != low or (found != low).any():
            joined = np.zeros(len(self.first), bool)
            joined[found] = joined[self.first[row]] = True
            self.first[joined[self.first]] = low


def _compare(rows: DataFrame, measure: type[Sketches] | type[Sets]) -> DataFrame:
    """Per row of every task: ``id``, its number of ``links`` and the smallest ``id`` it is connected to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for table in _tasks(batches):
            ids, side = table["id"].to_numpy(), table["side"].to_numpy()
            compare, groups, links = measure(table), Groups(len(ids)), np.zeros(len(ids), np.int64)
            for start in range(0, len(ids), TILE):
                tile = slice(start, start + TILE)
                linked = compare.linked(tile)
                if side[0]:
                    linked &= side[tile, None] != side[None, :]
                linked[np.arange(len(linked)), np.arange(start, start + len(linked))] = False
                links[tile] = linked.sum(axis=1)
                for i in np.flatnonzero(links[tile]):
                    groups.join(start + i, linked[i])
            some = np.flatnonzero(links)
            found += zip(ids[some].tolist(), links[some].tolist(), ids[groups.first[some]].tolist())
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["id", "links", "label"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["id", "links", "label"])

    return rows.mapInArrow(run, "id long, links long, label long")


class Sketches:
    """Finds pairs whose sketches and sizes allow the threshold."""

    def __init__(self, table: pa.Table):
        self.marks = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, PLACES)
        self.n = table["n"].to_numpy()
        self.empty = (self.marks == 0).astype(np.float32)

    def linked(self, tile: slice) -> np.ndarray:
        marks, n = self.marks[tile], self.n[tile, None]
        equal = np.zeros((len(marks), len(self.n)), np.int16)
        step = max(1, (1 << 20) // equal.size)  # small buckets take all places at once
        for place in range(0, PLACES, step):
            some = slice(place, place + step)
            equal += (marks[:, None, some] == self.marks[None, :, some]).sum(axis=2, dtype=np.int16)
        empty = self.empty[tile] @ self.empty.T
        close = np.minimum(n, self.n) >= THRESHOLD * np.maximum(n, self.n)
        return close & (equal - empty >= (THRESHOLD - MARGIN) * (PLACES - empty))


class Sets:
    """Finds pairs whose full sets reach the threshold."""

    def __init__(self, table: pa.Table):
        sets = [np.frombuffer(x, np.uint64) for x in table["ngrams"].to_pylist()]
        self.n = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.n)
        _, ngram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[ngram] > 1
        owner, ngram = owner[shared], np.unique(ngram[shared], return_inverse=True)[1]
        order = np.argsort(ngram, kind="stable")
        self.owner, self.ngram = owner[order], ngram[order]

    def linked(self, tile: slice) -> np.ndarray:
        n = self.n[tile, None]
        common = np.zeros((len(n), len(self.n)), np.float32)
        width = max(64, (1 << 22) // len(self.n))
        last = int(self.ngram[-1]) + 1 if len(self.ngram) else 0
        for start in range(0, last, width):
            a, b = np.searchsorted(self.ngram, [start, start + width])
            has = np.zeros((len(self.n), min(width, last - start)), np.float32)
            has[self.owner[a:b], self.ngram[a:b] - start] = 1
            common += has[tile] @ has.T
        return common >= THRESHOLD * (n + self.n - common) - 1e-3


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", recall: float = RECALL) -> DataFrame:
    """Group and links of every document.

    Returns ``id``; ``group_id``, the smallest id connected to it by links; ``n_links``, the number
    of different texts linked to its own; ``copy_of``, the smallest id with the same set; and
    ``n_copies``.  A null, empty or blank text is linked to nothing and stands alone.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "ngrams")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches(docs, runs_needed(recall, DEPTH)).write.parquet(f"{folder}/sketches")
    described = spark.read.parquet(f"{folder}/sketches")
    copies = described.groupBy("same", "n").agg(F.min("id").alias("copy_of"), F.count("*").alias("n_copies"))
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    texts = described.join(copies.select(F.col("copy_of").alias("id")), "id", "left_semi")

    paths = texts.select("id", F.explode("paths").alias("p")).select("id", "p.*")
    compared, large = [], None
    for level in range(DEPTH):
        rows = paths.where(F.col("level") == level).select("id", "above", F.col("path").alias("bucket"))
        if large is not None:
            rows = rows.join(large, "above", "left_semi")
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        sizes.write.parquet(f"{folder}/sizes{level}")
        sizes = spark.read.parquet(f"{folder}/sizes{level}")
        last = level == DEPTH - 1
        compared.append(rows.join(sizes if last else sizes.where(F.col("size") <= BUCKET), "bucket").select("bucket", "id", "size"))
        large = sizes.where(F.col("size") > BUCKET).select(F.col("bucket").alias("above"))
    buckets = compared[0]
    for more in compared[1:]:
        buckets = buckets.union(more)
    near = _compare(in_blocks(buckets.join(texts.select("id", "n", "sketch"), "id"), F.col("size") / BLOCK), Sketches)
    groups = components(near.selectExpr("id AS a", "label AS b"), f"{folder}/near")
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in ngram_sets(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch[c] for c in names] + [sets], [*names, "ngrams"])

    names = ["id", "bucket", "size", "total"]
    sizes = groups.join(texts.selectExpr("id AS node", "n"), "node").groupBy("label").agg(F.count("*").alias("size"), F.sum("n").alias("total"))
    members = groups.join(sizes, "label").selectExpr("node AS id", "label AS bucket", "size", "total")
    full = may_be_in(docs, groups.selectExpr("node AS id"), "id").join(members, "id").select(*names, "text")
    full = full.mapInArrow(pack, "id long, bucket long, size long, total long, ngrams binary")
    weight = F.greatest(F.col("size") / BLOCK, F.col("total") / BLOCK_NGRAMS)
    _compare(in_blocks(full, weight), Sets).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    joined = components(links.selectExpr("id AS a", "label AS b"), f"{folder}/linked")
    counted = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    linked = joined.withColumnsRenamed({"node": "copy_of", "label": "group_id"}).join(counted.withColumnRenamed("id", "copy_of"), "copy_of")

    classes = copies.join(linked, "copy_of", "left")
    found = described.select("id", "same", "n").join(classes, ["same", "n"])
    return docs.select("id").join(found, "id", "left").select(
        "id",
        F.coalesce("group_id", "copy_of", "id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("copy_of", "id").alias("copy_of"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group and number of links of every document."""
    return similar_groups(read_input(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
