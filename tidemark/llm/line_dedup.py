"""Removal of lines that repeat, or nearly repeat, an earlier line of the corpus.

Two lines match when the Jaccard similarity of their word sets is at least a
threshold.  The join is exact.  The words of a line are ordered from rare to
common; lines that match must share one of their few rarest words, at places and
with lengths that leave room for enough common words.  Only such pairs are
verified on their words.

Large groups of near copies would make a pair for every two of their lines.  So
each line is first compared with the earliest lines that have the same smallest or
the same largest word hash, which removes nearly all of such a group; the join
takes the rest.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.lookup import byte_table, may_be_in
from tidemark.sources.tables import read_input
from tidemark.workspace import new_workspace

THRESHOLD = 0.8
SPACES = r"[\x20\x09-\x0D]+"
NO_SPACE = r"[^\x20\x09-\x0D]"
#: Words are counted in so many buckets, which bounds the table that every task gets (one byte each).
BUCKET_BITS = 18
#: Parities of 64 bits each (a power of two) on which candidates are compared before their words are moved.
LANES = 4


def _words(line: Column) -> Column:
    """Words of a line.  Plain spaces are nearly always all there is, and far cheaper to split at."""
    others = reduce(or_, (F.contains(line, F.lit(c)) for c in "\t\v\f\r"))
    return F.array_remove(F.when(others, F.split(line, SPACES)).otherwise(F.split(line, " ")), "")


def _bucket(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, 64 - BUCKET_BITS).cast("int")


def word_levels(docs: DataFrame) -> Column:
    """How common words are, by bucket of their hash, as the logarithm of the bucket's count."""
    words = docs.select(F.explode(F.split("text", SPACES)).alias("word"))
    counts = words.groupBy(_bucket(F.xxhash64("word")).alias("slot")).count()
    table = byte_table(counts.select("slot", (1 + F.log2("count")).cast("int").alias("value")), 1 << BUCKET_BITS)
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<tinyint>")


def word_hashes(line: Column) -> Column:
    """Hashes of the distinct words of a line."""
    return F.array_distinct(F.transform(_words(line), lambda w: F.xxhash64(w)))


def from_rare_to_common(hashes: Column, levels: Column) -> Column:
    """Word hashes as numbers that sort from rare to common."""
    low = (1 << 56) - 1

    def number(word: Column) -> Column:
        level = F.coalesce(F.get(levels, _bucket(word)), F.lit(0)).cast("long")
        return F.shiftleft(level, 56).bitwiseOR(word.bitwiseAND(F.lit(low)))

    return F.sort_array(F.transform(hashes, number))


def _differing(a: str, b: str) -> Column:
    """The parities of two lines show so many words that only one of them has."""
    return F.bit_count(F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity")))


def _may_match(a: str, b: str, threshold: float, apart: Column | int = 0) -> Column:
    """Necessary conditions on lengths and on the parity of word hashes; they lose no match.

    ``apart`` counts words that are known to differ and are not in the parities.
    """
    n, m = F.abs(f"{a}.n"), F.abs(f"{b}.n")
    most = (n + m) * ((1 - threshold) / (1 + threshold)) + 1e-6
    return (n >= m * threshold - 1e-6) & (m >= n * threshold - 1e-6) & (_differing(a, b) + apart <= most)


def _verified(docs: DataFrame, lines: DataFrame, pairs: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Keys of the later lines of the pairs whose word sets reach the threshold.

    One match is enough, so each line is first compared with the one that seems closest (least
    ``apart``), and with its others only if that is no match.
    """
    spark = docs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    keys = pairs.select(F.explode(F.array("later", "earlier")).alias("key")).distinct()
    places = lines.join(keys, "key", "left_semi").select("key", "doc_id", "line")
    places.write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")

    per_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("key", "line")).alias("at"))
    found = may_be_in(docs, places, "doc_id").join(per_doc, "doc_id").select("doc_id", F.split("text", "\n").alias("all"), F.explode("at").alias("at"))
    contents = found.select("at.key", F.struct("doc_id", "at.line").alias("place"), F.get("all", F.col("at.line")).alias("content"))
    hashes = contents.select("key", "place", word_hashes(F.col("content")).alias("words"))
    hashes.select("*", F.size("words").alias("n"), _lanes().alias("lanes")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    closest = pairs.groupBy("later").agg(F.min(F.struct("apart", "earlier")).alias("e")).select("later", "e.earlier")
    _matches(closest, words, threshold).write.parquet(f"{folder}/matches/step=1")
    matched = spark.read.parquet(f"{folder}/matches/step=1").withColumnRenamed("key", "later")
    others = pairs.join(matched, "later", "left_anti").join(closest, ["later", "earlier"], "left_anti")
    _matches(others, words, threshold).write.parquet(f"{folder}/matches/step=2")
    return spark.read.parquet(f"{folder}/matches").select("key")


def _matches(pairs: DataFrame, words: DataFrame, threshold: float) -> DataFrame:
    """Keys of the later lines of those pairs that reach the threshold, by the words of each line."""
    # One parity per line says little about long lines; a longer one spares moving most of their words.
    marks = words.select("key", F.struct("place", "n", "lanes").alias("m"))
    close = pairs.join(marks.selectExpr("key AS later", "m AS a"), "later").join(marks.selectExpr("key AS earlier", "m AS b"), "earlier")
    differing = sum((F.bit_count(F.col("a.lanes")[i].bitwiseXOR(F.col("b.lanes")[i])) for i in range(LANES)), F.lit(0))
    most = (F.col("a.n") + F.col("b.n")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    close = close.where((F.col("b.place") < F.col("a.place")) & (differing <= most)).select("later", "earlier")

    both = close.join(words.selectExpr("key AS later", "words AS a"), "later").join(words.selectExpr("key AS earlier", "words AS b"), "earlier")
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(shared >= threshold * (F.size("a") + F.size("b") - shared) - 1e-9).select(
        F.col("later").alias("key")
    ).distinct()


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Places of all lines that match an earlier one: ``doc_id, line`` (from 0).

    Earlier means a smaller ``doc_id``, or the same and a smaller line number; the earlier line
    counts whether it is removed itself or not.  Lines without words never match.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "lines")
    docs = docs.select("doc_id", "text").where("text is not null")
    levels = word_levels(docs)

    # Blank lines are told by their text: a condition on the words would work them out a second time.
    exploded = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content")).where(F.col("content").rlike(NO_SPACE))
    hashed = exploded.select("doc_id", "line", word_hashes(F.col("content")).alias("hashes"))
    ends = F.array(F.array_min("hashes"), F.array_max("hashes")).alias("ends")
    sets = hashed.select("doc_id", "line", ends, from_rare_to_common(F.col("hashes"), levels).alias("words"))
    n = F.size("words")
    prefix = (n - F.ceil(n * threshold - 1e-9) + 1).cast("int")
    sets.select(
        "doc_id",
        "line",
        F.xxhash64("words").alias("key"),
        n.alias("n"),
        F.aggregate("words", F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(_power(w))).alias("parity"),
        F.transform(F.slice("words", F.lit(1), prefix), lambda w: w.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("rarest"),
        "ends",
    ).write.parquet(f"{folder}/all")
    every = spark.read.parquet(f"{folder}/all")

    # Lines with equal word sets are one line from here on, at the first of their places.  Only what
    # repeats is moved for it: most word sets occur once.
    place = F.struct("doc_id", "line")
    counted = every.groupBy("key").agg(F.min(place).alias("at"), F.count("*").alias("c"))
    counted.where("c > 1").select("key", "at").write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    is_first = F.col("at").isNull() | (place == F.col("at"))
    lines = every.join(copies, "key", "left").where(is_first).drop("at")

    by_hash = lines.select(F.explode("ends").alias("hash"), "doc_id", "line", "key", "n", "parity")
    earliest = by_hash.groupBy("hash").agg(F.min(F.struct("doc_id", "line", "key", "n", "parity")).alias("e"), F.count("*").alias("c"))
    led = earliest.where("c > 1").select("hash", "e.key", "e.n", "e.parity")
    near = by_hash.alias("a").join(led.alias("b"), "hash").where((F.col("a.key") != F.col("b.key")) & _may_match("a", "b", threshold))
    pairs = near.select(F.col("a.key").alias("later"), F.col("b.key").alias("earlier"), _differing("a", "b").alias("apart")).distinct()
    _verified(docs, lines, pairs, threshold, f"{folder}/1").write.parquet(f"{folder}/removed/step=1")
    removed = spark.read.parquet(f"{folder}/removed/step=1")

    # Both sides of the join are the same rows, so they are moved once.  A line removed above needs no
    # earlier match any more; its length turns negative, which leaves no room for one.
    known = copies.join(removed.select("key", F.lit(True).alias("gone")), "key", "full")
    marked = every.join(known, "key", "left").where(is_first)
    n = F.when(F.col("gone"), -F.col("n")).otherwise(F.col("n"))
    ready = marked.select("key", n.alias("n"), F.col("doc_id").alias("at"), _parities().alias("parities"), "rarest")  # once per line
    placed = ready.select("key", "n", "at", "parities", F.posexplode("rarest").alias("place", "word"))
    postings = placed.select("key", "n", "at", "place", "word", F.get("parities", F.col("place")).alias("parity"))
    a, b = postings.alias("a"), postings.alias("b")
    # The shared words still possible from this place on must suffice.
    room = F.least(F.col("a.n") - F.col("a.place"), F.abs("b.n") - F.col("b.place"))
    enough = room >= (F.abs("a.n") + F.abs("b.n")) * (threshold / (1 + threshold)) - 1e-6
    maybe_earlier = (F.col("a.at") >= F.col("b.at")) & (F.col("a.key") != F.col("b.key"))
    same_word = F.col("a.word") == F.col("b.word")
    # At the rarest word that two lines share, all words before it differ; the parities cover the rest.
    before = F.col("a.place") + F.col("b.place")
    met = a.join(b, same_word & maybe_earlier & enough & _may_match("a", "b", threshold, before))
    apart = (_differing("a", "b") + before).alias("apart")
    pairs = met.select(F.col("a.key").alias("later"), F.col("b.key").alias("earlier"), apart).groupBy("later", "earlier").agg(F.min("apart").alias("apart"))
    _verified(docs, lines, pairs, threshold, f"{folder}/2").write.parquet(f"{folder}/removed/step=2")

    gone = spark.read.parquet(f"{folder}/removed").select("key", F.lit(True).alias("gone"))
    repeated = F.col("gone").isNotNull() | (place != F.col("at"))
    return every.select("key", "doc_id", "line").join(copies.join(gone, "key", "full"), "key").where(repeated).select("doc_id", "line")


def _parities() -> Column:
    """Parity of a line's words from each of its rarest words on."""
    return F.aggregate("rarest", F.array("parity"), lambda found, w: F.array_append(found, F.element_at(found, -1).bitwiseXOR(_power(w))))


def _lanes() -> Column:
    """Parity of the hashes in ``words``, in several lanes of 64 bits."""

    def parity(lane: int) -> Column:
        own = F.filter("words", lambda w: F.shiftrightunsigned(w, 6).bitwiseAND(F.lit(LANES - 1)) == lane)
        return F.aggregate(own, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(_power(w)))

    return F.array(*map(parity, range(LANES)))


def _power(word: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int"))


def drop_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Take all repeated lines out of ``text``; add ``n_lines`` and ``n_removed``.

    Every row stays, also when no line is left (its text is then empty).  A null text stays null.
    Columns that already have the names of the two counts are replaced.
    """
    gone = repeated_lines(docs, threshold).groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda _, i: ~F.array_contains("_gone", i))
    return docs.join(gone, "doc_id", "left").select(
        *(c for c in docs.columns if c not in ("text", "n_lines", "n_removed")),
        F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line of any document."""
    return drop_repeated_lines(read_input(spark, folder, "documents").select("doc_id", "text"))
