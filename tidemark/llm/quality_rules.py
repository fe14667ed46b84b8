"""Quality rules whose cut-offs follow each language and source.

Every document gets a few counts.  Mergeable quantile sketches of the rates
derived from them are kept per language and source; the smaller a group, the more
its quantiles lean towards those of its language and of all documents.  A document
is refused if one of its rates lies far outside the middle half of its group, whose
width is taken from the side of the median that junk does not reach; so limits hold
until half of a group is junk.  Short texts get wider limits, since their rates vary
more by chance.  Only very short and very repetitive texts are refused by fixed rules.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_input
from tidemark.workspace import new_workspace

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Variety is the share of different words in stretches of this many, so that it does not fall with a text's length.
STRETCH = 50

#: Rate and its formula.  One repeated line is no habit.
RATES = {
    "word_length": "word_chars / nullif(n_words, 0)",
    "variety": f"n_different / nullif(greatest(floor(n_words / {STRETCH}), 1) * least(n_words, {STRETCH}), 0)",
    "symbol_rate": "n_symbols / nullif(n_words, 0)",
    "dup_line_rate": "greatest(n_dup_lines - 1, 0) / nullif(n_lines, 0)",
    "repeat_rate": "n_repeat_words / nullif(n_words, 0)",
}
#: Rates that are suspicious only when high, or only when low.
HIGH_ONLY = ("symbol_rate", "dup_line_rate", "repeat_rate")
LOW_ONLY = ("variety",)
#: Spread assumed at least: one word of a stretch, and what a group does not show because most clean texts have none.
LEAST_SPREAD = {"variety": 1 / STRETCH, "symbol_rate": 0.08, "dup_line_rate": 0.10, "repeat_rate": 0.08}
#: Spread by chance of a text of one word, from the group's median; it falls with the root of the number of words.
CHANCE = {"word_length": lambda middle: middle, "variety": lambda middle: F.sqrt(middle * (1 - middle))}
#: Distance from the middle half, in spreads, beyond which a document is refused.
REACH = 3.0
#: The wider group counts as much as this many documents of the group itself.
WEIGHT = 20


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts of every whole text: words, their characters, symbols, lines and repeats.

    A word is a run of anything but ASCII white space.  ``n_dup_lines`` counts lines with a word
    that equal an earlier line; ``n_repeat_words`` counts words in 8-word windows found twice or
    more in the text, first occurrences included; ``n_different`` sums the different words of
    each full stretch of 50 words (of the whole text if it is shorter).  A null text has none of these.
    """
    kept = [F.col(c) for c in docs.columns]
    names = docs.columns
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        *kept,
        F.array_remove(F.split(text, SPACES), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))).alias("_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    rows = rows.select(
        *names,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    starts = F.sequence(F.lit(1), F.col("n_words").cast("int") - (WINDOW - 1))
    windows = F.when(
        F.col("n_words") > WINDOW,
        F.transform(starts, lambda i: F.xxhash64(*(F.get("_hashes", i + (k - 1)) for k in range(WINDOW)))),
    ).otherwise(F.array().cast("array<bigint>"))
    stretches = F.sequence(F.lit(0), F.greatest(F.floor(F.col("n_words") / STRETCH).cast("int") - 1, F.lit(0)))
    different = F.aggregate(
        stretches, F.lit(0), lambda n, i: n + F.size(F.array_distinct(F.slice("_hashes", i * STRETCH + 1, F.lit(STRETCH))))
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    rows = rows.select(*names, *counts, different.cast("long").alias("n_different"), windows.alias("_windows"))
    counts.append("n_different")
    # Most texts repeat no window; only the others sort theirs.
    placed = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    rows = rows.select(*names, *counts, placed.alias("_placed"))
    repeated = F.filter(
        "_placed",
        lambda x, i: (x["h"] == F.get("_placed", i - 1)["h"]) | (x["h"] == F.get("_placed", i + 1)["h"]),
    )
    rows = rows.select(*names, *counts, F.array_sort(F.transform(repeated, lambda x: x["i"])).alias("_at"))
    covered = F.aggregate(
        "_at",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda done, at: F.struct(
            at.alias("last"), (done["n"] + F.least(F.lit(WINDOW), at - done["last"])).cast("long").alias("n")
        ),
        lambda done: done["n"],
    )
    return rows.select(*names, *counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def thresholds(counted: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source``: the ``_middle`` of every rate and the ``_reach`` around it that is accepted.

    Documents that fail the fixed rules do not shape the limits.
    """
    good = counted.where(~_base_failed())
    sketches = good.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(F.expr(f"double({formula})")).alias(rate) for rate, formula in RATES.items()),
    )
    merge = [F.kll_merge_agg_double(rate).alias(rate) for rate in RATES]
    by_lang = sketches.groupBy("lang").agg(F.sum("n").alias("n"), *merge)
    overall = sketches.agg(*merge)

    limits = []
    for rate in RATES:

        def quantile(q: float, rate: str = rate) -> Column:
            value = F.kll_sketch_get_quantile_double(f"o.{rate}", F.lit(q))
            for group in ("l", "g"):
                own = F.kll_sketch_get_quantile_double(f"{group}.{rate}", F.lit(q))
                value = (F.col(f"{group}.n") * own + WEIGHT * value) / (F.col(f"{group}.n") + WEIGHT)
            return value

        low, middle, high = map(quantile, (0.25, 0.5, 0.75))
        below, above = middle - low, high - middle
        half = below if rate in HIGH_ONLY else above if rate in LOW_ONLY else F.least(below, above)
        reach = half + REACH * F.greatest(2 * half, F.lit(LEAST_SPREAD.get(rate, 0.0)))
        limits += [middle.alias(f"{rate}_middle"), reach.alias(f"{rate}_reach")]
    same_lang = F.col("g.lang").eqNullSafe(F.col("l.lang"))
    return (
        sketches.alias("g")
        .join(by_lang.alias("l"), same_lang)
        .join(F.broadcast(overall.alias("o")))  # one row
        .select("g.lang", "g.source", *limits)
    )


def _accepted(rate: str) -> Column:
    """Whether a text's rate lies within its group's limits, with room for chance in short texts."""
    off = F.expr(RATES[rate]) - F.col(f"{rate}_middle")
    room = F.col(f"{rate}_reach")
    if rate in CHANCE:
        room += REACH * CHANCE[rate](F.col(f"{rate}_middle")) / F.sqrt("n_words")
    distance = off if rate in HIGH_ONLY else -off if rate in LOW_ONLY else F.abs(off)
    return F.coalesce(distance <= room + 1e-9, F.lit(True))


def judge(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``doc_id, text, lang, source``.

    Null languages and sources form groups of their own.  A document is kept unless a fixed
    rule refuses it or one of its rates lies outside its group's limits.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "quality")
    text_counts(docs.select("doc_id", "text", "lang", "source")).drop("text").write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    thresholds(counted).write.parquet(f"{folder}/limits")  # sketches are random: every task must see the same limits
    limits = spark.read.parquet(f"{folder}/limits").withColumnsRenamed({"lang": "_lang", "source": "_source"})

    inside = F.lit(True)
    for rate in RATES:
        inside &= _accepted(rate)
    group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return counted.join(limits, group, "left").select(
        *counted.columns, _base_failed().alias("base_failed"), (~_base_failed() & inside).alias("kept")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read_input(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
