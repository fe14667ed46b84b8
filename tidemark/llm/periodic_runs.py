"""Stretches of words that repeat with a fixed period, as left by loops in generated or scraped text.

A run is a longest stretch of words in which words ``period`` apart are the same.
Every run of four or more repeats and six or more words is found, by a dictionary of
basic factors: for each power of two, equal stretches of that many words share a
number.  Where a stretch occurs again within twice its length, and again after the
same distance, that distance is proposed as a period.  Proposals are extended by
comparing factors from long to short, and equal ones are merged.  The work is
``n log n`` for ``n`` words at most, and ends early for words that do not recur.

All texts of a slice are searched at once: words of different texts never count as
the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Bytes of text searched at once; a longer text is searched alone.
SLICE = 1 << 21

FOUND = "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _factors(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (length, names, places, gaps) for each power of two at which a stretch recurs.

    ``names`` numbers the stretch that starts at each place, -1 where it occurs once.  ``places``
    are those followed by an equal stretch, and ``gaps`` the distances to it.
    """
    length, at, keys = 1, np.arange(len(words)), words
    while len(at):
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        if not same.any():
            return
        again = np.append(same, False) | np.append(False, same)
        names = np.full(len(words), -1, np.int32)
        names[at[order[again]]] = np.append(0, np.cumsum(~same))[again]
        places, after = at[order[:-1][same]], at[order[1:][same]]
        yield length, names, places, after - places

        # A stretch twice as long recurs only where both of its halves do.
        at = np.flatnonzero(names[: max(0, len(words) - length)] >= 0)
        at = at[names[at + length] >= 0]
        keys = names[at].astype(np.int64) << 32 | names[at + length]
        length *= 2


def find_runs(words: np.ndarray) -> np.ndarray:
    """Runs in a sequence of numbers, as rows of (start, length, period) in that order."""
    levels, proposed = [], []
    gap = np.zeros(len(words) + 1, np.int64)
    for length, names, places, gaps in _factors(words):
        levels.append((length, names))
        gap[:] = 0
        gap[places] = gaps
        places = places[gaps <= 2 * length]
        places = places[gap[places] == gap[places + gap[places]]]
        places = places[gap[places] != gap[places - 1]]  # neighbours propose the same run
        proposed.append(np.stack([places, gap[places]]))
    if not proposed:
        return np.empty((0, 3), np.int64)
    start, period = np.concatenate(proposed, axis=1)

    end = start.copy()
    for length, names in reversed(levels):
        fits = end + period + length <= len(words)
        a = np.where(fits, end, 0)
        b = np.where(fits, end + period, 0)
        end += np.where(fits & (names[a] >= 0) & (names[a] == names[b]), length, 0)
        fits = start >= length
        a = np.where(fits, start - length, 0)
        start = start - np.where(fits & (names[a] >= 0) & (names[a] == names[a + np.where(fits, period, 0)]), length, 0)
    runs = np.stack([start, end + period - start, period], axis=1)
    long = runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    runs = np.unique(runs[long], axis=0)
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _searched(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Rows of ``FOUND`` for some texts."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten()
    bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # white space at the ends leaves empty words
    bounds = np.append(0, np.cumsum(real))[bounds]
    words = words.filter(pa.array(real))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = find_runs(owner << 32 | codes)

    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(steps[:-1]) == 0
    left = np.append(0, np.cumsum(kept))[bounds].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left), words.filter(pa.array(kept))), " ")

    text_of = np.searchsorted(bounds, runs[:, 0], "right") - 1
    fields = [pa.array(runs[:, 0] - bounds[text_of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    per_text = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
    found = pa.ListArray.from_arrays(pa.array(per_text), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    columns = [ids, pa.array(np.diff(bounds).astype(np.int64)), found, collapsed]
    return pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every whole text, and the text with each run cut to its first period.

    Returns one row per row of ``docs``: ``id``, ``n_words``, ``runs`` (``start``, ``length`` and
    ``period`` in words, by start, then period) and ``collapsed``, the kept words joined by one
    space.  Words are separated by ASCII white space.  A null, empty or blank text has no words, no
    runs and an empty ``collapsed``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            total = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(texts):
                before = total[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(total, before + SLICE, "right")))
                yield _searched(batch["id"][at:end], texts[at:end])
                at = end

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, FOUND)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text, by ``doc_id``."""
    found = periodic_runs(docs)
    # The greatest length, then the smallest start, then the smallest period.
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    longest = F.array_max(ranked)["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        *(longest[c].alias(c) for c in ("start", "length", "period")),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "start",
        "length",
        "period",
        F.floor(1000 * F.col("length") / F.col("period")).cast("long").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
