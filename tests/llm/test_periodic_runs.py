"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tidemark.llm.periodic_runs import find_runs, periodic_runs, run_digests


def every_run(words):
    """All runs of four repeats and six words or more, as (start, length, period)."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if length >= max(6, 4 * period):
                if not any(all(words[i] == words[i + q] for i in range(at, at + length - q)) for q in range(1, period)):
                    found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_random_sequences_match_a_full_search():
    draw = random.Random(3)
    for _ in range(1500):
        n = draw.randint(0, 70)
        words = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(n)]
        if n > 8 and draw.random() < 0.7:
            first, period = draw.randrange(n), draw.randint(1, n // 4)
            words = [words[i] if i < first else words[first + (i - first) % period] for i in range(n)]
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == every_run(words)


def test_texts_are_searched_whole_and_apart(spark):
    """Made-up texts: loops at the start, the middle and the end, one long loop, and texts without words."""
    draw = random.Random(5)
    long = [str(draw.randrange(50)) for _ in range(3000)]
    texts = {
        1: "a b a b a b a b c",
        2: "x \t y\n\nz z z z z z y z",
        3: " a b" * 3,
        4: "a b a b",  # goes on like the text before, which must not count
        5: None,
        6: "",
        7: " \n\t ",
        8: " ".join(long[i % 700] if i > 100 else long[i] for i in range(3000)),
        9: "é é é é é é E e",
        10: "a b a b a b a b a b a b",
    }
    rows = [(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)
    got = sorted(periodic_runs(docs).collect(), key=lambda r: r["id"])
    assert [r["id"] for r in got] == sorted(r[0] for r in rows)
    for r in got:
        words = (texts[r["id"]] or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = every_run(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r["n_words"] == len(words)
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c c c c c c"), (2, "a b"), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in run_digests(docs).collect()}
    first = got[1]
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (2, 0, 6, 1, 6000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,6,1\n7,6,1\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"a b c").hexdigest()
    assert got[2]["start"] is None and got[2]["n_runs"] == 0
    assert got[3]["collapsed_sha256"] == got[3]["runs_sha256"] == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert run_digests(docs).collect() == []
