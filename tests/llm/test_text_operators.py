"""Operators on single texts, against the libraries and rules they follow.  All texts are made up."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import bpe, html_extract, license_scan, packing, quality_rules, tokens, toxicity
from tidemark.llm.hashing import SLICE, WordHasher

ODD = [
    "", " ", "plain words, twice. plain words", "a²b ½ x_y __ 3.14", "İstanbul ΟΔΟΣ é", "it's WE'LL 'S", "日本語 テスト १२३",
    "<|endoftext|>a <|startoftext|>", "a\x1cb\td\x85f  g \n h", "x" * 5000, "ab" * 3000 + " " + "!" * 4000, "*., a*, b. c.\nd,",
]


@pytest.mark.parametrize("name, encode", [
    ("word_bpe_49k.json", lambda p, t: np.frombuffer(bpe.pair_coder(p).encode(t), "<u4").tolist()),
    ("byte_bpe_50k.json", lambda p, t: tokens.text_encoder(p).ids(t).tolist()),
])
def test_ids_equal_the_library(name, encode):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    for text in ODD:
        assert encode(path, text) == library.encode(text, add_special_tokens=False).ids, text[:40]


def test_decoded_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, coder = Tokenizer.from_file(path), bpe.pair_coder(path)
    for text in ODD[:9]:
        ids = coder.encode(text)
        assert coder.decode(ids) == library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def test_merges_take_the_leftmost_lowest_rank():
    merges = {(1, 1): (0, 2), (2, 1): (1, 3), (2, 2): (2, 4)}
    assert bpe.merge_pairs([1, 1, 1], merges) == [3]
    assert bpe.merge_pairs([1, 1, 1, 1], merges) == [4]
    assert bpe.merge_pairs([5], merges) == [5] and bpe.merge_pairs([], merges) == []


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.sort(np.random.default_rng(1).integers(1, 100, 500))[::-1]
    room = packing.Capacity(tokens=100, pieces=3, attention=6000 + 4000, rule=rule)
    sequence, offset = packing.best_fit(lengths, room)
    for s in np.unique(sequence):
        own = np.flatnonzero(sequence == s)
        assert lengths[own].sum() <= 100 and len(own) <= 3 and (lengths[own] ** 2).sum() <= 10_000
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]]
    assert len(np.unique(sequence)) <= 1.1 * max(lengths.sum() / 100, len(lengths) / 3) + 1
    assert len(packing.best_fit(lengths[:0], room)[0]) == 0


def test_words_hash_alike_wherever_they_stand():
    texts = ["one two  Three", None, "", " \n", "two", "three one", "z " * SLICE + "two"]
    found = [w[a:b] for _, w, bounds in WordHasher().texts(pa.array(texts)) for a, b in zip(bounds, bounds[1:])]
    assert [len(x) for x in found] == [3, 0, 0, 0, 1, 2, SLICE + 1]
    assert found[0][1] == found[4][0] == found[6][-1] and found[0][2] == found[5][0] and found[0][0] == found[5][1]


def test_learner_finds_the_telling_word():
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 300, 40)) for _ in range(600)]
    labels = np.array([i % 5 == 0 for i in range(600)])
    texts = [t + " nasty" if bad else t for t, bad in zip(texts, labels)]
    examples = [toxicity.features(w, 16) for w in toxicity._texts_of(pa.array(texts))]
    how = toxicity.Training(bits=16)
    weights = toxicity.learn(examples[:400], labels[:400], how)
    scores = np.array([weights[np.unique(x)].sum() + weights[-1] for x in examples[400:]])
    assert ((scores > np.log(0.7 / 0.3)) == labels[400:]).mean() > 0.97
    assert np.count_nonzero(weights) < 3000


def test_learner_keeps_examples_in_short_form():
    how = toxicity.Training(bits=16, steps=1, least_passes=1)
    texts = (np.arange(i % 7, 1 << 16) for i in range(100))  # 52 MB if all were kept as they come
    tracemalloc.start()
    toxicity.learn(texts, np.arange(100) % 2, how)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 35e6


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><header>Site</header>
<nav><a href="/">home</a></nav><div id="cookie-notice">We use cookies</div><main><article><header><h1>One &amp; two</h1></header>
<p>First <b>bold</b>&nbsp;words<br>go on<p>Second</p><aside>aside</aside><form><p>Sign up</form><!-- <p>no</p> -->
<div class="ad">Buy</div><ul><li>a<li>b</ul><script>var x = "</p>";</script></article><section class="comments"><article>Me too</article>
</section></main><div class="sidebar">Side</div><footer>foot"""


def test_main_text_is_the_article():
    assert html_extract.main_text(PAGE) == "One & two\nFirst bold words go on\nSecond\na\nb"
    assert html_extract.main_text("") == "" and html_extract.main_text("<p") == "<p"
    assert html_extract.main_text("<body><p>no article</p><nav>x</nav>") == "no article"


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><nav>Menu</nav><p>The text</p></body>",
    "<body class='sidebar'><nav>Menu</nav><p>The text</p></body>",
    "<article class='post comments-open'><p>The text</p></article><footer>foot</footer>",
    "<form id='all'><nav>A long menu of many words</nav><div class='notice'><p>The text</p></div><div class='ad'>Buy</div></form>",
    "<form><div class='menu'>Menu</div><article>The text</article><div class='comments'><article>Me too, me too</article></div></form>",
    "<div class='search'><main>The text</main><div class='sidebar'>A long list of other pages</div></div>",
    "<div>The text</div><section class='comments'><article>Me too</article></section>",
])
def test_marks_around_the_text_do_not_empty_the_page(page):
    assert html_extract.main_text(page) == "The text"


def test_unchanging_slots_are_left_out(spark):
    rows = [(i, "http://h.example/a", f"<div class='x'>Same on all pages</div><div class='y'>Text {i}</div>") for i in range(40)]
    rows += [(100, None, None), (101, "http://other.example/", "<div class='x'>Same on all pages</div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "page_id AS text_0")
    got = {r.page_id: r.text for r in html_extract.extract_text(pages).collect()}
    assert got == {i: f"Text {i}" for i in range(40)} | {100: "", 101: "Same on all pages"}


@pytest.mark.parametrize("page, text", [
    # Nearly all pages are copies of two.
    ("<article><p>Story {copy}</p></article>", "Story {copy}"),
    ("<div class='x'>Same on all pages</div><div class='y'>Story {copy}</div>", "Same on all pages\nStory {copy}"),
    # Headings and cells come from a small set.
    ("<article><h2>Ingredients</h2><p>Dish {i}</p></article>", "Ingredients\nDish {i}"),
    ("<body><div class='y'><h2>Ingredients</h2><p>Dish {i}</p></div><div class='x'>Same</div>", "Ingredients\nDish {i}"),
])
def test_repeated_text_of_articles_stays(spark, page, text):
    ids = [{"i": i, "copy": i if i < 4 else i % 2} for i in range(60)]
    rows = [(x["i"], "http://h.example/a", page.format(**x)) for x in ids]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_extract.extract_text(pages).collect()}
    assert got == {x["i"]: text.format(**x) for x in ids}


GRANT = """/*
 * Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it
 * without restriction, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in all copies of the Software.
 */"""


@pytest.mark.parametrize("text, licenses", [
    ("Words.\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    ("Released under the MIT License. Licensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"]),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT OR Apache-2.0"]),
    ("Redistributions of source code must retain the above copyright notice. Redistributions in binary form must reproduce "
     "the above copyright notice.", ["BSD-2-Clause"]),
    ("Licensed under the MIT License or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    ("Licensed under the terms of the MIT License.", ["MIT"]),
    ("Licensed under the GNU General Public License, version 2, or the MIT License, or any later version.", ["GPL-2.0-only", "MIT"]),
    ("GNU General Public License as published by the FSF; either version 2 of the License, or any later version.", ["GPL-2.0-or-later"]),
    ("# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: (ISC OR Apache-2.0)\n# CC BY 4.0", ["MIT", "(ISC OR Apache-2.0)", "CC-BY-4.0"]),
    (GRANT, ["MIT"]),
    (GRANT.replace("\n *", ""), ["MIT"]),
    ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
     "License. Software distributed under the License is distributed on an \"AS IS\" BASIS.", ["Apache-2.0"]),
    ("This program is licensed under the Eclipse Public License v2.0 or the Boost Software License - Version 1.0.", ["EPL-2.0", "BSL-1.0"]),
    ("Licensed under the SIL Open Font License, Version 1.1. Data under the Open Database License (ODbL) v1.0.", ["OFL-1.1", "ODbL-1.0"]),
    ("You can redistribute it under the terms of the GNU Lesser General Public License as published by the Free Software "
     "Foundation; either version 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1-or-later"]),
    ("GNU Affero General Public License, version 3.", ["AGPL-3.0-only"]),
    ("GNU Free Documentation License, Version 1.3 or any later version.", ["GFDL-1.3-or-later"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("1. The origin of this software must not be misrepresented; you must not claim it. 2. Altered source versions must be "
     "plainly marked as such.", ["Zlib"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", ["0BSD"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice appears in all copies.", ["ISC"]),
    (GRANT.replace("*/", "* The Software shall be used for Good, not Evil. */"), ["JSON"]),
    ("An artistic licence taken, an open database of 3 things.", []),
    ("A driving licence is needed. No more.", []),
    ("", []),
])
def test_licences_by_rule(text, licenses):
    assert license_scan.licenses_of([(n, v) for n, v, _, _ in license_scan.known_sentences(text)]) == licenses


def test_licences_of_a_table(spark):
    rows = [(1, "SPDX-License-Identifier: MIT\nThis file is under the Artistic License 2.0.", 5), (2, None, 5), (3, "", 5), (1, "No more.", 5)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses int")).collect()
    assert sorted((r.doc_id, r.licenses) for r in found) == [(1, []), (1, ["MIT", "Artistic-2.0"]), (2, []), (3, [])]
    spans = next(r.sentences for r in found if len(r.licenses) == 2)
    assert [(s.sentence, rows[0][1][s.start : s.end][:4]) for s in spans] == [("spdx", "SPDX"), ("Artistic", "SPDX")]
    assert license_scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_counts_equal_a_plain_count(spark):
    texts = [*ODD, None, "a b c d e f g h " * 5 + "z", "l1 x\nl1 x\n\n\nl1 x", "# $5 <b> | " * 20, " ".join(map(str, range(50))) + " 0 1 2 3 4 5 6 7"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    word = re.compile("[^\x20\x09-\x0d]+")
    for row in quality_rules.text_counts(docs).collect():
        text = row.text or ""
        words = word.findall(text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if word.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, text[:40]
