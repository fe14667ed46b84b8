"""Each stage of the corpus pipeline on made-up documents, and operators on tables whose columns clash with their own."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest
from tidemark.llm import bpe, html_extract, packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_lines string, n_removed string"


def _text(seed: int, lines: int = 6) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join(f"{rng.choice('bdfglmnprst')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(12)) for _ in range(lines))


@pytest.fixture(scope="module")
def docs(spark):
    texts = {i: _text(i) for i in range(1, 31)}
    texts[40] = texts[1]  # an exact copy: no line is left
    texts[41] = texts[2] + "\n" + _text(99, 1)  # one new line is left
    texts[42] = "short"
    texts[43] = None
    rows = [(i, t, "en", "a", len(t or ""), "own", "own", "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def _kept(docs, stage, small):
    out = stage(docs.sparkSession, docs, small)
    assert out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert {(r.score, r.n_lines, r.n_removed) for r in rows.values()} == {("own", "own", "own")}
    return rows


def test_clean_documents_are_not_called_toxic(docs, small):
    assert _kept(docs, corpus_pipeline.drop_toxic, small).keys() >= set(range(1, 31))


def test_documents_that_fail_the_rules_go(docs, small):
    assert _kept(docs, corpus_pipeline.drop_poor, small).keys() == {*range(1, 31), 40, 41}


def test_repeated_lines_and_documents_without_others_go(docs, small):
    left = _kept(docs, corpus_pipeline.drop_repeated_lines, small)
    assert left.keys() == {*range(1, 31), 41, 42, 43}
    assert left[41].text == _text(99, 1) and left[41].n_chars == len(left[41].text) and left[1].text == _text(1)


def test_one_document_of_each_group_stays(docs, small):
    assert _kept(docs, corpus_pipeline.drop_near_duplicates, small).keys() == {*range(1, 31), 42, 43}


def test_every_document_is_packed_whole(docs, small):
    pieces = corpus_pipeline.pack_sequences(docs.sparkSession, docs, small).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.collect()}
    filled: dict = {}
    for p in pieces:
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in filled.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048


def test_results_replace_columns_of_their_name(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = spark.createDataFrame([(1, "a b", "old", "old")], "doc_id long, text string, ids string, decoded string")
    assert bpe.decode_ids(bpe.encode_texts(texts, path), path).first().asDict() == {"doc_id": 1, "decoded": "a</w> b</w>"}
    pieces = spark.createDataFrame([(5, 9, "old")], "length long, offset long, sequence_id string")
    assert packing.pack(pieces).first().asDict() == {"length": 5, "sequence_id": 0, "offset": 0}
    pages = spark.createDataFrame([(1, "http://h/", "<p>x", "old", 2, 3, 4)], "page_id long, url string, html string, text string, host int, fixed int, _host int")
    got = html_extract.extract_text(pages).first().asDict()
    assert got == {"page_id": 1, "url": "http://h/", "host": 2, "fixed": 3, "_host": 4, "text": "x"}
