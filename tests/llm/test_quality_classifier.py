"""The quality classifier: its gradients, its passages and its accuracy on texts that it never saw."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tidemark.llm import quality_classifier as qc


def test_gradients_match_small_changes_of_the_weights():
    draw = np.random.default_rng(2)
    w = {name: draw.normal(0, 0.3, shape) for name, shape in qc.SHAPES.items()}
    x, starts = draw.random((7, qc.INPUTS)), np.array([0, 1, 4])
    labels, weight = np.array([1.0, 0.0, 1.0]), np.array([1.0, 3.0, 1.0])

    def loss():
        _, _, _, raw = qc._attention(w, x)
        total = 0.0
        for a, b, label, share in zip(starts, [1, 4, 7], labels, weight):
            h = np.tanh(x[a:b] @ w["encode"] + w["offset"])
            p = 1 / (1 + np.exp(-((raw[a:b] @ h) / raw[a:b].sum() @ w["judge"] + w["bias"][0])))
            total -= share * np.log(p if label else 1 - p)
        return total / 3

    for name, slope in qc._gradients(w, x, starts, labels, weight).items():
        for _ in range(3):
            at = tuple(draw.integers(0, n) for n in w[name].shape)
            before = w[name][at]
            w[name][at] = before + 1e-5
            up = loss()
            w[name][at] = before - 1e-5
            down = loss()
            w[name][at] = before
            assert abs((up - down) / 2e-5 - slope[at]) < 1e-6


def test_passages_of_a_text_do_not_depend_on_its_neighbours(monkeypatch):
    texts = ["a b " * 100, None, "", "  ", "x" * 5000, "one two"]
    monkeypatch.setattr(qc, "SLICE", 900)

    def encoded(some):
        found = {}
        for owner, x in qc.encode_passages(pa.array(some, pa.string())):
            for i, row in zip(owner.tolist(), x):
                found.setdefault(i, []).append(row)
        return found

    together = encoded(texts)
    assert len(together[0]) == 4 and len(together[5]) == 1
    for i, text in enumerate(texts):
        assert np.allclose(encoded([text]).get(0, []), together.get(i, []))


def test_unseen_texts_are_told_apart(spark):
    """Made-up texts: plain words, and the same with one passage of junk among clean ones."""
    draw = random.Random(4)
    words = ["river", "stone", "window", "garden", "slowly", "morning", "and", "the", "with"]
    rows = []
    for i in range(500):
        text = draw.choices(words, k=draw.choice((30, 150, 400)))
        good = i % 3 > 0
        if not good:
            at = draw.randrange(len(text))
            text[at:at] = [w + "&&%" for w in draw.choices(words, k=60)]
        rows.append((i, " ".join(text), int(good), 0.0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, score double")
    odd = spark.createDataFrame([(900, "x", None, None), (901, None, 1, None), (901, "", 1, None)], docs.schema)
    model = qc.train(docs.where("doc_id < 350").union(odd).selectExpr("doc_id AS id", "text", "label"))
    got = {r["id"]: r["score"] for r in qc.score(docs.where("doc_id >= 350").union(odd), model).collect()}
    right = sum((got[i] >= 0.5) == bool(label) for i, _, label, _ in rows[350:])
    assert right >= 0.95 * 150
    assert len(got) == 152 and all(0 <= s <= 1 for s in got.values())


def test_without_labels_every_text_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = qc.train(spark.createDataFrame([(1, "a", None)], "id long, text string, label int"))
    assert [r["score"] for r in qc.score(docs, model).collect()] == [0.5, 0.5]
    assert qc.score(docs.limit(0), model).collect() == []
