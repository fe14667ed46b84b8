"""Clusters against a search that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tidemark.llm.centroids import SCALE, Orchard, cluster_vectors


def nearest(vectors, centroids):
    apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


@pytest.mark.parametrize("spread", [2, 40, 5000])
def test_search_finds_the_nearest_centroid_and_the_first_of_equals(spread):
    draw = np.random.default_rng(spread)
    for count in (1, 2, 17):
        centroids = draw.integers(-spread, spread, (count, 3))
        centroids = np.concatenate([centroids, centroids[:1]])  # one occurs twice
        vectors = np.concatenate([draw.integers(-spread, spread, (500, 3)), centroids])
        for got, want in zip(Orchard(centroids).nearest(vectors), nearest(vectors, centroids)):
            assert (got == want).all()


def test_clusters_match_a_full_search(spark):
    """Small vectors with repeats, ties and unusable rows."""
    draw = np.random.default_rng(1)
    good = [(i, [float(x) for x in row]) for i, row in enumerate(draw.integers(-3, 4, (300, 4)) / 2)]
    good += [(900 + i, [0.25, 0.25, -0.001, 1.0]) for i in range(120)]
    bad = [(1001, None), (1002, [1.0, 2.0]), (1003, [1.0, None, 2.0, 3.0]), (1004, [math.nan] * 4), (1005, [math.inf, 0.0, 0.0, 0.0]), (1006, [])]
    rows = spark.createDataFrame([(i, v, "x") for i, v in good + bad], "key long, v array<float>, cluster string").repartition(5)
    found, centroids = cluster_vectors(rows, "key", "v", count=7, rounds=3, size=4, seed=2)

    vectors = np.floor(np.float32([v for _, v in good]).astype(float) * SCALE).astype(int)
    order = sorted(range(len(good)), key=lambda i: hashlib.sha256(f"2:{good[i][0]}".encode()).hexdigest())
    want = vectors[order[:7]]
    for _ in range(3):
        cluster, _ = nearest(vectors, want)
        want = np.array([vectors[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else want[k] for k in range(7)])
    assert (centroids == want).all()
    cluster, distance = nearest(vectors, want)
    got = sorted(tuple(r) for r in found.collect())
    assert got == sorted(zip([i for i, _ in good], cluster.tolist(), distance.tolist()))


def test_fewer_vectors_than_centroids_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    found, centroids = cluster_vectors(spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 5.0])], schema), size=2)
    assert len(centroids) == 2 and sorted(r["distance"] for r in found.collect()) == [0, 0]
    found, centroids = cluster_vectors(spark.createDataFrame([(1, None)], schema), size=2)
    assert len(centroids) == 0 and found.collect() == []
    assert cluster_vectors(spark.createDataFrame([], schema), size=2)[0].collect() == []
