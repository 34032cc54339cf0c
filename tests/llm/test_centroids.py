"""Clusters of vectors against plain k-means in integers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tremor.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, apex int"


def _plain(ids, vectors, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centres = vectors[order[:clusters]].copy()
    for step in range(rounds + 1):
        squares = ((vectors[:, None] - centres) ** 2).sum(axis=2)
        number = squares.argmin(axis=1)
        if step < rounds:
            for c in set(number):
                centres[c] = vectors[number == c].sum(axis=0) // (number == c).sum()
    return dict(zip(ids, zip(number.tolist(), squares.min(axis=1).tolist()))), centres


@pytest.mark.parametrize("size, dimensions, clusters", [(400, 8, 20), (60, 3, 40), (12, 5, 40)])
def test_equals_plain_k_means(spark, size, dimensions, clusters):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(size, dimensions)).round(1).astype(np.float32)
    values[size // 2:size // 2 + size // 4] = values[0]  # one very common vector
    rows = [(i, v, "x", 1) for i, v in enumerate(values.tolist())]
    odd = [(1000, None, None, None), (1001, [], None, None), (1002, [1.0] * (dimensions - 1), None, None),
           (1003, [float("nan")] * dimensions, None, None), (1004, [float("-inf")] + [0.0] * (dimensions - 1), None, None),
           (1005, [None] * dimensions, None, None), (1006, [3e38] * dimensions, None, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    assigned, centres = centroids.cluster_vectors(table, dimensions, clusters)
    expected, expected_centres = _plain(list(range(size)), np.floor(values.astype(float) * 256).astype(np.int64), clusters, 5)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in assigned.collect()} == expected
    assert (centres == expected_centres).all()


def test_bounds_enclose_distances():
    rng = np.random.default_rng(5)
    points = rng.integers(-300, 300, size=(50, 16))
    simplex = centroids.Simplex(points[:20], 8)
    found = simplex.apexes(points)
    a, b = found[:, None], found[None]
    level = np.square(a[..., :-2] - b[..., :-2]).sum(axis=2)
    squares = np.square(points[:, None] - points[None]).sum(axis=2)
    assert (level + np.square(a[..., -2] - b[..., -2]) <= squares + 1e-3).all()
    assert (level + np.square(a[..., -2] + b[..., -2]) >= squares - 1e-3).all()


def test_no_vectors(spark):
    assigned, centres = centroids.cluster_vectors(spark.createDataFrame([(1, None, None, None)], SCHEMA))
    assert assigned.count() == 0 and len(centres) == 0
