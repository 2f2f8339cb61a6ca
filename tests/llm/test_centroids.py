"""Exact clustering against a plain k-means. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np

from dealerlake.llm.centroids import ClusterSettings, candidates, cluster_vectors, hilbert_keys, squared_distances


def test_curve_visits_neighbouring_cells_one_after_the_other():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = hilbert_keys(cells, bits)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells)
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_a_box_keeps_every_centroid_that_is_nearest_somewhere():
    rng = np.random.default_rng(4)
    for _ in range(200):
        centroids = rng.integers(-40, 40, (12, 3))
        low = rng.integers(-40, 30, 3)
        high = low + rng.integers(0, 12, 3)
        points = rng.integers(low, high + 1, (300, 3))
        nearest = squared_distances(points, centroids)
        assert set(nearest.argmin(1)) <= set(candidates(low, high, centroids))
    assert len(candidates(np.full(3, 30), np.full(3, 31), np.array([[30, 30, 30], [-30, -30, -30]]))) == 1


def test_distances_are_exact_beyond_the_precision_of_doubles():
    rows, centroids = np.array([[2**26 + 1, 3], [5, -(2**26)]]), np.array([[-(2**26), 4], [7, 7]])
    expected = [[sum((int(a) - int(b)) ** 2 for a, b in zip(r, c, strict=True)) for c in centroids] for r in rows]
    assert squared_distances(rows, centroids).tolist() == expected


def plain_k_means(vectors: dict[int, list[int]], clusters: int, rounds: int):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [vectors[i] for i in order[:clusters]]
    away = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c, strict=True))
    for step in range(rounds + 1):
        nearest = {i: min(range(len(centres)), key=lambda c: (away(v, centres[c]), c)) for i, v in vectors.items()}
        if step < rounds:
            for c in range(len(centres)):
                if mine := [vectors[i] for i in vectors if nearest[i] == c]:
                    centres[c] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return {i: (c, away(vectors[i], centres[c])) for i, c in nearest.items()}, centres


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(9)
    rows = [(i, [float(x) for x in rng.normal(3 * (i % 5), 1, 4)], "x") for i in range(400)]
    rows += [(i, [0.25, -0.5, 1.0, 2.0], "x") for i in range(400, 700)]  # many equal vectors
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 2.0, 3.0], "x"), (903, [1.0, float("nan"), 2.0, 3.0], "x"), (904, [1.0] * 5, "x"), (905, [1e30] * 4, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string").repartition(7)
    found, centroids = cluster_vectors(df, ClusterSettings(clusters=7, rounds=3, dimensions=4, block_rows=32))
    expected, centres = plain_k_means({i: [int(np.floor(64 * x)) for x in v] for i, v, _ in rows}, 7, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert centroids.tolist() == centres


def test_few_and_no_vectors(spark):
    settings = ClusterSettings(clusters=5, dimensions=2)
    df = spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 5.0])], "vec_id long, embedding array<float>")
    assert {r["distance"] for r in cluster_vectors(df, settings)[0].collect()} == {0}
    empty = cluster_vectors(df.limit(0), settings)[0]
    assert (empty.columns, empty.count()) == (["vec_id", "cluster", "distance"], 0)
