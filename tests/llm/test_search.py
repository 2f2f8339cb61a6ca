"""Vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealerlake.llm.neighbours import nearest_neighbours
from dealerlake.llm.topk import top_k
from dealerlake.llm.vectors import usable_vectors


def frame(spark, ids, vectors):
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute_force(ids, vectors, queries, k):
    out = []
    for i in queries:
        scores = vectors @ vectors[list(ids).index(i)]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        out += [(int(i), rank, int(ids[j]), scores[j]) for rank, j in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("largest", [2, 100, 1_000_000_000])
def test_top_k_is_exact_with_ties(spark, largest):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-largest, largest, (300, 4)).astype(float)
    vectors[50:150] = vectors[50]  # one vector many times over
    ids = rng.permutation(1000)[:300]
    found = top_k(frame(spark, ids, vectors).where("vec_id % 7 = 0"), frame(spark, ids, vectors), 5).collect()
    exact = brute_force(ids, vectors.astype(np.int64), [i for i in ids if i % 7 == 0], 5)
    assert sorted(tuple(r) for r in found) == exact


def test_few_or_no_candidates(spark):
    two = frame(spark, [1, 2], np.eye(2))
    for search in (top_k, nearest_neighbours):
        assert [tuple(r) for r in search(two.where("vec_id = 1"), two, 5).collect()] == [(1, 1, 2, 0)]
        assert search(two.limit(0), two, 5).count() == 0
        assert search(two, two.limit(0), 5).count() == 0


def test_neighbours_are_found_and_scored_exactly(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16)) * 0.4
    ids = np.arange(3000)
    df = frame(spark, ids, vectors)
    found = {(r["query_id"], r["vec_id"]): r["score"] for r in nearest_neighbours(df.where("vec_id % 50 = 0"), df, 20).collect()}
    exact = {(q, v): s for q, _, v, s in brute_force(ids, vectors, range(0, 3000, 50), 20)}
    assert len(found) == len(exact) and len(found.keys() & exact.keys()) / len(exact) >= 0.9
    assert all(abs(s - vectors[q] @ vectors[v]) < 1e-9 for (q, v), s in found.items())


def test_scattered_vectors_beside_tight_groups_find_their_neighbours(spark):
    rng = np.random.default_rng(2)
    tight = np.repeat(rng.normal(size=(80, 32)), 50, axis=0) + rng.normal(size=(4000, 32)) * 0.15
    vectors = np.vstack([tight, rng.normal(size=(1000, 32))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = frame(spark, range(5000), vectors)
    found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(df.where("vec_id % 50 = 0"), df, 20).collect()}
    for queries in (range(0, 4000, 50), range(4000, 5000, 50)):
        exact = {(q, v) for q, _, v, _ in brute_force(np.arange(5000), vectors, queries, 20)}
        assert len(found & exact) / len(exact) >= 0.95


def test_all_of_few_candidates_are_found(spark):
    vectors = np.random.default_rng(6).normal(size=(10, 16))
    df = frame(spark, range(10), vectors)
    found = [(r["query_id"], r["rank"], r["vec_id"]) for r in nearest_neighbours(df, df, 20).collect()]
    assert sorted(found) == [r[:3] for r in brute_force(np.arange(10), vectors, range(10), 20)]


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    assert [r["vec_id"] for r in usable_vectors(df).collect()] == [1]


def test_equal_vectors_score_equally_and_rank_by_id(spark):
    rng = np.random.default_rng(12)
    base = rng.normal(size=(150, 24))
    rows = [(int(i), base[i % 150].tolist()) for i in rng.permutation(900)]  # six equal vectors of each kind
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(7)
    found = nearest_neighbours(vectors.where("vec_id % 9 = 0"), vectors, 10).orderBy("query_id", "rank").collect()
    kinds = {}
    for r in found:
        kinds.setdefault((r["query_id"], r["vec_id"] % 150), []).append(r)
    assert all(len({r["score"] for r in same}) == 1 for same in kinds.values())
    assert all([r["vec_id"] for r in same] == sorted(r["vec_id"] for r in same) for same in kinds.values())
    for (query, kind), same in kinds.items():  # none with a smaller id was left out at the cut
        everyone = [i for i in range(kind, 900, 150) if i != query]
        assert [r["vec_id"] for r in same] == everyone[: len(same)]
