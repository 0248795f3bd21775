"""Clusters and top-k search against plain loops over whole numbers.  All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from feedlens.llm import clustering, top_k

ODD = [[None] * 4, [0.1, None, 0.2, 0.3], [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], None, []]


def rows(n: int, dims: int, seed: int, spread: float = 0.3) -> list[tuple]:
    """Vectors around three points, some of them repeated, and odd ones; cluster and rank are columns to leave out."""
    rng = random.Random(seed)
    points = [[rng.uniform(-1, 1) for _ in range(dims)] for _ in range(3)]
    made = [[x + rng.gauss(0, spread) for x in rng.choice(points)] for _ in range(n)]
    made[n // 2:n // 2 + 5] = [made[0]] * 5
    return [(i, v, 7, "x") for i, v in enumerate(made + ODD)]


SCHEMA = "vec_id long, embedding array<double>, cluster int, rank string"


def whole(vector) -> list[int] | None:
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(1024 * x) for x in vector]


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int) -> dict[int, tuple]:
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [list(vectors[i]) for i in order[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: (j, d, hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest())
            for i, v in vectors.items() for d, j in [nearest(v)]}


@pytest.mark.parametrize(("n", "k", "rounds"), [(300, 8, 10), (300, 3, 1), (12, 20, 4)])
def test_clusters_equal_plain_k_means(spark, monkeypatch, n, k, rounds):
    monkeypatch.setattr("feedlens.llm.vectors.BLOCK_ROWS", 32)
    made = rows(n, 4, n)
    want = plain_clusters({i: whole(v) for i, v, *_ in made if v and whole(v)}, k, rounds)
    got = clustering.clustered(spark.createDataFrame(made, SCHEMA).repartition(5), "vec_id", "embedding", k, 4, rounds)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    got = {r.vec_id: r for r in got.collect()}
    assert {i: (r.cluster, r.distance, r.centroid_sha256) for i, r in got.items()} == want
    for r in got.values():
        assert r.inertia == sum(d for _, d, _ in want.values())
        assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)


def test_clusters_of_no_vectors_and_of_equal_vectors(spark):
    none = spark.createDataFrame([(1, None, 0, "")], SCHEMA)
    assert clustering.clustered(none, "vec_id", "embedding").count() == 0
    equal = spark.createDataFrame([(i // 2, [0.5, -1e30], 0, "") for i in range(40)], SCHEMA)
    got = clustering.clustered(equal, "vec_id", "embedding", dims=2).collect()
    assert len(got) == 40 and {(r.cluster, r.distance) for r in got} == {(0, 0)}


def plain_top(vectors: list[tuple[int, list[int]]], asked: set[int], k: int) -> set[tuple]:
    best = set()
    for q, v in vectors:
        if q in asked:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q and len(w) == len(v))
            best |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return best


@pytest.mark.parametrize(("spread", "group"), [(0.02, 1 << 16), (0.5, 20)])
def test_top_k_equals_brute_force(spark, monkeypatch, spread, group):
    for name, value in {"vectors.BLOCK_ROWS": 64, "top_k.TILE": 7, "top_k.STEP": 3, "top_k.GROUP": group}.items():
        monkeypatch.setattr(f"feedlens.llm.{name}", value)
    made = rows(700, 10, 5, spread) + [(900 + i, [0.1 * i], 0, "") for i in range(5)]
    vectors = [(i, w) for i, v, *_ in made if (w := whole(v)) is not None]
    got = top_k.top_k(spark.createDataFrame(made, SCHEMA).repartition(4), "vec_id", "embedding", F.col("vec_id") % 9 == 0, 6)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == plain_top(vectors, {i for i, _ in vectors if i % 9 == 0}, 6)


def test_top_k_of_few_large_and_repeated_vectors(spark):
    made = [(1, [6e4, 6e4], 0, ""), (2, [-6e4, 5e4], 0, ""), (3, [6e4, 5.5e4], 0, ""), (None, [9.0, 9.0], 0, "")]
    twice = spark.createDataFrame(made * 2, SCHEMA)
    got = [tuple(r) for r in top_k.top_k(twice, "vec_id", "embedding", F.col("vec_id") == 1, 3).collect()]
    high = whole([6e4, 5.5e4])
    assert got == [(1, 1, 3, sum(61_440_000 * x for x in high)), (1, 2, 3, sum(61_440_000 * x for x in high)),
                   (1, 3, 2, 61_440_000 * sum(whole([-6e4, 5e4])))]
    assert top_k.top_k(twice, "vec_id", "embedding", F.lit(False)).count() == 0
