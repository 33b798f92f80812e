"""Clusters of whole-number vectors against plain loops over Python integers."""

from __future__ import annotations

import hashlib
import math
import random

from shopseg.llm.centroids import centroid_clusters


def slow_clusters(points: list[tuple[int, list[int]]], k: int, rounds: int) -> list[tuple]:
    first = sorted(points, key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in first[:k]]

    def near(point: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members: dict[int, list[list[int]]] = {}
        for _, p in points:
            members.setdefault(near(p)[1], []).append(p)
        centroids = [[sum(x) // len(members[i]) for x in zip(*members[i])] if i in members else c for i, c in enumerate(centroids)]
    return sorted((key, near(p)[1], near(p)[0], centroids[near(p)[1]]) for key, p in points)


def test_clusters_by_definition(spark):
    chance = random.Random(3)
    vectors: list[tuple] = [(i, [chance.choice([-1, 0, 2]) + chance.gauss(0, 0.2) for _ in range(4)]) for i in range(300)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(200)] + [vectors[5]] * 3  # one vector with many copies, repeated rows
    odd = [(1, None), (2, []), (3, [1.0] * 3), (4, [1.0, None, 1.0, 1.0]), (5, [math.nan] * 4), (6, [0.0, 0.0, math.inf, 0.0])]
    rows = [(key, v, "other", 1.5) for key, v in vectors + odd]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, cluster string, POINT double").repartition(4)
    points = [(key, [math.floor(256 * x) for x in v]) for key, v in vectors]
    found = centroid_clusters(table, clusters=7, rounds=3, dimensions=4).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == slow_clusters(points, 7, 3)


def test_fewer_vectors_than_clusters_and_none(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 1.0]), (None, [3.0, 1.0])], "vec_id long, embedding array<float>")
    rows = centroid_clusters(table, clusters=5, dimensions=2).collect()
    assert {r.distance for r in rows} == {0} and len(rows) == 3
    assert centroid_clusters(table.limit(0), dimensions=2).collect() == []
