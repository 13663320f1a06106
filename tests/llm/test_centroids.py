"""Clusters against plain Python with integers of any size."""

from __future__ import annotations

import hashlib
import math
import random

from roadrisk.llm.centroids import ClusterConfig, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, config: ClusterConfig):
    kept = [(i, [math.floor(config.scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == config.components and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda x: hashlib.sha256(f"{config.seed}:{x[0]}".encode()).hexdigest())
    centroids = [v for _, v in first[: config.clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(config.rounds):
        held = [[] for _ in centroids]
        for _, v in kept:
            held[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(own) for x in zip(*own, strict=True)] if own else c for own, c in zip(held, centroids, strict=True)]
    return {i: nearest(v)[::-1] for i, v in kept}, centroids


def test_same_clusters_as_plain_python(spark):
    rng, config = random.Random(8), ClusterConfig(clusters=7, rounds=3, components=4, scale=8)
    # Few distinct values, so that many vectors lie half-way between centroids.
    rows = [(i, [rng.choice([-1.0, 0.0, 0.125, 0.5, 0.99, 3.0]) for _ in range(4)]) for i in range(800)]
    rows += [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan, 1.0, 1.0, 1.0]), (905, [math.inf] * 4),
             (906, [-1e7, 0.0, 0.0, 0.0]), (907, [1.0] * 5)]
    found, clusters = cluster_vectors(spark.createDataFrame([(*x, "") for x in rows], SCHEMA).repartition(5), config)
    expected, centroids = plain_clusters(rows, config)
    assert {x.vec_id: (x.cluster, x.distance) for x in found.collect()} == expected
    assert found.count() == len(expected)
    total = sum(d for _, d in expected.values())
    for x in clusters.collect():
        assert x.centroid == centroids[x.cluster] and x.inertia == total
        assert x.cluster_inertia == sum(d for k, d in expected.values() if k == x.cluster)


def test_few_and_equal_vectors(spark):
    rows = [(i, [1.0, 2.0], "") for i in range(3)]
    found, clusters = cluster_vectors(spark.createDataFrame(rows, SCHEMA), ClusterConfig(components=2))
    assert [(x.cluster, x.distance) for x in found.collect()] == [(0, 0)] * 3 and clusters.count() == 1


def test_no_vectors(spark):
    found, clusters = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and clusters.count() == 0
