"""Clusters of packed vectors against plain arithmetic on whole numbers."""

import hashlib
import math

import numpy as np

from stratocast.llm.centroids import cluster, inner_products, pack, unpack, vector_clusters, whole_vectors


def plain_clusters(vectors, clusters=40, rounds=5):
    """(labels, distances, centroids) where vectors is {id: list of whole numbers}."""
    drawn = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [vectors[i] for i in drawn]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for vector in vectors.values():
            members.setdefault(nearest(vector)[1], []).append(vector)
        for n, own in members.items():
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return {i: nearest(v) for i, v in vectors.items()}, centroids


def test_planes_give_exact_products():
    rng = np.random.default_rng(5)
    vectors, centroid = rng.integers(-500, 500, (300, 64)), rng.integers(-512, 512, 64)
    packed = pack(vectors, 10)
    assert (unpack(packed) == vectors).all()
    assert (inner_products(packed, pack(centroid[None], 10)[0]) == vectors @ centroid).all()


def test_whole_table_matches_plain_clusters(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    vectors = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in rows}
    expected, centroids = plain_clusters(vectors)
    found = vector_clusters(spark, small_dir).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected
    for r in found:
        assert r.inertia == sum(d for d, _ in expected.values())
        assert r.cluster_inertia == sum(d for d, c in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_unusable_equal_and_few_vectors(spark):
    good = [[float(i)] * 64 for i in (1, 1, -3, 40)]
    odd = [None, [], [1.0] * 63, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    frame = spark.createDataFrame([(i, v, 7) for i, v in enumerate(good + odd)], "vec_id long, embedding array<double>, cluster int")
    vectors = whole_vectors(frame)
    assert sorted(r.id for r in vectors.collect()) == [0, 1, 2, 3]
    for clusters in (40, 2):
        expected, _ = plain_clusters({i: [int(256 * x) for x in v] for i, v in enumerate(good)}, clusters)
        assert {r.id: (r.distance, r.cluster) for r in cluster(vectors, clusters)[0].collect()} == expected
    assert cluster(vectors.limit(0))[0].count() == 0
