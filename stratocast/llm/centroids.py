"""Centroid clustering of vectors stored as bit planes.

Components are whole numbers. Bit plane i of a vector packs bit i of its 64 components into
one word. The inner product of two vectors is then a weighted sum of the set bits that
their planes have in common, so distances are exact, and each round reads the packed
planes only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.llm.nearest import usable_vectors
from stratocast.operators.sizing import cut_lineage

COMPONENTS = 64
CLUSTERS = 40
ROUNDS = 5

#: Vectors compared with a centroid at once.
BLOCK = 4_096


def plane_weights(planes: int) -> np.ndarray:
    """What a set bit of each plane counts; the last plane holds the signs."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def pack(vectors: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of vectors of 64 whole numbers, one row of words for each."""
    bits = (vectors[:, None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack(packed: np.ndarray) -> np.ndarray:
    """The vectors that :func:`pack` made planes of."""
    words = np.ascontiguousarray(packed, "<u8")
    bits = np.unpackbits(words.view(np.uint8).reshape(*words.shape, 8), axis=2, bitorder="little")
    return np.einsum("p,npc->nc", plane_weights(words.shape[1]), bits)


def inner_products(packed: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact inner products of packed vectors with one packed centroid."""
    weights = plane_weights(packed.shape[1])
    common = np.bitwise_count(packed[:, :, None] & centroid)
    return np.einsum("npq,pq->n", common, np.outer(weights, weights))


def nearest_centroids(packed: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest centroid of each vector; ties go to the smaller number."""
    planes = pack(centroids, packed.shape[1])
    best, number = np.full(len(packed), np.iinfo(np.int64).max), np.zeros(len(packed), np.int32)
    for i, (centroid, square) in enumerate(zip(planes, (centroids**2).sum(axis=1))):
        distance = squares + square - 2 * inner_products(packed, centroid)
        closer = distance < best
        best[closer], number[closer] = distance[closer], i
    return number, best


def packed_vectors(vectors: DataFrame) -> DataFrame:
    """(id, planes, square) of ``vectors`` (id, vector) with whole components; stored for repeated reading."""
    reach = vectors.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector") - 1))).first()[0]
    planes = int(reach or 0).bit_length() + 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().astype(np.int64).reshape(-1, COMPONENTS)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * planes), pa.array(pack(values, planes).view(np.int64).reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array((values**2).sum(axis=1))], names=["id", "planes", "square"])

    return cut_lineage(vectors.mapInArrow(packed, "id bigint, planes array<bigint>, square bigint"))


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, planes, centroid numbers, squared distances) block by block."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = batch.slice(start, BLOCK)
            planes = block.column(1).flatten().to_numpy().view(np.uint64).reshape(block.num_rows, -1)
            yield block.column(0), planes, *nearest_centroids(planes, block.column(2).to_numpy(), centroids)


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by its vectors' mean, rounded down; those without vectors stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, planes, number, _ in _assigned(batches, centroids):
            values = unpack(planes)
            for i in np.unique(number):
                total[i] += values[number == i].sum(axis=0)
            n += np.bincount(number, minlength=len(n))
        cluster, place = np.nonzero(np.broadcast_to(n[:, None] > 0, total.shape))
        columns = [cluster, place, total[cluster, place], n[cluster]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "place", "total", "n"])

    found = packed.mapInArrow(sums, "cluster bigint, place bigint, total bigint, n bigint").groupBy("cluster", "place")
    moved = centroids.copy()
    for row in found.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[row.cluster, row.place] = row.total // row.n
    return moved


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = "2") -> tuple[DataFrame, np.ndarray]:
    """((id, cluster, distance) of all vectors, the centroids) after some rounds of k-means.

    ``vectors`` has a whole number id and ``vector`` of 64 whole numbers. The first
    centroids are those vectors whose id with the seed has the smallest SHA-256 digests.
    With fewer vectors than clusters there are as many centroids as vectors. Equal vectors
    may make equal centroids, of which all but the first stay empty and unmoved. Distances
    are squared and exact below 2 ** 63.
    """
    packed = packed_vectors(vectors)
    drawn = packed.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "id").limit(clusters).collect()
    if not drawn:
        return packed.selectExpr("id", "0 as cluster", "0L as distance"), np.zeros((0, COMPONENTS), np.int64)
    centroids = unpack(np.array([row.planes for row in drawn], np.int64).view(np.uint64))
    for _ in range(rounds):
        centroids = _moved(packed, centroids)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, number, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(number), pa.array(distance)], names=["id", "cluster", "distance"])

    return packed.mapInArrow(labelled, "id bigint, cluster int, distance bigint"), centroids


def whole_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, vector) with components floor(256 x) of all rows that have an id and exactly 64 finite components."""
    return usable_vectors(embeddings.where(F.size(vector) == COMPONENTS), key, vector)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and squared distance of every vector, with the sums over its cluster and over all."""
    found, centroids = cluster(whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")))
    found = cut_lineage(found)
    sums = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = {i: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for i, c in enumerate(centroids.tolist())}
    facts = [(i, total, sum(sums.values()), digests[i]) for i, total in sums.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    rows = found.withColumnRenamed("id", "vec_id").join(F.broadcast(facts), "cluster")
    return rows.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
