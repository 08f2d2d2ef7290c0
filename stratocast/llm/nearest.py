"""Exact nearest vectors by inner product, with a KD-tree for each shard of vectors.

Median splits cut a shard into small leaves with tight bounding boxes. The best possible
inner product of a query with a box bounds all its vectors, so leaves are visited from
the highest bound down until none can beat the scores a query has already. Those scores
go on from shard to shard. A first search of a part of all vectors gives every task a
score to start from, so tasks return only vectors that can still be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratocast.operators.sizing import cut_lineage

NEIGHBOURS = 5
LEAF_VECTORS = 256

#: Queries sent to all tasks at once; more take further passes over the vectors.
QUERIES_AT_ONCE = 20_000

#: One vector in so many is searched first, for the score that the others have to reach.
FIRST_PART = 64


def kd_leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves: the widest side is split at its median until leaves are small."""
    leaves, open_ = [], [np.arange(len(vectors))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF_VECTORS:
            leaves.append(rows)
            continue
        side = np.ptp(vectors[rows], axis=0).argmax()
        order = np.argpartition(vectors[rows, side], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return [x for x in leaves if len(x)]


class BestScores:
    """The highest scores of each query from ``least`` on, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.own, self.queries, self.k = ids, queries, k
        self.score = np.repeat(np.nextafter(least, -np.inf)[:, None], k, axis=1)
        self.id = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offer some vectors to some queries; a query's own row doesn't count."""
        score = self.queries[rows] @ vectors.T
        score[self.own[rows][:, None] == ids] = -np.inf
        better = (score >= self.score[rows, -1:]).any(axis=1)
        rows, score = rows[better], np.concatenate([self.score[rows[better]], score[better]], axis=1)
        id_ = np.concatenate([self.id[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        best = np.lexsort((id_, -score), axis=1)[:, : self.k]
        self.score[rows], self.id[rows] = np.take_along_axis(score, best, 1), np.take_along_axis(id_, best, 1)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offer a shard leaf by leaf, best bound first, as long as a leaf may hold something better."""
        leaves = kd_leaves(vectors)
        low, high = (np.array([f(vectors[x], axis=0) for x in leaves]) for f in (np.min, np.max))
        bound = np.maximum(self.queries, 0) @ high.T + np.minimum(self.queries, 0) @ low.T
        order = np.argsort(-bound, axis=1)
        rows = np.arange(len(self.own))
        for turn in range(len(leaves)):
            leaf = order[rows, turn]
            open_ = bound[rows, leaf] >= self.score[rows, -1]
            rows, leaf = rows[open_], leaf[open_]
            for x in np.unique(leaf):
                self.add(rows[leaf == x], ids[leaves[x]], vectors[leaves[x]])

    def found(self) -> pa.RecordBatch:
        """(query_id, vec_id, score) of all vectors held."""
        row, place = np.nonzero((self.score > -np.inf) & (self.id < np.iinfo(np.int64).max))
        columns = self.own[row], self.id[row, place], self.score[row, place].astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def usable_vectors(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) with components floor(256 x); rows with null or non-finite ones are left out."""
    values = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return embeddings.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(F.col(key).cast("long").alias("id"), values.alias("vector"))


def _by_dimension(ids: np.ndarray, vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    size, flat, start = np.diff(vectors.offsets), vectors.flatten().to_numpy(), vectors.offsets.to_numpy()
    for n in np.unique(size):
        rows = np.flatnonzero(size == n)
        yield int(n), ids[rows], flat[(start[rows] - start[0])[:, None] + np.arange(n)]


def search_tasks(rows: DataFrame, queries: dict[int, tuple[np.ndarray, np.ndarray]], least: dict[int, float], k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of ``rows`` for each query, none below its ``least`` score.

    ``queries`` holds ids and vectors by the vectors' length.
    """
    start = {n: (ids, vectors, np.array([least.get(i, -np.inf) for i in ids.tolist()])) for n, (ids, vectors) in queries.items()}
    held = rows.sparkSession.sparkContext.broadcast(start)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {n: BestScores(*x, k) for n, x in held.value.items()}
        for batch in batches:
            for n, ids, vectors in _by_dimension(batch.column(0).to_numpy(), batch.column(1)):
                if n in best:
                    best[n].search(ids, vectors)
        for x in best.values():
            yield x.found()

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = rows.mapInArrow(searched, "query_id bigint, vec_id bigint, score bigint")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products of each query.

    Components count as floor(256 x). Vectors with null or non-finite components take no
    part, and only vectors of one length are compared. Ties go to the smaller id. Rows with
    a query's own id are no neighbours of it; other repeated rows count one by one. Of
    several queries with one id, only that with the smallest vector is asked. Results are
    exact while inner products stay below 2 ** 53.
    """
    rows = usable_vectors(embeddings, key, vector)
    asked = cut_lineage(usable_vectors(queries, key, vector).groupBy("id").agg(F.min("vector").alias("vector")))
    first = rows.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_PART)) == 0).repartition("id")
    passes = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    found = None
    for turn in range(passes):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).toArrow().combine_chunks()
        ids, vectors = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in block.columns)
        by_size = {n: (i, v) for n, i, v in _by_dimension(ids.to_numpy(), vectors)} if len(ids) else {}
        reached = search_tasks(first, by_size, {}, k).where(F.col("rank") == k).toPandas()
        part = search_tasks(rows, by_size, dict(zip(reached["query_id"].tolist(), reached["score"].tolist())), k)
        found = part if found is None else found.unionByName(part)
    return found


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(embeddings, embeddings.where("vec_id % 50 = 0"))
