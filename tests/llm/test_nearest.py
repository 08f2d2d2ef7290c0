"""Nearest vectors against all inner products."""

import numpy as np

from stratocast.llm.nearest import nearest, nearest_vectors, search_tasks


def brute_force(vectors, queries, k=5):
    whole = {i: np.floor(256 * np.array(v, float)) for i, v in vectors if v is not None and None not in v and np.isfinite(np.array(v, float)).all()}
    found = []
    for q in sorted(set(queries) & set(whole)):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        found += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return found


def test_odd_vectors_and_ties(spark):
    random = np.random.default_rng(4)
    vectors = [(i, random.integers(-2, 3, 6).astype(float).tolist()) for i in range(1_500)]
    vectors += [(2_000, None), (2_001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2_002, [float("nan")] * 6), (2_003, [float("inf")] * 6), (2_004, [0.5, 0.25]), (2_005, [0.1, -0.3]), (2_006, [])]
    rows = spark.createDataFrame([(i, v, i) for i, v in vectors], "vec_id long, embedding array<float>, score long")
    asked = rows.where("vec_id % 100 = 0 or vec_id > 2000")
    found = sorted(map(tuple, nearest(rows.repartition(3), asked).collect()))
    as_float = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in vectors]
    assert found == brute_force(as_float, [i for i, _ in vectors if i % 100 == 0 or i > 2_000])
    assert nearest(rows.limit(0), rows.limit(0)).count() == 0


def test_repeated_rows_and_queries_from_elsewhere(spark, monkeypatch):
    random = np.random.default_rng(9)
    vectors = [(i, random.normal(size=4).tolist()) for i in range(400)]
    rows = spark.createDataFrame(vectors + vectors[:40], "vec_id long, embedding array<double>")
    asked = spark.createDataFrame([(-1, [3.0, 0.0, 0.0, 0.0]), (7, vectors[7][1]), (7, vectors[7][1])], rows.schema)
    whole = [(i, np.floor(256 * np.array(v))) for i, v in vectors + vectors[:40]]
    expected = []
    for q, v in [(-1, np.array([768.0, 0, 0, 0])), (7, whole[7][1])]:
        scores = sorted((-int(v @ x), i) for i, x in whole if i != q)
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:5], 1)]
    for part in (1, 8, 64, 10**6):
        monkeypatch.setattr("stratocast.llm.nearest.FIRST_PART", part)
        assert sorted(map(tuple, nearest(rows.repartition(5), asked).collect())) == expected


def test_tasks_return_only_what_can_win(spark):
    queries = {2: (np.array([0]), np.array([[1.0, 0.0]]))}
    rows = spark.range(1, 101, 1, 4).selectExpr("id", "array(double(id), 0D) AS vector")
    found = search_tasks(rows, queries, {0: 98.0}, 5).collect()
    assert [tuple(r) for r in found] == [(0, 1, 100, 100), (0, 2, 99, 99), (0, 3, 98, 98)]


def test_every_fiftieth_vector(spark, mid_dir):
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{mid_dir}/embeddings.parquet").collect()]
    assert sorted(map(tuple, nearest_vectors(spark, mid_dir).collect())) == brute_force(vectors, range(0, 10**6, 50))
