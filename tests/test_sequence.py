"""Skew-safe ordering operators against plain windows, with one hot group split into chunks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratocast.operators import sequence
from stratocast.operators.features import category_vocabulary
from stratocast.operators.sequence import chunk_groups, next_in_order, number_in_order, running_max_before


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else f"g{i % 11}"
        rows.append((group, rng.randint(0, 400), i, rng.choice([None, float(rng.randint(-20, 90))])))
    return spark.createDataFrame(rows, "g string, t int, seq int, v double")


@pytest.mark.parametrize("chunk_rows", [40, 500, 10**9])
def test_next_in_order_matches_window(spark, skewed, chunk_rows):
    got = next_in_order(skewed, ["g"], ["t", "seq"], ["v", "seq"], ["next_v", "next_seq"], chunk_rows=chunk_rows)
    w = Window.partitionBy("g").orderBy("t", "seq")
    exp = skewed.select("*", F.lead("v").over(w).alias("next_v"), F.lead("seq").over(w).alias("next_seq"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_hot_group_is_split(spark, skewed):
    chunked, split = chunk_groups(skewed, ["g"], "t", chunk_rows=200)
    assert split is not None and [r["g"] for r in split.collect()] == ["hot"]
    sizes = chunked.where("g = 'hot'").groupBy("_chunk").count().collect()
    assert len(sizes) > 5 and max(r["count"] for r in sizes) < 600


@pytest.mark.parametrize("chunk_rows", [40, 10**9])
def test_running_max_matches_window(spark, skewed, chunk_rows):
    got = running_max_before(skewed, ["g"], "seq", "v", "m", chunk_rows=chunk_rows)
    w = Window.partitionBy("g").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    exp = skewed.select("*", F.max("v").over(w).alias("m"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_number_in_order_matches_row_number(spark):
    words = ["alpha", "beta", "b", "", "zeta", "Zeta", "éclair", "a", "ab", "abc", "beta2"]
    df = spark.createDataFrame([(f, w) for f in ("x", "y") for w in words], "f string, w string")
    got = number_in_order(df, ["f"], "w", "i")
    exp = df.withColumn("i", (F.row_number().over(Window.partitionBy("f").orderBy("w")) - 1).cast("bigint"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_labels_stay_exact_when_stations_are_split(spark, small_dir, monkeypatch):
    from stratocast import sources
    from stratocast.operators import sequence
    from stratocast.operators.preparation import next_observation_label

    readings = sources.readings(spark, small_dir)
    monkeypatch.setattr(sequence.next_in_order, "__defaults__", (300, None))
    got = next_observation_label(readings).select("station_id", "obs_ts", "received_at", "temp", "label")
    w = Window.partitionBy("station_id", F.year("obs_ts")).orderBy("obs_ts", "received_at")
    exp = readings.select("station_id", "obs_ts", "received_at", "temp", F.lead("temp").over(w).alias("label"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_piles_of_copies_are_followed_by_themselves(spark):
    rows = [("hot", 5, 1.0)] * 900 + [("hot", t, float(t)) for t in range(6, 200)] + [("g", 1, None), ("g", 2, 4.0)]
    df = spark.createDataFrame(rows, "g string, t int, v double")
    got = next_in_order(df, ["g"], ["t"], ["v"], ["next_v"], chunk_rows=100)
    assert "sequence(1, _copies" in got._jdf.queryExecution().toString()
    exp = df.select("*", F.lead("v").over(Window.partitionBy("g").orderBy("t")).alias("next_v"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 250)
    rows = spark.range(10_000).selectExpr("id % 400 AS station", "id AS at", "id * 2 AS temp")
    found = next_in_order(rows, ["station"], ["at"], ["temp"], ["following"], sizes_from=rows)
    assert max(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()) < 2_000
    assert found.where("following = temp + 800").count() == 9_600
    assert found.where("following IS NULL").count() == 400


def test_vocabulary_is_numbered_from_stored_values(spark, tmp_path):
    days = "SELECT * FROM VALUES ('b', DATE'2015-01-02', 'CLR'), ('a', DATE'2015-01-02', NULL), ('b', DATE'2014-12-31', 'CLR') AS t(location, obs_date, sky)"
    spark.sql(days).write.parquet(str(tmp_path / "days"))
    found = category_vocabulary(spark.read.parquet(str(tmp_path / "days")))
    assert not [f for f in found.inputFiles() if str(tmp_path) in f]
    assert sorted((r.slot, r.feature, r.value, r.idx) for r in found.collect()) == [
        (0, "location", "a", 0), (1, "location", "b", 1), (2, "obs_date", "2014-12-31", 0), (3, "obs_date", "2015-01-02", 1), (4, "sky", "CLR", 0),
    ]
