"""What jobs leave in their output folders, on small made-up input."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stratocast.plans import quality, serving, training
from stratocast.session import checkpoint_root


def merged_rows(spark, folder, out, lines):
    rows = [(f"{run}/part-00000", f"(u'{place}', u'{day}', {actual}, {predicted})") for run, place, day, actual, predicted in lines]
    spark.createDataFrame(rows, "file_name string, line string").write.parquet(f"{folder}/prediction_parts.parquet")
    found = serving.upsert_serving_forecasts(spark, str(folder), str(out)).collect()
    return {(r.location, r.temp_date): (r.pred_temp, r.source) for r in found}


def test_serving_table_keeps_rows_of_earlier_merges(spark, tmp_path):
    out, march, april = tmp_path / "table", date(2014, 3, 1), date(2014, 4, 1)
    first = [("tuned", "OSLO", "20140301", 1.5, 2.0), ("baseline", "OSLO", "20140401", 3.5, 4.0), ("baseline", "BERGEN", "20140401", 3.5, 5.0)]
    merged_rows(spark, tmp_path / "a", out, first)
    second = [("baseline", "OSLO", "20140301", 1.5, 9.0), ("tuned", "OSLO", "20140401", 3.5, 6.0), ("baseline", "VARDO", "20140401", 3.5, 7.0)]
    expected = {("OSLO", march): (2.0, "tuned"), ("OSLO", april): (6.0, "tuned"), ("BERGEN", april): (5.0, "baseline"), ("VARDO", april): (7.0, "baseline")}
    assert merged_rows(spark, tmp_path / "b", out, second) == expected
    assert merged_rows(spark, tmp_path / "c", out, second) == expected
    other = merged_rows(spark, tmp_path / "d", out, [("tuned", "OSLO", "20150101", 0.5, 1.0)])
    assert other == expected | {("OSLO", date(2015, 1, 1)): (1.0, "tuned")}


def test_reports_beside_results(spark, small_dir, tmp_path):
    located = quality.attach_station_location(spark, small_dir, str(tmp_path / "located"))
    left_out = spark.read.parquet(str(tmp_path / "located/unlocated"))
    assert sorted(left_out.collect()) == sorted(quality.unknown_station_readings(spark, small_dir).collect())
    total = spark.read.parquet(f"{small_dir}/readings.parquet").count()
    assert located.count() + left_out.selectExpr("coalesce(sum(readings), 0)").first()[0] == total
    split = training.holdout_split(spark, small_dir, str(tmp_path / "split"))
    sizes = {r["split"]: r["n"] for r in spark.read.parquet(str(tmp_path / "split/sizes")).collect()}
    assert sizes == {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}


def test_next_observation_reads_four_columns(spark, small_dir):
    plan = training.next_observation_label(spark, small_dir)._jdf.queryExecution().toString()
    assert "ReadSchema" in plan and "dew_point" not in plan.split("== Physical Plan ==")[1]


def test_unseen_days_do_not_touch_the_model(spark, small_dir, tmp_path):
    """Readings late in the unseen time change; predictions for days before them stay."""
    readings = spark.read.parquet(f"{small_dir}/readings.parquet")
    changed = F.when(F.col("obs_ts") >= "2016-03-05", F.col("wind_speed") * 3 + 9).otherwise(F.col("wind_speed"))
    readings.withColumn("wind_speed", changed).write.parquet(str(tmp_path / "readings.parquet"))
    spark.read.parquet(f"{small_dir}/station_directory.parquet").write.parquet(str(tmp_path / "station_directory.parquet"))
    before, after = (
        {(r.location, r.obs_date): r.predicted for r in training.predict_unseen_days(spark, d, "2016-02-15").collect() if r.obs_date < date(2016, 3, 1)}
        for d in (small_dir, str(tmp_path))
    )
    assert before and after == pytest.approx(before)


def test_cluster_needs_a_shared_checkpoint_folder():
    unset = SimpleNamespace(isDefined=lambda: False)
    context = SimpleNamespace(master="spark://host:7077", _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(getCheckpointDir=lambda: unset)), getConf=lambda: {})
    with pytest.raises(ValueError, match="share"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
