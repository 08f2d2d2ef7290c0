"""Physical plan checks: broadcast station joins, no Python UDFs, pruned scans."""

from __future__ import annotations

from stratocast.operators.preparation import sky_partials
from stratocast.plans import quality as Q
from stratocast.plans import serving as S
from stratocast.plans import training as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_join_is_broadcast_and_pure_jvm(spark, small_dir):
    plan = _plan(Q.attach_station_location(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_readings_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(T.daily_temperature_extremes(spark, small_dir))
    readings_scan = [line for line in plan.splitlines() if "readings.parquet" in line][0]
    assert "ReadSchema: struct<station_id:string,obs_ts:timestamp,temp:double>" in readings_scan


def test_quality_queries_stay_in_the_jvm(spark, small_dir):
    for query in (Q.deduplicate_readings, Q.observation_gaps, Q.hourly_asof_grid, Q.station_year_coverage):
        plan = _plan(query(spark, small_dir))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
        assert "Expand" not in plan


def test_lookups_prune_serving_months(spark, small_dir, tmp_path):
    S.load_serving_table(spark, small_dir, str(tmp_path))
    answers = S.answer_forecast_requests(spark, small_dir, str(tmp_path / "serving"))
    plan = _plan(answers)
    serving_scans = [line for line in plan.splitlines() if str(tmp_path) in line and "FileScan" in line]
    assert serving_scans
    assert all("PartitionFilters: [" in s and "month" in s.split("PartitionFilters: [")[1].split("]")[0] for s in serving_scans)
    assert all("INSET" in s or "IN (" in s or "= " in s for s in serving_scans)


def test_readings_are_hashed_into_daily_sums(spark, small_dir):
    plan = _plan(sky_partials(T.TrainingData(spark, small_dir).prepared))
    sums = [line for line in plan.splitlines() if "Aggregate(" in line and "obs_date" in line]
    assert len(sums) == 2 and all("HashAggregate(" in line for line in sums)


def test_first_readings_are_found_without_decimals(spark, small_dir):
    assert "decimal" not in _plan(sky_partials(T.TrainingData(spark, small_dir).prepared))


def test_locations_are_not_shuffled_with_readings(spark, small_dir):
    plan = T.drop_sparse_readings(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("Window")


def _shuffles(df) -> int:
    return sum("Exchange hashpartitioning" in line for line in _plan(df).splitlines())


def test_gaps_shuffle_readings_once(spark, small_dir):
    assert _shuffles(Q.observation_gaps(spark, small_dir)) == 1


def test_labelled_readings_are_shuffled_once(spark, small_dir):
    # The other shuffle is that of the small station directory.
    assert _shuffles(T.drop_sparse_readings(spark, small_dir)) == 2
    assert _shuffles(sky_partials(T.TrainingData(spark, small_dir).prepared)) == 2


def test_imputing_reads_stored_readings(spark, small_dir):
    assert _shuffles(T.impute_missing_features(spark, small_dir)) == 0


def test_daily_sums_are_stored(spark, small_dir):
    assert "Aggregate" not in _plan(T.TrainingData(spark, small_dir).daily)


def test_sky_codes_are_trimmed_without_a_pattern(spark):
    from stratocast.functions import normalized_sky

    codes = spark.createDataFrame([(" \tclr\r\n",), ("b k",), (" ",), (None,)], "sky string").select(normalized_sky("sky").alias("s"))
    assert [r["s"] for r in codes.collect()] == ["CLR", "B K", None, None]
    assert "regexp_replace" not in codes._jdf.queryExecution().toString()
