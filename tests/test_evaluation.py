"""Backtests, regularisation, feature choices and next-day forecasts against NumPy on prepared readings."""

from __future__ import annotations

import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stratocast.operators.readings import MEASUREMENTS
from stratocast.plans import evaluation as E
from stratocast.plans import training as T


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    """Located, labelled readings in order, with their UTC day and whether they are kept."""
    rows = T.TrainingData(spark, small_dir).prepared.withColumn("obs_date", F.col("obs_date").cast("string")).toPandas()
    return rows.sort_values(["obs_ts", "station_id", "received_at"])


def daily_rows(rows, learned, missing="zero"):
    """Daily rows of kept readings, filled with the mode and means of ``learned``."""
    counts = learned["sky"].value_counts()
    mode = min(counts[counts == counts.max()].index)
    kept = learned[learned["_kept"]]
    means = (kept[MEASUREMENTS].fillna(0) if missing == "zero" else kept[MEASUREMENTS]).mean()
    filled = rows[rows["_kept"]].copy()
    filled["known"] = filled["label"]
    filled = filled.fillna({"sky": mode, "label": 0.0, **means.to_dict()})
    groups = filled.groupby(["location", "obs_date"])
    daily = groups[[*MEASUREMENTS, "label", "known"]].mean()
    daily["sky"] = groups["sky"].first()
    return daily.reset_index()


def fold(prepared, year, missing="zero"):
    """(training days, test days) of a year's fold."""
    learned = prepared[prepared["obs_date"] < f"{year}-01-01"]
    test = prepared[prepared["obs_date"].str.startswith(str(year))]
    return daily_rows(learned, learned, missing), daily_rows(test, learned, missing)


def by_row(days, _):
    values = days[MEASUREMENTS].to_numpy()
    length = np.linalg.norm(values, axis=1, keepdims=True)
    return values / np.where(length > 0, length, 1)


def by_column(days, training):
    deviation = training[MEASUREMENTS].std(ddof=0).to_numpy()
    return (days[MEASUREMENTS] - training[MEASUREMENTS].mean()).to_numpy() / np.where(deviation > 0, deviation, np.inf)


def dense(training, test, scaled=by_row, features=("location", "obs_date", "sky")):
    """Vectors of both sides; values that training lacks have no slot."""
    slots = {pair: i for i, pair in enumerate((f, v) for f in features for v in sorted(set(training[f])))}
    sides = []
    for days in (training, test):
        x = np.zeros((len(days), len(slots)))
        for f in features:
            for row, value in enumerate(days[f]):
                if (f, value) in slots:
                    x[row, slots[f, value]] = 1
        sides.append(np.hstack([x, scaled(days, training)]))
    return sides


def descend(x, y, steps, kind="none", strength=0.0, intercept=False):
    x = np.hstack([x, np.ones((len(x), 1))]) if intercept else x
    w = np.zeros(x.shape[1])
    w[-1] = 1.0 if intercept else 0.0
    for t in range(1, steps + 1):
        rate, before = 0.1 / np.sqrt(t), w
        w = w * (1 - rate * strength if kind == "l2" else 1) - rate * x.T @ (x @ w - y) / len(y)
        if kind == "l1":
            w = np.where(w > 0, np.maximum(w - rate * strength, 0), np.minimum(w + rate * strength, 0))
        if t > 1 and np.linalg.norm(w - before) < 0.001 * max(np.linalg.norm(w), 1):
            break
    return w


def ridge(x, y):
    return np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ y)


def errors(predicted, actual):
    both = (predicted > -1) & (actual > -1)
    logs = np.log1p(predicted[both]) - np.log1p(actual[both])
    return [np.sqrt(np.mean((predicted - actual) ** 2)), np.mean(np.abs(predicted - actual)), np.sqrt(np.mean(logs**2))]


def test_backtest_matches_numpy(spark, small_dir, prepared, tmp_path):
    found = E.backtest_by_year(spark, small_dir, str(tmp_path)).toPandas().astype({"obs_date": str})
    assert set(found["fold_year"]) == {2013, 2014, 2015, 2016}
    for year, own in found.groupby("fold_year"):
        training, test = fold(prepared, year)
        x, unseen = dense(training, test)
        test["expected"] = unseen @ descend(x, training["label"].to_numpy(), 10)
        both = test.merge(own, on=["location", "obs_date"])
        assert len(both) == len(test) == len(own)
        np.testing.assert_allclose(both["predicted"], both["expected"], rtol=1e-8, atol=1e-8)
        np.testing.assert_allclose(both["actual"], both["label"])
    metrics = spark.read.parquet(f"{tmp_path}/metrics").toPandas().set_index("fold_year")
    last = found[found["fold_year"] == 2016]
    np.testing.assert_allclose(metrics.loc[2016, ["rmse", "mae", "rmsle"]].astype(float), errors(last["predicted"], last["actual"]))


def test_later_readings_do_not_change_a_fold(spark, small_dir, tmp_path):
    readings = spark.read.parquet(f"{small_dir}/readings.parquet")
    later = F.col("obs_ts") >= "2015-01-01"
    changed = readings.withColumns({"temp": F.when(later, 7.0).otherwise(F.col("temp")), "sky": F.when(later, "OBS").otherwise(F.col("sky"))})
    changed.write.parquet(f"{tmp_path}/readings.parquet")
    spark.read.parquet(f"{small_dir}/station_directory.parquet").write.parquet(f"{tmp_path}/station_directory.parquet")
    before, after = (E._backtest(T.TrainingData(spark, d), [2013, 2014]).toPandas() for d in (small_dir, str(tmp_path)))
    both = before.merge(after, on=["fold_year", "location", "obs_date"])
    assert len(both) == len(before) == len(after) > 0
    np.testing.assert_allclose(both["predicted_x"], both["predicted_y"], rtol=1e-10)


def test_regularization_matches_numpy(spark, small_dir, prepared):
    training, test = fold(prepared, 2015)
    x, unseen = dense(training, test)
    found = E.sweep_regularization(spark, small_dir).toPandas()
    assert len(found) == 10 and found["best"].sum() == 1
    for row in found.itertuples():
        w = descend(x, training["label"].to_numpy(), 100, row.reg_type, row.reg_param, row.intercept)
        predicted = unseen @ w[: x.shape[1]] + (w[-1] if row.intercept else 0)
        np.testing.assert_allclose([row.rmse, row.mae, row.rmsle], errors(predicted, test["label"].to_numpy()), rtol=1e-8)
    assert found.sort_values(["rmse", "mae", "rmsle"], kind="stable").iloc[0]["best"]


def test_feature_choices_match_numpy(spark, small_dir, prepared):
    found = E.compare_feature_choices(spark, small_dir).toPandas()
    assert len(found) == 8
    for row in found.itertuples():
        training, test = fold(prepared, 2015, row.missing)
        if row.missing == "skip":
            training = training.assign(label=training["known"]).dropna(subset=["label"])
        test = test.dropna(subset=["known"])
        features = ("location", "obs_date", "sky") if row.day_slots else ("location", "sky")
        x, unseen = dense(training, test, by_row if row.scaling == "row" else by_column, features)
        expected = errors(unseen @ ridge(x, training["label"].to_numpy()), test["known"].to_numpy())
        assert row.n == len(test)
        np.testing.assert_allclose([row.rmse, row.mae, row.rmsle], expected, rtol=1e-7)


def test_next_day_forecast_matches_numpy(spark, small_dir, prepared, tmp_path):
    daily = daily_rows(prepared, prepared)
    following = daily[["location", "obs_date", "temp"]].rename(columns={"temp": "next"})
    following["obs_date"] = (pd.to_datetime(following["obs_date"]) - pd.Timedelta(days=1)).dt.strftime("%Y-%m-%d")
    known = daily.merge(following, on=["location", "obs_date"])
    newest = daily.sort_values("obs_date").groupby("location").tail(1).copy()
    x, unseen = dense(known, newest, by_column, ("location", "sky"))
    newest["expected"] = unseen @ ridge(x, known["next"].to_numpy())
    found = E.forecast_next_day(spark, small_dir, str(tmp_path)).toPandas()
    both = newest.merge(found, on="location")
    assert len(both) == len(newest) == len(found)
    np.testing.assert_allclose(both["forecast"], both["expected"], rtol=1e-8)
    np.testing.assert_allclose(both["temp_x"], both["temp_y"])
    assert (pd.to_datetime(both["forecast_date"]) - pd.to_datetime(both["obs_date"]) == pd.Timedelta(days=1)).all()
    assert spark.read.parquet(f"{tmp_path}/weights").count() == known["location"].nunique()


def test_model_families(spark, small_dir, prepared, tmp_path):
    training, test = fold(prepared, 2015)
    x, unseen = dense(training, test)
    linear = errors(unseen @ descend(x, training["label"].to_numpy(), 10), test["label"].to_numpy())
    constant = errors(np.full(len(test), training["label"].mean()), test["label"].to_numpy())
    row = E.compare_model_families(spark, small_dir, str(tmp_path)).first()
    np.testing.assert_allclose([row.constant_rmse, row.constant_mae, row.linear_rmse, row.linear_mae], constant[:2] + linear[:2], rtol=1e-8)
    assert row.n == len(test) and row.tree_mae <= row.tree_rmse < row.constant_rmse
    assert len(PipelineModel.load(glob.glob(f"{tmp_path}/tree_model")[0]).stages) == 3


def test_no_earlier_readings_gives_no_folds(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/readings.parquet").where("obs_ts >= '2016-01-01'").write.parquet(f"{tmp_path}/readings.parquet")
    spark.read.parquet(f"{small_dir}/station_directory.parquet").write.parquet(f"{tmp_path}/station_directory.parquet")
    assert E.backtest_by_year(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
    assert E.sweep_regularization(spark, str(tmp_path)).count() == 0
    assert E.compare_feature_choices(spark, str(tmp_path)).count() == 0
