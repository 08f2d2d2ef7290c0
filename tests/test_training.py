"""Training chain against DuckDB reference SQL; the model against NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from stratocast.operators import least_squares as L
from stratocast.plans import training as T

CASES = [
    (T.next_observation_label, T.NEXT_OBSERVATION_TEMPERATURE_SQL),
    (T.sky_cover_counts, T.SKY_COVER_COUNTS_SQL),
    (T.sky_cover_mode, T.SKY_COVER_MODE_SQL),
    (T.drop_sparse_readings, T.KEPT_READINGS_SQL),
    (T.feature_means, T.GLOBAL_FEATURE_MEANS_SQL),
    (T.impute_missing_features, T.IMPUTED_READINGS_SQL),
    (T.daily_rollup, T.DAILY_TRAINING_ROWS_SQL),
    (T.category_vocabulary, T.CATEGORY_SLOTS_SQL),
    (T.assemble_examples, T.FEATURE_VECTOR_ENTRIES_SQL),
    (T.daily_temperature_extremes, T.DAILY_EXTREMES_SQL),
    (T.daily_station_contributions, T.STATIONS_PER_LOCATION_DAY_SQL),
    (T.monthly_climatology, T.MONTHLY_CLIMATOLOGY_SQL),
    (T.daily_temperature_anomalies, T.DAILY_ANOMALIES_SQL),
    (T.rolling_week_temperature, T.TRAILING_WEEK_TEMPERATURE_SQL),
    (T.next_day_label, T.NEXT_DAY_TEMPERATURE_SQL),
    (T.holdout_split, T.HOLDOUT_SPLIT_SQL),
    (T.split_sizes, T.SPLIT_SIZES_SQL),
    (T.evaluate_holdout, T.HOLDOUT_EVALUATION_SQL),
    (T.train_linear_gd, T.BASELINE_WEIGHTS_SQL),
    (T.score_predictions, T.BASELINE_PREDICTIONS_SQL),
    (T.baseline_metrics, T.BASELINE_METRICS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, duck_small, query, sql):
    assert_same(query(spark, small_dir), duck_small, sql)


def _dense(entries_pdf, width):
    keys = entries_pdf[["location", "obs_date"]].drop_duplicates().reset_index(drop=True)
    row_of = {(r.location, r.obs_date): i for i, r in keys.iterrows()}
    x = np.zeros((len(keys), width))
    y = np.zeros(len(keys))
    for r in entries_pdf.itertuples():
        i = row_of[(r.location, r.obs_date)]
        x[i, r.idx] = r.value
        y[i] = r.label
    return keys, x, y


def _descend(x, y, iterations, step, tol=1e-3):
    w = np.zeros(x.shape[1])
    taken = 0
    for t in range(1, iterations + 1):
        g = ((x @ w - y)[:, None] * x).mean(axis=0)
        new = w - step / np.sqrt(t) * g
        diff = np.linalg.norm(new - w)
        w, taken = new, t
        if t >= 2 and diff < tol * max(np.linalg.norm(w), 1.0):
            break
    return w, taken


@pytest.fixture(scope="module")
def small_design(spark, small_dir):
    data = T.TrainingData(spark, small_dir)
    entries = T.assemble_examples(spark, small_dir).toPandas()
    keys, x, y = _dense(entries, data.width)
    return data, keys, x, y


def test_gradient_descent_matches_numpy(spark, small_dir, small_design):
    _, _, x, y = small_design
    weights = T.train_linear_gd(spark, small_dir).toPandas().sort_values("idx")
    expected, _ = _descend(x, y, 10, 0.1)
    assert len(weights) == x.shape[1]
    np.testing.assert_allclose(weights["weight"].to_numpy(), expected, rtol=1e-9, atol=1e-9)


def _slots(weights, model=0):
    return weights.table(model).toPandas().sort_values("idx")["weight"].to_numpy()


@pytest.mark.parametrize("stored_every", [25, 7])
def test_candidates_advance_independently(spark, small_design, monkeypatch, stored_every):
    monkeypatch.setattr(L, "STORED_EVERY", stored_every)
    data, _, x, y = small_design
    descent = L.descend(data.sums, [L.Candidate(0.01), L.Candidate(0.5)], [5, 30])
    for k, step in enumerate([0.01, 0.5]):
        for s in (5, 30):
            expected, taken = _descend(x, y, s, step)
            np.testing.assert_allclose(_slots(descent.weights([(k, s)])), expected, rtol=1e-9, atol=1e-9)
            assert descent.taken[s][k] == taken


def test_scores_and_metrics(spark, small_dir, small_design):
    _, keys, x, y = small_design
    w, _ = _descend(x, y, 10, 0.1)
    pred = x @ w
    scored = T.score_predictions(spark, small_dir).toPandas()
    merged = keys.assign(p=pred, a=y).merge(scored, on=["location", "obs_date"])
    assert len(merged) == len(keys)
    np.testing.assert_allclose(merged["predicted"], merged["p"], rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(merged["actual"], merged["a"])
    m = T.baseline_metrics(spark, small_dir).first()
    ok = (pred > -1) & (y > -1)
    assert m["n"] == len(y) and m["n_log"] == int(ok.sum())
    assert m["rmse"] == pytest.approx(np.sqrt(np.mean((pred - y) ** 2)), rel=1e-9)
    assert m["mae"] == pytest.approx(np.mean(np.abs(pred - y)), rel=1e-9)
    assert m["rmsle"] == pytest.approx(np.sqrt(np.mean((np.log1p(pred[ok]) - np.log1p(y[ok])) ** 2)), rel=1e-9)
    assert m["mae"] <= m["rmse"]


def test_converged_fit_is_the_least_squares_projection(spark, small_dir, small_design):
    _, keys, x, y = small_design
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    fitted = keys.assign(p=x @ w)
    got = T.train_converged_model(spark, small_dir).toPandas().merge(fitted, on=["location", "obs_date"])
    assert len(got) == len(keys)
    np.testing.assert_allclose(got["predicted"], got["p"], rtol=1e-6, atol=1e-6)


def test_holdout_split_laws(spark, small_dir):
    split = T.holdout_split(spark, small_dir)
    daily = T.daily_rollup(spark, small_dir)
    n = daily.count()
    assert split.count() == n
    assert split.select("location", "obs_date").distinct().count() == n
    test_rows = split.where(F.col("split") == "test").count()
    assert abs(test_rows - 0.2 * n) <= 4 * np.sqrt(0.16 * n)
    again = T.holdout_split(spark, small_dir).repartition(3)
    assert again.exceptAll(split).count() == 0


def test_sweeps_share_one_descent(spark, small_dir):
    tuning = T.tune(spark, T.TrainingData(spark, small_dir))
    its = tuning.iteration_sweep.toPandas()
    steps = tuning.step_sweep.toPandas()
    assert list(its["iterations"]) == T.ITERATION_GRID
    assert list(steps["step"]) == T.STEP_GRID
    assert its["best"].sum() == 1 and steps["best"].sum() == 1
    a = its[its["iterations"] == 100].iloc[0]
    b = steps[steps["step"] == 0.01].iloc[0]
    assert a["rmse"] == pytest.approx(b["rmse"], rel=1e-12)
    best = its.sort_values(["rmse", "mae", "rmsle", "position"]).iloc[0]
    assert bool(its.loc[best.name, "best"])


def _metrics(pred, y):
    ok = (pred > -1) & (y > -1)
    rmsle = np.sqrt(np.mean((np.log1p(pred[ok]) - np.log1p(y[ok])) ** 2)) if ok.any() else np.inf
    return (np.sqrt(np.mean((pred - y) ** 2)), np.mean(np.abs(pred - y)), rmsle)


def test_tune_and_refit_matches_brute_force(spark, small_dir, small_design):
    _, keys, x, y = small_design
    split = T.holdout_split(spark, small_dir).toPandas()
    test_mask = keys.merge(split, on=["location", "obs_date"], how="left")["split"].eq("test").to_numpy()
    xt, yt, xs, ys = x[~test_mask], y[~test_mask], x[test_mask], y[test_mask]
    by_iter = [(_metrics(xs @ _descend(xt, yt, it, 0.01)[0], ys), pos, it) for pos, it in enumerate(T.ITERATION_GRID)]
    best_it = min(by_iter)[2]
    by_step = [(_metrics(xs @ _descend(xt, yt, 100, st)[0], ys), pos, st) for pos, st in enumerate(T.STEP_GRID)]
    best_step = min(by_step)[2]
    w, _ = _descend(x, y, best_it, best_step)
    tuned = T.tune_and_refit_model(spark, small_dir).toPandas()
    assert set(tuned["iterations"]) == {best_it} and set(tuned["step"]) == {best_step}
    merged = keys.assign(p=x @ w).merge(tuned, on=["location", "obs_date"])
    assert len(merged) == len(keys)
    np.testing.assert_allclose(merged["predicted"], merged["p"], rtol=1e-8, atol=1e-8)
    sweep = T.sweep_step(spark, small_dir).toPandas().sort_values("position")
    np.testing.assert_allclose(sweep["rmse"], [m[0][0] for m in by_step], rtol=1e-8)


def test_partial_sums_equal_rolling_up_imputed_rows(spark, small_dir):
    from stratocast.operators.daily import daily_rollup as rollup_imputed_rows

    direct = rollup_imputed_rows(T.impute_missing_features(spark, small_dir))
    via_partials = T.daily_rollup(spark, small_dir)
    cols = ["location", "obs_date", "sky", "n_obs"]
    assert direct.select(cols).exceptAll(via_partials.select(cols)).count() == 0
    pa = direct.toPandas().sort_values(["location", "obs_date"]).reset_index(drop=True)
    pb = via_partials.toPandas().sort_values(["location", "obs_date"]).reset_index(drop=True)
    for c in ("wind_dir", "wind_speed", "pressure", "temp", "dew_point", "label"):
        np.testing.assert_allclose(pa[c], pb[c], rtol=1e-9, atol=1e-9)
