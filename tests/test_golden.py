"""A seven-reading example worked out by hand, run through the whole training chain."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from stratocast.plans import training as T
from stratocast.sources.tables import READINGS, STATION_DIRECTORY

# Made-up stations and readings for the test; None marks a missing value.
DIRECTORY = [
    ("111111", "00001", "LOS ANGELES", "US", "CA", 34.0, -118.0, 30.0, dt.date(2000, 1, 1), dt.date(2016, 12, 31)),
    ("222222", "00002", "CHICAGO O'HARE INTL", "US", "IL", 42.0, -87.9, 200.0, dt.date(2000, 1, 1), dt.date(2016, 12, 31)),
]
#          station        time (UTC)         sky    wdir   wspd  press   temp  dew
OBS = [
    ("111111-00001", (2016, 1, 1, 0, 0), "CLR", 100.0, 10.0, 1000.0, 50.0, 40.0),
    ("111111-00001", (2016, 1, 1, 12, 0), None, 200.0, None, 1010.0, 60.0, 44.0),
    ("111111-00001", (2016, 1, 2, 0, 0), "OVC", None, 20.0, None, 54.0, None),
    ("111111-00001", (2016, 1, 2, 12, 0), None, None, None, None, None, None),
    ("111111-00001", (2016, 1, 2, 18, 0), "CLR", 300.0, 6.0, 1020.0, 58.0, 42.0),
    ("222222-00002", (2016, 1, 1, 0, 0), "CLR", 60.0, 12.0, 990.0, -4.0, -10.0),
    ("222222-00002", (2016, 1, 1, 12, 0), "SCT", 120.0, 18.0, 980.0, -8.0, -14.0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    rows = []
    for station, t, sky, wdir, wspd, press, temp, dew in OBS:
        ts = dt.datetime(*t, tzinfo=dt.timezone.utc)
        rows.append((station, ts, sky, wdir, wspd, press, temp, dew, ts + dt.timedelta(minutes=5)))
    spark.createDataFrame(rows, READINGS).write.parquet(str(root / "readings.parquet"))
    spark.createDataFrame(DIRECTORY, STATION_DIRECTORY).write.parquet(str(root / "station_directory.parquet"))
    return str(root)


def test_labels_mode_and_kept_rows(spark, folder):
    rows = T.next_observation_label(spark, folder).collect()
    labels = [r["label"] for r in sorted(rows, key=lambda r: (r["station_id"], r["obs_ts"]))]
    assert labels == [60.0, 54.0, None, 58.0, None, -8.0, None]
    assert T.sky_cover_mode(spark, folder).collect()[0]["sky"] == "CLR"
    counts = {r["sky"]: r["n"] for r in T.sky_cover_counts(spark, folder).collect()}
    assert counts == {"CLR": 3, None: 2, "OVC": 1, "SCT": 1}
    assert T.drop_sparse_readings(spark, folder).count() == 6


def test_means_and_daily_rows(spark, folder):
    means = {r["method"]: r for r in T.feature_means(spark, folder).collect()}
    assert [means["zero"][c] for c in ("wind_dir", "wind_speed", "temp", "dew_point")] == [130, 11, 35, 17]
    assert means["zero"]["pressure"] == pytest.approx(833.333333, abs=1e-6)
    assert [means["skip"][c] for c in ("wind_dir", "wind_speed", "pressure", "temp")] == [156, 13.2, 1000, 35]
    assert means["skip"]["dew_point"] == pytest.approx(20.4)
    daily = {(r["location"], r["obs_date"].day): r for r in T.daily_rollup(spark, folder).collect()}
    expected = {
        ("CHICAGO-O'HARE", 1): ("CLR", 90, 15, 985, -6, -12, -4),
        ("LOS-ANGELES", 1): ("CLR", 150, 10.5, 1005, 55, 42, 57),
        ("LOS-ANGELES", 2): ("OVC", 215, 13, 926.666667, 56, 29.5, 0),
    }
    assert set(daily) == set(expected)
    for key, (sky, *values) in expected.items():
        row = daily[key]
        assert row["sky"] == sky
        got = [row[c] for c in ("wind_dir", "wind_speed", "pressure", "temp", "dew_point", "label")]
        np.testing.assert_allclose(got, values, atol=1e-6)


def test_vector_width_and_scaling(spark, folder):
    assert T.category_vocabulary(spark, folder).count() + 5 == 12
    entries = T.assemble_examples(spark, folder).where("location = 'CHICAGO-O''HARE'").orderBy("idx").collect()
    scaled = [r["value"] for r in entries if r["idx"] >= 7]
    np.testing.assert_allclose(scaled, [0.090973, 0.015162, 0.995646, -0.006065, -0.012130], atol=1e-6)


def test_ten_steps_predictions_and_metrics(spark, folder):
    preds = {(r["location"], r["obs_date"].day): r["predicted"] for r in T.score_predictions(spark, folder).collect()}
    np.testing.assert_allclose(
        [preds[("CHICAGO-O'HARE", 1)], preds[("LOS-ANGELES", 1)], preds[("LOS-ANGELES", 2)]],
        [13.673943, 22.315972, 9.379762],
        atol=1e-6,
    )
    m = T.baseline_metrics(spark, folder).collect()[0]
    np.testing.assert_allclose([m["rmse"], m["mae"], m["rmsle"]], [23.118031, 20.579244, 1.775586], atol=1e-6)
    assert (m["n"], m["n_log"]) == (3, 2)


def _readings(spark, rows):
    # Made-up readings for the test: (station, obs_ts, sky, temp), other fields missing.
    full = [
        (s, t.replace(tzinfo=dt.timezone.utc), sky, None, None, None, temp, None,
         t.replace(tzinfo=dt.timezone.utc) + dt.timedelta(minutes=1))
        for s, t, sky, temp in rows
    ]
    return spark.createDataFrame(full, READINGS)


def test_label_does_not_cross_a_year(spark):
    from stratocast.operators.preparation import next_observation_label

    rows = [
        ("111111-00001", dt.datetime(2015, 12, 31, 23, 0), "CLR", 10.0),
        ("111111-00001", dt.datetime(2016, 1, 1, 1, 0), "CLR", 20.0),
        ("111111-00001", dt.datetime(2016, 1, 1, 2, 0), "CLR", None),
    ]
    got = sorted((r["obs_ts"], r["label"]) for r in next_observation_label(_readings(spark, rows)).collect())
    assert [label for _, label in got] == [None, None, None]


def test_sky_mode_ties_go_to_the_lowest_value(spark):
    from stratocast.operators.preparation import sky_cover_counts, sky_cover_mode

    directory = spark.createDataFrame(DIRECTORY, STATION_DIRECTORY)
    t = dt.datetime(2016, 1, 1)
    rows = [("111111-00001", t + dt.timedelta(hours=i), sky, 1.0) for i, sky in enumerate(["OVC", "CLR", None, " "])]
    mode = sky_cover_mode(sky_cover_counts(_readings(spark, rows), directory)).collect()
    assert [(r["sky"], r["n"]) for r in mode] == [("CLR", 1)]


def test_exactly_four_fields_is_kept(spark):
    from stratocast.operators.preparation import drop_sparse_readings

    # location, obs_date, temp and label present; everything else missing.
    row = spark.createDataFrame(
        [("111111-00001", "LOS-ANGELES", dt.datetime(2016, 1, 1), dt.datetime(2016, 1, 1), None, 5.0, 6.0)],
        "station_id string, location string, obs_ts timestamp, received_at timestamp, sky string, temp double, "
        "label double",
    ).selectExpr(
        "station_id", "location", "obs_ts", "received_at", "sky", "CAST(NULL AS DOUBLE) AS wind_dir",
        "CAST(NULL AS DOUBLE) AS wind_speed", "CAST(NULL AS DOUBLE) AS pressure", "temp",
        "CAST(NULL AS DOUBLE) AS dew_point", "label",
    )
    assert drop_sparse_readings(row).count() == 1
    assert drop_sparse_readings(row.withColumn("label", row["label"] * None)).count() == 0
