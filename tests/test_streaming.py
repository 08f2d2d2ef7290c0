"""Streaming jobs on small landed files, with a stop and restart between files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratocast.operators import readings as R
from stratocast.sources.tables import READINGS
from stratocast.streaming import readings_stream as RS

T0 = dt.datetime(2016, 1, 1, 0, 0)


def _reading(station, obs_h, recv_h, temp):
    # Made-up readings for the test.
    return (station, T0 + dt.timedelta(hours=obs_h), "CLR", 10.0, 5.0, 1000.0, temp, 1.0,
            T0 + dt.timedelta(hours=recv_h))


FIRST = [
    _reading("111111-00001", 0.5, 0.6, 50.0),
    _reading("111111-00001", 0.7, 0.8, None),
    _reading("111111-00001", 0.7, 0.8, None),
    _reading("222222-00002", 1.2, 1.5, 40.0),
]
SECOND = [
    _reading("111111-00001", 0.9, 60.0, 70.0),
    _reading("111111-00001", 40.0, 41.0, 45.0),
    _reading("222222-00002", 1.4, 47.0, 42.0),
]


@pytest.fixture()
def landed(spark, tmp_path):
    staged = []
    for i, rows in enumerate((FIRST, SECOND)):
        path = str(tmp_path / f"staged-{i}")
        spark.createDataFrame(rows, READINGS).coalesce(1).write.parquet(path)
        staged.append(path)
    landing = tmp_path / "landing"
    landing.mkdir()
    return staged, landing, tmp_path


def _expose(piece: str, landing, index: int) -> None:
    import shutil

    src = next(os.path.join(piece, f) for f in os.listdir(piece) if f.endswith(".parquet"))
    target = landing / f"piece-{index}.parquet"
    shutil.copyfile(src, target)
    os.utime(target, (1_000_000 + index, 1_000_000 + index))


def test_quarantine_hourly_and_daily_survive_a_restart(spark, landed):
    staged, landing, root = landed
    directory = spark.createDataFrame(
        [("111111-00001", "LOS-ANGELES"), ("222222-00002", "LOS-ANGELES")], "station_id string, location string"
    )
    for i, piece in enumerate(staged):
        _expose(piece, landing, i)
        stream = RS.readings_stream(spark, str(landing))
        RS.run_late_quarantine(stream, str(root / "q"), str(root / "q-ckpt"))
        RS.run_station_hourly(RS.readings_stream(spark, str(landing)), str(root / "h"), str(root / "h-ckpt"))
        RS.run_daily_upsert(RS.readings_stream(spark, str(landing)), directory, str(root / "d"), str(root / "d-ckpt"))

    late = RS.quarantined(spark, str(root / "q")).collect()
    assert sorted(r["temp"] for r in late) == [70.0]

    hourly = {(r["station_id"], r["window_start"].hour): r for r in RS.station_hourly(spark, str(root / "h")).collect()}
    assert hourly[("111111-00001", 0)]["n"] == 3 and hourly[("111111-00001", 0)]["n_temp"] == 1
    assert hourly[("222222-00002", 1)]["n"] == 2 and hourly[("222222-00002", 1)]["mean_temp"] == 41.0
    assert hourly[("111111-00001", 16)]["max_temp"] == 45.0

    stored = RS.daily_table(spark, str(root / "d")).collect()
    daily = {(r["location"], r["obs_date"]): r for r in stored}
    assert len(stored) == len(daily) == 2
    day1 = daily[("LOS-ANGELES", dt.date(2016, 1, 1))]
    assert (day1["n"], day1["n_temp"]) == (6, 4)
    assert day1["mean_temp"] == pytest.approx((50.0 + 40.0 + 70.0 + 42.0) / 4)
    assert daily[("LOS-ANGELES", dt.date(2016, 1, 2))]["n"] == 1


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    from stratocast.streaming.common import read_batches, write_batch

    rows = spark.createDataFrame([("A", 1)], "k string, v int")
    table = str(tmp_path / "t")
    write_batch(rows, table, 0)
    write_batch(rows, table, 0)
    write_batch(rows, table, 1)
    got = read_batches(spark, table, rows.schema).groupBy("k").agg(F.sum("v")).collect()
    assert got[0][1] == 2


def test_batch_dedup_matches_stream_inputs(spark):
    batch = spark.createDataFrame(FIRST + SECOND, READINGS)
    assert R.deduplicate_readings(batch).count() == len(FIRST + SECOND) - 1
