"""Prediction text, serving table and request queries against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from compare import assert_same
from stratocast.operators import forecasts as FC
from stratocast.operators import requests as RQ
from stratocast.plans import serving as S

CASES = [
    (S.clean_prediction_text, S.PARSED_PREDICTIONS_SQL, ()),
    (S.forecast_skill_vs_persistence, S.SKILL_VS_PERSISTENCE_SQL, ()),
    (S.verify_served_forecasts, S.VERIFIED_FORECASTS_SQL, ()),
    (S.upsert_serving_forecasts, S.MERGED_FORECASTS_SQL, ()),
    (S.prediction_errors, S.SERVED_PREDICTION_ERRORS_SQL, ()),
    (S.forecast_metrics_by_run, S.RUN_METRICS_SQL, ()),
    (S.best_run, S.BETTER_RUN_SQL, ()),
    (S.forecast_error_by_location, S.ERROR_BY_LOCATION_SQL, ()),
    (S.forecast_error_by_month, S.ERROR_BY_RUN_AND_MONTH_SQL, ()),
    (S.worst_forecast_days, S.FIVE_WORST_DAYS_SQL, ()),
    (S.compare_runs, S.RUNS_SIDE_BY_SIDE_SQL, ()),
    (S.month_series, S.DAY_NUMBERED_SERIES_SQL, ()),
    (S.forecast_calendar, S.CHART_TITLES_SQL, ()),
    (S.normalize_requests, S.REQUEST_KEYS_SQL, ()),
    (S.validate_requests, S.REQUEST_VALIDATION_SQL, ()),
    (S.lookup_month, S.MONTH_LOOKUP_SQL, ()),
    (S.lookup_day, S.DAY_LOOKUP_SQL, ()),
    (S.request_json_records, S.MONTH_JSON_SQL, ("month_json",)),
    (S.answer_forecast_requests, S.ANSWERS_SQL, ("month_json", "day_json")),
    (S.request_city_counts, S.CITY_REQUESTS_PER_MONTH_SQL, ()),
    (S.invalid_request_summary, S.REJECTIONS_BY_REASON_SQL, ()),
    (S.unanswered_requests, S.REQUESTS_WITHOUT_DAY_SQL, ()),
]


@pytest.mark.parametrize("query,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, duck_mid, query, sql, json_cols):
    assert_same(query(spark, mid_dir), duck_mid, sql, json_columns=json_cols)


def test_load_serving_table_matches_reference(spark, mid_dir, duck_mid):
    out = tempfile.mkdtemp(prefix="stratocast-serving-")
    stored = S.load_serving_table(spark, mid_dir, out)
    assert_same(stored, duck_mid, S.SERVED_PREDICTIONS_SQL)
    months = {d for d in os.listdir(os.path.join(out, "serving")) if d.startswith("month=")}
    assert months == {f"month={r['month']}" for r in stored.select("month").distinct().collect()}


def _parts(spark, rows):
    # Prediction lines passed in by the tests below are made up for the tests.
    return spark.createDataFrame(rows, "file_name string, line string")


def test_prediction_text_keeps_signs_and_exponents(spark):
    rows = [
        ("tuned/part-00000", "(u\"CHICAGO-O'HARE\", u'20160101', -4.0, 13.5)"),
        ("tuned/part-00000", "(u'Tucson-AZ', u'20160102', 1.0, 2.5e-05)"),
        ("tuned/part-00000", "(u'Bad-Day', u'20150230', 1.0, 2.0)"),
        ("tuned/part-00000", "not a tuple"),
    ]
    got = {r["location"]: r for r in FC.clean_prediction_text(_parts(spark, rows)).collect()}
    assert set(got) == {"CHICAGO OHARE", "Tucson AZ"}
    assert got["CHICAGO OHARE"]["act_temp"] == -4.0 and got["CHICAGO OHARE"]["temp_date"] == dt.date(2016, 1, 1)
    assert got["Tucson AZ"]["pred_temp"] == pytest.approx(0.000025)
    assert FC.unparsed_prediction_lines(_parts(spark, rows)).count() == 2


def test_reload_replaces_every_month(spark, tmp_path):
    first = [("tuned/part-00000", "(u'A-B', u'20150101', 1.0, 2.0)"), ("tuned/part-00000", "(u'A-B', u'20150201', 1.0, 2.0)")]
    second = [("tuned/part-00000", "(u'A-B', u'20150301', 3.0, 4.0)")]
    path = str(tmp_path / "serving")
    for rows in (first, second):
        S.write_serving_table(FC.serving_rows(FC.clean_prediction_text(_parts(spark, rows))), path)
    stored = S.read_serving_table(spark, path).collect()
    assert [(r["temp_date"], r["month"]) for r in stored] == [(dt.date(2015, 3, 1), "201503")]


def test_tuned_wins_whatever_the_order(spark):
    base = FC.clean_prediction_text(_parts(spark, [("baseline/part-0", "(u'A-B', u'20150101', 1.0, 9.0)")]))
    tuned = FC.clean_prediction_text(_parts(spark, [("tuned/part-0", "(u'A-B', u'20150101', 1.0, 2.0)")]))
    for merged in (FC.merge_forecasts(base, tuned), FC.merge_forecasts(tuned, base)):
        row = merged.collect()[0]
        assert (row["pred_temp"], row["source"]) == (2.0, "tuned")
    again = FC.merge_forecasts(FC.merge_forecasts(base, tuned).withColumnRenamed("source", "run"), tuned)
    assert again.collect()[0]["pred_temp"] == 2.0


def _requests(spark, rows):
    # Made-up requests for the test.
    return spark.createDataFrame(
        [(i, c, d, dt.datetime(2016, 4, 1)) for i, (c, d) in enumerate(rows)],
        "request_id bigint, city string, date_text string, submitted_at timestamp",
    )


def test_validation_bounds_and_reasons(spark):
    rows = [
        ("x", "2015-01-31"), ("x", "2016-03-30"), ("x", "2012-12-31"), ("x", "2016-03-31"),
        ("", "2015-01-01"), (None, "2015-01-01"), ("x", ""), ("x", None), ("x", "2015-02-30"),
        ("x", "20150101"), (" ", "2013-01-01"),
    ]
    got = [(r["valid"], r["reason"]) for r in RQ.validate_requests(_requests(spark, rows)).orderBy("request_id").collect()]
    assert got == [
        (True, None), (True, None), (False, "year_out_of_range"), (False, "after_cutoff"),
        (False, "empty_city"), (False, "empty_city"), (False, "empty_date"), (False, "empty_date"),
        (False, "bad_date"), (False, "bad_date"), (True, None),
    ]


def test_lookup_treats_wildcards_and_quotes_as_text(spark):
    serving = FC.serving_rows(
        FC.clean_prediction_text(
            _parts(spark, [
                ("tuned/p", "(u'LOS-ANGELES', u'20160101', 57.0, 55.0)"),
                ("tuned/p", "(u'LOS-ANGELES', u'20160102', 56.0, 50.0)"),
                ("tuned/p", "(u'NORTH-LOS-ANGELES', u'20160101', 50.0, 51.0)"),
            ])
        )
    )
    reqs = _requests(spark, [("Los Angeles", "2016-01-01"), ("%", "2016-01-01"), ("X' OR '1'='1", "2016-01-01")])
    keys = RQ.valid_request_keys(reqs)
    day = sorted((r["request_id"], r["location"], r["act_temp"]) for r in RQ.lookup_day(keys, serving).collect())
    assert day == [(0, "LOS ANGELES", 57.0), (0, "NORTH LOS ANGELES", 50.0)]
    month = RQ.lookup_month(keys, serving).where("request_id = 0").count()
    assert month == 3
    docs = {r["request_id"]: json.loads(r["doc"]) for r in RQ.json_documents(keys, serving, "month").collect()}
    assert [d["index"] for d in docs[0]] == [0, 1, 2] and docs[1] == [] and docs[2] == []
    assert [d["temp_date"] for d in docs[0]] == ["2016-01-01", "2016-01-01", "2016-01-02"]


def test_calendar_rolls_over_months(spark):
    serving = FC.serving_rows(FC.clean_prediction_text(_parts(spark, [("tuned/p", "(u'A-B', u'20160229', 1.0, 2.0)")])))
    row = FC.forecast_calendar(serving).collect()[0]
    assert row["forecast_date"] == dt.date(2016, 3, 1) and row["title"] == "A B February,2016"


def test_part_files_load_and_export_round_trip(spark, mid_dir, tmp_path):
    from stratocast import sources
    from stratocast.sources.text_files import read_serving_export

    parts = sources.prediction_parts(spark, mid_dir).toPandas()
    for name, rows in parts.groupby("file_name"):
        target = tmp_path / "parts" / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("\n".join(rows["line"]) + "\n")
    out = str(tmp_path / "out")
    stored = S.load_serving_table_from_parts(spark, str(tmp_path / "parts") + "/*/part-*", out)
    expected = S.load_serving_table(spark, mid_dir, str(tmp_path / "table"))
    cols = ["location", "temp_date", "act_temp", "pred_temp", "month"]
    assert stored.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert stored.count() == expected.count()
    back = read_serving_export(spark, out + "/export")
    four = ["location", "temp_date", "act_temp", "pred_temp"]
    assert back.exceptAll(stored.select(four)).count() == 0 and back.count() == stored.count()


def test_export_keeps_negative_and_tiny_values(spark, tmp_path):
    from stratocast.sources.text_files import read_serving_export

    rows = [("tuned/p", "(u'A-B', u'20160101', -4.0, 2.5e-05)"), ("tuned/p", "(u'A-B', u'20160102', 0.0, -1e+16)")]
    serving = FC.serving_rows(FC.clean_prediction_text(_parts(spark, rows)))
    FC.export_lines(serving).write.text(str(tmp_path / "export"))
    back = sorted((r["temp_date"], r["act_temp"], r["pred_temp"]) for r in read_serving_export(spark, str(tmp_path / "export")).collect())
    assert back == [(dt.date(2016, 1, 1), -4.0, 2.5e-05), (dt.date(2016, 1, 2), 0.0, -1e16)]
