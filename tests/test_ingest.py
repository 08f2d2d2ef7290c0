"""Ingest of decoded station files against DuckDB reference SQL, plus edge cases."""

from __future__ import annotations

import pytest

from compare import assert_same
from stratocast.operators import ingest as IG
from stratocast.plans import ingest as I
from stratocast.sources.text_files import read_station_text

CASES = [
    (I.ingest_rejects, I.REJECTED_LINES_SQL),
    (I.unmatched_station_files, I.FILES_WITHOUT_LOCATION_SQL),
    (I.station_year_manifest, I.WANTED_STATION_YEARS_SQL),
    (I.station_file_inventory, I.LANDED_FILE_AUDIT_SQL),
    (I.ingest_station_files, I.LABELLED_OBSERVATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, duck_small, query, sql):
    assert_same(query(spark, small_dir), duck_small, sql)


def _line(ts="201601010000", temp="50", extra=""):
    # A made-up decoded station line for the test: 33 fields, most of them missing.
    fields = ["111111", "00001", ts, "100", "10", "*", "*", "CLR"] + ["*"] * 13 + [temp, "40", "*", "*", "1000"]
    fields += ["*"] * (33 - len(fields))
    return " ".join(fields) + extra


def test_line_checks_and_repairs(spark):
    # Made-up station file lines for the test, with a header and deliberately broken lines.
    rows = [
        ("111111-00001-2016.out", 1, "STN WBN TIMESTAMP"),
        ("111111-00001-2016.out", 2, _line()),
        ("111111-00001-2016.out", 3, "\t" + _line("201601011200", "60").replace(" ", "  ")),
        ("111111-00001-2016.out", 4, _line("201602300000")),
        ("111111-00001-2016.out", 5, _line(temp="abc")),
        ("111111-00001-2016.out", 6, _line(temp="45*")),
        ("111111-00001-2016.out", 7, " ".join(_line().split()[:32])),
        ("111111-00001-2016.out", 8, _line().replace(" * * * * * *", " 0.00T***** * * * *", 1)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    rejects = {r["line_no"]: r["reason"] for r in IG.ingest_rejects(lines).collect()}
    assert rejects == {4: "bad_time", 5: "bad_number", 7: "field_count"}
    parsed = {r["line_no"]: r for r in IG.parsed_observations(lines).collect()}
    assert set(parsed) == {2, 3, 6, 8}
    assert parsed[6]["temp"] == 45.0
    assert parsed[3]["temp"] == 60.0 and parsed[3]["sky"] == "CLR"


def test_header_only_and_unknown_station(spark):
    rows = [
        ("111111-00001-2016.out", 1, "STN WBN"),
        ("999999-99999-2016.out", 1, "stn wbn"),
        ("999999-99999-2016.out", 2, _line()),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    directory = spark.createDataFrame(
        [("111111", "00001", "LOS ANGELES", None, None, None, None, None, None, None)],
        "usaf string, wban string, station_name string, ctry string, state string, lat double, lon double, "
        "elev_m double, begin_date date, end_date date",
    )
    assert IG.ingest_station_files(lines, directory).count() == 0
    unmatched = IG.unmatched_station_files(lines, directory).collect()
    assert [(r["file_name"], r["data_lines"]) for r in unmatched] == [("999999-99999-2016.out", 1)]
    inventory = {r["file_name"]: r for r in IG.station_file_inventory(lines).collect()}
    assert inventory["111111-00001-2016.out"]["header_only"] is True


def test_landed_text_round_trip(spark, small_dir, tmp_path):
    from stratocast import sources

    lines = sources.obs_lines(spark, small_dir).toPandas()
    folder = tmp_path / "landed"
    folder.mkdir()
    for name, rows in lines.groupby("file_name"):
        text = "\n".join(rows.sort_values("line_no")["line"]) + "\n"
        (folder / name).write_text(text)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = read_station_text(spark, str(folder)).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    key = ["file_name", "line_no"]
    got = back.sort_values(key).reset_index(drop=True)
    exp = lines.sort_values(key).reset_index(drop=True)
    assert got[key + ["line"]].equals(exp[key + ["line"]].astype(got[key + ["line"]].dtypes))


def test_lines_are_split_without_matching_each_field(spark):
    from stratocast.operators.ingest import tokens

    rows = spark.createDataFrame([(" a  b\tT*c* \r",), ("x",), (None,)], "line string").select(tokens().alias("f"))
    assert [r["f"] for r in rows.collect()] == [["a", "b", "c*"], ["x"], None]
    assert "regexp_extract_all" not in rows._jdf.queryExecution().toString()
