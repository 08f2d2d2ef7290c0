"""Reading gzip station files: names, line numbers and lines."""

from __future__ import annotations

import gzip

from stratocast.plans.archive import ingest_archive
from stratocast.sources.text_files import archive_files, read_gzip_text


def test_lines_are_numbered_by_file(spark, tmp_path):
    files = {f"{year}/{station}-{year}.gz": [f"{station} {year} {i}" for i in range(n)] for station, year, n in [("1-2", 2002, 25_000), ("1-2", 2003, 1), ("3-4", 2003, 7), ("5-6", 2003, 0)]}
    for path, lines in files.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    listed = {r["path"]: r["file"] for r in archive_files(spark, str(tmp_path)).collect()}
    assert listed.keys() == files.keys()
    rows = read_gzip_text(spark, list(listed.values())).collect()
    expected = {(path[5:-3] + ".out", i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)}
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_archive_without_wanted_files(spark, tmp_path):
    (tmp_path / "2002").mkdir()
    (tmp_path / "2002" / "1-2-2002.gz").write_bytes(gzip.compress(b"header\n"))
    wanted = spark.createDataFrame([("7-8 \r",)], "station_id string")
    directory = spark.createDataFrame([("1", "2", "NEW TOWN")], "usaf string, wban string, station_name string")
    assert ingest_archive(str(tmp_path), wanted, directory, f"{tmp_path}/out").count() == 0
