"""Ingesting decoded station-year text files.

A file ``<usaf>-<wban>-<year>.out`` holds a header line and then one observation per
line: 33 white-space separated fields.  A trace flag fused to the next field
(``0.00T*****``) is split by replacing ``T*`` with a space before tokenising.  Lines
that cannot be parsed are quarantined with the first failing check; the rest become
typed observations carrying the station's location and, as label, the temperature of
the next observation in the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.functions import (
    key_from_file_name,
    star_field_ok,
    star_field_to_double,
    strip_space,
    without_stars,
)
from stratocast.operators.sequence import next_in_order, running_max_before
from stratocast.operators.sizing import broadcast_if_small
from stratocast.operators.stations import chosen_locations

FIELD_COUNT = 33
TIME_FIELD = 2
SKY_FIELD = 7
# Measurement name and its 0-based field position in a data line.
NUMERIC_FIELDS = {"wind_dir": 3, "wind_speed": 4, "temp": 21, "dew_point": 22, "pressure": 25}
TWELVE_DIGITS = r"^[0-9]{12}$"
FIRST_YEAR, LAST_YEAR = 2002, 2016

OBSERVATION_COLUMNS = [
    "file_name", "line_no", "station_id", "location", "obs_ts", "sky",
    "wind_dir", "wind_speed", "pressure", "temp", "dew_point", "label",
]


def tokens(line: str | F.Column = "line") -> F.Column:
    """Fields of a line: ``T*`` becomes a space, then runs of non-white-space; a blank line has one empty field."""
    src = F.col(line) if isinstance(line, str) else line
    return F.split(strip_space(F.replace(src, F.lit("T*"), F.lit(" "))), r"\s+")


def _field_time(field: F.Column) -> F.Column:
    """``yyyyMMddHHmm`` as a wall-clock timestamp; NULL when not a real time."""
    def part(start: int, n: int) -> F.Column:
        return F.substring(field, start, n).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0))
    return F.when(field.rlike(TWELVE_DIGITS), made)


def check_lines(lines: DataFrame) -> DataFrame:
    """Data lines (``line_no > 1``) with their fields, parsed time and first failing check.

    The fields are produced through a one-row generator, so the tokenising regular
    expression runs once per line: filters on the checks cannot be pushed below a
    generator, and every later check reads the stored fields.
    """
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "line", F.inline(F.array(F.struct(tokens().alias("f"))))
    )
    obs_ts = _field_time(F.get(F.col("f"), TIME_FIELD))
    numbers_ok = F.lit(True)
    for pos in NUMERIC_FIELDS.values():
        numbers_ok = numbers_ok & star_field_ok(F.get(F.col("f"), pos))
    reason = (
        F.when(F.size("f") != FIELD_COUNT, F.lit("field_count"))
        .when(obs_ts.isNull(), F.lit("bad_time"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return data.select("file_name", "line_no", "line", "f", obs_ts.alias("obs_ts"), reason.alias("reason"))


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, reason`` of every data line that fails a check."""
    return check_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def checked_observations(lines: DataFrame) -> DataFrame:
    """Every data line once, typed: ``file_name, line_no, station_id, obs_ts, sky,
    measurements, reason``.

    ``reason`` is NULL for lines that pass every check; typed values of failing lines
    are whatever could be read and are not used.  One pass over the text serves both
    the observations and the quarantine.
    """
    checked = check_lines(lines)
    sky = without_stars(F.get(F.col("f"), SKY_FIELD))
    return checked.select(
        "file_name",
        "line_no",
        key_from_file_name("file_name").alias("station_id"),
        "obs_ts",
        F.when(sky != "", sky).alias("sky"),
        *[star_field_to_double(F.get(F.col("f"), pos)).alias(name) for name, pos in NUMERIC_FIELDS.items()],
        "reason",
    )


def parsed_observations(lines: DataFrame) -> DataFrame:
    """Typed rows of the data lines that pass every check (no location, no label)."""
    return checked_observations(lines).where(F.col("reason").isNull()).drop("reason")


def label_observations(parsed: DataFrame, directory: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Attach locations and label each kept line with the next kept line's temperature.

    The location comes from a broadcast station map; the label is the temperature of
    the next kept line of the same file by time, then line number.  ``files`` (one
    row per line, with ``file_name``) is a cheaper frame to size files from.
    """
    located = parsed.join(broadcast_if_small(chosen_locations(directory)), "station_id")
    labelled = next_in_order(
        located,
        ["file_name"],
        ["obs_ts", "line_no"],
        ["temp"],
        ["label"],
        sizes_from=files,
    )
    return labelled.select(*OBSERVATION_COLUMNS)


def ingest_station_files(lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Labelled observations of stations with a location, one row per kept data line."""
    return label_observations(parsed_observations(lines), directory, lines.select("file_name"))


def unmatched_station_files(lines: DataFrame, directory: DataFrame) -> DataFrame:
    """Files whose station key has no usable location, with their data line count."""
    per_file = lines.groupBy("file_name").agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines")
    ).withColumn("station_id", key_from_file_name("file_name"))
    return per_file.join(chosen_locations(directory), "station_id", "left_anti").select(
        "file_name", "station_id", "data_lines"
    )


def wanted_station_years(wanted: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """``station_id, year, path`` of every distinct wanted station and year; the path is the archive's."""
    ids = (
        wanted.select(strip_space("station_id").alias("station_id"))
        .where(F.col("station_id") != "")
        .distinct()
    )
    return ids.select(
        "station_id", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    ).select(
        "station_id",
        F.col("year").cast("int").alias("year"),
        F.format_string("%d/%s-%d.gz", F.col("year"), F.col("station_id"), F.col("year")).alias("path"),
    )


def station_year_manifest(
    wanted: DataFrame, lines: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Every wanted station for every year: archive path and whether its file landed."""
    grid = wanted_station_years(wanted, first_year, last_year).withColumn(
        "_file", F.format_string("%s-%d.out", F.col("station_id"), F.col("year"))
    )
    landed = lines.select(F.col("file_name").alias("_file")).distinct().withColumn("landed", F.lit(True))
    return grid.join(broadcast_if_small(landed), "_file", "left").select(
        "station_id", "year", "path", F.coalesce(F.col("landed"), F.lit(False)).alias("landed")
    )


def station_file_inventory(lines: DataFrame) -> DataFrame:
    """Per landed file: data lines, header-only flag, rejected, repeated, out-of-order lines."""
    per_file = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))

    # A data line repeats when the same text sits on a smaller line number of the file.
    same_text = lines.groupBy("file_name", "line").agg(
        F.count_if(F.col("line_no") > 1).alias("_data"), F.min("line_no").alias("_first")
    )
    repeated = same_text.groupBy("file_name").agg(
        F.sum(F.col("_data") - F.when(F.col("_first") > 1, 1).otherwise(0)).alias("repeated")
    )

    checked = check_lines(lines)
    rejected = checked.where(F.col("reason").isNotNull()).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    passing = checked.where(F.col("reason").isNull()).select("file_name", "line_no", "obs_ts")
    latest_before = running_max_before(
        passing, ["file_name"], "line_no", "obs_ts", "_latest", sizes_from=lines.select("file_name")
    )
    late = latest_before.where(F.col("obs_ts") < F.col("_latest")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("out_of_order")
    )

    year_text = F.regexp_extract("file_name", r"^[^-]*-[^-]*-([^.]*)\.", 1)
    return (
        per_file.join(repeated, "file_name", "left")
        .join(rejected, "file_name", "left")
        .join(late, "file_name", "left")
        .select(
            "file_name",
            key_from_file_name("file_name").alias("station_id"),
            year_text.try_cast("int").alias("year"),
            "data_lines",
            (F.col("data_lines") == 0).alias("header_only"),
            F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
            F.coalesce(F.col("repeated"), F.lit(0)).cast("bigint").alias("repeated"),
            F.coalesce(F.col("out_of_order"), F.lit(0)).cast("bigint").alias("out_of_order"),
        )
    )
