"""Data-quality and resampling operators over the typed readings feed.

Every aggregate here groups by a key that includes the station, so Spark's partial
(map-side) aggregation collapses a hot station to one row per task before the
shuffle.  Per-station orderings use :mod:`stratocast.operators.sequence`, which stays
balanced when one station holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.functions import hours_between, strip_space, utc_date
from stratocast.operators.sequence import next_in_order
from stratocast.operators.stations import attach_location

MEASUREMENTS = ["wind_dir", "wind_speed", "pressure", "temp", "dew_point"]
READING_COLUMNS = ["station_id", "obs_ts", "sky", *MEASUREMENTS, "received_at"]


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """One row per station and observation time: the latest received version.

    ``max_by`` is aggregated partially on each map task, so exact copies and
    corrections collapse before the shuffle.
    """
    latest = F.max_by(F.struct(*READING_COLUMNS), F.col("received_at")).alias("r")
    return (
        readings.groupBy("station_id", "obs_ts")
        .agg(latest)
        .select(*[F.col(f"r.{c}").alias(c) for c in READING_COLUMNS])
    )


def late_arrival_report(readings: DataFrame, late_hours: float = 6.0) -> DataFrame:
    """Per station and observation day: rows received more than ``late_hours`` late."""
    delay = hours_between("obs_ts", "received_at")
    return (
        readings.select("station_id", utc_date("obs_ts").alias("obs_date"), delay.alias("delay"))
        .where(F.col("delay") > late_hours)
        .groupBy("station_id", "obs_date")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("delay").alias("max_delay_hours"))
    )


def station_year_coverage(readings: DataFrame) -> DataFrame:
    """Per station and year: rows, distinct times, first and last time, rows with temp.

    Counted in two levels of ordinary aggregation (per station and time, then per
    station and year) instead of a distinct aggregate, which Spark would plan by
    duplicating every row before the shuffle.
    """
    per_time = readings.groupBy("station_id", "obs_ts").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("temp").alias("_temps")
    )
    return per_time.groupBy("station_id", F.year("obs_ts").alias("year")).agg(
        F.sum("_rows").alias("n"),
        F.count(F.lit(1)).alias("distinct_times"),
        F.min("obs_ts").alias("first_obs"),
        F.max("obs_ts").alias("last_obs"),
        F.sum("_temps").alias("temp_rows"),
    )


def station_year_observation_rate(readings: DataFrame) -> DataFrame:
    """Per station and year: distinct observation times per hour of the active period.

    ``active_hours`` spans the first to the last observation of the year;
    ``per_hour`` is NULL when the station reported at a single instant.  A change
    of ``per_hour`` between years shows a station whose reporting rate changed.
    Built on :func:`station_year_coverage`'s two-level counts.
    """
    coverage = station_year_coverage(readings)
    hours = hours_between("first_obs", "last_obs")
    return coverage.select(
        "station_id",
        "year",
        "distinct_times",
        hours.alias("active_hours"),
        F.when(hours > 0, F.col("distinct_times") / hours).alias("per_hour"),
    )


def missing_value_profile(readings: DataFrame) -> DataFrame:
    """Per station: rows, missing count of each field, rows missing everything."""
    sky_missing = F.coalesce(strip_space("sky") == "", F.lit(True))
    all_missing = sky_missing
    for m in MEASUREMENTS:
        all_missing = all_missing & F.col(m).isNull()
    counts = [F.count_if(F.col(m).isNull()).alias(f"{m}_missing") for m in MEASUREMENTS]
    return readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(sky_missing).alias("sky_missing"),
        *counts,
        F.count_if(all_missing).alias("all_missing"),
    )


def observation_gaps(readings: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Intervals longer than ``gap_hours`` between consecutive distinct times of a station.

    A repeated time is followed by itself after no time at all, so repeats need no removal.
    """
    times = readings.select("station_id", "obs_ts")
    paired = next_in_order(times, ["station_id"], ["obs_ts"], ["obs_ts"], ["gap_end"], sizes_from=times)
    return (
        paired.select(
            "station_id",
            F.col("obs_ts").alias("gap_start"),
            "gap_end",
            hours_between("obs_ts", "gap_end").alias("gap_hours"),
        )
        .where(F.col("gap_hours") > gap_hours)
    )


def hourly_asof_grid(deduplicated: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Whole UTC hours of each station's active period with the latest reading at or before.

    Each reading covers the hours from its own time up to, not including, the next
    reading's time; the last reading covers only its own time.  The hours are
    generated per reading, so no station's rows are gathered into one task.  ``raw``,
    the readings before deduplication, is a cheaper frame to size stations from.
    """
    one_hour = F.expr("INTERVAL 1 HOUR")
    one_micro = F.expr("INTERVAL 1 MICROSECOND")
    paired = next_in_order(
        deduplicated.select("station_id", "obs_ts", "temp"),
        ["station_id"],
        ["obs_ts"],
        ["obs_ts"],
        ["next_ts"],
        sizes_from=raw.select("station_id", "obs_ts") if raw is not None else None,
    )
    floor_hour = F.date_trunc("hour", F.col("obs_ts"))
    first_hour = F.when(floor_hour == F.col("obs_ts"), floor_hour).otherwise(floor_hour + one_hour)
    last_hour = F.date_trunc("hour", F.coalesce(F.col("next_ts") - one_micro, F.col("obs_ts")))
    spans = paired.select(
        "station_id", "obs_ts", "temp", first_hour.alias("h0"), last_hour.alias("h1")
    ).where(F.col("h0") <= F.col("h1"))
    return spans.select(
        "station_id",
        F.explode(F.sequence("h0", "h1", one_hour)).alias("hour"),
        F.col("obs_ts").alias("source_ts"),
        "temp",
    )


def daily_station_count_estimate(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per UTC day (HyperLogLog++)."""
    return readings.groupBy(utc_date("obs_ts").alias("obs_date")).agg(
        F.approx_count_distinct("station_id", rsd).alias("stations")
    )


def temperature_quantile_estimate(
    readings: DataFrame, directory: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate median and 90th percentile of temperature per location and month."""
    located = attach_location(readings.select("station_id", "obs_ts", "temp"), directory)
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    return (
        located.where(F.col("temp").isNotNull())
        .groupBy("location", F.date_format("obs_ts", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("location", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
