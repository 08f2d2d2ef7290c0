"""Per-location daily tables and climate references.

Daily tables have at most one row per location and calendar day, so per-location
windows over them are bounded by the calendar, not by the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratocast.functions import utc_date
from stratocast.operators.readings import MEASUREMENTS
from stratocast.operators.sizing import broadcast_if_small
from stratocast.operators.stations import chosen_locations

DAILY_COLUMNS = ["location", "obs_date", "sky", *MEASUREMENTS, "label", "n_obs"]


def daily_rollup(imputed: DataFrame) -> DataFrame:
    """One row per location and day: feature means, label mean (NULL as 0), first sky.

    The sky is that of the group's earliest row by ``obs_ts``, ``station_id``,
    ``received_at``.  Every aggregate here merges partially, so a busy location is
    reduced on the map side before the shuffle.
    """
    first_sky = F.min_by("sky", F.struct("obs_ts", "station_id", "received_at"))
    return imputed.groupBy("location", "obs_date").agg(
        first_sky.alias("sky"),
        *[F.avg(c).alias(c) for c in MEASUREMENTS],
        F.avg(F.coalesce(F.col("label"), F.lit(0.0))).alias("label"),
        F.count(F.lit(1)).alias("n_obs"),
    ).select(*DAILY_COLUMNS)


def daily_temperature_extremes(readings: DataFrame, directory: DataFrame) -> DataFrame:
    """Per location and UTC day: count, min, max and mean of reported temperatures.

    Readings are first reduced per station and day; only those partial results are
    joined to the directory and merged per location.
    """
    per_station = readings.groupBy("station_id", utc_date("obs_ts").alias("obs_date")).agg(
        F.count("temp").alias("n_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.sum("temp").alias("sum_temp"),
    )
    located = per_station.join(broadcast_if_small(chosen_locations(directory)), "station_id")
    return located.groupBy("location", "obs_date").agg(
        F.sum("n_temp").alias("n_temp"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.try_divide(F.sum("sum_temp"), F.sum("n_temp")).alias("mean_temp"),
    ).select(
        "location",
        "obs_date",
        F.col("n_temp").cast("bigint").alias("n_temp"),
        "min_temp",
        "max_temp",
        F.when(F.col("n_temp") > 0, F.col("mean_temp")).alias("mean_temp"),
    )


def monthly_climatology(daily: DataFrame) -> DataFrame:
    """Per location and calendar month, pooled over years: days, mean temp and dew point."""
    return daily.groupBy("location", F.month("obs_date").alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("temp").alias("mean_temp"),
        F.avg("dew_point").alias("mean_dew_point"),
    )


def daily_temperature_anomalies(daily: DataFrame) -> DataFrame:
    """Each daily temperature against its location's climatology for that month."""
    clim = monthly_climatology(daily).select(
        "location", "month_of_year", F.col("mean_temp").alias("clim_temp")
    )
    return (
        daily.select("location", "obs_date", "temp", F.month("obs_date").alias("month_of_year"))
        .join(broadcast_if_small(clim), ["location", "month_of_year"])
        .select(
            "location",
            "obs_date",
            "temp",
            "clim_temp",
            (F.col("temp") - F.col("clim_temp")).alias("anomaly"),
        )
    )


def rolling_week_temperature(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean temperature per location over calendar days."""
    day_number = F.unix_date(F.col("obs_date"))
    w = Window.partitionBy("location").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.select(
        "location",
        "obs_date",
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
        F.avg("temp").over(w).alias("week_temp"),
    )


def next_day_label(daily: DataFrame) -> DataFrame:
    """Each daily row with the same location's temperature on the next calendar day."""
    nxt = daily.select(
        "location",
        F.date_sub("obs_date", 1).alias("obs_date"),
        F.col("temp").alias("next_day_temp"),
    )
    return daily.select("location", "obs_date", "temp").join(
        nxt, ["location", "obs_date"], "left"
    )


def daily_station_contributions(readings: DataFrame, directory: DataFrame) -> DataFrame:
    """Per location and UTC day: the stations that reported and how many readings each day had.

    Audits merged daily series: ``n_stations`` and the sorted ``stations`` show which
    station keys fed a location's day, ``n_readings`` counts their readings (repeats
    included).  Readings are reduced per station and day before the directory join.
    """
    per_station = readings.groupBy("station_id", utc_date("obs_ts").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    located = per_station.join(broadcast_if_small(chosen_locations(directory)), "station_id")
    return located.groupBy("location", "obs_date").agg(
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("n").alias("n_readings"),
        F.array_sort(F.collect_list("station_id")).alias("stations"),
    )
