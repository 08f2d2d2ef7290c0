"""Station directory: derived locations, conflicts, and joining readings to locations.

A directory row's key is ``usaf-wban`` and its location is the first two words of the
station name joined by '-'.  A key can be listed several times; the location used for
joins is the lowest non-NULL location of its rows (code-point order), so every key
maps to at most one location and a repeated listing never duplicates readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.functions import location_from_name, station_key
from stratocast.operators.sizing import broadcast_if_small


def directory_locations(directory: DataFrame) -> DataFrame:
    """One row per directory row: ``station_id``, derived ``location`` (may be NULL)."""
    return directory.select(
        station_key("usaf", "wban").alias("station_id"),
        location_from_name("station_name").alias("location"),
    )


def chosen_locations(directory: DataFrame) -> DataFrame:
    """One row per key that has a usable location: ``station_id, location``."""
    return (
        directory_locations(directory)
        .groupBy("station_id")
        .agg(F.min("location").alias("location"))
        .where(F.col("location").isNotNull())
    )


def directory_conflicts(directory: DataFrame) -> DataFrame:
    """Keys listed more than once, their distinct locations and the chosen one."""
    return (
        directory_locations(directory)
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.array_sort(F.collect_set("location")).alias("locations"),
            F.min("location").alias("chosen"),
        )
        .where(F.col("listings") > 1)
    )


def location_station_map(directory: DataFrame) -> DataFrame:
    """Which station keys merge into each derived location.

    The chosen map has one row per key, so plain counts and lists are distinct.
    """
    return (
        chosen_locations(directory)
        .groupBy("location")
        .agg(
            F.array_sort(F.collect_list("station_id")).alias("stations"),
            F.count(F.lit(1)).alias("n_stations"),
        )
    )


def station_map(directory: DataFrame) -> DataFrame:
    """``station_id, location`` of usable keys, broadcast-hinted when proven small."""
    return broadcast_if_small(chosen_locations(directory))


def attach_location(
    readings: DataFrame, directory: DataFrame, locations: DataFrame | None = None
) -> DataFrame:
    """Readings of stations with a usable location, plus that ``location``.

    The key-to-location map has one row per station, so it is broadcast when its size
    is proven small and the readings are never shuffled for this join.  ``locations``
    may pass a map already built by :func:`station_map`.
    """
    if locations is None:
        locations = station_map(directory)
    return readings.join(locations, on="station_id", how="inner").select(
        *readings.columns, "location"
    )


def unknown_station_readings(readings: DataFrame, directory: DataFrame) -> DataFrame:
    """Per station without a usable location: its reading count and time span.

    Readings are aggregated per station first, so the anti join sees one row per
    station instead of every reading.
    """
    per_station = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("obs_ts").alias("first_obs"),
        F.max("obs_ts").alias("last_obs"),
    )
    return per_station.join(chosen_locations(directory), on="station_id", how="left_anti")
