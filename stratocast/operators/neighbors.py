"""Nearest stations on the globe, found without comparing every station with every other.

Stations are points on a unit sphere in space, dealt into cubes of a grid. Whatever lies
within one side length of a point is in its own cube or one of the 26 around it, at the
poles and the date line as anywhere else. Stations without enough neighbours that close
search again with cubes twice as wide, until a cube holds half the globe.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratocast.functions import station_key, utc_date
from stratocast.operators.readings import deduplicate_readings
from stratocast.operators.sizing import cut_lineage

NEIGHBORS = 5


def station_positions(directory: DataFrame) -> DataFrame:
    """``station_id, lat, lon`` of every key listed with both; the lowest lat, then lon, counts."""
    placed = directory.where("lat is not null and lon is not null")
    lowest = F.min(F.struct("lat", "lon")).alias("p")
    return placed.groupBy(station_key("usaf", "wban").alias("station_id")).agg(lowest).where("station_id is not null").select("station_id", "p.*")


def nearest_stations(positions: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """``station_id, neighbor_id`` of the ``k`` nearest other stations by great-circle distance.

    Equal distances go to the lower id; with fewer other stations, all are neighbours.
    The straight distance through the globe ranks stations like the one along its surface.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    points = cut_lineage(
        positions.select("station_id", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    )
    n = points.count()
    # About k stations to a cube, if they were spread evenly.
    side = min(2.0, math.sqrt(4 * math.pi * (k + 1) / max(n, 1)))
    asking, found = points, None
    while True:
        cell = {f"cube_{c}": F.floor(F.col(c) / side).cast("int") for c in "xyz"}
        near = asking
        for name, own in cell.items():
            near = near.withColumn(name, F.explode(F.sequence(own - 1, own + 1)))
        others = points.withColumns(cell).withColumnsRenamed({"station_id": "neighbor_id", **{c: f"other_{c}" for c in "xyz"}})
        square = sum(F.pow(F.col(c) - F.col(f"other_{c}"), 2) for c in "xyz")
        pairs = near.join(others, list(cell)).where("station_id != neighbor_id").select("station_id", "neighbor_id", square.alias("square"))
        rank = F.row_number().over(Window.partitionBy("station_id").orderBy("square", "neighbor_id"))
        best = cut_lineage(pairs.withColumn("rank", rank).where(F.col("rank") <= k))
        if side >= 2:
            done = best
        else:
            settled = best.where((F.col("rank") == k) & (F.col("square") <= side * side)).select("station_id")
            done = best.join(settled, "station_id", "left_semi")
            asking = cut_lineage(asking.join(settled, "station_id", "left_anti"))
        done = done.select("station_id", "neighbor_id")
        found = done if found is None else found.unionByName(done)
        if side >= 2 or asking.isEmpty():
            return found
        side = min(2.0, 2 * side)


def station_neighbor_check(readings: DataFrame, directory: DataFrame, k: int = NEIGHBORS) -> DataFrame:
    """Each station's daily mean temperature against the mean of its nearest stations' means.

    Readings are reduced to one row per station and day before neighbours come in.
    """
    means = deduplicate_readings(readings).where("temp is not null")
    daily = means.groupBy("station_id", utc_date("obs_ts").alias("obs_date")).agg(F.avg("temp").alias("temp"))
    placed = cut_lineage(daily.join(station_positions(directory), "station_id"))
    stations = placed.groupBy("station_id").agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"))
    of_others = placed.select(F.col("station_id").alias("neighbor_id"), "obs_date", F.col("temp").alias("other"))
    around = of_others.join(nearest_stations(stations, k), "neighbor_id").groupBy("station_id", "obs_date")
    near = around.agg(F.count(F.lit(1)).cast("int").alias("n_neighbors"), F.avg("other").alias("neighbor_temp"))
    return placed.join(near, ["station_id", "obs_date"]).select(
        "station_id", "obs_date", "temp", "n_neighbors", "neighbor_temp", (F.col("temp") - F.col("neighbor_temp")).alias("difference")
    )
