"""Nearest stations against a search over all pairs, at poles, the date line and with ties."""

from __future__ import annotations

import math
import random

from stratocast.operators.neighbors import nearest_stations


def all_pairs(stations, k):
    def point(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    points = {s: point(*p) for s, p in stations.items()}
    found = set()
    for own, p in points.items():
        others = sorted((sum((a - b) ** 2 for a, b in zip(p, q)), s) for s, q in points.items() if s != own)
        found |= {(own, s) for _, s in others[:k]}
    return found


def test_nearest_stations_match_all_pairs(spark):
    rng = random.Random(11)
    # Made-up positions: scattered ones, a dense town, both poles, the date line, and equal places.
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    places += [(48 + rng.gauss(0, 0.1), 11 + rng.gauss(0, 0.1)) for _ in range(150)]
    places += [(89.9, 0.0), (89.8, 179.0), (-89.9, 10.0), (-89.5, -170.0), (0.5, 179.9), (0.4, -179.9)] + [(10.0, 20.0)] * 8
    stations = {f"{i:03d}": p for i, p in enumerate(places)}
    frame = spark.createDataFrame([(s, *p) for s, p in stations.items()], "station_id string, lat double, lon double")
    rows = nearest_stations(frame, 5).collect()
    assert len(rows) == 5 * len(stations)
    assert {(r.station_id, r.neighbor_id) for r in rows} == all_pairs(stations, 5)


def test_few_stations(spark):
    frame = spark.createDataFrame([("a", 1.0, 2.0), ("b", -50.0, 100.0), ("c", 1.0, 2.0)], "station_id string, lat double, lon double")
    assert nearest_stations(frame, 5).count() == 6
    assert [r.neighbor_id for r in nearest_stations(frame.where("station_id < 'c'"), 1).orderBy("station_id").collect()] == ["b", "a"]
    assert nearest_stations(frame.limit(1)).count() == 0 and nearest_stations(frame.limit(0)).count() == 0
