"""Readings quality and station directory queries against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from stratocast.plans import quality as Q

CASES = [
    (Q.deduplicate_readings, Q.LATEST_READING_PER_STATION_AND_TIME_SQL),
    (Q.late_arrival_report, Q.LATE_READINGS_PER_STATION_DAY_SQL),
    (Q.station_year_coverage, Q.READINGS_PER_STATION_YEAR_SQL),
    (Q.station_year_observation_rate, Q.OBSERVATION_RATE_SQL),
    (Q.missing_value_profile, Q.MISSING_FIELDS_PER_STATION_SQL),
    (Q.observation_gaps, Q.SILENCES_OVER_SIX_HOURS_SQL),
    (Q.hourly_asof_grid, Q.LATEST_READING_AT_EACH_HOUR_SQL),
    (Q.station_directory_conflicts, Q.DUPLICATE_STATION_KEYS_SQL),
    (Q.attach_station_location, Q.LOCATED_READINGS_SQL),
    (Q.unknown_station_readings, Q.READINGS_OF_UNKNOWN_STATIONS_SQL),
    (Q.location_station_map, Q.STATIONS_PER_LOCATION_SQL),
    (Q.station_neighbor_check, Q.STATIONS_AGAINST_NEIGHBORS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, duck_small, query, sql):
    assert_same(query(spark, small_dir), duck_small, sql)
