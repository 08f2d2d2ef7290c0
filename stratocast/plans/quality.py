"""Data-quality, directory and network-health jobs over the readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratocast import sources
from stratocast.operators import neighbors as N
from stratocast.operators import readings as R
from stratocast.operators import stations as S
from stratocast.plans.common import output_folder


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per station and time: the latest received version."""
    return R.deduplicate_readings(sources.readings(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings received more than six hours late, per station and day."""
    return R.late_arrival_report(sources.readings(spark, data_dir))


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading counts and time span per station and year."""
    return R.station_year_coverage(sources.readings(spark, data_dir))


def station_year_observation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct observation times per active hour, per station and year."""
    return R.station_year_observation_rate(sources.readings(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-field counts per station."""
    return R.missing_value_profile(sources.readings(spark, data_dir))


def station_neighbor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily mean temperature against its five nearest stations."""
    return N.station_neighbor_check(sources.readings(spark, data_dir), sources.station_directory(spark, data_dir))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences longer than six hours per station."""
    return R.observation_gaps(sources.readings(spark, data_dir))


def hourly_asof_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station resampled to whole hours with the latest reading at or before."""
    raw = sources.readings(spark, data_dir)
    return R.hourly_asof_grid(R.deduplicate_readings(raw), raw)


def station_directory_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station keys listed more than once, with their locations and the chosen one."""
    return S.directory_conflicts(sources.station_directory(spark, data_dir))


def location_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station keys merged into each location."""
    return S.location_station_map(sources.station_directory(spark, data_dir))


def attach_station_location(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings of known stations with their location.

    Writes a report of the readings left out, one row per station, to ``<out>/unlocated``.
    """
    readings, directory = sources.readings(spark, data_dir), sources.station_directory(spark, data_dir)
    out = output_folder(spark, "located-readings", out_dir)
    S.unknown_station_readings(readings, directory).write.mode("overwrite").parquet(f"{out}/unlocated")
    return S.attach_location(readings, directory)


def unknown_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of stations without a usable location, per station."""
    return S.unknown_station_readings(
        sources.readings(spark, data_dir), sources.station_directory(spark, data_dir)
    )


def approx_daily_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per day."""
    return R.daily_station_count_estimate(sources.readings(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile temperature per location and month."""
    return R.temperature_quantile_estimate(
        sources.readings(spark, data_dir), sources.station_directory(spark, data_dir)
    )


# --- reference SQL (DuckDB, tables as views under their names) -------------------------

# Readings with UTC wall-clock time, UTC date and delay in hours.
_READINGS_UTC = r"""
WITH r AS (
  SELECT *, timezone('UTC', obs_ts) AS obs_utc,
         CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
         (epoch_us(received_at) - epoch_us(obs_ts)) / 3600000000.0 AS delay_hours
  FROM readings
)
"""

# Directory rows with derived location, and the chosen location per key.
STATION_LOCATIONS_SQL = r"""
WITH dir AS (
  SELECT usaf || '-' || wban AS station_id,
         CASE WHEN regexp_replace(station_name, '^\s+|\s+$', '', 'g') = '' THEN NULL
              ELSE regexp_split_to_array(regexp_replace(station_name, '^\s+|\s+$', '', 'g'), '\s+')[1]
                   || '-' ||
                   coalesce(regexp_split_to_array(regexp_replace(station_name, '^\s+|\s+$', '', 'g'), '\s+')[2], '')
         END AS location
  FROM station_directory
),
chosen AS (
  SELECT station_id, min(location) AS location FROM dir GROUP BY station_id HAVING min(location) IS NOT NULL
)
"""

LATEST_READING_PER_STATION_AND_TIME_SQL = r"""
SELECT station_id, obs_ts, sky, wind_dir, wind_speed, pressure, temp, dew_point, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, obs_ts ORDER BY received_at DESC) AS rn
  FROM readings
) WHERE rn = 1
"""

LATE_READINGS_PER_STATION_DAY_SQL = _READINGS_UTC + r"""
SELECT station_id, obs_date, count(*) AS late_rows, max(delay_hours) AS max_delay_hours
FROM r WHERE delay_hours > 6 GROUP BY station_id, obs_date
"""

READINGS_PER_STATION_YEAR_SQL = _READINGS_UTC + r"""
SELECT station_id, CAST(year(obs_utc) AS INTEGER) AS year, count(*) AS n,
       count(DISTINCT obs_ts) AS distinct_times, min(obs_ts) AS first_obs, max(obs_ts) AS last_obs,
       count(temp) AS temp_rows
FROM r GROUP BY 1, 2
"""

MISSING_FIELDS_PER_STATION_SQL = r"""
WITH r AS (
  SELECT *, (sky IS NULL OR regexp_replace(sky, '^\s+|\s+$', '', 'g') = '') AS sky_missing FROM readings
)
SELECT station_id, count(*) AS n,
       count(*) FILTER (WHERE sky_missing) AS sky_missing,
       count(*) FILTER (WHERE wind_dir IS NULL) AS wind_dir_missing,
       count(*) FILTER (WHERE wind_speed IS NULL) AS wind_speed_missing,
       count(*) FILTER (WHERE pressure IS NULL) AS pressure_missing,
       count(*) FILTER (WHERE temp IS NULL) AS temp_missing,
       count(*) FILTER (WHERE dew_point IS NULL) AS dew_point_missing,
       count(*) FILTER (WHERE sky_missing AND wind_dir IS NULL AND wind_speed IS NULL AND pressure IS NULL
                          AND temp IS NULL AND dew_point IS NULL) AS all_missing
FROM r GROUP BY station_id
"""

SILENCES_OVER_SIX_HOURS_SQL = r"""
WITH t AS (SELECT DISTINCT station_id, obs_ts FROM readings),
p AS (SELECT station_id, obs_ts, lead(obs_ts) OVER (PARTITION BY station_id ORDER BY obs_ts) AS nxt FROM t)
SELECT station_id, obs_ts AS gap_start, nxt AS gap_end,
       (epoch_us(nxt) - epoch_us(obs_ts)) / 3600000000.0 AS gap_hours
FROM p WHERE nxt IS NOT NULL AND (epoch_us(nxt) - epoch_us(obs_ts)) / 3600000000.0 > 6
"""

LATEST_READING_AT_EACH_HOUR_SQL = r"""
WITH d AS (
  SELECT station_id, obs_ts, temp, timezone('UTC', obs_ts) AS ts
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, obs_ts ORDER BY received_at DESC) AS rn
        FROM readings) WHERE rn = 1
),
s AS (SELECT station_id, min(ts) AS lo, max(ts) AS hi FROM d GROUP BY station_id),
h AS (
  SELECT station_id, unnest(generate_series(
           CASE WHEN date_trunc('hour', lo) = lo THEN lo ELSE date_trunc('hour', lo) + INTERVAL 1 HOUR END,
           date_trunc('hour', hi), INTERVAL 1 HOUR)) AS hour
  FROM s
)
SELECT h.station_id, timezone('UTC', h.hour) AS hour, d.obs_ts AS source_ts, d.temp
FROM h ASOF JOIN d ON h.station_id = d.station_id AND d.ts <= h.hour
"""

DUPLICATE_STATION_KEYS_SQL = STATION_LOCATIONS_SQL + r"""
SELECT station_id, count(*) AS listings,
       coalesce(list_sort(list_distinct(list(location) FILTER (WHERE location IS NOT NULL))), []) AS locations,
       min(location) AS chosen
FROM dir GROUP BY station_id HAVING count(*) > 1
"""

LOCATED_READINGS_SQL = STATION_LOCATIONS_SQL + r"""
SELECT r.station_id, r.obs_ts, r.sky, r.wind_dir, r.wind_speed, r.pressure, r.temp, r.dew_point,
       r.received_at, c.location
FROM readings r JOIN chosen c ON r.station_id = c.station_id
"""

READINGS_OF_UNKNOWN_STATIONS_SQL = STATION_LOCATIONS_SQL + r"""
SELECT station_id, count(*) AS readings, min(obs_ts) AS first_obs, max(obs_ts) AS last_obs
FROM readings WHERE station_id NOT IN (SELECT station_id FROM chosen) GROUP BY station_id
"""

STATIONS_PER_LOCATION_SQL = STATION_LOCATIONS_SQL + r"""
SELECT location, list_sort(list_distinct(list(station_id))) AS stations, count(DISTINCT station_id) AS n_stations
FROM chosen GROUP BY location
"""

LATE_OVER_TWO_DAYS_SQL = _READINGS_UTC + r"""
SELECT station_id, obs_ts, sky, wind_dir, wind_speed, pressure, temp, dew_point, received_at, delay_hours
FROM r WHERE delay_hours > 48
"""

ON_TIME_HOURLY_WINDOWS_SQL = _READINGS_UTC + r"""
SELECT station_id, timezone('UTC', date_trunc('hour', obs_utc)) AS window_start, count(*) AS n,
       count(temp) AS n_temp, avg(temp) AS mean_temp, max(temp) AS max_temp
FROM r WHERE delay_hours <= 48 GROUP BY 1, 2
"""

LOCATED_DAILY_COUNTS_SQL = STATION_LOCATIONS_SQL + r"""
SELECT c.location, CAST(timezone('UTC', r.obs_ts) AS DATE) AS obs_date, count(*) AS n, count(r.temp) AS n_temp,
       avg(r.temp) AS mean_temp
FROM readings r JOIN chosen c ON r.station_id = c.station_id GROUP BY 1, 2
"""

OBSERVATION_RATE_SQL = _READINGS_UTC + r"""
SELECT station_id, year, distinct_times, active_hours,
       CASE WHEN active_hours > 0 THEN distinct_times / active_hours END AS per_hour
FROM (
  SELECT station_id, CAST(year(obs_utc) AS INTEGER) AS year, count(DISTINCT obs_ts) AS distinct_times,
         (epoch_us(max(obs_ts)) - epoch_us(min(obs_ts))) / 3600000000.0 AS active_hours
  FROM r GROUP BY 1, 2
)
"""

STATIONS_AGAINST_NEIGHBORS_SQL = """
with latest as (
  select *, row_number() over (partition by station_id, obs_ts order by received_at desc) as version from readings
), daily as (
  select station_id, cast(timezone('UTC', obs_ts) as date) as obs_date, avg(temp) as temp
  from latest where version = 1 and temp is not null group by 1, 2
), positions as (
  select usaf || '-' || wban as station_id, min({'lat': lat, 'lon': lon}) as p
  from station_directory where lat is not null and lon is not null group by 1
), points as (
  select station_id, cos(radians(p.lat)) * cos(radians(p.lon)) as x, cos(radians(p.lat)) * sin(radians(p.lon)) as y,
         sin(radians(p.lat)) as z
  from positions where station_id in (select station_id from daily)
), pairs as (
  select a.station_id, b.station_id as neighbor_id,
         row_number() over (partition by a.station_id order by (a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2,
                            b.station_id) as place
  from points a join points b on a.station_id <> b.station_id
)
select d.station_id, d.obs_date, d.temp, cast(count(*) as integer) as n_neighbors, avg(n.temp) as neighbor_temp,
       d.temp - avg(n.temp) as difference
from daily d join pairs p on p.station_id = d.station_id and p.place <= 5
join daily n on n.station_id = p.neighbor_id and n.obs_date = d.obs_date
group by d.station_id, d.obs_date, d.temp
"""
