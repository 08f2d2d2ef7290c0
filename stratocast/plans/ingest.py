"""Ingest jobs over decoded station-year files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast import sources
from stratocast.operators import ingest as IG
from stratocast.operators.sizing import cut_lineage
from stratocast.plans.common import output_folder


def run_ingest(lines: DataFrame, directory: DataFrame, out: str) -> DataFrame:
    """Write observations, the quarantine of rejected lines and the unmatched-file report.

    Returns the stored observations (``<out>/observations``); rejected lines go to
    ``<out>/quarantine`` and files of stations without a location to
    ``<out>/unmatched_files``.
    """
    spark = lines.sparkSession
    # The text is tokenised and checked once; observations and quarantine read the result.
    checked = cut_lineage(IG.checked_observations(lines))
    kept = checked.where(F.col("reason").isNull()).drop("reason")
    IG.label_observations(kept, directory, checked.select("file_name")).write.mode("overwrite").parquet(
        f"{out}/observations"
    )
    checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    IG.unmatched_station_files(lines, directory).write.mode("overwrite").parquet(f"{out}/unmatched_files")
    return spark.read.parquet(f"{out}/observations")


def ingest_station_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled observations of the decoded station files, written as a table."""
    out = output_folder(spark, "ingest", out_dir)
    return run_ingest(
        sources.obs_lines(spark, data_dir), sources.station_directory(spark, data_dir), out
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that cannot be parsed, with the first failing check."""
    return IG.ingest_rejects(sources.obs_lines(spark, data_dir))


def unmatched_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-year files of stations without a usable location."""
    return IG.unmatched_station_files(
        sources.obs_lines(spark, data_dir), sources.station_directory(spark, data_dir)
    )


def station_year_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive paths of every wanted station-year and whether each has landed."""
    return IG.station_year_manifest(
        sources.wanted_stations(spark, data_dir), sources.obs_lines(spark, data_dir)
    )


def station_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of every landed station-year file."""
    return IG.station_file_inventory(sources.obs_lines(spark, data_dir))


# --- reference SQL (DuckDB, tables as views under their names) -------------------------


def _field_ok(field: str) -> str:
    cleaned = f"regexp_replace({field}, '\\*', '', 'g')"
    return f"({cleaned} = '' OR regexp_full_match({cleaned}, '-?[0-9]+(\\.[0-9]+)?'))"


def _field_number(field: str) -> str:
    cleaned = f"regexp_replace({field}, '\\*', '', 'g')"
    return f"CASE WHEN regexp_full_match({cleaned}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({cleaned} AS DOUBLE) END"


# Data lines, their 1-based field list f, and the first failing check.
_CHECKED_LINES = (
    r"""
WITH data AS (
  SELECT file_name, line_no, line, regexp_extract_all(replace(line, 'T*', ' '), '\S+') AS f
  FROM obs_lines WHERE line_no > 1
),
checked AS (
  SELECT *,
         CASE WHEN len(f) <> 33 THEN 'field_count'
              WHEN NOT regexp_full_match(f[3], '[0-9]{12}') OR try_strptime(f[3], '%Y%m%d%H%M') IS NULL
                THEN 'bad_time'
              WHEN NOT ("""
    + " AND ".join(_field_ok(f"f[{i + 1}]") for i in (3, 4, 21, 22, 25))
    + r""") THEN 'bad_number'
         END AS reason
  FROM data
),
dir AS (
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
)

REJECTED_LINES_SQL = _CHECKED_LINES + """
SELECT file_name, line_no, reason FROM checked WHERE reason IS NOT NULL
"""

LABELLED_OBSERVATIONS_SQL = (
    _CHECKED_LINES
    + """
, parsed AS (
  SELECT file_name, line_no, array_to_string(string_split(file_name, '-')[1:2], '-') AS station_id,
         strptime(f[3], '%Y%m%d%H%M') AS obs_ts,
         nullif(replace(f[8], '*', ''), '') AS sky,
         """
    + _field_number("f[4]")
    + """ AS wind_dir,
         """
    + _field_number("f[5]")
    + """ AS wind_speed,
         """
    + _field_number("f[26]")
    + """ AS pressure,
         """
    + _field_number("f[22]")
    + """ AS temp,
         """
    + _field_number("f[23]")
    + """ AS dew_point
  FROM checked WHERE reason IS NULL
)
SELECT p.file_name, p.line_no, p.station_id, c.location, p.obs_ts, p.sky, p.wind_dir, p.wind_speed,
       p.pressure, p.temp, p.dew_point,
       lead(p.temp) OVER (PARTITION BY p.file_name ORDER BY p.obs_ts, p.line_no) AS label
FROM parsed p JOIN chosen c ON p.station_id = c.station_id
"""
)

FILES_WITHOUT_LOCATION_SQL = _CHECKED_LINES + """
SELECT file_name, array_to_string(string_split(file_name, '-')[1:2], '-') AS station_id,
       count(*) FILTER (WHERE line_no > 1) AS data_lines
FROM obs_lines
WHERE array_to_string(string_split(file_name, '-')[1:2], '-') NOT IN (SELECT station_id FROM chosen)
GROUP BY 1, 2
"""

WANTED_STATION_YEARS_SQL = r"""
WITH ids AS (
  SELECT DISTINCT regexp_replace(station_id, '^\s+|\s+$', '', 'g') AS station_id FROM wanted_stations
  WHERE regexp_replace(station_id, '^\s+|\s+$', '', 'g') <> ''
),
files AS (SELECT DISTINCT file_name FROM obs_lines)
SELECT i.station_id, CAST(t.y AS INTEGER) AS year,
       CAST(t.y AS VARCHAR) || '/' || i.station_id || '-' || CAST(t.y AS VARCHAR) || '.gz' AS path,
       f.file_name IS NOT NULL AS landed
FROM ids i CROSS JOIN range(2002, 2017) t(y)
LEFT JOIN files f ON f.file_name = i.station_id || '-' || CAST(t.y AS VARCHAR) || '.out'
"""

LANDED_FILE_AUDIT_SQL = _CHECKED_LINES + r"""
, per_file AS (SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS data_lines FROM obs_lines GROUP BY 1),
same_text AS (
  SELECT file_name, line, count(*) FILTER (WHERE line_no > 1) AS dl, min(line_no) AS first_no
  FROM obs_lines GROUP BY 1, 2
),
rep AS (SELECT file_name, sum(dl - CASE WHEN first_no > 1 THEN 1 ELSE 0 END) AS repeated FROM same_text GROUP BY 1),
rej AS (SELECT file_name, count(*) AS rejected FROM checked WHERE reason IS NOT NULL GROUP BY 1),
passing AS (SELECT file_name, line_no, strptime(f[3], '%Y%m%d%H%M') AS ts FROM checked WHERE reason IS NULL),
late AS (
  SELECT file_name, count(*) AS out_of_order FROM (
    SELECT file_name, ts, max(ts) OVER (PARTITION BY file_name ORDER BY line_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM passing
  ) WHERE ts < latest GROUP BY 1
)
SELECT p.file_name, array_to_string(string_split(p.file_name, '-')[1:2], '-') AS station_id,
       TRY_CAST(regexp_extract(p.file_name, '^[^-]*-[^-]*-([^.]*)\.', 1) AS INTEGER) AS year,
       p.data_lines, p.data_lines = 0 AS header_only,
       coalesce(rej.rejected, 0) AS rejected, coalesce(rep.repeated, 0) AS repeated,
       coalesce(late.out_of_order, 0) AS out_of_order
FROM per_file p LEFT JOIN rej USING (file_name) LEFT JOIN rep USING (file_name) LEFT JOIN late USING (file_name)
"""
