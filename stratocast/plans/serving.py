"""Serving jobs: load prediction text into the serving table, reports, request answers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratocast import sources
from stratocast.operators import forecasts as FC
from stratocast.operators import requests as RQ
from stratocast.operators.readings import deduplicate_readings
from stratocast.operators.sizing import cut_lineage
from stratocast.operators.stations import station_map
from stratocast.plans.common import output_folder
from stratocast.plans.quality import STATION_LOCATIONS_SQL
from stratocast.sources.text_files import read_prediction_text


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.clean_prediction_text(sources.prediction_parts(spark, data_dir))


def _serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.serving_rows(_cleaned(spark, data_dir), "tuned")


def read_serving_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored serving table; ``month`` stays text (``yyyyMM``)."""
    return spark.read.schema(FC.SERVING_SCHEMA).parquet(path)


def write_serving_table(serving: DataFrame, path: str) -> None:
    """Replace every row of the table at ``path``, partitioned by ``month``.

    Rows of a month are kept together, but adaptive execution splits a large month over
    several tasks and files.
    """
    (
        serving.hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(path)
    )


# --- prediction text and the serving table ---------------------------------------------


def clean_prediction_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the printed prediction tuples."""
    return _cleaned(spark, data_dir)


def load_serving_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the tuned run into the serving table, replacing earlier loads.

    Writes ``<out>/serving`` (partitioned by month), ``<out>/export`` (comma-and-space
    text, no header) and ``<out>/unparsed`` (lines that are not prediction tuples);
    returns the stored table.
    """
    parts = sources.prediction_parts(spark, data_dir)
    out = output_folder(spark, "serving", out_dir)
    serving = FC.serving_rows(FC.clean_prediction_text(parts), "tuned")
    write_serving_table(serving, f"{out}/serving")
    stored = read_serving_table(spark, f"{out}/serving")
    FC.export_lines(stored).write.mode("overwrite").text(f"{out}/export")
    FC.unparsed_prediction_lines(parts).write.mode("overwrite").parquet(f"{out}/unparsed")
    return stored


def load_serving_table_from_parts(spark: SparkSession, parts_path: str, out_dir: str) -> DataFrame:
    """Load the serving table from landed prediction part files (``<run>/part-*``).

    The same load as :func:`load_serving_table`, reading text files instead of the
    ``prediction_parts`` table.
    """
    parts = read_prediction_text(spark, parts_path)
    serving = FC.serving_rows(FC.clean_prediction_text(parts), "tuned")
    write_serving_table(serving, f"{out_dir}/serving")
    stored = read_serving_table(spark, f"{out_dir}/serving")
    FC.export_lines(stored).write.mode("overwrite").text(f"{out_dir}/export")
    FC.unparsed_prediction_lines(parts).write.mode("overwrite").parquet(f"{out_dir}/unparsed")
    return stored


def upsert_serving_forecasts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge baseline, then tuned rows, into the serving table by location and day.

    The table under ``out_dir`` keeps the rows it has. A matched row is updated, except
    that a stored tuned prediction never gives way to a baseline one; new rows are
    inserted. Only months with new rows are written again.
    """
    cleaned = _cleaned(spark, data_dir).distinct()
    baseline = cleaned.where(F.col("run") == "baseline")
    tuned = cleaned.where(F.col("run") == "tuned")
    merged = FC.merge_forecasts(baseline, tuned)
    out = output_folder(spark, "serving-merged", out_dir)
    merged = merged.withColumn("month", F.date_format("temp_date", "yyyyMM"))
    stored = _stored_forecasts(spark, out, merged.schema)
    if stored is not None:
        rows = merged.withColumn("_new", F.lit(1)).unionByName(
            stored.join(merged.select("month").distinct(), "month", "left_semi").withColumn("_new", F.lit(0))
        )
        values = [c for c in merged.columns if c not in ("location", "temp_date")]
        newest = F.max_by(F.struct(*values), F.struct((F.col("source") == "tuned").cast("int"), "_new"))
        merged = cut_lineage(
            rows.groupBy("location", "temp_date").agg(newest.alias("row")).select("location", "temp_date", "row.*")
        )
    merged.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "month"
    ).parquet(out)
    return _stored_forecasts(spark, out, merged.schema).select(*FC.MERGED_COLUMNS)


def _stored_forecasts(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The merged table at ``path``, or None if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def forecast_skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the served predictions beat repeating the previous day's temperature."""
    return FC.skill_vs_persistence(sources.read_table(spark, data_dir, "served_forecasts"))


def verify_served_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions against what stations later observed on the forecast day."""
    latest = deduplicate_readings(sources.readings(spark, data_dir))
    served = sources.read_table(spark, data_dir, "served_forecasts")
    return FC.verify_forecasts(served, latest, station_map(sources.station_directory(spark, data_dir)))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared, absolute and squared log error per served prediction."""
    return FC.prediction_errors(_serving(spark, data_dir))


def forecast_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """rmse, mae and rmsle of each prediction run."""
    return FC.forecast_metrics_by_run(_cleaned(spark, data_dir))


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The better prediction run by rmse, then mae, then rmsle."""
    return FC.best_run(FC.forecast_metrics_by_run(_cleaned(spark, data_dir)))


def forecast_error_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served-prediction error per location."""
    return FC.forecast_error_by_location(_serving(spark, data_dir))


def forecast_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each run per month."""
    return FC.forecast_error_by_month(_cleaned(spark, data_dir))


def worst_forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five worst served days of each location."""
    return FC.worst_forecast_days(_serving(spark, data_dir))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and tuned predictions side by side."""
    return FC.compare_runs(_cleaned(spark, data_dir))


def month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-numbered actual and predicted series per location and month."""
    return FC.month_series(_serving(spark, data_dir))


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart title and forecast day of each served prediction."""
    return FC.forecast_calendar(_serving(spark, data_dir))


# --- requests --------------------------------------------------------------------------


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys of each typed request."""
    return RQ.normalize_requests(sources.forecast_requests(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each request with a reason."""
    return RQ.validate_requests(sources.forecast_requests(spark, data_dir))


def lookup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions of matching locations in each accepted request's month."""
    keys = RQ.valid_request_keys(sources.forecast_requests(spark, data_dir))
    return RQ.lookup_month(keys, _serving(spark, data_dir))


def lookup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions of matching locations on each accepted request's day."""
    keys = RQ.valid_request_keys(sources.forecast_requests(spark, data_dir))
    return RQ.lookup_day(keys, _serving(spark, data_dir))


def request_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted request's month lookup as one JSON document."""
    keys = RQ.valid_request_keys(sources.forecast_requests(spark, data_dir))
    return RQ.json_documents(keys, _serving(spark, data_dir), "month").withColumnRenamed(
        "doc", "month_json"
    )


def answer_forecast_requests(
    spark: SparkSession, data_dir: str, serving_path: str | None = None
) -> DataFrame:
    """Answer every request end to end against the stored serving table.

    The table is read through a semi join on its partition column, so only the
    requested months are scanned.  Without ``serving_path`` the table is loaded first.
    """
    if serving_path is None:
        serving = load_serving_table(spark, data_dir)
    else:
        serving = read_serving_table(spark, serving_path)
    return RQ.answer_requests(sources.forecast_requests(spark, data_dir), serving)


def request_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per city and month of submission."""
    return RQ.request_city_counts(sources.forecast_requests(spark, data_dir))


def invalid_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per reason."""
    return RQ.invalid_request_summary(RQ.validate_requests(sources.forecast_requests(spark, data_dir)))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests with no served prediction for their day."""
    keys = RQ.valid_request_keys(sources.forecast_requests(spark, data_dir))
    answered = RQ.day_answers(keys, _serving(spark, data_dir)).select("city_key", "req_date").distinct()
    return keys.join(answered, ["city_key", "req_date"], "left_anti").select("request_id", "city_key", "req_date")


def approx_top_requested_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most requested city names with their counts."""
    return RQ.top_requested_cities(sources.forecast_requests(spark, data_dir))


# --- reference SQL (DuckDB, tables as views under their names) -------------------------

_LINE = FC.PREDICTION_LINE.replace("'", "''")

# Parsed prediction rows, the served (tuned) rows, and accepted requests with keys.
_SERVING_CHAIN = (
    """
WITH parsed AS (
  SELECT split_part(file_name, '/', 1) AS run,
         translate(translate(regexp_extract(line, '"""
    + _LINE
    + """', 1) || regexp_extract(line, '"""
    + _LINE
    + """', 2),
                             '''"()', ''), '-', ' ') AS location,
         CAST(try_strptime(regexp_extract(line, '"""
    + _LINE
    + """', 3), '%Y%m%d') AS DATE) AS temp_date,
         CAST(regexp_extract(line, '"""
    + _LINE
    + """', 4) AS DOUBLE) AS act_temp,
         CAST(regexp_extract(line, '"""
    + _LINE
    + """', 5) AS DOUBLE) AS pred_temp,
         regexp_matches(line, '"""
    + _LINE
    + r"""') AS ok
  FROM prediction_parts
),
cleaned AS (SELECT run, location, temp_date, act_temp, pred_temp FROM parsed WHERE ok AND temp_date IS NOT NULL),
serving AS (
  SELECT DISTINCT location, temp_date, act_temp, pred_temp, strftime(temp_date, '%Y%m') AS month
  FROM cleaned WHERE run = 'tuned'
),
checked AS (
  SELECT request_id, city, date_text,
         CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM forecast_requests
),
validated AS (
  SELECT request_id, city, date_text,
         CASE WHEN city IS NULL OR city = '' THEN 'empty_city'
              WHEN date_text IS NULL OR date_text = '' THEN 'empty_date'
              WHEN parsed_date IS NULL THEN 'bad_date'
              WHEN year(parsed_date) < 2013 OR year(parsed_date) > 2016 THEN 'year_out_of_range'
              WHEN parsed_date > DATE '2016-03-30' THEN 'after_cutoff'
         END AS reason,
         parsed_date
  FROM checked
),
accepted AS (
  SELECT request_id, upper(city) AS city_key, parsed_date AS req_date, strftime(parsed_date, '%Y%m') AS month
  FROM validated WHERE reason IS NULL
),
month_rows AS (
  SELECT a.request_id, s.location, s.temp_date, s.act_temp, s.pred_temp
  FROM accepted a JOIN serving s ON s.month = a.month AND contains(s.location, a.city_key)
),
day_rows AS (
  SELECT a.request_id, s.location, s.temp_date, s.act_temp, s.pred_temp
  FROM accepted a JOIN serving s ON s.temp_date = a.req_date AND contains(s.location, a.city_key)
),
month_docs AS (
  SELECT request_id, to_json(list({'index': i, 'location': location, 'temp_date': strftime(temp_date, '%Y-%m-%d'),
                                   'act_temp': act_temp, 'pred_temp': pred_temp} ORDER BY i)) AS doc
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY temp_date, location) - 1 AS i FROM month_rows)
  GROUP BY request_id
),
day_docs AS (
  SELECT request_id, to_json(list({'index': i, 'location': location, 'temp_date': strftime(temp_date, '%Y-%m-%d'),
                                   'act_temp': act_temp, 'pred_temp': pred_temp} ORDER BY i)) AS doc
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY temp_date, location) - 1 AS i FROM day_rows)
  GROUP BY request_id
)
"""
)

PARSED_PREDICTIONS_SQL = _SERVING_CHAIN + "SELECT * FROM cleaned"

SERVED_PREDICTIONS_SQL = _SERVING_CHAIN + "SELECT * FROM serving"

MERGED_FORECASTS_SQL = _SERVING_CHAIN + """
SELECT location, temp_date, arg_max(act_temp, prio) AS act_temp, arg_max(pred_temp, prio) AS pred_temp,
       arg_max(run, prio) AS source
FROM (SELECT DISTINCT *, CASE run WHEN 'tuned' THEN 1 ELSE 0 END AS prio FROM cleaned)
GROUP BY location, temp_date
"""

SERVED_PREDICTION_ERRORS_SQL = _SERVING_CHAIN + """
SELECT location, temp_date, pow(pred_temp - act_temp, 2) AS se, abs(pred_temp - act_temp) AS ae,
       CASE WHEN act_temp > -1 AND pred_temp > -1 THEN pow(ln(pred_temp + 1) - ln(act_temp + 1), 2) END AS sle
FROM serving
"""

_RUN_METRICS = """
, run_metrics AS (
  SELECT run, sqrt(avg(pow(pred_temp - act_temp, 2))) AS rmse, avg(abs(pred_temp - act_temp)) AS mae,
         sqrt(avg(pow(ln(pred_temp + 1) - ln(act_temp + 1), 2)) FILTER (WHERE act_temp > -1 AND pred_temp > -1)) AS rmsle,
         count(*) AS n, count(*) FILTER (WHERE act_temp > -1 AND pred_temp > -1) AS n_log
  FROM (SELECT DISTINCT * FROM cleaned) GROUP BY run
)
"""

RUN_METRICS_SQL = _SERVING_CHAIN + _RUN_METRICS + "SELECT * FROM run_metrics"

BETTER_RUN_SQL = _SERVING_CHAIN + _RUN_METRICS + """
SELECT run, rmse, mae, rmsle FROM run_metrics
ORDER BY rmse ASC NULLS LAST, mae ASC NULLS LAST, rmsle ASC NULLS LAST,
         CASE run WHEN 'baseline' THEN 0 WHEN 'tuned' THEN 1 ELSE 2 END, run
LIMIT 1
"""

ERROR_BY_LOCATION_SQL = _SERVING_CHAIN + """
SELECT location, count(*) AS n, sqrt(avg(pow(pred_temp - act_temp, 2))) AS rmse,
       avg(abs(pred_temp - act_temp)) AS mae, avg(pred_temp - act_temp) AS bias
FROM serving GROUP BY location
"""

ERROR_BY_RUN_AND_MONTH_SQL = _SERVING_CHAIN + """
SELECT run, strftime(temp_date, '%Y%m') AS month, count(*) AS n,
       sqrt(avg(pow(pred_temp - act_temp, 2))) AS rmse, avg(abs(pred_temp - act_temp)) AS mae
FROM (SELECT DISTINCT * FROM cleaned) GROUP BY 1, 2
"""

FIVE_WORST_DAYS_SQL = _SERVING_CHAIN + """
SELECT location, temp_date, act_temp, pred_temp, abs_error, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, abs(pred_temp - act_temp) AS abs_error,
         row_number() OVER (PARTITION BY location ORDER BY abs(pred_temp - act_temp) DESC, temp_date) AS rnk
  FROM serving
) WHERE rnk <= 5
"""

RUNS_SIDE_BY_SIDE_SQL = _SERVING_CHAIN + """
SELECT t.location, t.temp_date, t.act_temp, b.pred_temp AS baseline_pred, t.pred_temp AS tuned_pred,
       abs(t.pred_temp - t.act_temp) < abs(b.pred_temp - t.act_temp) AS tuned_better
FROM (SELECT DISTINCT * FROM cleaned WHERE run = 'tuned') t
JOIN (SELECT DISTINCT * FROM cleaned WHERE run = 'baseline') b
  ON t.location = b.location AND t.temp_date = b.temp_date
"""

DAY_NUMBERED_SERIES_SQL = _SERVING_CHAIN + """
SELECT location, temp_date, month,
       CAST(row_number() OVER (PARTITION BY location, month ORDER BY temp_date) AS INTEGER) AS pos,
       act_temp, pred_temp
FROM serving
"""

CHART_TITLES_SQL = _SERVING_CHAIN + """
SELECT location, temp_date, location || ' ' || strftime(temp_date, '%B') || ',' || strftime(temp_date, '%Y') AS title,
       CAST(temp_date + INTERVAL 1 DAY AS DATE) AS forecast_date
FROM serving
"""

REQUEST_KEYS_SQL = """
SELECT request_id, upper(city) AS city_key, replace(date_text, '-', '') AS day_key,
       left(replace(date_text, '-', ''), 6) AS month_key
FROM forecast_requests
"""

REQUEST_VALIDATION_SQL = _SERVING_CHAIN + """
SELECT request_id, reason IS NULL AS valid, reason, CASE WHEN reason IS NULL THEN parsed_date END AS req_date
FROM validated
"""

MONTH_LOOKUP_SQL = _SERVING_CHAIN + "SELECT * FROM month_rows"

DAY_LOOKUP_SQL = _SERVING_CHAIN + "SELECT * FROM day_rows"

MONTH_JSON_SQL = _SERVING_CHAIN + """
SELECT a.request_id, coalesce(m.doc, '[]') AS month_json FROM accepted a LEFT JOIN month_docs m USING (request_id)
"""

ANSWERS_SQL = _SERVING_CHAIN + """
SELECT v.request_id, v.reason IS NULL AS valid, v.reason,
       CASE WHEN v.reason IS NULL THEN coalesce(m.doc, '[]') END AS month_json,
       CASE WHEN v.reason IS NULL THEN coalesce(d.doc, '[]') END AS day_json
FROM validated v LEFT JOIN month_docs m USING (request_id) LEFT JOIN day_docs d USING (request_id)
"""

CITY_REQUESTS_PER_MONTH_SQL = r"""
SELECT city, sub_month, count(*) AS n FROM (
  SELECT nullif(upper(regexp_replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS city,
         strftime(timezone('UTC', submitted_at), '%Y-%m') AS sub_month
  FROM forecast_requests
) WHERE city IS NOT NULL GROUP BY 1, 2
"""

REJECTIONS_BY_REASON_SQL = _SERVING_CHAIN + """
SELECT reason, count(*) AS n FROM validated WHERE reason IS NOT NULL GROUP BY reason
"""

REQUESTS_WITHOUT_DAY_SQL = _SERVING_CHAIN + """
SELECT request_id, city_key, req_date FROM accepted WHERE request_id NOT IN (SELECT request_id FROM day_rows)
"""

SKILL_VS_PERSISTENCE_SQL = """
with numbered as (
  select location, temp_date, act_temp, pred_temp,
         row_number() over (partition by location, temp_date order by loaded_at desc) as version
  from served_forecasts
), days as (
  select c.location, c.act_temp, c.pred_temp, p.act_temp as persistence
  from numbered c join numbered p
    on p.location = c.location and p.temp_date = c.temp_date - 1 and p.version = 1
  where c.version = 1 and c.act_temp is not null and c.pred_temp is not null and p.act_temp is not null
), errors as (
  select location, count(*) as n, sqrt(avg((pred_temp - act_temp) ** 2)) as model_rmse,
         sqrt(avg((persistence - act_temp) ** 2)) as persistence_rmse
  from days group by location
)
select *, case when persistence_rmse <> 0 then model_rmse / persistence_rmse end as ratio from errors
"""

VERIFIED_FORECASTS_SQL = STATION_LOCATIONS_SQL + """
, versions as (
  select *, row_number() over (partition by location, temp_date order by loaded_at desc) as version
  from served_forecasts
), latest as (
  select *, row_number() over (partition by station_id, obs_ts order by received_at desc) as version from readings
), observed as (
  select translate(translate(c.location, '''"()', ''), '-', ' ') as location,
         cast(timezone('UTC', l.obs_ts) as date) as forecast_date, count(*) as n_obs, avg(l.temp) as observed_temp
  from latest l join chosen c on l.station_id = c.station_id
  where l.version = 1 and l.temp is not null group by 1, 2
)
select v.location, o.forecast_date, v.pred_temp, o.n_obs, o.observed_temp, v.pred_temp - o.observed_temp as error
from versions v join observed o on v.location = o.location and v.temp_date + 1 = o.forecast_date
where v.version = 1 and v.pred_temp is not null
"""
