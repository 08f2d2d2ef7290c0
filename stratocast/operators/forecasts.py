"""Prediction text, the month-partitioned serving table, and forecast error reports.

The model's predictions arrive as printed tuples ``(u'LOCATION', u'yyyyMMdd', a, p)``.
They are parsed first and only the location text is cleaned, so signs and exponents
of the numbers survive.  The serving table has one row per location and day and is
partitioned by ``month`` (``yyyyMM``), so a lookup reads only its month's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratocast.functions import absolute_error, squared_error, squared_log_error, utc_date

# A number as printed: optional sign, digits with optional fraction, optional exponent.
_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
# (u'LOCATION', u'yyyyMMdd', actual, predicted); the location may be quoted u"...".
# Groups: 1 or 2 the location, 3 the day, 4 actual, 5 predicted.
PREDICTION_LINE = (
    r"^\s*\(\s*u(?:'(.*)'|\"(.*)\")\s*,\s*u'([0-9]{8})'\s*,\s*("
    + _NUMBER
    + r")\s*,\s*("
    + _NUMBER
    + r")\s*\)\s*$"
)
# Characters removed from a printed location; '-' becomes a space.
LOCATION_DROP = "'\"()"

RUN_ORDER = {"baseline": 0, "tuned": 1}

SERVING_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("temp_date", T.DateType()),
        T.StructField("act_temp", T.DoubleType()),
        T.StructField("pred_temp", T.DoubleType()),
        T.StructField("month", T.StringType()),
    ]
)
MERGED_COLUMNS = ["location", "temp_date", "act_temp", "pred_temp", "source"]


def clean_location(raw: F.Column) -> F.Column:
    """Drop quotes and parentheses, turn '-' into a space; case and letters are kept."""
    return F.translate(F.translate(raw, LOCATION_DROP, ""), "-", " ")


def parse_prediction_lines(parts: DataFrame) -> DataFrame:
    """Parse prediction text: ``run, location, temp_date, act_temp, pred_temp, parsed``.

    ``parsed`` is false for lines that do not have the tuple form or carry an
    impossible date; their other fields are NULL.
    """
    line = F.col("line")
    ok = line.rlike(PREDICTION_LINE)
    day = F.try_to_date(F.regexp_extract(line, PREDICTION_LINE, 3), "yyyyMMdd")
    parsed = ok & day.isNotNull()
    return parts.select(
        F.substring_index("file_name", "/", 1).alias("run"),
        F.when(
            parsed,
            clean_location(
                F.concat(F.regexp_extract(line, PREDICTION_LINE, 1), F.regexp_extract(line, PREDICTION_LINE, 2))
            ),
        ).alias("location"),
        F.when(parsed, day).alias("temp_date"),
        F.when(parsed, F.regexp_extract(line, PREDICTION_LINE, 4).cast("double")).alias("act_temp"),
        F.when(parsed, F.regexp_extract(line, PREDICTION_LINE, 5).cast("double")).alias("pred_temp"),
        parsed.alias("parsed"),
        "file_name",
        "line",
    )


def clean_prediction_text(parts: DataFrame) -> DataFrame:
    """Typed prediction rows; one per parsable line, repeats kept."""
    return parse_prediction_lines(parts).where("parsed").select(
        "run", "location", "temp_date", "act_temp", "pred_temp"
    )


def unparsed_prediction_lines(parts: DataFrame) -> DataFrame:
    """Lines that are not prediction tuples, for the load report."""
    return parse_prediction_lines(parts).where(~F.col("parsed")).select("file_name", "line")


def serving_rows(cleaned: DataFrame, run: str = "tuned") -> DataFrame:
    """Rows of one run for the serving table, exact repeats collapsed, with ``month``."""
    return (
        cleaned.where(F.col("run") == run)
        .select("location", "temp_date", "act_temp", "pred_temp")
        .distinct()
        .withColumn("month", F.date_format("temp_date", "yyyyMM"))
    )


def export_lines(serving: DataFrame) -> DataFrame:
    """``location, yyyyMMdd, act_temp, pred_temp`` text lines, comma-and-space separated."""
    return serving.select(
        F.concat_ws(
            ", ",
            F.col("location"),
            F.date_format("temp_date", "yyyyMMdd"),
            F.col("act_temp").cast("string"),
            F.col("pred_temp").cast("string"),
        ).alias("value")
    )


def merge_forecasts(*batches: DataFrame) -> DataFrame:
    """Merge prediction rows on location and day; tuned rows win over baseline rows.

    Input rows carry ``run``; the result has one row per location and day with the
    values of the highest-priority run and ``source``.  Merging the same rows again
    changes nothing.  ``max_by`` merges partially on the map side.
    """
    rows = batches[0]
    for b in batches[1:]:
        rows = rows.unionByName(b)
    priority = F.coalesce(
        F.create_map(*[x for k, v in RUN_ORDER.items() for x in (F.lit(k), F.lit(v))])[F.col("run")],
        F.lit(-1),
    )
    best = F.max_by(
        F.struct(F.col("act_temp"), F.col("pred_temp"), F.col("run").alias("source")),
        F.struct(priority, F.col("act_temp"), F.col("pred_temp")),
    )
    return (
        rows.groupBy("location", "temp_date")
        .agg(best.alias("b"))
        .select("location", "temp_date", "b.act_temp", "b.pred_temp", "b.source")
    )


def prediction_errors(serving: DataFrame) -> DataFrame:
    """Squared, absolute and squared log error of each served prediction."""
    return serving.select(
        "location",
        "temp_date",
        squared_error("act_temp", "pred_temp").alias("se"),
        absolute_error("act_temp", "pred_temp").alias("ae"),
        squared_log_error("act_temp", "pred_temp").alias("sle"),
    )


def _metrics(by: list[str]) -> list[F.Column]:
    se = squared_error("act_temp", "pred_temp")
    sle = squared_log_error("act_temp", "pred_temp")
    n_log = F.count(sle)
    return [
        F.sqrt(F.avg(se)).alias("rmse"),
        F.avg(absolute_error("act_temp", "pred_temp")).alias("mae"),
        F.when(n_log > 0, F.sqrt(F.avg(sle))).alias("rmsle"),
        F.count(F.lit(1)).alias("n"),
        n_log.alias("n_log"),
    ]


def forecast_metrics_by_run(cleaned: DataFrame) -> DataFrame:
    """rmse, mae, rmsle, n and n_log of each run over its distinct rows."""
    return cleaned.distinct().groupBy("run").agg(*_metrics(["run"]))


def best_run(metrics: DataFrame) -> DataFrame:
    """The run with the lexicographically smallest rmse, mae, rmsle (NULLs last)."""
    position = F.coalesce(
        F.create_map(*[x for k, v in RUN_ORDER.items() for x in (F.lit(k), F.lit(v))])[F.col("run")],
        F.lit(len(RUN_ORDER)),
    )
    return (
        metrics.orderBy(
            F.col("rmse").asc_nulls_last(),
            F.col("mae").asc_nulls_last(),
            F.col("rmsle").asc_nulls_last(),
            position.asc(),
            F.col("run").asc(),
        )
        .limit(1)
        .select("run", "rmse", "mae", "rmsle")
    )


def forecast_error_by_location(serving: DataFrame) -> DataFrame:
    """Per location: rows, rmse, mae and mean signed error (bias)."""
    return serving.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(squared_error("act_temp", "pred_temp"))).alias("rmse"),
        F.avg(absolute_error("act_temp", "pred_temp")).alias("mae"),
        F.avg(F.col("pred_temp") - F.col("act_temp")).alias("bias"),
    )


def forecast_error_by_month(cleaned: DataFrame) -> DataFrame:
    """Per run and month (``yyyyMM``) over distinct rows: n, rmse, mae."""
    return (
        cleaned.distinct()
        .groupBy("run", F.date_format("temp_date", "yyyyMM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(squared_error("act_temp", "pred_temp"))).alias("rmse"),
            F.avg(absolute_error("act_temp", "pred_temp")).alias("mae"),
        )
    )


def worst_forecast_days(serving: DataFrame, k: int = 5) -> DataFrame:
    """Per location, the ``k`` days with the largest absolute error (earlier day first on ties).

    A location has at most one row per calendar day, so each window is bounded by the
    calendar.
    """
    err = absolute_error("act_temp", "pred_temp")
    w = Window.partitionBy("location").orderBy(F.col("abs_error").desc(), F.col("temp_date").asc())
    return (
        serving.select("location", "temp_date", "act_temp", "pred_temp", err.alias("abs_error"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )


def compare_runs(cleaned: DataFrame) -> DataFrame:
    """Baseline and tuned predictions side by side for days both runs cover."""
    rows = cleaned.distinct()
    base = rows.where(F.col("run") == "baseline").select(
        "location", "temp_date", F.col("pred_temp").alias("baseline_pred")
    )
    tuned = rows.where(F.col("run") == "tuned").select(
        "location", "temp_date", "act_temp", F.col("pred_temp").alias("tuned_pred")
    )
    return tuned.join(base, ["location", "temp_date"]).select(
        "location",
        "temp_date",
        "act_temp",
        "baseline_pred",
        "tuned_pred",
        (
            F.abs(F.col("tuned_pred") - F.col("act_temp"))
            < F.abs(F.col("baseline_pred") - F.col("act_temp"))
        ).alias("tuned_better"),
    )


def month_series(serving: DataFrame) -> DataFrame:
    """Actual and predicted series per location and month, numbered by day from 1."""
    month = F.date_format("temp_date", "yyyyMM")
    w = Window.partitionBy("location", "month").orderBy("temp_date")
    return (
        serving.select("location", "temp_date", month.alias("month"), "act_temp", "pred_temp")
        .withColumn("pos", F.row_number().over(w))
        .select("location", "temp_date", "month", "pos", "act_temp", "pred_temp")
    )


def forecast_calendar(serving: DataFrame) -> DataFrame:
    """Chart title ``<location> <Month>,<yyyy>`` and the forecast day (the next day)."""
    title = F.concat(
        F.col("location"),
        F.lit(" "),
        F.date_format("temp_date", "MMMM"),
        F.lit(","),
        F.date_format("temp_date", "yyyy"),
    )
    return serving.select(
        "location", "temp_date", title.alias("title"), F.date_add("temp_date", 1).alias("forecast_date")
    )


def current_forecasts(served: DataFrame) -> DataFrame:
    """The row loaded last of each location and day in the serving table's history."""
    row = F.max_by(F.struct("act_temp", "pred_temp"), "loaded_at")
    return served.groupBy("location", "temp_date").agg(row.alias("row")).select("location", "temp_date", "row.*")


def skill_vs_persistence(served: DataFrame) -> DataFrame:
    """Per location, the model's rmse against that of repeating the previous day's actual.

    Only days with an actual, a prediction and an actual on the day before are compared.
    A ratio below 1 means that the model beats persistence.
    """
    current = current_forecasts(served)
    previous = current.select("location", F.date_add("temp_date", 1).alias("temp_date"), F.col("act_temp").alias("persistence"))
    days = current.join(previous, ["location", "temp_date"]).dropna(subset=["act_temp", "pred_temp", "persistence"])
    rmse = lambda forecast: F.sqrt(F.avg(F.pow(F.col(forecast) - F.col("act_temp"), 2)))
    per_location = days.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"), rmse("pred_temp").alias("model_rmse"), rmse("persistence").alias("persistence_rmse")
    )
    ratio = F.when(F.col("persistence_rmse") != 0, F.col("model_rmse") / F.col("persistence_rmse"))
    return per_location.withColumn("ratio", ratio)


def verify_forecasts(served: DataFrame, latest: DataFrame, locations: DataFrame) -> DataFrame:
    """Served predictions against the mean temperature observed on the day they are for.

    ``latest`` holds one reading per station and time, ``locations`` one location per
    station. Readings are summed by station and day before they meet the locations, which
    are then written as served.
    """
    per_station = latest.groupBy("station_id", utc_date("obs_ts").alias("forecast_date")).agg(
        F.count("temp").alias("n"), F.sum("temp").alias("total")
    )
    observed = (
        per_station.where("n > 0")
        .join(locations, "station_id")
        .groupBy(clean_location(F.col("location")).alias("location"), "forecast_date")
        .agg(F.sum("n").alias("n_obs"), (F.sum("total") / F.sum("n")).alias("observed_temp"))
    )
    forecasts = current_forecasts(served).where("pred_temp is not null")
    ahead = forecasts.select("location", F.date_add("temp_date", 1).alias("forecast_date"), "pred_temp")
    return ahead.join(observed, ["location", "forecast_date"]).select(
        "location", "forecast_date", "pred_temp", "n_obs", "observed_temp", (F.col("pred_temp") - F.col("observed_temp")).alias("error")
    )
