"""Readers for the weather tables.

Every table lives as ``<data_dir>/<name>.parquet``.  Readers select the documented
columns with their documented types, so a plan built on them only reads the columns
it needs (Parquet column pruning) and filters reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stratocast.session import use_utc

STATION_DIRECTORY = T.StructType(
    [
        T.StructField("usaf", T.StringType()),
        T.StructField("wban", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("ctry", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("elev_m", T.DoubleType()),
        T.StructField("begin_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

WANTED_STATIONS = T.StructType([T.StructField("station_id", T.StringType())])

OBS_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_ts", T.TimestampType()),
        T.StructField("sky", T.StringType()),
        T.StructField("wind_dir", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("dew_point", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PREDICTION_PARTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

SERVED_FORECASTS = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("temp_date", T.DateType()),
        T.StructField("act_temp", T.DoubleType()),
        T.StructField("pred_temp", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "station_directory": STATION_DIRECTORY,
    "wanted_stations": WANTED_STATIONS,
    "obs_lines": OBS_LINES,
    "readings": READINGS,
    "prediction_parts": PREDICTION_PARTS,
    "forecast_requests": FORECAST_REQUESTS,
    "served_forecasts": SERVED_FORECASTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the schema's types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its documented schema."""
    use_utc(spark)
    return conform(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name])


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_directory")


def wanted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wanted_stations")


def obs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "obs_lines")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def prediction_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_parts")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")
