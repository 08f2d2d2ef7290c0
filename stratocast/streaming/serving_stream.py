"""Streaming jobs of the serving side: prediction files and forecast requests.

* Serving refresh: every landed prediction file is parsed and logged per batch; the
  months the batch touched are then rebuilt from the log (tuned beats baseline,
  whatever the arrival order) and replace those month partitions of the serving
  table.  Rebuilding from the log makes a replayed batch harmless.
* Request answers: each batch of requests is validated and answered against the
  fixed serving table; answers are written per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratocast.operators import forecasts as FC
from stratocast.operators.requests import answer_requests
from stratocast.sources.tables import FORECAST_REQUESTS, PREDICTION_PARTS
from stratocast.streaming.common import file_stream, read_batches, replace_months, run_until_drained, write_batch

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("temp_date", T.DateType()),
        T.StructField("act_temp", T.DoubleType()),
        T.StructField("pred_temp", T.DoubleType()),
        T.StructField("month", T.StringType()),
    ]
)
MERGED_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("temp_date", T.DateType()),
        T.StructField("act_temp", T.DoubleType()),
        T.StructField("pred_temp", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)
ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("month_json", T.StringType()),
        T.StructField("day_json", T.StringType()),
    ]
)


def prediction_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Landed ``file_name, line`` prediction files as a stream."""
    return file_stream(spark, landing, PREDICTION_PARTS, files_per_batch)


def run_serving_refresh(stream: DataFrame, log: str, serving: str, checkpoint: str) -> StreamingQuery:
    """Log parsed predictions per batch, then rebuild the months the batch touched."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = FC.clean_prediction_text(batch).withColumn(
            "month", F.date_format("temp_date", "yyyyMM")
        )
        write_batch(parsed, log, batch_id, partition_by=["month"])
        written = read_batches(spark, log, PARSED_SCHEMA)
        this_batch = written.where(F.col("batch_id") == batch_id).select("month").distinct()
        months = [r["month"] for r in this_batch.collect()]
        touched = written.where(F.col("month").isin(months))
        merged = FC.merge_forecasts(touched.drop("batch_id")).withColumn(
            "month", F.date_format("temp_date", "yyyyMM")
        )
        replace_months(merged, serving)

    return run_until_drained(stream, handle, checkpoint)


def serving_table(spark: SparkSession, serving: str) -> DataFrame:
    """The refreshed serving table: ``location, temp_date, act_temp, pred_temp, source``."""
    return spark.read.schema(MERGED_SCHEMA).parquet(serving).select(*FC.MERGED_COLUMNS)


def request_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Landed forecast request files as a stream."""
    return file_stream(spark, landing, FORECAST_REQUESTS, files_per_batch)


def run_request_answers(
    stream: DataFrame, serving: DataFrame, answers: str, checkpoint: str
) -> StreamingQuery:
    """Answer each batch of requests against the serving table and store the answers."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(answer_requests(batch, serving), answers, batch_id)

    return run_until_drained(stream, handle, checkpoint)


def stored_answers(spark: SparkSession, answers: str) -> DataFrame:
    return read_batches(spark, answers, ANSWER_SCHEMA).drop("batch_id")
