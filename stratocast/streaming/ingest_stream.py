"""Streaming ingest of decoded station-year files as they land.

Each landed file holds whole station-year files, so a micro-batch always sees every
line of the files it contains and labels (the next observation of the same file) are
complete within the batch.  Observations and rejected lines are written per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratocast.operators import ingest as IG
from stratocast.sources.tables import OBS_LINES
from stratocast.streaming.common import file_stream, read_batches, run_until_drained, write_batch

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("obs_ts", T.TimestampNTZType()),
        T.StructField("sky", T.StringType()),
        T.StructField("wind_dir", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("dew_point", T.DoubleType()),
        T.StructField("label", T.DoubleType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)


def station_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Landed ``file_name, line_no, line`` files as a stream."""
    return file_stream(spark, landing, OBS_LINES, files_per_batch)


def run_ingest_stream(
    stream: DataFrame, directory: DataFrame, observations: str, quarantine: str, checkpoint: str
) -> StreamingQuery:
    """Ingest every landed batch: observations and quarantined lines, per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = IG.checked_observations(batch).persist()
        kept = checked.where(F.col("reason").isNull()).drop("reason")
        write_batch(IG.label_observations(kept, directory, batch.select("file_name")), observations, batch_id)
        rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
        write_batch(rejected, quarantine, batch_id)
        checked.unpersist()

    return run_until_drained(stream, handle, checkpoint)


def ingested_observations(spark: SparkSession, observations: str) -> DataFrame:
    return read_batches(spark, observations, OBSERVATIONS_SCHEMA).drop("batch_id")


def quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, QUARANTINE_SCHEMA).drop("batch_id")
