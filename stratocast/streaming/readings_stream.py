"""Streaming jobs over the live readings feed.

* Late quarantine: rows received more than 48 hours after observation go to a
  quarantine table; the rule looks at the row alone, so batching cannot change it.
* Station hourly: per-station counts and temperatures in one-hour event-time windows;
  late rows are dropped first and a watermark bounds the window state.
* Daily upsert: per-batch sums per location and day are logged, and the months that a
  batch touched are rebuilt from the log, so late rows land in the day they belong to
  and a replayed batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratocast.functions import hours_between, utc_date
from stratocast.operators.sizing import broadcast_if_small
from stratocast.sources.tables import READINGS
from stratocast.streaming.common import (
    file_stream,
    latest_per_key,
    read_batches,
    replace_months,
    run_until_drained,
    write_batch,
)

LATE_HOURS = 48.0
# Watermark delay: the lateness bound plus the window length plus a margin, so every
# row that is not late still finds its window open.
WATERMARK = "50 hours"

QUARANTINE_SCHEMA = T.StructType([*READINGS.fields, T.StructField("delay_hours", T.DoubleType())])
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_temp", T.LongType()),
        T.StructField("mean_temp", T.DoubleType()),
        T.StructField("max_temp", T.DoubleType()),
    ]
)
DAILY_PARTS_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_temp", T.LongType()),
        T.StructField("sum_temp", T.DoubleType()),
        T.StructField("month", T.StringType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_temp", T.LongType()),
        T.StructField("mean_temp", T.DoubleType()),
        T.StructField("month", T.StringType()),
    ]
)


def readings_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """The readings landing folder as a stream, oldest files first."""
    return file_stream(spark, landing, READINGS, files_per_batch)


def with_delay(readings: DataFrame) -> DataFrame:
    return readings.withColumn("delay_hours", hours_between("obs_ts", "received_at"))


def run_late_quarantine(
    stream: DataFrame, quarantine: str, checkpoint: str, late_hours: float = LATE_HOURS
) -> StreamingQuery:
    """Append readings received more than ``late_hours`` late to the quarantine table."""
    late = with_delay(stream).where(F.col("delay_hours") > late_hours)
    query = (
        late.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    """Rows of the quarantine table (the file sink's committed files only)."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)


def hourly_aggregates(stream: DataFrame, late_hours: float = LATE_HOURS) -> DataFrame:
    """Per station and UTC hour window of ``obs_ts``, over rows that are not late."""
    on_time = with_delay(stream).where(F.col("delay_hours") <= late_hours)
    return (
        on_time.withWatermark("obs_ts", WATERMARK)
        .groupBy("station_id", F.window("obs_ts", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("temp").alias("n_temp"),
            F.avg("temp").alias("mean_temp"),
            F.max("temp").alias("max_temp"),
        )
        .select("station_id", F.col("w.start").alias("window_start"), "n", "n_temp", "mean_temp", "max_temp")
    )


def run_station_hourly(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the hourly table current: each batch writes the windows it changed.

    The window state is partitioned by ``spark.sql.shuffle.partitions`` as set when
    the query first starts; the checkpoint keeps that number across restarts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    return run_until_drained(hourly_aggregates(stream), handle, checkpoint, output_mode="update")


def station_hourly(spark: SparkSession, table: str) -> DataFrame:
    """The hourly table: each window's values from the last batch that changed it."""
    rows = read_batches(spark, table, HOURLY_SCHEMA)
    return latest_per_key(rows, ["station_id", "window_start"], ["n", "n_temp", "mean_temp", "max_temp"])


def run_daily_upsert(
    stream: DataFrame, locations: DataFrame, table: str, checkpoint: str
) -> StreamingQuery:
    """Merge each batch into the daily table, which holds one row per location and day.

    ``<table>/changes`` logs every batch's sums and ``<table>/days`` is the daily table,
    both by month. ``locations`` is the ``station_id, location`` map; it is broadcast when
    its size is proven small.
    """
    spark = stream.sparkSession
    station_map = broadcast_if_small(locations)
    changes, days = f"{table}/changes", f"{table}/days"

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = (
            batch.join(station_map, "station_id")
            .groupBy("location", utc_date("obs_ts").alias("obs_date"))
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.count("temp").alias("n_temp"),
                F.sum("temp").alias("sum_temp"),
            )
            .withColumn("month", F.date_format("obs_date", "yyyyMM"))
        )
        write_batch(sums, changes, batch_id, partition_by=["month"])
        written = read_batches(spark, changes, DAILY_PARTS_SCHEMA)
        touched = written.where(F.col("batch_id") == batch_id).select("month").distinct()
        months = [r["month"] for r in touched.collect()]
        replace_months(merged_days(written.where(F.col("month").isin(months))), days)

    return run_until_drained(stream, handle, checkpoint)


def merged_days(sums: DataFrame) -> DataFrame:
    """One row per location and day from the sums of several batches."""
    return sums.groupBy("location", "obs_date", "month").agg(
        F.sum("n").alias("n"),
        F.sum("n_temp").alias("n_temp"),
        F.try_divide(F.sum("sum_temp"), F.sum("n_temp")).alias("mean_temp"),
    )


def daily_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored daily table: ``location, obs_date, n, n_temp, mean_temp``."""
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{table}/days").drop("month")
