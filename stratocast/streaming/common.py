"""Shared pieces of the streaming jobs.

Every job keeps its progress in a checkpoint folder and writes each micro-batch
under ``<table>/batch_id=<n>``, replacing that folder if the batch is replayed after a
failure.  A restart therefore neither loses nor repeats a batch: the checkpoint says
which batches are committed, and a replayed batch overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratocast.session import use_utc

BATCH_COLUMN = "batch_id"


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(
    df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None
) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All committed batches of a table written by :func:`write_batch`."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(table)


def replace_months(rows: DataFrame, table: str) -> None:
    """Replace the months that ``rows`` hold in a table partitioned by ``month``.

    Adaptive execution splits a large month over several tasks and files.
    """
    (
        rows.hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(table)
    )


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """A parquet file stream over a landing folder; ``files_per_batch`` bounds a batch.

    The session is pinned to UTC, as for batch reads, so days and hours are UTC ones.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_until_drained(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now through ``handle`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_per_key(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """For each key, the columns of its row from the highest batch.

    Rows are dealt by key first: few keys repeat, so sorting whole files for partial
    results would take memory and save nothing.
    """
    latest = F.max_by(F.struct(*columns), F.col(BATCH_COLUMN)).alias("_r")
    return rows.repartition(*keys).groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns])
