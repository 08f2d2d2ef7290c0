"""Scanners for landed text files: decoded station-year files and prediction parts.

Text scans carry no line numbers.  A line's number is recovered as its position in
its file split (splits are read in order) plus the line counts of the earlier splits
of the same file, a table of one row per split.  No file is gathered into one task,
however large; gzip files are not splittable and form one split each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratocast.operators.sizing import broadcast_if_small


def read_station_text(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` of every line of the text files under ``path``."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    within = raw.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("_seq"))
    )
    counts = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "file_name",
        "_block",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return within.join(broadcast_if_small(offsets), ["file_name", "_block"]).select(
        "file_name",
        (F.col("_pos") + F.col("_offset")).cast("int").alias("line_no"),
        "line",
    )


def archive_files(spark: SparkSession, archive: str) -> DataFrame:
    """``file, path`` of every gzip file of a station archive; ``path`` is ``<year>/<name>.gz``.

    Only the listing is read, not the files.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").load(archive)
    return listed.select(F.col("path").alias("file"), F.regexp_extract("path", r"([^/]+/[^/]+)$", 1).alias("path"))


def read_gzip_text(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """``file_name, line_no, line`` of gzip text files; ``x.gz`` is named ``x.out``, as before packing.

    A gzip file can't be split, so one task reads all of its lines in order and numbers
    them on the way, without a shuffle.
    """

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n = None, 0
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            codes = names.indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            line_no = np.arange(len(codes)) + 1
            for start, end in zip(starts, [*starts[1:], len(codes)]):
                name = names.dictionary[int(codes[start])].as_py()
                n = n if name == last else 0
                line_no[start:end] += n - start
                last, n = name, n + end - start
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(line_no, pa.int32()), batch.column(1)], names=["file_name", "line_no", "line"])

    schema = "file_name string, line_no int, line string"
    if not files:
        return spark.createDataFrame([], schema)
    text = spark.read.option("lineSep", "\n").text(list(files))
    named = text.select(F.regexp_replace("_metadata.file_name", r"\.gz$", ".out").alias("file_name"), F.col("value").alias("line"))
    return named.mapInArrow(numbered, schema)


def read_prediction_text(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line`` of prediction part files; ``file_name`` is ``<run>/<part>``."""
    return spark.read.text(path).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("file_name"),
        F.col("value").alias("line"),
    )


# Columns of the exported serving text: location, yyyyMMdd, actual, predicted.
SERVING_EXPORT_SCHEMA = "location string, day_text string, act_temp double, pred_temp double"


def read_serving_export(spark: SparkSession, path: str) -> DataFrame:
    """The exported serving text as a typed table: ``location, temp_date, act_temp, pred_temp``.

    Lines are ``location, yyyyMMdd, actual, predicted`` separated by a comma and a
    space, without a header.
    """
    raw = spark.read.schema(SERVING_EXPORT_SCHEMA).option("sep", ", ").option("header", "false").csv(path)
    return raw.select(
        "location",
        F.to_date("day_text", "yyyyMMdd").alias("temp_date"),
        "act_temp",
        "pred_temp",
    )
