"""From a landed station archive to observations, and on to a loaded serving table.

The archive holds one gzip text file per station and year, ``<year>/<station_id>-<year>.gz``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.operators.forecasts import clean_location
from stratocast.operators.ingest import wanted_station_years
from stratocast.operators.preparation import prepare_readings
from stratocast.operators.sequence import ROW
from stratocast.plans.common import output_folder
from stratocast.plans.ingest import run_ingest
from stratocast.plans.serving import read_serving_table, write_serving_table
from stratocast.plans.training import TrainingData, save_baseline_model
from stratocast.session import use_utc
from stratocast.sources.text_files import archive_files, read_gzip_text


@dataclass
class ObservationTraining(TrainingData):
    """The training job on ingested observations, which have their location and label already."""

    observations: DataFrame | None = None

    @property
    def prepared(self) -> DataFrame:
        # Lines have no arrival time; a station's files by year and their lines order equal times.
        year = F.regexp_extract("file_name", r"-([0-9]{4})\.", 1).cast("bigint")
        line = year * 2**32 + F.col("line_no")
        arrived = self.observations.withColumns({
            "received_at": F.timestamp_micros(year * 10**11 + F.col("line_no")),
            # Lines are timed to the minute, so a day's seconds, the file and the line fit in one number.
            ROW: F.unix_seconds(F.col("obs_ts").cast("timestamp")) % 86_400 * 2**46 + line,
        })
        return prepare_readings(arrived)


def ingest_archive(archive: str, wanted: DataFrame, directory: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Labelled observations of the wanted stations' files in an archive, written as a table.

    Only wanted files are opened. Rejected lines and files of stations without a location
    are written beside the observations. The driver holds the names of the wanted files, as
    it does for any scan.
    """
    spark = use_utc(wanted.sparkSession)
    files = archive_files(spark, archive).join(wanted_station_years(wanted).select("path"), "path", "left_semi")
    lines = read_gzip_text(spark, sorted(row["file"] for row in files.select("file").collect()))
    return run_ingest(lines, directory, output_folder(spark, "archive-ingest", out_dir))


def forecast_from_archive(archive: str, wanted: DataFrame, directory: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Ingest an archive, fit the baseline model on it and load its predictions for serving.

    Under the output folder stand ``ingest`` with the observations, ``model`` with daily
    rows, vocabulary, weights, predictions and metrics, and ``serving``, which a second run
    replaces as a whole. Locations are written as served; those that become equal keep
    their rows.
    """
    spark: SparkSession = wanted.sparkSession
    out = output_folder(spark, "archive-forecast", out_dir)
    observations = ingest_archive(archive, wanted, directory, f"{out}/ingest")
    predictions = save_baseline_model(ObservationTraining(spark, archive, observations), f"{out}/model")
    serving = predictions.select(
        clean_location(F.col("location")).alias("location"),
        F.col("obs_date").alias("temp_date"),
        F.col("actual").alias("act_temp"),
        F.col("predicted").alias("pred_temp"),
        F.date_format("obs_date", "yyyyMM").alias("month"),
    )
    write_serving_table(serving, f"{out}/serving")
    return read_serving_table(spark, f"{out}/serving")
