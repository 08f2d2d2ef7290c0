"""Preparing located readings for the temperature model.

The chain is: label every reading with the next observation's temperature, count and
pick the most frequent sky cover, drop sparse rows, compute global means, impute.
Statistics are one-row aggregates; they are computed once and enter later plans as
literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.functions import normalized_sky, utc_date
from stratocast.operators.readings import MEASUREMENTS
from stratocast.operators.sequence import CHUNK, ROW, next_in_order
from stratocast.operators.stations import chosen_locations
from stratocast.operators.sizing import broadcast_if_small

MODEL_FIELDS = ["location", "obs_date", "sky", *MEASUREMENTS, "label"]
# Columns beside the station that tell which task has a labelled reading.
PLACES = ["_year", CHUNK]
# Columns of prepared readings that only the sums need.
WORKING = ["_kept", *PLACES, ROW]
PREPARED_COLUMNS = ["station_id", "location", "obs_ts", "received_at", "obs_date", "sky", *MEASUREMENTS, "label"]


def next_observation_label(readings: DataFrame, keep_places: bool = False) -> DataFrame:
    """Add ``label``: the temperature of the station's next observation in the same year.

    Rows are ordered by ``obs_ts`` then ``received_at`` within a station and UTC year;
    NULL temperatures are not skipped and the last row of a station-year gets NULL.

    Of several copies of a row all but the last are followed by a copy, so they take
    their own temperature; the last takes the next row's.

    ``keep_places`` keeps the columns by which the result is dealt to tasks, for
    :func:`sky_partials` to sum rows where they are.
    """
    labelled = next_in_order(
        readings.withColumn("_year", F.year("obs_ts")),
        ["station_id", "_year"],
        ["obs_ts", "received_at", "temp"],
        ["temp"],
        ["label"],
        sizes_from=readings.select("station_id", F.year("obs_ts").alias("_year"), "obs_ts"),
        keep_chunk=keep_places,
    )
    return labelled if keep_places else labelled.select(*readings.columns, "label")


def sky_cover_counts(
    readings: DataFrame, directory: DataFrame, locations: DataFrame | None = None
) -> DataFrame:
    """Rows of located readings per normalized sky value, NULL included.

    Counts are taken per station first and only then joined to the directory, so
    the join sees one row per station and sky value.  ``locations`` may pass a
    station map already built by :func:`stratocast.operators.stations.station_map`.
    """
    per_station = readings.groupBy("station_id", normalized_sky("sky").alias("sky")).agg(
        F.count(F.lit(1)).alias("n")
    )
    if locations is None:
        locations = broadcast_if_small(chosen_locations(directory))
    located = per_station.join(locations, "station_id")
    return located.groupBy("sky").agg(F.sum("n").alias("n"))


def sky_cover_mode(counts: DataFrame) -> DataFrame:
    """The most frequent non-NULL sky value; ties go to the lowest value."""
    return (
        counts.where(F.col("sky").isNotNull())
        .orderBy(F.col("n").desc(), F.col("sky").asc())
        .limit(1)
        .select("sky", "n")
    )


def prepare_readings(labelled_located: DataFrame, min_present: int = 4) -> DataFrame:
    """Located, labelled readings with normalized sky and ``_kept``: whether the row
    has at least ``min_present`` of the nine model fields present.

    Columns: :data:`PREPARED_COLUMNS` plus ``_kept`` and those of :data:`WORKING` that the input has.
    """
    prepared = labelled_located.select(
        "station_id",
        "location",
        "obs_ts",
        "received_at",
        utc_date("obs_ts").alias("obs_date"),
        normalized_sky("sky").alias("sky"),
        *MEASUREMENTS,
        "label",
        *[c for c in WORKING if c in labelled_located.columns],
    )
    present = sum(F.col(c).isNotNull().cast("int") for c in MODEL_FIELDS)
    return prepared.withColumn("_kept", present >= min_present)


def drop_sparse_readings(labelled_located: DataFrame, min_present: int = 4) -> DataFrame:
    """Keep rows with at least ``min_present`` of the nine model fields present.

    Input: located readings with ``label``.  Output columns: :data:`PREPARED_COLUMNS`
    with the normalized sky.
    """
    return prepare_readings(labelled_located, min_present).where("_kept").drop(*WORKING)


def feature_means(kept: DataFrame) -> DataFrame:
    """Two rows of global means: ``zero`` counts NULL as 0, ``skip`` ignores NULLs."""
    n = F.count(F.lit(1))
    zero = [F.try_divide(F.coalesce(F.sum(c), F.lit(0.0)), n).alias(f"zero_{c}") for c in MEASUREMENTS]
    skip = [F.avg(c).alias(f"skip_{c}") for c in MEASUREMENTS]
    one_row = kept.agg(*zero, *skip)
    stack = "stack(2, 'zero', {z}, 'skip', {s}) as (method, {cols})".format(
        z=", ".join(f"zero_{c}" for c in MEASUREMENTS),
        s=", ".join(f"skip_{c}" for c in MEASUREMENTS),
        cols=", ".join(MEASUREMENTS),
    )
    return one_row.selectExpr(stack)


@dataclass(frozen=True)
class FillValues:
    """Values that replace missing features: the sky mode and zero-counting means."""

    sky: str | None
    means: dict[str, float | None]

    @classmethod
    def compute(cls, kept: DataFrame, mode: DataFrame) -> "FillValues":
        mode_row = mode.first()
        zero = feature_means(kept).where(F.col("method") == "zero").first()
        means = {c: (zero[c] if zero is not None else None) for c in MEASUREMENTS}
        return cls(sky=mode_row["sky"] if mode_row is not None else None, means=means)


def impute_missing_features(kept: DataFrame, fill: FillValues) -> DataFrame:
    """Fill NULL sky with the mode and NULL measurements with their means; keep the label."""
    filled = {
        "sky": F.coalesce(F.col("sky"), F.lit(fill.sky).cast("string")),
        **{c: F.coalesce(F.col(c), F.lit(fill.means[c]).cast("double")) for c in MEASUREMENTS},
    }
    return kept.select(*[filled.get(c, F.col(c)).alias(c) for c in PREPARED_COLUMNS])


def sky_partials(prepared: DataFrame) -> DataFrame:
    """One pass over prepared readings: sums per location, day, sky and ``_kept``.

    Imputing a NULL with a global mean ``m`` and averaging gives
    ``(sum of present values + m * missing) / rows``, so the daily table, the global
    means and the vocabulary can all be derived from this small table, and so can
    the sky-cover counts, which include the rows that are later dropped.

    The earliest row of a group is known by its time and by ``_row``, which orders a
    station's readings of equal times by arrival.  Spark can update both in place, so it
    hashes the readings where a minimum of structs would make it sort them; grouping by
    station too leaves the station's place in that order to the small result.
    """
    per_measure = []
    for c in MEASUREMENTS:
        per_measure += [F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"nn_{c}")]
    places = [c for c in PLACES if c in prepared.columns]
    arrived = F.col("received_at").isNotNull()
    return prepared.groupBy("location", "station_id", *places, "obs_date", "sky", "_kept").agg(
        F.count(F.lit(1)).alias("n_obs"),
        *per_measure,
        F.sum(F.coalesce(F.col("label"), F.lit(0.0))).alias("label_sum"),
        F.count("label").alias("nn_label"),
        F.min(F.when(arrived, F.col("obs_ts"))).alias("first_ts"),
        F.min(F.when(arrived, F.col(ROW))).alias("first_row"),
    ).drop(*PLACES)


def sky_counts_from_partials(per_sky: DataFrame) -> DataFrame:
    """Rows per normalized sky value, NULL included, before sparse rows are dropped."""
    return per_sky.groupBy("sky").agg(F.sum("n_obs").alias("n"))


def daily_partials(per_sky: DataFrame) -> DataFrame:
    """Per location and day, the sums of kept rows that imputation needs.

    Rolls :func:`sky_partials` (a few rows per daily row) up per location and day.
    """
    rolled = []
    for c in MEASUREMENTS:
        rolled += [F.sum(f"sum_{c}").alias(f"sum_{c}"), F.sum(f"nn_{c}").alias(f"nn_{c}")]
    return per_sky.where("_kept").groupBy("location", "obs_date").agg(
        F.sum("n_obs").alias("n_obs"),
        *rolled,
        (F.sum("label_sum") / F.sum("n_obs")).alias("label"),
        F.try_divide(F.sum("label_sum"), F.sum("nn_label")).alias("known_label"),
        F.min_by("sky", F.struct("first_ts", "station_id", "first_row")).alias("first_sky"),
    )


def fill_values_from_partials(partials: DataFrame, mode: DataFrame) -> FillValues:
    """The sky mode and the zero-counting means, from :func:`daily_partials`."""
    total = F.sum("n_obs")
    row = partials.agg(
        *[F.try_divide(F.sum(f"sum_{c}"), total).alias(c) for c in MEASUREMENTS],
        total.alias("rows"),
    ).first()
    means = {c: (row[c] if row is not None and row["rows"] else None) for c in MEASUREMENTS}
    if row is not None and row["rows"]:
        means = {c: (v if v is not None else 0.0) for c, v in means.items()}
    mode_row = mode.first()
    return FillValues(sky=mode_row["sky"] if mode_row is not None else None, means=means)


def daily_from_partials(partials: DataFrame, fill: FillValues, keep: Sequence[str] = ()) -> DataFrame:
    """The imputed daily table: ``location, obs_date, sky, measurements, label, n_obs``.

    ``keep`` names further columns of ``partials``, such as ``known_label``: the mean of
    the labels that exist, where ``label`` counts missing ones as 0.
    """
    cols = []
    for c in MEASUREMENTS:
        missing = F.col("n_obs") - F.col(f"nn_{c}")
        total = F.coalesce(F.col(f"sum_{c}"), F.lit(0.0)) + missing * F.lit(fill.means[c]).cast("double")
        cols.append((total / F.col("n_obs")).alias(c))
    return partials.select(
        "location",
        "obs_date",
        F.coalesce(F.col("first_sky"), F.lit(fill.sky).cast("string")).alias("sky"),
        *cols,
        "label",
        "n_obs",
        *keep,
    )


def imputed_categories(per_sky: DataFrame, fill: FillValues) -> DataFrame:
    """``location, obs_date, sky`` combinations seen in imputed readings, from :func:`sky_partials`.

    A sky value appears when some reading carried it, or, for the mode, when some
    reading had no sky; this feeds :func:`stratocast.operators.features.category_vocabulary`.
    """
    sky = F.coalesce(F.col("sky"), F.lit(fill.sky).cast("string"))
    return per_sky.where("_kept").select("location", "obs_date", sky.alias("sky"))
