"""The training job and the model queries built on the daily table.

Readings are read once: located, labelled with the next observation, filtered for
sparse rows and reduced to per-location-day partial sums.  Everything after that -
global means, imputed daily rows, vocabulary, example vectors, the descent - works on
small tables derived from one stored per-location-day-sky table; the example
vectors are stored too, so the many descent passes never replay the readings plan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast import sources
from stratocast.operators import least_squares as L
from stratocast.operators import model as M
from stratocast.operators.daily import (
    daily_temperature_anomalies as _anomalies,
    daily_station_contributions as _contributions,
    daily_temperature_extremes as _extremes,
    monthly_climatology as _climatology,
    next_day_label as _next_day_label,
    rolling_week_temperature as _rolling_week,
)
from stratocast.operators.features import category_vocabulary as _vocabulary
from stratocast.operators.features import example_entries, example_vectors
from stratocast.operators.preparation import (
    WORKING,
    FillValues,
    daily_from_partials,
    daily_partials,
    feature_means as _feature_means,
    fill_values_from_partials,
    impute_missing_features as _impute,
    imputed_categories,
    next_observation_label as _label,
    prepare_readings,
    sky_counts_from_partials,
    sky_cover_counts as _sky_counts,
    sky_cover_mode as _sky_mode,
    sky_partials,
)
from stratocast.operators.sizing import broadcast_if_small, cut_lineage
from stratocast.operators.stations import attach_location, station_map
from stratocast.plans.common import output_folder

BASELINE_ITERATIONS = 10
BASELINE_STEP = 0.1
# Candidate grids of the tuning sweeps.
ITERATION_GRID = [1, 5, 10, 20, 50, 100]
ITERATION_SWEEP_STEP = 0.01
STEP_GRID = [0.01, 0.025, 0.05, 0.1, 0.25, 0.5]
STEP_SWEEP_ITERATIONS = 100
HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 42
TRAIN_PART, TEST_PART = 0, 1


@dataclass
class TrainingData:
    """Lazily built stages of the training job for one folder of tables."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def readings(self) -> DataFrame:
        return sources.readings(self.spark, self.data_dir)

    @cached_property
    def directory(self) -> DataFrame:
        return sources.station_directory(self.spark, self.data_dir)

    @cached_property
    def stations(self) -> DataFrame:
        return station_map(self.directory)

    @cached_property
    def prepared(self) -> DataFrame:
        # Locations join where the labelled readings are, so that they aren't shuffled along.
        return prepare_readings(attach_location(_label(self.readings, keep_places=True), self.directory, self.stations))

    @cached_property
    def kept(self) -> DataFrame:
        return self.prepared.where("_kept").drop(*WORKING)

    @cached_property
    def per_sky(self) -> DataFrame:
        """The one pass over readings: sums per location, day, sky and kept flag."""
        return cut_lineage(sky_partials(self.prepared))

    @cached_property
    def sky_counts(self) -> DataFrame:
        return sky_counts_from_partials(self.per_sky)

    @cached_property
    def sky_mode(self) -> DataFrame:
        return _sky_mode(self.sky_counts)

    @cached_property
    def partials(self) -> DataFrame:
        return cut_lineage(daily_partials(self.per_sky))

    @cached_property
    def fill(self) -> FillValues:
        return fill_values_from_partials(self.partials, self.sky_mode)

    @cached_property
    def daily(self) -> DataFrame:
        return daily_from_partials(self.partials, self.fill)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return cut_lineage(_vocabulary(imputed_categories(self.per_sky, self.fill)))

    @cached_property
    def sizes(self) -> dict[str, int]:
        """Number of values of each feature in the vocabulary."""
        return {r["feature"]: r["count"] for r in self.vocabulary.groupBy("feature").count().collect()}

    @cached_property
    def width(self) -> int:
        return sum(self.sizes.values()) + 5

    @cached_property
    def examples(self) -> DataFrame:
        return cut_lineage(example_vectors(self.daily, self.vocabulary, self.width - 5))

    @cached_property
    def sums(self) -> L.Sums:
        return L.example_sums(self.examples, self.sizes.get("location", 0), self.width)

    @cached_property
    def split_examples(self) -> DataFrame:
        """Examples with ``part``: 0 for the training split, 1 for the test split."""
        split = M.holdout_split(self.examples, HOLDOUT_FRACTION, HOLDOUT_SEED)
        part = F.when(F.col("split") == "test", F.lit(TEST_PART)).otherwise(F.lit(TRAIN_PART))
        return cut_lineage(split.withColumn("part", part).drop("split"))

    @cached_property
    def split_sums(self) -> L.Sums:
        return L.example_sums(self.split_examples, self.sizes.get("location", 0), self.width)

    @cached_property
    def test_examples(self) -> DataFrame:
        return self.split_examples.where(F.col("part") == TEST_PART)

    @cached_property
    def shared_descent(self) -> tuple[L.Descent, list[float]]:
        """Every tuning step size on the training split and on all rows, in one descent.

        Candidates ``0 .. S-1`` fit the training split, ``S .. 2S-1`` all rows, for the
        same S step sizes; weights are kept for every iteration count the jobs need.
        """
        steps = sorted(set(STEP_GRID) | {ITERATION_SWEEP_STEP, BASELINE_STEP})
        counts = sorted(set(ITERATION_GRID) | {STEP_SWEEP_ITERATIONS, BASELINE_ITERATIONS})
        split = [L.Candidate(s, parts=(TRAIN_PART,)) for s in steps]
        whole = [L.Candidate(s, parts=(TRAIN_PART, TEST_PART)) for s in steps]
        return L.descend(self.split_sums, split + whole, counts), steps

    @cached_property
    def baseline(self) -> L.Weights:
        descent = L.descend(self.sums, [L.Candidate(BASELINE_STEP)], [BASELINE_ITERATIONS])
        return descent.weights([(0, BASELINE_ITERATIONS)])


# --- preparation queries -------------------------------------------------------------


def next_observation_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the temperature of its station's next observation that year."""
    readings = sources.readings(spark, data_dir).select("station_id", "obs_ts", "received_at", "temp")
    labelled = _label(readings)
    return labelled.select("station_id", "obs_ts", "received_at", "temp", "label")


def sky_cover_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located readings per normalized sky value, missing included."""
    return _sky_counts(sources.readings(spark, data_dir), sources.station_directory(spark, data_dir))


def sky_cover_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent sky value among located readings."""
    return _sky_mode(sky_cover_counts(spark, data_dir))


def drop_sparse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, located readings with at least four of the nine model fields."""
    return TrainingData(spark, data_dir).kept


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global means of the five measurements, zero-counting and NULL-skipping."""
    return _feature_means(TrainingData(spark, data_dir).kept)


def impute_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept readings with missing sky and measurements filled."""
    data = TrainingData(spark, data_dir)
    data.prepared = cut_lineage(data.prepared)
    return _impute(data.kept, data.fill)


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One imputed training row per location and day."""
    return TrainingData(spark, data_dir).daily


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot numbers of every location, day and sky value."""
    return TrainingData(spark, data_dir).vocabulary


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of every daily row's feature vector, with its label."""
    return example_entries(TrainingData(spark, data_dir).examples)


# --- climate queries over the daily table ----------------------------------------------


def daily_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and mean reported temperature per location and day."""
    return _extremes(sources.readings(spark, data_dir), sources.station_directory(spark, data_dir))


def daily_station_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations and readings behind each location's day."""
    return _contributions(sources.readings(spark, data_dir), sources.station_directory(spark, data_dir))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and dew point per location and calendar month."""
    return _climatology(TrainingData(spark, data_dir).daily)


def daily_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature minus the location's monthly climatology."""
    return _anomalies(TrainingData(spark, data_dir).daily)


def rolling_week_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-calendar-day mean temperature per location."""
    return _rolling_week(TrainingData(spark, data_dir).daily)


def next_day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily row with the next calendar day's temperature of its location."""
    return _next_day_label(TrainingData(spark, data_dir).daily)


# --- model queries ---------------------------------------------------------------------


def train_linear_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the baseline model: ten steps of size 0.1 on all daily examples."""
    data = TrainingData(spark, data_dir)
    return data.baseline.table()


def score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample predictions of the baseline model."""
    data = TrainingData(spark, data_dir)
    return L.predict(data.examples, data.baseline)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """rmse, mae and rmsle of the baseline model, in sample."""
    return M.regression_metrics(score_predictions(spark, data_dir))


def train_baseline_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole training job; saves daily table, vocabulary, weights, predictions, metrics.

    Returns the saved in-sample predictions.
    """
    return save_baseline_model(TrainingData(spark, data_dir), output_folder(spark, "baseline-model", out_dir))


def save_baseline_model(data: TrainingData, out: str) -> DataFrame:
    """Fit the baseline model and write everything that belongs to it; returns the stored predictions."""
    data.daily.write.mode("overwrite").parquet(f"{out}/daily")
    data.vocabulary.write.mode("overwrite").parquet(f"{out}/vocabulary")
    data.baseline.table().write.mode("overwrite").parquet(f"{out}/weights")
    predictions = L.predict(data.examples, data.baseline)
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    saved = data.spark.read.schema(predictions.schema).parquet(f"{out}/predictions")
    M.regression_metrics(saved).write.mode("overwrite").parquet(f"{out}/metrics")
    return saved


def holdout_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reproducible 20 percent test split of the daily rows.

    Writes the split to ``<out>/split`` and the row count of each part to ``<out>/sizes``.
    """
    daily = TrainingData(spark, data_dir).daily
    out = output_folder(spark, "holdout", out_dir)
    split = M.holdout_split(daily, HOLDOUT_FRACTION, HOLDOUT_SEED).select("location", "obs_date", "split")
    split.write.mode("overwrite").parquet(f"{out}/split")
    stored = spark.read.parquet(f"{out}/split")
    stored.groupBy("split").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{out}/sizes")
    return stored


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each part of :func:`holdout_split`, from the report it writes."""
    out = output_folder(spark, "holdout")
    holdout_split(spark, data_dir, out)
    return spark.read.parquet(f"{out}/sizes")


def _metrics_table(
    spark: SparkSession,
    test: DataFrame,
    descent: L.Descent,
    cells: list[tuple[int, int, float, int]],
) -> DataFrame:
    """Holdout metrics for (position, candidate, step, iterations) cells."""
    weights = descent.weights([(k, it) for _, k, _, it in cells])
    names = [str(pos) for pos, _, _, _ in cells]
    metrics = M.regression_metrics(L.score(test, weights, names), by=["candidate"])
    meta = spark.createDataFrame(
        [
            (str(pos), pos, it, float(step), descent.taken[it][k])
            for pos, k, step, it in cells
        ],
        "candidate string, position int, iterations int, step double, steps_taken int",
    )
    return meta.join(metrics, "candidate", "left").drop("candidate")


@dataclass
class Tuning:
    """Both sweeps, the winners, their holdout check and the refitted weights."""

    iteration_sweep: DataFrame
    step_sweep: DataFrame
    best_iterations: int
    best_step: float
    check: DataFrame
    refit: L.Weights
    baseline: L.Weights


def tune(spark: SparkSession, data: TrainingData) -> Tuning:
    """Sweeps, winners and refit from the one shared descent of at most 100 passes.

    The iteration sweep is the prefix of the step-0.01 candidate on the training
    split, the step sweep is every training candidate at 100 iterations, the check
    is the winning step's training candidate at the winning count, and the refit is
    the all-rows candidate of the winning step at the winning count.
    """
    descent, steps = data.shared_descent
    test = data.test_examples
    train_k = {s: i for i, s in enumerate(steps)}
    all_k = {s: len(steps) + i for i, s in enumerate(steps)}
    cells_iter = [(pos, train_k[ITERATION_SWEEP_STEP], ITERATION_SWEEP_STEP, it) for pos, it in enumerate(ITERATION_GRID)]
    cells_step = [(pos, train_k[s], s, STEP_SWEEP_ITERATIONS) for pos, s in enumerate(STEP_GRID)]
    it_table = cut_lineage(_metrics_table(spark, test, descent, cells_iter))
    st_table = cut_lineage(_metrics_table(spark, test, descent, cells_step))
    best_it = int(M.best_candidate(it_table).first()["iterations"])
    best_step = float(M.best_candidate(st_table).first()["step"])
    check = _metrics_table(spark, test, descent, [(0, train_k[best_step], best_step, best_it)])
    return Tuning(
        iteration_sweep=_mark_best(it_table),
        step_sweep=_mark_best(st_table),
        best_iterations=best_it,
        best_step=best_step,
        check=check,
        refit=descent.weights([(all_k[best_step], best_it)]),
        baseline=descent.weights([(all_k[BASELINE_STEP], BASELINE_ITERATIONS)]),
    )


def _mark_best(table: DataFrame) -> DataFrame:
    best = M.best_candidate(table).select(F.col("position").alias("_best"))
    return (
        table.join(F.broadcast(best), F.col("position") == F.col("_best"), "left")
        .withColumn("best", F.col("_best").isNotNull())
        .drop("_best")
        .orderBy("position")
    )


def evaluate_holdout(
    spark: SparkSession,
    data_dir: str,
    iterations: int = BASELINE_ITERATIONS,
    step: float = BASELINE_STEP,
    l1: float = 0.0,
    l2: float = 0.0,
    intercept: bool = False,
) -> DataFrame:
    """Fit on the training split, then rmse, mae and rmsle on the test split."""
    data = TrainingData(spark, data_dir)
    descent = L.descend(data.split_sums, [L.Candidate(step, l1, l2, intercept, (TRAIN_PART,))], [iterations])
    table = _metrics_table(spark, data.test_examples, descent, [(0, 0, step, iterations)])
    n_train = data.split_examples.where(F.col("part") == TRAIN_PART).count()
    return table.select(
        "iterations", "step", "steps_taken", "rmse", "mae", "rmsle", "n", "n_log",
        F.lit(n_train).cast("bigint").alias("n_train"),
    )


def sweep_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics for 1, 5, 10, 20, 50 and 100 iterations at step 0.01."""
    return tune(spark, TrainingData(spark, data_dir)).iteration_sweep


def sweep_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics for six step sizes at 100 iterations."""
    return tune(spark, TrainingData(spark, data_dir)).step_sweep


def tune_and_refit_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pick iterations and step on the holdout, refit on all rows, save tuned predictions."""
    data = TrainingData(spark, data_dir)
    tuning = tune(spark, data)
    out = output_folder(spark, "tuned-model", out_dir)
    predictions = L.predict(data.examples, tuning.refit).select(
        "location",
        "obs_date",
        "actual",
        "predicted",
        F.lit(tuning.best_iterations).alias("iterations"),
        F.lit(tuning.best_step).alias("step"),
    )
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    tuning.refit.table().write.mode("overwrite").parquet(f"{out}/weights")
    return spark.read.parquet(f"{out}/predictions")


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics before tuning (in sample) and after tuning (on the holdout)."""
    data = TrainingData(spark, data_dir)
    tuning = tune(spark, data)
    before = M.regression_metrics(L.predict(data.examples, tuning.baseline)).select(
        F.lit("baseline").alias("model"),
        F.lit("all daily rows, in sample").alias("evaluated_on"),
        F.lit(BASELINE_ITERATIONS).alias("iterations"),
        F.lit(BASELINE_STEP).alias("step"),
        "rmse", "mae", "rmsle", "n", "n_log",
    )
    after = tuning.check.select(
        F.lit("tuned").alias("model"),
        F.lit("holdout test split").alias("evaluated_on"),
        "iterations", "step", "rmse", "mae", "rmsle", "n", "n_log",
    )
    return before.unionByName(after)


def train_converged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values of the ordinary least-squares fit on the same vectors."""
    data = TrainingData(spark, data_dir)
    return L.predict(data.examples, L.solve(data.sums, data.sizes.get("obs_date", 0)))


def predict_unseen_days(spark: SparkSession, data_dir: str, first_unseen: str = "2016-01-01") -> DataFrame:
    """Score days the model never saw.

    Fill values, vocabulary and the baseline model are fitted on readings before
    ``first_unseen``; rows from that day on are scored with an all-zero block for any
    location, day or sky the vocabulary lacks.
    """
    data = TrainingData(spark, data_dir)
    cutoff = F.to_date(F.lit(first_unseen))
    seen_partials = data.partials.where(F.col("obs_date") < cutoff)
    seen_mode = _sky_mode(sky_counts_from_partials(data.per_sky.where(F.col("obs_date") < cutoff)))
    fill = fill_values_from_partials(seen_partials, seen_mode)
    daily = daily_from_partials(data.partials, fill)
    vocab = cut_lineage(_vocabulary(imputed_categories(data.per_sky.where(F.col("obs_date") < cutoff), fill)))
    sizes = {r["feature"]: r["count"] for r in vocab.groupBy("feature").count().collect()}
    width = sum(sizes.values())
    seen = cut_lineage(example_vectors(daily.where(F.col("obs_date") < cutoff), vocab, width))
    unseen = example_vectors(daily.where(F.col("obs_date") >= cutoff), vocab, width)
    sums = L.example_sums(seen, sizes.get("location", 0), width + 5)
    descent = L.descend(sums, [L.Candidate(BASELINE_STEP)], [BASELINE_ITERATIONS])
    known = vocab.select("feature", "value")
    scored = L.predict(unseen, descent.weights([(0, BASELINE_ITERATIONS)]))
    flags = daily.where(F.col("obs_date") >= cutoff).select(
        "location", "obs_date", "sky"
    )
    for f, expr in [
        ("location", F.col("location")),
        ("obs_date", F.date_format("obs_date", "yyyy-MM-dd")),
        ("sky", F.col("sky")),
    ]:
        vals = known.where(F.col("feature") == f).select(F.col("value").alias(f"_k_{f}"))
        flags = flags.join(broadcast_if_small(vals), expr == F.col(f"_k_{f}"), "left").withColumn(
            f"unseen_{f}", F.col(f"_k_{f}").isNull()
        ).drop(f"_k_{f}")
    return scored.join(flags.drop("sky"), ["location", "obs_date"]).select(
        "location", "obs_date", "actual", "predicted",
        F.col("unseen_location"), F.col("unseen_obs_date").alias("unseen_day"), F.col("unseen_sky"),
    )


# --- reference SQL (DuckDB, tables as views under their names) -------------------------

# Located readings, labels, normalized sky, kept rows, statistics, imputed and daily rows.
_PREPARED_CHAIN = r"""
WITH dir AS (
  SELECT usaf || '-' || wban AS station_id,
         CASE WHEN regexp_replace(station_name, '^\s+|\s+$', '', 'g') = '' THEN NULL
              ELSE regexp_split_to_array(regexp_replace(station_name, '^\s+|\s+$', '', 'g'), '\s+')[1]
                   || '-' ||
                   coalesce(regexp_split_to_array(regexp_replace(station_name, '^\s+|\s+$', '', 'g'), '\s+')[2], '')
         END AS location
  FROM station_directory
),
chosen AS (
  SELECT station_id, min(location) AS location FROM dir GROUP BY station_id HAVING min(location) IS NOT NULL
),
labelled AS (
  SELECT r.*, c.location,
         lead(r.temp) OVER (PARTITION BY r.station_id, year(timezone('UTC', r.obs_ts))
                            ORDER BY r.obs_ts, r.received_at) AS label
  FROM readings r JOIN chosen c ON r.station_id = c.station_id
),
prepared AS (
  SELECT station_id, location, obs_ts, received_at, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
         nullif(upper(regexp_replace(sky, '^\s+|\s+$', '', 'g')), '') AS sky,
         wind_dir, wind_speed, pressure, temp, dew_point, label
  FROM labelled
),
kept AS (
  SELECT * FROM prepared
  WHERE (location IS NOT NULL)::INT + (obs_date IS NOT NULL)::INT + (sky IS NOT NULL)::INT
        + (wind_dir IS NOT NULL)::INT + (wind_speed IS NOT NULL)::INT + (pressure IS NOT NULL)::INT
        + (temp IS NOT NULL)::INT + (dew_point IS NOT NULL)::INT + (label IS NOT NULL)::INT >= 4
),
sky_counts AS (SELECT sky, count(*) AS n FROM prepared GROUP BY sky),
sky_mode AS (SELECT sky, n FROM sky_counts WHERE sky IS NOT NULL ORDER BY n DESC, sky ASC LIMIT 1),
zero_means AS (
  SELECT coalesce(sum(wind_dir), 0) / count(*) AS wind_dir, coalesce(sum(wind_speed), 0) / count(*) AS wind_speed,
         coalesce(sum(pressure), 0) / count(*) AS pressure, coalesce(sum(temp), 0) / count(*) AS temp,
         coalesce(sum(dew_point), 0) / count(*) AS dew_point
  FROM kept
),
imputed AS (
  SELECT k.station_id, k.location, k.obs_ts, k.received_at, k.obs_date,
         coalesce(k.sky, (SELECT sky FROM sky_mode)) AS sky,
         coalesce(k.wind_dir, m.wind_dir) AS wind_dir, coalesce(k.wind_speed, m.wind_speed) AS wind_speed,
         coalesce(k.pressure, m.pressure) AS pressure, coalesce(k.temp, m.temp) AS temp,
         coalesce(k.dew_point, m.dew_point) AS dew_point, k.label
  FROM kept k CROSS JOIN zero_means m
),
daily AS (
  SELECT location, obs_date, first(sky ORDER BY obs_ts, station_id, received_at) AS sky,
         avg(wind_dir) AS wind_dir, avg(wind_speed) AS wind_speed, avg(pressure) AS pressure,
         avg(temp) AS temp, avg(dew_point) AS dew_point, avg(coalesce(label, 0)) AS label, count(*) AS n_obs
  FROM imputed GROUP BY location, obs_date
),
vals AS (
  SELECT DISTINCT 'location' AS feature, location AS value FROM imputed
  UNION SELECT DISTINCT 'obs_date', strftime(obs_date, '%Y-%m-%d') FROM imputed
  UNION SELECT DISTINCT 'sky', sky FROM imputed WHERE sky IS NOT NULL
),
numbered AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS idx FROM vals),
sizes AS (
  SELECT count(*) FILTER (WHERE feature = 'location') AS n_loc, count(*) FILTER (WHERE feature = 'obs_date') AS n_day,
         count(*) AS n_all
  FROM numbered
),
vocab AS (
  SELECT feature, value, idx,
         idx + CASE feature WHEN 'location' THEN 0 WHEN 'obs_date' THEN s.n_loc ELSE s.n_loc + s.n_day END AS slot
  FROM numbered CROSS JOIN sizes s
)
"""

NEXT_OBSERVATION_TEMPERATURE_SQL = r"""
SELECT station_id, obs_ts, received_at, temp,
       lead(temp) OVER (PARTITION BY station_id, year(timezone('UTC', obs_ts)) ORDER BY obs_ts, received_at) AS label
FROM readings
"""

SKY_COVER_COUNTS_SQL = _PREPARED_CHAIN + "SELECT sky, n FROM sky_counts"

SKY_COVER_MODE_SQL = _PREPARED_CHAIN + "SELECT sky, n FROM sky_mode"

KEPT_READINGS_SQL = _PREPARED_CHAIN + r"""
SELECT station_id, location, obs_ts, received_at, obs_date, sky, wind_dir, wind_speed, pressure, temp,
       dew_point, label
FROM kept
"""

GLOBAL_FEATURE_MEANS_SQL = _PREPARED_CHAIN + r"""
SELECT 'zero' AS method, * FROM zero_means
UNION ALL
SELECT 'skip', avg(wind_dir), avg(wind_speed), avg(pressure), avg(temp), avg(dew_point) FROM kept
"""

IMPUTED_READINGS_SQL = _PREPARED_CHAIN + "SELECT * FROM imputed"

DAILY_TRAINING_ROWS_SQL = _PREPARED_CHAIN + "SELECT * FROM daily"

CATEGORY_SLOTS_SQL = _PREPARED_CHAIN + "SELECT feature, value, idx, slot FROM vocab"

FEATURE_VECTOR_ENTRIES_SQL = _PREPARED_CHAIN + r"""
, ex AS (
  SELECT *, sqrt(wind_dir * wind_dir + wind_speed * wind_speed + pressure * pressure + temp * temp
                 + dew_point * dew_point) AS norm
  FROM daily
),
entries AS (
  SELECT e.location, e.obs_date, e.label, v.slot AS idx, CAST(1.0 AS DOUBLE) AS value
  FROM ex e JOIN vocab v ON v.feature = 'location' AND v.value = e.location
  UNION ALL
  SELECT e.location, e.obs_date, e.label, v.slot, CAST(1.0 AS DOUBLE)
  FROM ex e JOIN vocab v ON v.feature = 'obs_date' AND v.value = strftime(e.obs_date, '%Y-%m-%d')
  UNION ALL
  SELECT e.location, e.obs_date, e.label, v.slot, CAST(1.0 AS DOUBLE)
  FROM ex e JOIN vocab v ON v.feature = 'sky' AND v.value = e.sky
  UNION ALL
  SELECT location, obs_date, label, s.n_all + k.k,
         CAST(CASE WHEN norm > 0 THEN [wind_dir, wind_speed, pressure, temp, dew_point][k.k + 1] / norm
              ELSE [wind_dir, wind_speed, pressure, temp, dew_point][k.k + 1] END AS DOUBLE)
  FROM ex CROSS JOIN sizes s CROSS JOIN (SELECT unnest(range(5)) AS k) k
)
SELECT location, obs_date, label, CAST(idx AS BIGINT) AS idx, value FROM entries WHERE value <> 0
"""

DAILY_EXTREMES_SQL = _PREPARED_CHAIN + r"""
SELECT c.location, CAST(timezone('UTC', r.obs_ts) AS DATE) AS obs_date, count(r.temp) AS n_temp,
       min(r.temp) AS min_temp, max(r.temp) AS max_temp, avg(r.temp) AS mean_temp
FROM readings r JOIN chosen c ON r.station_id = c.station_id
GROUP BY 1, 2
"""

MONTHLY_CLIMATOLOGY_SQL = _PREPARED_CHAIN + r"""
SELECT location, CAST(month(obs_date) AS INTEGER) AS month_of_year, count(*) AS n_days,
       avg(temp) AS mean_temp, avg(dew_point) AS mean_dew_point
FROM daily GROUP BY 1, 2
"""

DAILY_ANOMALIES_SQL = _PREPARED_CHAIN + r"""
, clim AS (SELECT location, month(obs_date) AS m, avg(temp) AS clim_temp FROM daily GROUP BY 1, 2)
SELECT d.location, d.obs_date, d.temp, c.clim_temp, d.temp - c.clim_temp AS anomaly
FROM daily d JOIN clim c ON d.location = c.location AND month(d.obs_date) = c.m
"""

TRAILING_WEEK_TEMPERATURE_SQL = _PREPARED_CHAIN + r"""
SELECT location, obs_date,
       CAST(count(*) OVER w AS INTEGER) AS days_present, avg(temp) OVER w AS week_temp
FROM daily
WINDOW w AS (PARTITION BY location ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

NEXT_DAY_TEMPERATURE_SQL = _PREPARED_CHAIN + r"""
SELECT d.location, d.obs_date, d.temp, n.temp AS next_day_temp
FROM daily d LEFT JOIN daily n ON n.location = d.location AND n.obs_date = d.obs_date + INTERVAL 1 DAY
"""

STATIONS_PER_LOCATION_DAY_SQL = _PREPARED_CHAIN + r"""
SELECT location, obs_date, count(*) AS n_stations, sum(n) AS n_readings, list_sort(list(station_id)) AS stations
FROM (
  SELECT c.location, CAST(timezone('UTC', r.obs_ts) AS DATE) AS obs_date, r.station_id, count(*) AS n
  FROM readings r JOIN chosen c ON r.station_id = c.station_id GROUP BY 1, 2, 3
) GROUP BY 1, 2
"""


def _descent_sql(iterations: int, step: float, fit_rows: str) -> str:
    """Recursive DuckDB SQL of the descent on the example rows satisfying ``fit_rows``.

    Full-batch steps from zero weights, carried as a list, with the same early stop;
    ``final`` holds the last weights, ``steps`` the number of steps taken and
    ``scored`` every example's actual label and prediction with its ``split``.
    """
    entries = FEATURE_VECTOR_ENTRIES_SQL.rsplit("SELECT location, obs_date, label, CAST(idx AS BIGINT)", 1)[0]
    return (
        entries.replace("WITH dir AS (", "WITH RECURSIVE dir AS (", 1)
        + r"""
, drawn AS (
  SELECT location, obs_date,
         CASE WHEN ('0x' || substr(md5('42|' || location || '|' || strftime(obs_date, '%Y-%m-%d')), 1, 8))::UBIGINT
                   < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS split
  FROM daily
),
ent AS (
  SELECT e.location, e.obs_date, e.label, CAST(e.idx AS BIGINT) AS idx, e.value, d.split
  FROM entries e JOIN drawn d ON d.location = e.location AND d.obs_date = e.obs_date
  WHERE e.value <> 0
),
fit AS (SELECT * FROM ent WHERE """
        + fit_rows
        + r"""),
vecs AS (
  SELECT location, obs_date, any_value(split) AS split, any_value(label) AS label,
         list(idx ORDER BY idx) AS idxs, list(value ORDER BY idx) AS vals
  FROM ent GROUP BY location, obs_date
),
dims AS (SELECT n_all + 5 AS d, (SELECT count(DISTINCT (location, obs_date)) FROM fit) AS n FROM sizes),
gd(t, w, stop) AS (
  SELECT 0, list_transform(range((SELECT d FROM dims)), lambda x: 0.0::DOUBLE), false
  UNION ALL
  SELECT s.t + 1, s.nw,
         s.t + 1 >= 2
         AND sqrt(list_sum(list_transform(range(len(s.nw)), lambda i: (s.nw[i + 1] - s.w[i + 1]) ** 2)))
             < 0.001 * greatest(sqrt(list_sum(list_transform(s.nw, lambda x: x * x))), 1.0)
  FROM (
    SELECT cur.t, cur.w,
           list(cur.w[k.j + 1] - """
        + repr(float(step))
        + r""" / sqrt(cur.t + 1) * coalesce(g.gs, 0.0) / (SELECT n FROM dims) ORDER BY k.j) AS nw
    FROM gd cur
    CROSS JOIN range((SELECT d FROM dims)) k(j)
    LEFT JOIN (
      SELECT e.idx, sum(e.value * r.res) AS gs
      FROM fit e JOIN (
        SELECT x.location, x.obs_date, sum(x.value * prev.w[x.idx + 1]) - any_value(x.label) AS res
        FROM fit x CROSS JOIN gd prev
        GROUP BY x.location, x.obs_date
      ) r ON e.location = r.location AND e.obs_date = r.obs_date
      GROUP BY e.idx
    ) g ON g.idx = k.j
    WHERE cur.t < """
        + str(int(iterations))
        + r""" AND NOT cur.stop
    GROUP BY cur.t, cur.w
  ) s
),
final AS (SELECT w FROM gd ORDER BY t DESC LIMIT 1),
steps AS (SELECT max(t) AS taken FROM gd),
scored AS (
  SELECT v.location, v.obs_date, v.split, v.label AS actual,
         list_sum(list_transform(range(len(v.idxs)), lambda i: v.vals[i + 1] * f.w[v.idxs[i + 1] + 1])) AS predicted
  FROM vecs v CROSS JOIN final f
)
"""
    )


_BASELINE_DESCENT = _descent_sql(10, 0.1, "TRUE")

BASELINE_WEIGHTS_SQL = _BASELINE_DESCENT + """
SELECT CAST(r.i AS BIGINT) AS idx, f.w[r.i + 1] AS weight FROM range((SELECT d FROM dims)) r(i) CROSS JOIN final f
"""

BASELINE_PREDICTIONS_SQL = _BASELINE_DESCENT + "SELECT location, obs_date, actual, predicted FROM scored"

_METRICS = """
SELECT sqrt(avg(pow(predicted - actual, 2))) AS rmse, avg(abs(predicted - actual)) AS mae,
       sqrt(avg(pow(ln(predicted + 1) - ln(actual + 1), 2)) FILTER (WHERE predicted > -1 AND actual > -1)) AS rmsle,
       count(*) AS n, count(*) FILTER (WHERE predicted > -1 AND actual > -1) AS n_log
"""

BASELINE_METRICS_SQL = _BASELINE_DESCENT + _METRICS + "FROM scored"

HOLDOUT_EVALUATION_SQL = (
    _descent_sql(10, 0.1, "split = 'train'")
    + """
SELECT 10 AS iterations, 0.1 AS step, CAST((SELECT taken FROM steps) AS INTEGER) AS steps_taken, m.*,
       (SELECT count(*) FROM vecs WHERE split = 'train') AS n_train
FROM ("""
    + _METRICS
    + """ FROM scored WHERE split = 'test') m
"""
)

HOLDOUT_SPLIT_SQL = _PREPARED_CHAIN + r"""
, drawn AS (
  SELECT location, obs_date,
         ('0x' || substr(md5('42|' || location || '|' || strftime(obs_date, '%Y-%m-%d')), 1, 8))::UBIGINT AS draw
  FROM daily
)
SELECT location, obs_date, CASE WHEN draw < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS split FROM drawn
"""

SPLIT_SIZES_SQL = "SELECT split, count(*) AS n FROM (" + HOLDOUT_SPLIT_SQL + ") GROUP BY split"
