"""Testing models on later days than they were fitted on, and forecasting the next day."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.operators import least_squares as L
from stratocast.operators import model as M
from stratocast.operators.daily import next_day_label
from stratocast.operators.features import category_vocabulary, example_vectors, standardized, unit_length
from stratocast.operators.folds import fold_days, fold_fill_values
from stratocast.operators.preparation import FillValues
from stratocast.operators.readings import MEASUREMENTS
from stratocast.operators.sizing import cut_lineage
from stratocast.plans.common import output_folder
from stratocast.plans.training import BASELINE_ITERATIONS, BASELINE_STEP, TrainingData

FOLD_YEARS = [2013, 2014, 2015, 2016]
COMPARED_YEAR = 2015
REGULARIZATION_STEPS = 100
# Regularisation type and strength, tried without and with an intercept.
REGULARIZATION_GRID = [("none", 0.0), ("l1", 0.01), ("l1", 0.1), ("l2", 0.01), ("l2", 0.1)]
RIDGE_PENALTY = 1.0

PREDICTION_SCHEMA = "fold_year int, location string, obs_date date, actual double, predicted double"


@dataclass
class Backtest:
    """Daily rows and examples of some years' folds, built from one pass over the readings.

    Slots are numbered over all folds together. That gives nothing away, because a category
    without training rows keeps weight 0.
    """

    data: TrainingData
    years: list[int]
    missing: str = "zero"

    @cached_property
    def fills(self) -> dict[int, FillValues]:
        return fold_fill_values(self.data.per_sky, self.years, self.missing)

    @cached_property
    def days(self) -> DataFrame:
        return cut_lineage(fold_days(self.data.partials, self.fills))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return cut_lineage(category_vocabulary(self.days))

    @cached_property
    def sizes(self) -> dict[str, int]:
        return {r["feature"]: r["count"] for r in self.vocabulary.groupBy("feature").count().collect()}

    def examples(self, days: DataFrame, numbers: list[F.Column] | None = None) -> DataFrame:
        """Stored example vectors of daily rows; ``part`` tells the folds apart."""
        part = sum((F.when(F.col("fold_year") == y, i).otherwise(0) for i, y in enumerate(sorted(self.fills))), F.lit(0))
        days = days.withColumn("part", part)
        return cut_lineage(example_vectors(days, self.vocabulary, sum(self.sizes.values()), numbers, ["fold_year", "training", "part"]))

    def sums(self, examples: DataFrame) -> L.Sums:
        return L.example_sums(examples.where("training"), self.sizes.get("location", 0), sum(self.sizes.values()) + 5)


def _backtest(data: TrainingData, years: list[int]) -> DataFrame:
    """(fold_year, location, obs_date, actual, predicted) of every test day by its fold's model."""
    folds = Backtest(data, years)
    if not folds.fills:
        return data.spark.createDataFrame([], PREDICTION_SCHEMA)
    examples, known = folds.examples(folds.days), sorted(folds.fills)
    descent = L.descend(folds.sums(examples), [L.Candidate(BASELINE_STEP, parts=(i,)) for i in range(len(known))], [BASELINE_ITERATIONS])
    weights = descent.weights([(i, BASELINE_ITERATIONS) for i in range(len(known))])
    scored = L.score(examples.where("not training"), weights, [str(y) for y in known], ["fold_year"])
    return scored.where(F.col("candidate").cast("int") == F.col("fold_year")).select("fold_year", "location", "obs_date", "actual", "predicted")


def backtest_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of each year's days by the baseline model fitted on all earlier days.

    Saves them under ``<out>/predictions`` and the errors of each year under
    ``<out>/metrics``. A year without earlier days has no rows.
    """
    out = output_folder(spark, "backtest", out_dir)
    _backtest(TrainingData(spark, data_dir), FOLD_YEARS).write.mode("overwrite").parquet(f"{out}/predictions")
    saved = spark.read.schema(PREDICTION_SCHEMA).parquet(f"{out}/predictions")
    M.regression_metrics(saved, by=["fold_year"]).write.mode("overwrite").parquet(f"{out}/metrics")
    return saved


def sweep_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors on one later year for no, L1 and L2 regularisation, each without and with an intercept."""
    grid = [(kind, strength, intercept) for kind, strength in REGULARIZATION_GRID for intercept in (False, True)]
    table = spark.createDataFrame([(str(i), i, *g) for i, g in enumerate(grid)], "candidate string, position int, reg_type string, reg_param double, intercept boolean")
    folds = Backtest(TrainingData(spark, data_dir), [COMPARED_YEAR])
    if not folds.fills:
        return table.limit(0).selectExpr("reg_type", "reg_param", "intercept", "0D as rmse", "0D as mae", "0D as rmsle", "false as best")
    examples = folds.examples(folds.days)
    candidates = [L.Candidate(BASELINE_STEP, s if kind == "l1" else 0.0, s if kind == "l2" else 0.0, i) for kind, s, i in grid]
    weights = L.descend(folds.sums(examples), candidates, [REGULARIZATION_STEPS]).weights([(k, REGULARIZATION_STEPS) for k in range(len(grid))])
    metrics = M.regression_metrics(L.score(examples.where("not training"), weights, [str(i) for i in range(len(grid))]), by=["candidate"])
    found = cut_lineage(table.join(metrics, "candidate", "left"))
    best = M.best_candidate(found).first()["position"]
    return found.select("reg_type", "reg_param", "intercept", "rmse", "mae", "rmsle", (F.col("position") == best).alias("best"))


def compare_feature_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors on one later year for ways to fill gaps, scale measurements and encode days.

    Every choice is fitted by ridge regression and faces the same test days: those with a
    label, measured against the mean of their labels.
    """
    data, found = TrainingData(spark, data_dir), None
    for missing in ("zero", "skip"):
        folds = Backtest(data, [COMPARED_YEAR], missing)
        if not folds.fills:
            continue
        label = F.when(F.col("training") & F.lit(missing == "zero"), F.col("label")).otherwise(F.col("known_label"))
        days = folds.days.withColumn("label", label).where("label is not null")
        for scaling in ("row", "column"):
            examples = folds.examples(days, unit_length() if scaling == "row" else standardized(days.where("training")))
            sums = folds.sums(examples)
            for day_slots in (True, False):
                weights = L.solve(sums, folds.sizes.get("obs_date", 0), RIDGE_PENALTY, day_slots)
                metrics = M.regression_metrics(L.predict(examples.where("not training"), weights))
                choice = [F.lit(v).alias(n) for n, v in (("missing", missing), ("scaling", scaling), ("day_slots", day_slots))]
                row = metrics.select(*choice, "n", "rmse", "mae", "rmsle")
                found = row if found is None else found.unionByName(row)
    if found is None:
        return spark.createDataFrame([], "missing string, scaling string, day_slots boolean, n bigint, rmse double, mae double, rmsle double")
    return found


def compare_model_families(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Errors on one later year of a constant, the linear model and a random forest.

    The forest sees the measurements, the sky and the day of the year. Its pipeline is
    saved under ``<out>/tree_model``, to be loaded with ``PipelineModel.load``.
    """
    data = TrainingData(spark, data_dir)
    folds = Backtest(data, [COMPARED_YEAR])
    columns = [f"{model}_{error}" for model in ("constant", "linear", "tree") for error in ("rmse", "mae")]
    if not folds.fills:
        return spark.createDataFrame([(0, *[None] * 6)], ", ".join(["n bigint", *(f"{c} double" for c in columns)]))
    days = folds.days.withColumns({"day_of_year": F.dayofyear("obs_date"), "sky": F.coalesce("sky", F.lit(""))})
    training, test = days.where("training"), days.where("not training")
    forest = Pipeline(
        stages=[
            StringIndexer(inputCol="sky", outputCol="sky_code", handleInvalid="keep", stringOrderType="alphabetAsc"),
            VectorAssembler(inputCols=["sky_code", "day_of_year", *MEASUREMENTS], outputCol="features"),
            RandomForestRegressor(labelCol="label", numTrees=20, maxDepth=8, maxBins=64, seed=1),
        ]
    ).fit(training)
    out = output_folder(spark, "model-families", out_dir)
    forest.write().overwrite().save(f"{out}/tree_model")
    constant = training.agg(F.avg("label")).first()[0]
    of_tree = forest.transform(test).select("location", "obs_date", F.col("prediction").alias("tree"))
    both = _backtest(data, [COMPARED_YEAR]).join(of_tree, ["location", "obs_date"]).withColumn("constant", F.lit(constant))
    error = {"constant": F.col("constant"), "linear": F.col("predicted"), "tree": F.col("tree")}
    measures = []
    for model, value in error.items():
        off = value - F.col("actual")
        measures += [F.sqrt(F.avg(off * off)).alias(f"{model}_rmse"), F.avg(F.abs(off)).alias(f"{model}_mae")]
    return both.agg(F.count(F.lit(1)).alias("n"), *measures)


def forecast_next_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each location's mean temperature on the day after its latest data.

    A ridge regression of the next day's temperature on location, sky and standardised
    measurements, without the day itself, so it can look ahead. Its weights are saved under
    ``<out>/weights`` by location and ``<out>/shared_weights`` by slot.
    """
    data = TrainingData(spark, data_dir)
    daily = cut_lineage(data.daily)
    following = next_day_label(daily).select("location", "obs_date", F.col("next_day_temp").alias("next"))
    known = cut_lineage(daily.drop("label").join(following.where("next is not null"), ["location", "obs_date"]).withColumnRenamed("next", "label"))
    numbers, width, locations = standardized(known), data.width - 5, data.sizes.get("location", 0)
    examples = cut_lineage(example_vectors(known, data.vocabulary, width, numbers))
    weights = L.solve(L.example_sums(examples, locations, data.width), data.sizes.get("obs_date", 0), RIDGE_PENALTY, day_weights=False)
    out = output_folder(spark, "next-day-model", out_dir)
    weights.by_location.select("location", F.col("weights")[0].alias("weight")).write.mode("overwrite").parquet(f"{out}/weights")
    weights.table().where(F.col("idx") >= locations).write.mode("overwrite").parquet(f"{out}/shared_weights")
    newest = daily.groupBy("location").agg(F.max_by(F.struct(*[c for c in daily.columns if c != "location"]), "obs_date").alias("day")).select("location", "day.*")
    latest = example_vectors(newest, data.vocabulary, width, numbers, ["temp"])
    return L.predict(latest, weights, ["temp"]).select(
        "location", F.col("obs_date").alias("last_date"), F.date_add("obs_date", 1).alias("forecast_date"), "temp", F.col("predicted").alias("forecast")
    )
