"""Backtest folds: the days before a year to learn from, and the days of that year to predict.

Every value that is fitted for a fold comes from earlier years alone. All folds derive from
the sums per location, day and sky that one pass over the readings leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.operators.preparation import FillValues, daily_from_partials
from stratocast.operators.readings import MEASUREMENTS


def fold_fill_values(per_sky: DataFrame, years: Sequence[int], missing: str = "zero") -> dict[int, FillValues]:
    """The sky mode and the global means that each year's fold fills gaps with.

    ``missing`` is 'zero' to count missing values as 0 in means, or 'skip' to leave them
    out. A year without earlier kept readings is absent. Readings are summed per year and
    sky once; a fold adds up the sums of all years before it.
    """
    kept = lambda c: F.sum(F.when(F.col("_kept"), F.col(c)))
    sums = [c for m in MEASUREMENTS for c in (f"sum_{m}", f"nn_{m}")]
    yearly = per_sky.groupBy(F.year("obs_date").alias("year"), "sky").agg(
        F.sum("n_obs").alias("n"), kept("n_obs").alias("rows"), *[kept(c).alias(c) for c in sums]
    )
    later = F.filter(F.array(*[F.lit(y) for y in years]), lambda y: y > F.col("year"))
    by_sky = yearly.withColumn("fold_year", F.explode(later)).groupBy("fold_year", "sky").agg(*[F.sum(c).alias(c) for c in ("n", "rows", *sums)])
    mode = F.min(F.when(F.col("sky").isNotNull(), F.struct((-F.col("n")).alias("n"), "sky")))["sky"].alias("mode")
    found = {}
    for row in by_sky.groupBy("fold_year").agg(mode, *[F.sum(c).alias(c) for c in ("rows", *sums)]).collect():
        if row["rows"]:
            counts = {m: row["rows"] if missing == "zero" else row[f"nn_{m}"] for m in MEASUREMENTS}
            means = {m: (row[f"sum_{m}"] or 0.0) / n if n else None for m, n in counts.items()}
            found[row["fold_year"]] = FillValues(row["mode"], means)
    return found


def fold_days(partials: DataFrame, fills: dict[int, FillValues]) -> DataFrame:
    """Daily rows of every fold with ``fold_year``, ``training`` and ``known_label``.

    Days before the fold's year are for training, those of the year for testing; both
    are filled with the fold's own values.
    """
    folds = None
    for year, fill in sorted(fills.items()):
        days = daily_from_partials(partials.where(F.year("obs_date") <= year), fill, keep=["known_label"])
        days = days.withColumns({"fold_year": F.lit(year), "training": F.year("obs_date") < year})
        folds = days if folds is None else folds.unionByName(days)
    return folds
