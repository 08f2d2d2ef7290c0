"""Measuring and choosing models: errors, the holdout split and the best candidate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.functions import metric_columns


def regression_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """rmse, mae, rmsle (over rows where both values exceed -1), n and n_log."""
    if by:
        return predictions.groupBy(*by).agg(*metric_columns("actual", "predicted"))
    return predictions.agg(*metric_columns("actual", "predicted"))


def holdout_split(daily: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``split`` = 'test' for a seeded ``fraction`` of rows, else 'train'.

    The draw takes the first 32 bits of the MD5 of ``seed|location|yyyy-MM-dd`` as a
    uniform number, so it depends only on the seed and the row's location and day:
    the same for every partitioning and every rerun, and reproducible in SQL.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.col("location"), F.date_format("obs_date", "yyyy-MM-dd"))
    draw = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    test = draw.cast("double") < F.lit(fraction * 2.0**32)
    return daily.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))


def best_candidate(metrics: DataFrame, position: str = "position") -> DataFrame:
    """Lexicographic minimum of ``rmse, mae, rmsle`` (NULLs last); earliest ``position`` wins."""
    return metrics.orderBy(
        F.col("rmse").asc_nulls_last(),
        F.col("mae").asc_nulls_last(),
        F.col("rmsle").asc_nulls_last(),
        F.col(position).asc(),
    ).limit(1)
