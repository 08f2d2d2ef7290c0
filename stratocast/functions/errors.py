"""Forecast error expressions and their aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratocast.functions.columns import col


def squared_error(actual: str | Column, predicted: str | Column) -> Column:
    return F.pow(col(predicted) - col(actual), 2)


def absolute_error(actual: str | Column, predicted: str | Column) -> Column:
    return F.abs(col(predicted) - col(actual))


def log_defined(actual: str | Column, predicted: str | Column) -> Column:
    """Squared log error is defined only when both values exceed -1."""
    return (col(actual) > -1) & (col(predicted) > -1)


def squared_log_error(actual: str | Column, predicted: str | Column) -> Column:
    """``(ln(p + 1) - ln(a + 1))^2`` where both exceed -1, else NULL."""
    return F.when(
        log_defined(actual, predicted),
        F.pow(F.log1p(col(predicted)) - F.log1p(col(actual)), 2),
    )


def metric_columns(actual: str = "actual", predicted: str = "predicted") -> list[Column]:
    """rmse, mae, rmsle, n and n_log as aggregate expressions over one group."""
    se = squared_error(actual, predicted)
    ae = absolute_error(actual, predicted)
    sle = squared_log_error(actual, predicted)
    n_log = F.count(sle)
    return [
        F.sqrt(F.avg(se)).alias("rmse"),
        F.avg(ae).alias("mae"),
        F.when(n_log > 0, F.sqrt(F.avg(sle))).alias("rmsle"),
        F.count(F.lit(1)).alias("n"),
        n_log.alias("n_log"),
    ]
