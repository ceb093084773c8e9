"""Regression metrics for predicted versus actual closes, overall or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from candlemill.functions.columns import ColumnOrName
from candlemill.functions.statistics import error_metrics


def regression_metrics(
    predictions: DataFrame,
    group_by: Sequence[ColumnOrName] = (),
    actual: str = "close",
    predicted: str = "prediction",
) -> DataFrame:
    """Compute the row count (``scores``), ``rmse``, ``mae`` and ``r2`` in a single pass."""
    actual_value = col(actual).cast("double")
    metrics = error_metrics(actual_value - col(predicted), actual_value)
    return predictions.groupBy(*group_by).agg(count("*").alias("scores"), *metrics)


def compute_rmse(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the root mean squared error of ``prediction`` against ``close``."""
    return regression_metrics(predictions, group_by).select(*group_by, "rmse")


def compute_mae(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean absolute error of ``prediction`` against ``close``."""
    return regression_metrics(predictions, group_by).select(*group_by, "mae")


def compute_r2(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the R-squared of ``prediction`` against ``close``; it can be negative."""
    return regression_metrics(predictions, group_by).select(*group_by, "r2")
