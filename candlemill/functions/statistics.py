"""Aggregate expressions for error metrics and correlations."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    percentile_approx,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from candlemill.functions.columns import ColumnOrName

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def has_multiple_values(value: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct values.

    Variance is unreliable here: floating-point error can make it nonzero for a constant column.
    """
    return F.min(value) < F.max(value)


def rmse(error: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(error))


def r2(error: Column, actual: ColumnOrName) -> Column:
    """Compute R-squared as 1 - MSE / population variance; return null if ``actual`` is constant."""
    return when(
        has_multiple_values(actual), 1 - try_divide(avg(error * error), var_pop(actual))
    )


def error_metrics(error: Column, actual: ColumnOrName) -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``r2`` columns, which Spark computes in a single pass."""
    return [
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        r2(error, actual).alias("r2"),
    ]


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Pearson correlation; return null if either column is constant.

    The built-in ``corr`` fails on a constant column under ANSI mode.
    """
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        has_multiple_values(left) & has_multiple_values(right),
        try_divide(covar_pop(left, right), stddev_product),
    )


def quantiles(value: ColumnOrName, probabilities: Sequence[float]) -> Column:
    """Return approximate quantiles as an array of observed values. Only sketches are shuffled."""
    return percentile_approx(value, list(probabilities), QUANTILE_ACCURACY)
