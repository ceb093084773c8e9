"""Reports and accuracy metrics for logged closing price predictions.

``scores`` is always the output of ``get_current_scores``: one row per model, symbol and date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lead,
    row_number,
    signum,
    size,
    sqrt,
    trunc,
    when,
)

from candlemill.functions.columns import stack_rows
from candlemill.functions.dates import format_date
from candlemill.functions.numbers import format_price, is_finite
from candlemill.functions.statistics import error_metrics, quantiles, rmse
from candlemill.operators.bars import history_window
from candlemill.operators.keyed import (
    get_latest_by_key,
    get_top_n_per_group,
    filter_valid_keys,
)
from candlemill.operators.market import TOLERANCE, with_previous_close
from candlemill.operators.metrics import regression_metrics
from candlemill.schemas import BAR_KEY

SCORE_KEY = ("model", *BAR_KEY)


def filter_valid_predictions(score_log: DataFrame) -> DataFrame:
    """Keep logged rows with a non-null symbol, a valid date and a finite prediction."""
    predictions = score_log.select(*SCORE_KEY, "score_id", "close", "prediction")
    return filter_valid_keys(predictions).where(is_finite("prediction"))


def get_current_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest valid prediction with a finite close, per model, symbol and date."""
    return get_latest_by_key(
        filter_valid_predictions(score_log).where(is_finite("close")),
        SCORE_KEY,
        "score_id",
    )


def attach_predictions(bars: DataFrame, scores: DataFrame) -> DataFrame:
    """Join each score's ``model`` and ``predicted_close`` to the matching bar or feature row."""
    predictions = scores.select(*SCORE_KEY, col("prediction").alias("predicted_close"))
    return bars.join(predictions, list(BAR_KEY)).select(
        "model", *bars.columns, "predicted_close"
    )


def build_prediction_report(
    predictions: DataFrame, formatted: bool = True
) -> DataFrame:
    """Build a report of predicted and actual closes, as formatted strings or typed values."""
    date_col = col("date")
    predicted = col("prediction")
    actual = col("close")
    if formatted:
        date_col = format_date(date_col)
        predicted = format_price(predicted)
        actual = format_price(actual)
    return predictions.select(
        *[name for name in ("model", "symbol") if name in predictions.columns],
        date_col.alias("date"),
        predicted.alias("predicted_close"),
        actual.alias("real_close"),
    )


def compute_monthly_metrics(scores: DataFrame) -> DataFrame:
    """Compute metrics per model, symbol and month. High-priced symbols dominate pooled metrics."""
    month_start = trunc("date", "month").alias("month_start")
    return regression_metrics(scores, ["model", "symbol", month_start])


def compute_rolling_error(scores: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each score's error, plus MAE and RMSE over a trailing window per model and symbol."""
    error = col("close") - col("prediction")
    window = history_window("model").rowsBetween(1 - window_size, 0)
    return scores.select(
        *SCORE_KEY,
        error.alias("error"),
        count("*").over(window).cast("int").alias("recent_scores"),
        avg(F.abs(error)).over(window).alias("recent_mae"),
        sqrt(avg(error * error).over(window)).alias("recent_rmse"),
    )


def with_relative_error(scores: DataFrame) -> DataFrame:
    """Add the absolute error as a fraction of the close, dropping non-positive closes."""
    close = col("close")
    relative_error = F.abs(col("prediction") - close) / close
    return scores.where(close > 0).withColumn("relative_error", relative_error)


def get_worst_predictions(scores: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` largest relative errors per model and date; ties sort by ascending symbol."""
    order_by = [desc("relative_error"), asc("symbol")]
    worst = get_top_n_per_group(
        with_relative_error(scores), ["model", "date"], order_by, n
    )
    return worst.select(
        "model", "date", "place", "symbol", "close", "prediction", "relative_error"
    )


def estimate_error_quantiles(
    scores: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the relative error per model and month."""
    monthly_errors = (
        with_relative_error(scores)
        .groupBy("model", trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("scores"),
            quantiles("relative_error", [pct / 100 for pct in percentiles]).alias(
                "errors"
            ),
        )
    )
    percentile_cols = {
        pct: {"scores": "scores", "relative_error": col("errors")[index]}
        for index, pct in enumerate(percentiles)
    }
    return monthly_errors.select(
        "model", "month_start", stack_rows("percent", percentile_cols)
    )


def select_best_models(scores: DataFrame) -> DataFrame:
    """Select each symbol's lowest-RMSE model, using only the dates scored by all its models.

    A symbol has at most one score per model and date, which bounds its window size. Errors are
    summed in date order, so models with equal predictions tie exactly. Ties are broken by
    ascending model name.
    """
    symbol_window = Window.partitionBy("symbol")
    shared_scores = (
        scores.withColumn("candidates", size(collect_set("model").over(symbol_window)))
        .withColumn("scored_by", count("*").over(Window.partitionBy(*BAR_KEY)))
        .where(col("scored_by") == col("candidates"))
    )
    errors = shared_scores.groupBy("symbol", "candidates", "model").agg(
        count("*").alias("shared_dates"),
        rmse(col("close") - col("prediction")).alias("rmse"),
    )
    rank_window = symbol_window.orderBy("rmse", "model")
    ranked = errors.withColumns(
        {
            "place": row_number().over(rank_window),
            "runner_up_rmse": lead("rmse").over(rank_window),
        }
    )
    return ranked.where(col("place") == 1).select(
        "symbol", "candidates", "shared_dates", "model", "rmse", "runner_up_rmse"
    )


def compute_skill_against_previous_close(
    scores: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compare RMSE per model and symbol with a naive previous-close baseline on validated bars.

    ``direction_hits`` counts the days with a correctly predicted direction (up, down or flat).
    """
    actual = col("close")
    previous = col("previous_close")
    prediction = col("prediction")
    actuals = with_previous_close(bars.select(*BAR_KEY, "close"))
    joined = scores.select(*SCORE_KEY, "prediction").join(actuals, list(BAR_KEY))
    same_direction = signum(prediction - previous) == signum(actual - previous)
    return joined.groupBy("model", "symbol").agg(
        count("*").alias("cases"),
        rmse(actual - prediction).alias("model_rmse"),
        rmse(actual - previous).alias("baseline_rmse"),
        count_if(same_direction).alias("direction_hits"),
    )


def compute_baseline_metrics(
    bars: DataFrame, cutoff: date, lookbacks: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Evaluate moving average forecasts of the next close per symbol, using validated bars.

    All lookbacks share a test set: bars after the cutoff with enough history for the longest one.
    """
    window, close = history_window(), col("close")
    predictions = bars.select(
        *BAR_KEY,
        close,
        row_number().over(window).alias("bar_number"),
        *[
            avg(close).over(window.rowsBetween(-n, -1)).alias(f"guess_{n}")
            for n in lookbacks
        ],
    )
    test_set = predictions.where(
        (col("date") > cutoff) & (col("bar_number") > max(lookbacks))
    )
    residuals = {n: {"miss": close - col(f"guess_{n}")} for n in lookbacks}
    error = when(F.abs("miss") < close * TOLERANCE, 0.0).otherwise(col("miss"))
    return (
        test_set.select("symbol", close, stack_rows("lookback", residuals))
        .groupBy("symbol", "lookback")
        .agg(count("*").alias("test_rows"), *error_metrics(error, close))
    )
