"""Backtesting of a trading strategy based on issued forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    product,
    when,
    zeroifnull,
)

from candlemill.functions.numbers import is_finite
from candlemill.operators.keyed import get_latest_by_key, filter_valid_keys
from candlemill.schemas import BAR_KEY


def get_forecasts_as_of_open(forecast_log: DataFrame) -> DataFrame:
    """Return the latest finite forecast per symbol and date that was issued before that date."""
    issued_earlier = col("issued_at").cast("date") < col("date")
    eligible = filter_valid_keys(forecast_log).where(
        is_finite("predicted_close") & issued_earlier
    )
    return get_latest_by_key(
        eligible.select(*BAR_KEY, "forecast_id", "predicted_close"),
        BAR_KEY,
        "forecast_id",
    )


def backtest(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Backtest buying at the open and selling at the close when the forecast exceeds the open.

    Expects validated bars. The baseline buys every bar that has a forecast. Positions are equally
    weighted, with no transaction costs. Compounding uses an unpartitioned window, but its input
    is limited to one row per day.
    """
    intraday_return = col("close") / col("open") - 1
    buy_signal = col("predicted_close") > col("open")
    daily_returns = (
        bars.where(col("open").between(col("low"), col("high")))
        .join(forecasts, list(BAR_KEY))
        .groupBy("date")
        .agg(
            count("*").alias("candidates"),
            count_if(buy_signal).alias("bought"),
            zeroifnull(avg(when(buy_signal, intraday_return))).alias("strategy_return"),
            avg(intraday_return).alias("baseline_return"),
        )
    )
    running_window = Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    equity_cols = {
        f"{name}_equity": product(1 + col(f"{name}_return")).over(running_window)
        for name in ("strategy", "baseline")
    }
    peak = greatest(F.max("strategy_equity").over(running_window), lit(1.0))
    return daily_returns.withColumns(equity_cols).withColumn(
        "drawdown", 1 - col("strategy_equity") / peak
    )
