"""Queries that generate forecasts and evaluate logged ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.numbers import is_finite
from candlemill.ml.forecasting import fit_recursive_model, recursive_forecast
from candlemill.ml.trees import TreeSettings
from candlemill.operators import forecast_checks, forecasts, trading
from candlemill.operators.bars import sound_bars
from candlemill.operators.forecasts import FORECAST_DAYS, PathSettings
from candlemill.plans.inputs import CUTOFF, Inputs
from candlemill.schemas import BAR_KEY
from candlemill.sources.files import write_parquet
from candlemill.sources.scratch import materialize, new_scratch_path


def forecast_inputs(
    spark: SparkSession, data_dir: str, settings: PathSettings = PathSettings()
) -> DataFrame:
    """Build model inputs for future days using a seeded random walk from each symbol's last close."""
    starting_bars = forecasts.get_starting_bars(Inputs(spark, data_dir).bars())
    return forecasts.build_forecast_inputs(starting_bars, settings)


def recursive_average_forecast(
    spark: SparkSession, data_dir: str, days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast the next trading days with a recursive 5-bar moving average, as a baseline."""
    inputs = Inputs(spark, data_dir)
    return forecasts.recursive_average_forecast(
        inputs.sound_bars(), inputs.calendar(), days
    )


def recursive_model_forecast(
    spark: SparkSession,
    data_dir: str,
    days: int = FORECAST_DAYS,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Write forecasts for the next trading days, feeding each prediction into the next step."""
    inputs = Inputs(spark, data_dir)
    bars = materialize(inputs.sound_bars().select(*BAR_KEY, "close"))
    predictions = recursive_forecast(
        fit_recursive_model(bars, settings), bars, inputs.calendar(), days
    )
    return write_parquet(
        predictions.drop("origin_date"), new_scratch_path(spark, "forecasts")
    )


def history_with_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each symbol's actual post-cutoff closes and latest logged forecast as two series."""
    inputs = Inputs(spark, data_dir)
    history = inputs.bars_after(cutoff).where(is_finite("close"))
    latest_forecasts = forecast_checks.get_latest_origin_forecasts(
        inputs.table("forecast_log")
    )
    return forecasts.union_history_and_forecast(history, latest_forecasts)


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for logged forecasts against actual closes, by horizon in days."""
    inputs = Inputs(spark, data_dir)
    logged = inputs.forecasts()
    return forecast_checks.compute_accuracy_by_horizon(
        logged, sound_bars(inputs.bars_for(logged))
    )


def approx_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate multipliers for a 90% prediction interval from historical forecast errors."""
    inputs = Inputs(spark, data_dir)
    logged = inputs.forecasts()
    return forecast_checks.estimate_interval_factors(
        logged, sound_bars(inputs.bars_for(logged))
    )


def backtest_forecast_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the issued forecasts, reporting returns, drawdown and a buy-all baseline."""
    inputs = Inputs(spark, data_dir)
    forecasts_at_open = trading.get_forecasts_as_of_open(inputs.table("forecast_log"))
    return trading.backtest(
        forecasts_at_open, sound_bars(inputs.bars_for(forecasts_at_open))
    )


def forecast_instability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the forecast for each symbol and date was revised between requests."""
    return forecast_checks.instability(Inputs(spark, data_dir).table("forecast_log"))


def forecast_input_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest quote available as of each forecast request to detect stale forecasts."""
    inputs = Inputs(spark, data_dir)
    return forecast_checks.input_freshness(
        inputs.table("forecast_log"), inputs.table("vendor_quotes")
    )
