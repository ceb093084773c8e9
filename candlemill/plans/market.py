"""Market analytics over the stored bars. All queries exclude bars with an invalid close."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import market
from candlemill.operators.forecasts import DAILY_VOLATILITY
from candlemill.plans.inputs import Inputs


def volatility_calibration(
    spark: SparkSession, data_dir: str, band: float = DAILY_VOLATILITY
) -> DataFrame:
    """Count each symbol's daily returns outside the forecast band and compute a calibrated band."""
    return market.calibrate_volatility(Inputs(spark, data_dir).sound_bars(), band)


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a symbol's 5-bar and 20-bar moving averages of the close cross."""
    return market.find_moving_average_crossovers(Inputs(spark, data_dir).sound_bars())


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.get_top_movers(Inputs(spark, data_dir).sound_bars())


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily returns by month and weekday to check the calendar features for signal."""
    return market.compute_calendar_effects(Inputs(spark, data_dir).sound_bars())


def chart_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars for charting long date ranges."""
    return market.resample_bars(Inputs(spark, data_dir).sound_bars())
