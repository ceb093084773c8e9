"""Price analytics: daily returns, moving average crossovers and bar resampling.

Every operator here expects validated bars, so that closes are positive and finite.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    cume_dist,
    lag,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    trunc,
    when,
)

from candlemill.functions.columns import stack_rows
from candlemill.functions.numbers import is_positive
from candlemill.operators.bars import history_window
from candlemill.operators.features import with_calendar_fields
from candlemill.operators.keyed import get_top_n_per_group
from candlemill.schemas import BAR_KEY

# Relative price differences within this tolerance are treated as floating-point noise.
TOLERANCE = 1e-9


def with_previous_close(bars: DataFrame) -> DataFrame:
    """Add the previous bar's close, regardless of date gaps. Drop each symbol's first bar."""
    bars = bars.withColumn("previous_close", lag("close").over(history_window()))
    return bars.where(col("previous_close").isNotNull())


def daily_moves(bars: DataFrame) -> DataFrame:
    """Compute each bar's close-to-close return as ``move``, alongside its close."""
    daily_return = col("close") / col("previous_close") - 1
    return with_previous_close(bars).select(
        *BAR_KEY, "close", daily_return.alias("move")
    )


def calibrate_volatility(bars: DataFrame, band: float) -> DataFrame:
    """Count each symbol's daily returns outside ``band`` and find the band with 95% coverage."""
    abs_return = F.abs("move")
    coverage = cume_dist().over(Window.partitionBy("symbol").orderBy(abs_return))
    return (
        daily_moves(bars)
        .withColumn("covered", coverage)
        .groupBy("symbol")
        .agg(
            count("*").alias("moves"),
            stddev_samp("move").alias("volatility"),
            count_if(abs_return > band + TOLERANCE).alias("outside_band"),
            F.min(when(col("covered") >= 0.95, abs_return)).alias("band_95"),
        )
    )


def find_moving_average_crossovers(
    bars: DataFrame, short_window: int = 5, long_window: int = 20
) -> DataFrame:
    """Find the dates when the short moving average crosses the long one, ``up`` or ``down``.

    Bars where the averages are equal within tolerance are ignored, so a touch is not a crossover.
    """
    window = history_window()
    moving_averages = bars.select(
        *BAR_KEY,
        "close",
        avg("close").over(window.rowsBetween(1 - short_window, 0)).alias("short_avg"),
        avg("close").over(window.rowsBetween(1 - long_window, 0)).alias("long_avg"),
        row_number().over(window).alias("bar_number"),
    )
    spread = col("short_avg") - col("long_avg")
    threshold = col("long_avg") * TOLERANCE
    candidates = moving_averages.where(
        (col("bar_number") >= long_window) & (F.abs(spread) > threshold)
    )
    return (
        candidates.withColumn("direction", when(spread > 0, "up").otherwise("down"))
        .withColumn("before", lag("direction").over(window))
        .where(col("direction") != col("before"))
        .select(*BAR_KEY, "direction", "close", "short_avg", "long_avg")
    )


def get_top_movers(bars: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` gainers and losers, breaking ties by ascending symbol."""
    daily_return = col("move")
    movers = daily_moves(bars).where(daily_return != 0)
    labeled = movers.withColumn(
        "side", when(daily_return > 0, "gainer").otherwise("loser")
    )
    top = get_top_n_per_group(
        labeled, ["date", "side"], [F.abs(daily_return).desc(), asc("symbol")], n
    )
    return top.select("date", "side", "place", "symbol", "close", "move")


def compute_calendar_effects(bars: DataFrame) -> DataFrame:
    """Aggregate daily returns by month and weekday, across all symbols and years."""
    return (
        with_calendar_fields(daily_moves(bars))
        .groupBy("month", "day_of_week")
        .agg(
            count("*").alias("moves"),
            count_if(col("move") > 0).alias("up_moves"),
            avg("move").alias("mean_move"),
            stddev_samp("move").alias("volatility"),
        )
    )


def resample_bars(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to weeks (starting Monday), months, quarters or years.

    Bars are shuffled by symbol once, before they are replicated for each period type.
    """
    period_starts = {
        period: {"period_start": trunc("date", period)} for period in periods
    }
    volume = col("volume")
    return (
        bars.repartition("symbol")
        .select("*", stack_rows("period", period_starts))
        .groupBy("symbol", "period", "period_start")
        .agg(
            min_by("open", when(is_positive("open"), col("date"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            F.sum(when(volume > 0, volume).otherwise(0)).alias("volume"),
            count("*").cast("int").alias("bars"),
        )
    )
