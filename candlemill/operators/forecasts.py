"""Batch forecasting for all symbols: horizon rows, simulated price paths and model features."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    posexplode,
    product,
    sequence,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from candlemill.functions.columns import alias_columns
from candlemill.functions.dates import add_days, day_of_week, iso_weekday, month_of_year
from candlemill.functions.numbers import is_positive, deterministic_uniform
from candlemill.operators.bars import history_window, get_latest_bar
from candlemill.operators.features import AVERAGES, LAGS
from candlemill.operators.keyed import get_top_n_per_group
from candlemill.operators.trading_calendar import TradingCalendar
from candlemill.schemas import BAR_KEY

FORECAST_DAYS = 10
DAILY_VOLATILITY = 0.02
DEFAULT_SEED = 42


def validate_forecast_days(days: int) -> None:
    """Raise ``ValueError`` if the forecast horizon is less than one day."""
    if days < 1:
        raise ValueError(f"A forecast covers at least one day, not {days}")


@dataclass(frozen=True)
class PathSettings:
    """Settings for simulating a forecast's random price path.

    Weekday numbering for future rows starts on Monday. Set ``training_weekdays`` to use the
    numbering that models are trained on, which starts on Sunday.
    """

    days: int = FORECAST_DAYS
    volatility: float = DAILY_VOLATILITY
    seed: int = DEFAULT_SEED
    training_weekdays: bool = False

    def __post_init__(self) -> None:
        validate_forecast_days(self.days)
        if not 0 <= self.volatility < 1:
            raise ValueError(
                f"Volatility is at least 0 and below 1, not {self.volatility}"
            )


def get_starting_bars(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with a positive close, used to start its price path."""
    return get_latest_bar(
        bars.where(is_positive("close")).select(*BAR_KEY, "close", "volume")
    )


def get_last_bars_with_price(history: DataFrame) -> DataFrame:
    """Return each symbol's latest date, with its latest positive close and that bar's volume.

    Symbols with no positive close fall back to the close and volume of their latest bar.
    """
    start = F.max(
        struct(is_positive("close").alias("priced"), "date", "close", "volume")
    )
    latest_df = history.groupBy("symbol").agg(
        F.max("date").alias("date"), start.alias("start")
    )
    return latest_df.select(*BAR_KEY, "start.close", "start.volume")


def expand_forecast_horizon(
    start_bars: DataFrame, days: int = FORECAST_DAYS
) -> DataFrame:
    """Explode each starting bar into one row per ``step``, dated ``step`` calendar days later."""
    validate_forecast_days(days)
    steps = start_bars.withColumn("step", explode(sequence(lit(1), lit(days))))
    return steps.withColumn("date", add_days("date", "step"))


def simulate_price_path(
    horizon_df: DataFrame,
    volatility: float = DAILY_VOLATILITY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Simulate the close as a random walk with uniform factors within ``volatility`` of 1.

    Each factor is deterministic given the seed, symbol and step.
    """
    factor = 1 + volatility * (2 * deterministic_uniform(seed, "step", "symbol") - 1)
    return horizon_df.withColumn(
        "close", col("close") * product(factor).over(history_window())
    )


def build_forecast_features(
    price_path: DataFrame,
    volatility: float = DAILY_VOLATILITY,
    training_weekdays: bool = False,
) -> DataFrame:
    """Build model features for future dates from a simulated price path.

    The simulated close is used for the open, moving averages and lags. The high and low come from
    the volatility band, and the volume is carried forward from the starting bar.
    """
    close = col("close")
    weekday_func = day_of_week if training_weekdays else iso_weekday
    feature_cols = {
        "open": close,
        "high": close * (1 + volatility),
        "low": close * (1 - volatility),
        "close": close,
        "volume": zeroifnull("volume").cast("double"),
        "day_of_week": weekday_func("date"),
        "month": month_of_year("date"),
        **dict.fromkeys((*AVERAGES, *LAGS), close),
    }
    return price_path.select("symbol", "step", "date", *alias_columns(feature_cols))


def build_forecast_inputs(
    start_bars: DataFrame, settings: PathSettings = PathSettings()
) -> DataFrame:
    """Build model features along a reproducible price path from each symbol's starting bar."""
    horizon_df = expand_forecast_horizon(
        start_bars.select(*BAR_KEY, "close", "volume"), settings.days
    )
    price_path = simulate_price_path(horizon_df, settings.volatility, settings.seed)
    return build_forecast_features(
        price_path, settings.volatility, settings.training_weekdays
    )


def build_forecast_origins(
    bars: DataFrame, calendar: TradingCalendar, lookback: int, days: int
) -> DataFrame:
    """Build a recursive forecast's initial state for each symbol with at least ``lookback`` bars.

    ``closes`` holds the latest closes, oldest first, and ``sessions`` the trading days to forecast.
    """
    validate_forecast_days(days)
    recent_bars = get_top_n_per_group(
        bars.select(*BAR_KEY, "close"), ["symbol"], [desc("date")], lookback
    )
    origins = recent_bars.groupBy("symbol").agg(
        F.max("date").alias("origin_date"),
        sort_array(collect_list(struct("date", "close")))["close"].alias("closes"),
    )
    complete_origins = origins.where(size("closes") == lookback)
    return calendar.following_sessions(complete_origins, "origin_date", days)


def explode_forecast_steps(price_paths: DataFrame, lookback: int) -> DataFrame:
    """Explode the forecasts appended to each origin's ``lookback`` closes, one row per session."""
    forecasts = F.slice("closes", lookback + 1, size("sessions"))
    steps = price_paths.select(
        "*", posexplode(forecasts).alias("place", "predicted_close")
    )
    return steps.select(
        "symbol",
        (col("place") + 1).alias("step"),
        "origin_date",
        get("sessions", "place").alias("date"),
        "predicted_close",
    )


def mean_of_last(values: Column, n: int) -> Column:
    """Return the mean of the last ``n`` elements of an array."""
    return aggregate(F.slice(values, -n, n), lit(0.0), lambda acc, x: acc + x) / n


def recursive_average_forecast(
    bars: DataFrame,
    calendar: TradingCalendar,
    days: int = FORECAST_DAYS,
    lookback: int = 5,
) -> DataFrame:
    """Forecast the next trading days with a recursive moving average baseline."""
    extended_closes = aggregate(
        "sessions",
        col("closes").cast("array<double>"),
        lambda closes, _: array_append(closes, mean_of_last(closes, lookback)),
    )
    origins = build_forecast_origins(bars, calendar, lookback, days)
    return explode_forecast_steps(
        origins.withColumn("closes", extended_closes), lookback
    )


def union_history_and_forecast(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union actual and forecast closes as two labelled series in long format for plotting."""

    def select_series(df: DataFrame, label: str, value_col: str) -> DataFrame:
        value_col = col(value_col).cast("double").alias("value")
        return df.select(*BAR_KEY, lit(label).alias("series"), value_col)

    actuals = select_series(history, "Real Close", "close")
    return actuals.unionByName(
        select_series(forecasts, "Forecasted Close", "predicted_close")
    )
