"""Model-based close price forecasts."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    element_at,
    get,
    row_number,
)

from candlemill.functions.dates import day_of_week, month_of_year
from candlemill.functions.numbers import round_price
from candlemill.ml.inputs import FEATURES_COL
from candlemill.ml.trees import Model, TreeSettings, fit_gbt, score
from candlemill.operators.bars import history_window
from candlemill.operators.features import (
    AVERAGE_LENGTHS,
    CALENDAR_FIELDS,
    LAG_OFFSETS,
    LAGS,
    with_calendar_fields,
    with_lag_levels,
    lag_name,
)
from candlemill.operators.forecasts import (
    FORECAST_DAYS,
    build_forecast_origins,
    explode_forecast_steps,
    mean_of_last,
)
from candlemill.operators.trading_calendar import TradingCalendar
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize_numeric_parquet

_PRIOR_MEANS = {f"prior_{length}_mean": length for length in AVERAGE_LENGTHS}
_HISTORY_BARS = max(*AVERAGE_LENGTHS, *LAG_OFFSETS)

# Features known before the market opens, so they can also be computed from predicted closes.
PRIOR_INPUTS = (*CALENDAR_FIELDS, *_PRIOR_MEANS, *LAGS)


def forecast_scores(model: Model, df: DataFrame) -> DataFrame:
    """Score all ``build_forecast_inputs`` rows in one batch, rounding to three decimals."""
    return score(model, df).select(
        *BAR_KEY, round_price("prediction").alias("predicted_close")
    )


def build_prior_features(bars_df: DataFrame) -> DataFrame:
    """Return the close and ``PRIOR_INPUTS`` for every bar with a full lookback window."""
    window = history_window()
    means = {
        name: avg("close").over(window.rowsBetween(-length, -1))
        for name, length in _PRIOR_MEANS.items()
    }
    closes_df = with_calendar_fields(bars_df.select(*BAR_KEY, "close"))
    features_df = with_lag_levels(closes_df).withColumns(
        means | {"bar_number": row_number().over(window)}
    )
    return features_df.where(col("bar_number") > _HISTORY_BARS).drop("bar_number")


def fit_recursive_model(
    bars_df: DataFrame, settings: TreeSettings = TreeSettings()
) -> Model:
    """Fit boosted trees on valid bars to predict the close from past closes and calendar fields."""
    return fit_gbt(
        materialize_numeric_parquet(build_prior_features(bars_df), "features"),
        PRIOR_INPUTS,
        settings,
    )


def recursive_forecast(
    model: Model,
    bars_df: DataFrame,
    calendar: TradingCalendar,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast the next trading days, feeding each prediction into later averages and lags.

    Each symbol is a single row whose array of closes grows at every step, so no step shuffles.
    """
    paths_df = build_forecast_origins(bars_df, calendar, _HISTORY_BARS, days)
    for step in range(days):
        # Steps past the end of the calendar use a placeholder date and are never returned.
        features = _build_next_step_features(
            coalesce(get("sessions", step), "origin_date")
        )
        vector = array_to_vector(array(*[features[name] for name in model.inputs]))
        scored_df = model.ensemble.transform(paths_df.withColumn(FEATURES_COL, vector))
        extended_df = scored_df.withColumn(
            "closes", array_append("closes", col("prediction"))
        )
        paths_df = extended_df.drop(FEATURES_COL, "prediction")
    return explode_forecast_steps(paths_df, _HISTORY_BARS)


def _build_next_step_features(target_date: Column) -> dict[str, Column]:
    closes = col("closes")
    return {
        "day_of_week": day_of_week(target_date),
        "month": month_of_year(target_date),
        **{name: mean_of_last(closes, length) for name, length in _PRIOR_MEANS.items()},
        **{lag_name(offset): element_at(closes, -offset) for offset in LAG_OFFSETS},
    }
