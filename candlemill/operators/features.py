"""Feature engineering: calendar fields, moving averages and lags of the close.

Moving averages and lags are measured in bars, not calendar days, despite the ``_day_`` in the
moving average column names. All of them share a single sort of each symbol's history.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    dense_rank,
    lag,
    least,
    sort_array,
    when,
)

from candlemill.functions.dates import day_of_week, month_of_year
from candlemill.operators.bars import cast_bars, fill_missing, history_window
from candlemill.schemas import BAR_KEY, BAR_VALUES

# Moving average window lengths and lag offsets, in bars.
AVERAGE_LENGTHS = (5, 10, 20)
LAG_OFFSETS = (1, 2, 3, 5, 7, 14)

# The number of initial bars with incomplete lags, and the number of later bars a close affects.
WARM_UP_BARS = max(LAG_OFFSETS)
MAX_LOOKBACK_BARS = max(max(AVERAGE_LENGTHS) - 1, WARM_UP_BARS)


def average_name(length: int) -> str:
    """Return the column name for the moving average over ``length`` bars."""
    return f"{length}_day_moving_avg"


def lag_name(offset: int) -> str:
    """Return the column name for the lag of ``offset`` bars."""
    return f"lag_{offset}"


CALENDAR_FIELDS = ("day_of_week", "month")
AVERAGES = tuple(map(average_name, AVERAGE_LENGTHS))
LAGS = tuple(map(lag_name, LAG_OFFSETS))
MODEL_INPUTS = ("high", "low", "open", "volume", *CALENDAR_FIELDS, *AVERAGES, *LAGS)
FEATURE_COLUMNS = (*BAR_KEY, *BAR_VALUES, *CALENDAR_FIELDS, *AVERAGES, *LAGS)
FEATURE_SCHEMA = ", ".join(
    ["symbol string", "date date"]
    + [f"{name} float" for name in BAR_VALUES]
    + [f"{name} int" for name in CALENDAR_FIELDS]
    + [f"`{name}` double" for name in AVERAGES]
    + [f"{name} float" for name in LAGS]
)


def average_columns(
    close: Column, lengths: Sequence[int] = AVERAGE_LENGTHS
) -> dict[str, Column]:
    """Return trailing averages of ``close``, including the current bar, keyed by feature name."""
    window = history_window()
    return {
        average_name(n): avg(close).over(window.rowsBetween(1 - n, 0)) for n in lengths
    }


def lag_columns(
    close: Column, offsets: Sequence[int] = LAG_OFFSETS
) -> dict[str, Column]:
    """Return lagged values of ``close``, keyed by feature name."""
    window = history_window()
    return {lag_name(offset): lag(close, offset).over(window) for offset in offsets}


def difference_columns(
    close: Column, offsets: Sequence[int] = LAG_OFFSETS
) -> dict[str, Column]:
    """Return ``close`` minus each of its lagged values, keyed by lag feature name."""
    return {
        name: close - lagged for name, lagged in lag_columns(close, offsets).items()
    }


def with_calendar_fields(bars: DataFrame) -> DataFrame:
    """Add ``day_of_week`` (Sunday is 1) and ``month``."""
    return bars.withColumns(
        {"day_of_week": day_of_week("date"), "month": month_of_year("date")}
    )


def with_moving_averages(
    bars: DataFrame, lengths: Sequence[int] = AVERAGE_LENGTHS
) -> DataFrame:
    """Add moving averages of the close up to the current bar. Early bars use a partial window."""
    return bars.withColumns(average_columns(col("close"), lengths))


def with_lag_levels(bars: DataFrame, offsets: Sequence[int] = LAG_OFFSETS) -> DataFrame:
    """Add the lagged close for each offset; null where the history is too short."""
    return bars.withColumns(lag_columns(col("close"), offsets))


def with_lag_differences(
    bars: DataFrame, offsets: Sequence[int] = LAG_OFFSETS
) -> DataFrame:
    """Add the change in close for each offset, using the same column names as the lag levels."""
    return bars.withColumns(difference_columns(col("close"), offsets))


def filter_scoring_period(df: DataFrame, cutoff: date) -> DataFrame:
    """Return rows strictly after the cutoff. Supports file skipping on stored date strings."""
    return df.where(col("date") > cutoff.isoformat())


def time_split(
    df: DataFrame, cutoff: date, on: str = "date"
) -> tuple[DataFrame, DataFrame]:
    """Split into train (on or before the cutoff) and test sets. ``on`` may hold date strings."""
    return df.where(col(on) <= cutoff.isoformat()), df.where(
        col(on) > cutoff.isoformat()
    )


def split_name(cutoff: date) -> Column:
    """Return a ``split`` column: ``train`` on or before the cutoff, otherwise ``test``."""
    return when(col("date") <= cutoff, "train").otherwise("test").alias("split")


def build_training_features(
    bars: DataFrame,
    lengths: Sequence[int] = AVERAGE_LENGTHS,
    offsets: Sequence[int] = LAG_OFFSETS,
    fill: float = 0,
) -> DataFrame:
    """Build training features from bars that are unique per symbol and date.

    Values are cast to float32 and imputed with ``fill`` before averages and lags are computed.
    """
    cleaned_df = with_calendar_fields(fill_missing(cast_bars(bars), value=fill))
    return with_lag_levels(with_moving_averages(cleaned_df, lengths), offsets)


def drop_warm_up_rows(features: DataFrame) -> DataFrame:
    """Drop each symbol's initial rows, whose lag features are incomplete."""
    return features.where(col(lag_name(WARM_UP_BARS)).isNotNull())


def serving_features(bars: DataFrame, cutoff: date) -> DataFrame:
    """Build features from bars after the cutoff only, with no imputation and differences as lags.

    These need no earlier history but differ from the training features;
    ``feature_checks.compute_train_serve_skew`` measures the skew.
    """
    recent_bars = with_calendar_fields(cast_bars(filter_scoring_period(bars, cutoff)))
    return with_lag_differences(with_moving_averages(recent_bars))


def get_history_with_lookback(bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each changed symbol's bars from its first change onward, plus the lookback bars.

    Older bars are dropped map-side, so the shuffle is about the size of the changes regardless of
    history length. All versions of a bar still go through the symbol's task; if there can be many
    duplicates, filter by ``get_lookback_start_dates`` instead.
    """
    bar_date = col("date")
    first_change = col("_first_change")
    first_changes = changes.groupBy("symbol").agg(
        F.min(bar_date).alias("_first_change")
    )
    # Bars from the first change onward share one rank, so one pass selects them and the lookback.
    window = Window.partitionBy("symbol").orderBy(least(bar_date, first_change).desc())
    ranked_df = bars.join(first_changes, "symbol").withColumn(
        "_rank", dense_rank().over(window)
    )
    return ranked_df.where(col("_rank") <= MAX_LOOKBACK_BARS + 1).drop(
        "_rank", "_first_change"
    )


def get_lookback_start_dates(bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``start`` date of ``get_history_with_lookback`` for each changed symbol with bars.

    Dates are deduplicated map-side, so this scales to any number of versions per bar.
    """
    first_changes = changes.groupBy("symbol").agg(F.min("date").alias("first_change"))
    dates_df = bars.groupBy("symbol").agg(collect_set("date").alias("dates"))
    prior_dates = sort_array(
        F.filter("dates", lambda d: d < col("first_change")), asc=False
    )
    start = coalesce(
        array_min(F.slice(prior_dates, 1, MAX_LOOKBACK_BARS)), "first_change"
    )
    return first_changes.join(dates_df, "symbol").select("symbol", start.alias("start"))


def recompute_affected_features(bars: DataFrame, is_changed: Column) -> DataFrame:
    """Recompute training features for changed bars and the later bars that depend on them.

    ``bars`` must contain at least the rows that ``get_history_with_lookback`` returns.
    """
    is_affected = bool_or(is_changed).over(
        history_window().rowsBetween(-MAX_LOOKBACK_BARS, 0)
    )
    features = build_training_features(bars).withColumn("_reached", is_affected)
    return features.where("_reached").drop("_reached")
