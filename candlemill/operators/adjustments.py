"""Adjust prices for corporate actions (splits and payouts) and reconcile actions against prices.

``bars`` must have one row per symbol and date, with a positive close. Bars and actions are unioned
into one timeline per symbol to avoid a range join. Both are deduplicated first, so partition size
is bounded by the number of dates, regardless of how often a notice was resent.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    product,
    try_divide,
    when,
)

from candlemill.functions.numbers import is_positive
from candlemill.operators.bars import history_window
from candlemill.operators.keyed import get_latest_by_key
from candlemill.operators.store_checks import is_spike
from candlemill.schemas import BAR_KEY, PRICES

SPLIT, PAYOUT = "split", "payout"
# A price jump matches a split if their ratios are within this factor of each other.
SPLIT_TOLERANCE_FACTOR = 1.400001


def get_current_actions(notices: DataFrame, as_of_date: date) -> DataFrame:
    """Return the latest notice per action, with an exclusion ``reason`` (null if it applies)."""
    reason = (
        when(isnull("symbol"), "no_symbol")
        .when(isnull("kind") | ~col("kind").isin(SPLIT, PAYOUT), "other_kind")
        .when(isnull("value"), "withdrawn")
        .when(~is_positive("value"), "bad_value")
        .when(isnull("ex_date"), "no_date")
        .when(col("ex_date") > as_of_date, "not_yet_due")
    )
    notices = notices.select("symbol", "ex_date", "kind", "action_id", "value")
    return get_latest_by_key(
        notices, ["symbol", "ex_date", "kind"], "action_id"
    ).withColumn("reason", reason)


def adjust_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust bars for corporate actions, adding ``price_factor`` and ``volume_factor``.

    A split divides earlier prices by its value and multiplies earlier volumes. A payout scales
    earlier prices by ``1 - value / last_close``, unless ``find_ignored_actions`` reports it.
    """
    value = col("value")
    is_split = col("kind") == SPLIT
    factor = when(is_split, 1 / value).when(
        _is_valid_payout(), 1 - value / col("last_close")
    )
    factors_df = _with_last_close(bars, actions).withColumns(
        {
            "price_factor": _product_over_following(factor),
            "volume_factor": _product_over_following(when(is_split, value)),
        }
    )
    return factors_df.where(isnull("kind")).select(
        *BAR_KEY,
        *[(col(name) * col("price_factor")).alias(name) for name in PRICES],
        (col("volume") * col("volume_factor")).alias("volume"),
        "price_factor",
        "volume_factor",
    )


def find_ignored_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return actions flagged by ``get_current_actions`` and payouts with no higher prior close."""
    reason = when(isnull("last_close"), "no_earlier_bar").otherwise("not_below_price")
    invalid_payouts = (
        _with_last_close(bars, actions)
        .where((col("kind") == PAYOUT) & ~_is_valid_payout())
        .withColumns({"ex_date": col("date"), "reason": reason})
    )
    return actions.where(isnotnull("reason")).union(
        invalid_payouts.select(*actions.columns)
    )


def reconcile_splits(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compare the ratio of consecutive closes with the splits recorded between them.

    Closes that are still spikes after split adjustment are treated as data entry errors and dropped
    first. A bar is reported if it has a split or if its price ratio and split ratio do not match.
    """
    events = _build_event_timeline(
        bars.select(*BAR_KEY, "close"), actions.where(col("kind") == SPLIT)
    )
    adjusted_close = col("comparable")
    neighbours = [
        last(adjusted_close, ignorenulls=True).over(window)
        for window in (_preceding_events_window(), _after())
    ]
    events = (
        events.withColumn(
            "comparable", try_divide("close", _product_over_following(col("value")))
        )
        .withColumn("spike", is_spike(adjusted_close, *neighbours))
        .where(~col("spike").eqNullSafe(True))
    )
    intervals = (
        events.withColumn(
            "bars_before", count("close").over(_preceding_events_window())
        )
        .groupBy("symbol", "bars_before")
        .agg(
            F.max("date").alias("date"),
            F.max("close").alias("close"),
            count("value").cast("int").alias("splits"),
            coalesce(product("value"), lit(1.0)).alias("split_ratio"),
        )
        .where(isnotnull("close"))
    )
    ratios_df = intervals.select(
        *BAR_KEY,
        lag("date").over(history_window()).alias("previous_date"),
        (lag("close").over(history_window()) / col("close")).alias("price_ratio"),
        "splits",
        "split_ratio",
    )
    observed = col("price_ratio")
    expected = col("split_ratio")
    ratios_match = (observed <= SPLIT_TOLERANCE_FACTOR * expected) & (
        expected <= SPLIT_TOLERANCE_FACTOR * observed
    )
    has_split = col("splits") > 0
    verdict = when(ratios_match, "confirmed_split").when(has_split, "split_mismatch")
    report_df = ratios_df.where(
        isnotnull("previous_date") & (has_split | ~ratios_match)
    )
    return report_df.withColumn("verdict", verdict.otherwise("unexplained_jump"))


def _build_event_timeline(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Union bars (null ``kind``) with applicable actions, using the ex-date as the event date."""
    valid_actions = actions.where(isnull("reason")).withColumnRenamed("ex_date", "date")
    return bars.unionByName(valid_actions.drop("reason"), allowMissingColumns=True)


def _preceding_events_window() -> WindowSpec:
    """Return a window over a symbol's earlier events. Actions sort before their ex-date's bar."""
    window = Window.partitionBy("symbol").orderBy("date", asc_nulls_last("kind"))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _after() -> WindowSpec:
    """Return a window over a symbol's later events, as an expanding frame to run in linear time."""
    window = Window.partitionBy("symbol").orderBy(
        desc("date"), desc_nulls_first("kind")
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _product_over_following(factor: Column) -> Column:
    return coalesce(product(factor).over(_after()), lit(1.0))


def _with_last_close(bars: DataFrame, actions: DataFrame) -> DataFrame:
    last_close = last("close", ignorenulls=True).over(_preceding_events_window())
    return _build_event_timeline(bars, actions).withColumn("last_close", last_close)


def _is_valid_payout() -> Column:
    return (col("last_close") > col("value")).eqNullSafe(True)
