"""Feature diagnostics: train/serve skew, drift, label leakage and imputation impact."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from candlemill.functions.columns import alias_columns, stack_rows
from candlemill.functions.numbers import finite_or, is_finite
from candlemill.functions.statistics import correlation, quantiles
from candlemill.operators.bars import cast_bars, history_window
from candlemill.operators.features import (
    MODEL_INPUTS,
    MAX_LOOKBACK_BARS,
    average_columns,
    difference_columns,
    lag_columns,
    drop_warm_up_rows,
    filter_scoring_period,
)
from candlemill.schemas import BAR_KEY
from candlemill.sources.literals import create_literal_df

# Tolerance beyond the training range before a test value counts as out of range.
_DRIFT_MARGIN = 1e-9


def _add_feature_placeholders(df: DataFrame, features: list[str]) -> DataFrame:
    """Add a placeholder row per feature, so that each is reported even if it has no values."""
    placeholders = create_literal_df(
        df.sparkSession, [[name] for name in features], "feature string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def compute_train_serve_skew(bars: DataFrame, cutoff: date) -> DataFrame:
    """Compare ``serving_features`` with ``build_training_features`` per moving average and lag.

    Masking closes on or before the cutoff reproduces the serving values, so both feature sets are
    computed in one pass over each symbol's history, without a join.
    """
    train_close = finite_or("close", lit(0).cast("float"))
    serve_close = when(col("date") > cutoff, col("close"))
    train_cols = average_columns(train_close) | lag_columns(train_close)
    serve_cols = average_columns(serve_close) | difference_columns(serve_close)
    gaps = {
        name: F.abs(train_cols[name].cast("double") - serve_cols[name])
        for name in train_cols
    }
    gaps_df = filter_scoring_period(
        cast_bars(bars).select("date", *alias_columns(gaps)), cutoff
    )
    long_df = gaps_df.select(
        "date", stack_rows("feature", {name: {"gap": name} for name in gaps})
    )
    gap = when(is_finite("gap"), col("gap"))
    return (
        _add_feature_placeholders(long_df, list(gaps))
        .groupBy("feature")
        .agg(
            count(gap).alias("compared"),
            (count("date") - count(gap)).alias("not_compared"),
            avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
        )
    )


def compute_feature_drift(features: DataFrame, cutoff: date) -> DataFrame:
    """Count the test values outside the training range, per symbol and feature.

    Trees cannot extrapolate, so those rows get the prediction for the nearest training range.
    """
    is_train = col("date") <= cutoff
    by_symbol = Window.partitionBy("symbol")
    agg_funcs = {"train_min": F.min, "train_max": F.max, "train_mean": avg}
    train_stats = {
        f"{stat}_{name}": agg_func(when(is_train, col(name).cast("double"))).over(
            by_symbol
        )
        for name in MODEL_INPUTS
        for stat, agg_func in agg_funcs.items()
    }
    cols_by_feature = {
        name: {"value": col(name).cast("double")}
        | {stat: f"{stat}_{name}" for stat in agg_funcs}
        for name in MODEL_INPUTS
    }
    test_df = drop_warm_up_rows(features).withColumns(train_stats).where(~is_train)
    value = col("value")
    excess = greatest(col("train_min") - value, value - col("train_max"))
    return (
        test_df.select("symbol", stack_rows("feature", cols_by_feature))
        .where(col("train_mean").isNotNull())
        .groupBy("symbol", "feature", *agg_funcs)
        .agg(
            avg(value).alias("test_mean"),
            count("*").alias("test_rows"),
            count_if(excess > _DRIFT_MARGIN).alias("outside_rows"),
        )
    )


def compute_label_correlation(features: DataFrame, cutoff: date) -> DataFrame:
    """Correlate each feature with the same bar's and the next bar's close on the training set.

    Features such as the day's high are only known at the close. A drop from ``same_bar`` to
    ``next_bar`` shows how much of a model's accuracy comes from this leakage.
    """
    window = history_window()
    paired_df = drop_warm_up_rows(features).withColumns(
        {
            "next_close": lead("close").over(window),
            "next_date": lead("date").over(window),
        }
    )
    cols_by_feature = {
        name: {"value": col(name).cast("double")} for name in MODEL_INPUTS
    }
    long_df = paired_df.where(col("next_date") <= cutoff).select(
        "close", "next_close", stack_rows("feature", cols_by_feature)
    )
    return (
        _add_feature_placeholders(long_df, list(MODEL_INPUTS))
        .groupBy("feature")
        .agg(
            count("value").alias("pairs"),
            correlation("value", "close").alias("same_bar"),
            correlation("value", "next_close").alias("next_bar"),
        )
    )


def compute_zero_fill_impact(bars: DataFrame) -> DataFrame:
    """Report the bars whose longest moving average includes a zero-filled close."""
    lookback_window = history_window().rowsBetween(-MAX_LOOKBACK_BARS, 0)
    finite_close = when(is_finite("close"), col("close"))
    flagged_df = cast_bars(bars).select(
        *BAR_KEY,
        finite_close.alias("known"),
        finite_close.isNull().cast("int").alias("missing"),
    )
    filled_lags = sum(map(zeroifnull, lag_columns(col("missing")).values()))
    return flagged_df.select(
        *BAR_KEY,
        F.sum("missing").over(lookback_window).cast("int").alias("missing_closes"),
        avg(zeroifnull("known")).over(lookback_window).alias("filled_avg"),
        avg("known").over(lookback_window).alias("known_avg"),
        filled_lags.alias("filled_lags"),
    ).where(col("missing_closes") > 0)


def estimate_feature_bins(
    features: DataFrame, cutoff: date, num_bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin edges for each feature on the training set."""
    probs = [i / num_bins for i in range(1, num_bins)]
    train_df = drop_warm_up_rows(features).where(col("date") <= cutoff)
    edges_df = train_df.agg(
        *alias_columns(
            {name: quantiles(col(name).cast("double"), probs) for name in MODEL_INPUTS}
        )
    )
    long_df = edges_df.select(
        stack_rows("feature", {name: {"cuts": name} for name in MODEL_INPUTS})
    )
    exploded_df = long_df.select(
        "feature", posexplode("cuts").alias("cut", "threshold")
    )
    return exploded_df.withColumn("cut", col("cut") + 1)
