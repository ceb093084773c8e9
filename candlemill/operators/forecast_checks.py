"""Evaluate logged forecasts for accuracy, stability and input freshness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, max_by, min_by, struct

from candlemill.functions.numbers import is_finite
from candlemill.functions.statistics import mae, quantiles, rmse
from candlemill.operators.hot_keys import HOT_GROUP_ROWS, OrderedGroups, max_preceding
from candlemill.operators.keyed import get_latest_by_key, filter_valid_keys
from candlemill.operators.quotes import normalize_quotes
from candlemill.schemas import BAR_KEY


def horizon() -> Column:
    """Return the forecast horizon: calendar days from the origin date to the target date."""
    return datediff("date", "origin_date").alias("horizon")


def filter_valid_forecasts(log: DataFrame) -> DataFrame:
    """Return the logged forecasts with a symbol, a valid date and a finite prediction."""
    forecasts = log.select(
        "forecast_id", "symbol", "origin_date", "date", "predicted_close"
    )
    return filter_valid_keys(forecasts).where(is_finite("predicted_close"))


def get_current_forecasts(log: DataFrame) -> DataFrame:
    """Return the latest valid forecast per symbol, origin date and target date."""
    return get_latest_by_key(
        filter_valid_forecasts(log), ["symbol", "origin_date", "date"], "forecast_id"
    )


def get_latest_origin_forecasts(log: DataFrame) -> DataFrame:
    """Return each symbol's current forecasts from its latest origin date."""
    origins = (
        filter_valid_forecasts(log)
        .groupBy("symbol")
        .agg(F.max("origin_date").alias("origin_date"))
    )
    return get_current_forecasts(log).join(
        origins, ["symbol", "origin_date"], "left_semi"
    )


def compute_accuracy_by_horizon(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute errors per horizon for current forecasts against valid bars on the target date."""
    error = col("close") - col("predicted_close")
    return (
        forecasts.join(bars, list(BAR_KEY), "left")
        .groupBy(horizon())
        .agg(
            count("*").alias("forecasts"),
            count("close").alias("matched"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
            mae(error / col("close")).alias("mape"),
        )
    )


def estimate_interval_factors(
    forecasts: DataFrame, bars: DataFrame, coverage: float = 0.9
) -> DataFrame:
    """Estimate prediction interval multipliers per horizon from actual-to-predicted ratios."""
    tail_prob = (1 - coverage) / 2
    ratio = col("close") / col("predicted_close")
    factors = quantiles(ratio, [tail_prob, 0.5, 1 - tail_prob])
    return (
        forecasts.join(bars, list(BAR_KEY))
        .where(col("predicted_close") > 0)
        .groupBy(horizon())
        .agg(
            count("*").alias("matched"),
            factors[0].alias("low_factor"),
            factors[1].alias("mid_factor"),
            factors[2].alias("high_factor"),
        )
    )


def instability(log: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Summarize forecast revisions between consecutive requests, per symbol and target date."""
    prediction = col("predicted_close")
    forecasts = filter_valid_forecasts(log).drop("origin_date")
    versions = OrderedGroups.of(
        forecasts, BAR_KEY, ["forecast_id"], hot_rows
    ).with_running(previous=max_preceding(struct("forecast_id", prediction)))
    return versions.rows.groupBy(*BAR_KEY).agg(
        count("*").alias("versions"),
        min_by(prediction, "forecast_id").alias("first_forecast"),
        max_by(prediction, "forecast_id").alias("last_forecast"),
        F.min(prediction).alias("lowest"),
        F.max(prediction).alias("highest"),
        mae(prediction - col("previous.predicted_close")).alias("mean_revision"),
    )


def input_freshness(
    log: DataFrame, feed: DataFrame, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Match each forecast request to the latest-dated quote available when it was issued.

    This as-of join unions requests and quotes into one timeline per symbol and forward-fills the
    latest quote, which avoids joining each request to every earlier quote.
    """
    requests = (
        log.where(col("symbol").isNotNull())
        .select("symbol", col("issued_at").alias("moment"), "origin_date")
        .distinct()
        .withColumn("is_request", lit(True))
    )
    quotes = (
        normalize_quotes(feed)
        .groupBy("symbol", col("fetched_at").alias("moment"))
        .agg(F.max(struct("date", "quote_id", "close")).alias("quote"))
        .withColumn("is_request", lit(False))
    )
    events = requests.unionByName(quotes, allowMissingColumns=True)
    timeline = OrderedGroups.of(events, ["symbol"], ["moment", "is_request"], hot_rows)
    filled_df = timeline.with_running(known=max_preceding(col("quote"))).rows
    return filled_df.where("is_request").select(
        "symbol",
        "origin_date",
        col("moment").alias("issued_at"),
        "known.quote_id",
        col("known.date").alias("quote_date"),
        "known.close",
        datediff("known.date", "origin_date").alias("days_behind"),
    )
