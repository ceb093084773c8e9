"""Data quality checks for the bar store: coverage, validity and completeness."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    spark_partition_id,
    substring,
    trim,
    trunc,
    upper,
    when,
    xxhash64,
)

from candlemill.functions.columns import alias_columns
from candlemill.functions.dates import format_date, parse_date
from candlemill.functions.numbers import is_finite, is_positive
from candlemill.operators.bars import history_window, filter_valid_rows
from candlemill.operators.features import WARM_UP_BARS
from candlemill.operators.ingest import join_bars_and_quotes
from candlemill.operators.keyed import (
    get_latest_by_key,
    with_typed_date,
    filter_valid_keys,
)
from candlemill.operators.trading_calendar import TradingCalendar
from candlemill.schemas import BAR_KEY, BAR_VALUES, PRICES

SPIKE_FACTOR = 5.0

# Distinct counts use HyperLogLog sketches with 2^14 registers (about 0.8% standard error).
_HLL_LG_CONFIG_K = 14
_MERGE_BUCKETS_PER_MONTH = 64


def compact_bars(stored_bars: DataFrame) -> DataFrame:
    """Deduplicate to one typed row per bar, with the latest ``bar_id`` and a ``versions`` count."""
    return get_latest_by_key(
        filter_valid_rows(stored_bars),
        BAR_KEY,
        "bar_id",
        totals=[count("*").alias("versions")],
    )


def validate_rows(stored_bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Add ``reason``, the first training data check that each row fails, or null if it is valid.

    The latest versions are joined on the unique ``bar_id`` to avoid skew from heavily duplicated
    keys. That side has nearly as many rows as the input, so it is never broadcast.
    """
    latest_ids = (
        stored_bars.groupBy(*BAR_KEY).agg(F.max("bar_id").alias("bar_id")).hint("merge")
    )
    df = stored_bars.join(
        latest_ids.select("bar_id", lit(True).alias("_wins")), "bar_id", "left"
    )
    df = calendar.with_number(df.withColumn("_day", parse_date("date")), "_day")
    low, high = col("low"), col("high")
    within_range = col("open").between(low, high) & col("close").between(low, high)
    reason = (
        when(col("symbol").isNull(), "no_symbol")
        .when(col("_day").isNull(), "bad_date")
        .when(col("_wins").isNull(), "superseded")
        .when(~reduce(and_, map(is_finite, BAR_VALUES)), "missing_value")
        .when((least(*PRICES) <= 0) | (col("volume") < 0), "bad_sign")
        .when(~within_range, "outside_range")
        .when(col("session_number").isNull(), "market_closed")
    )
    return df.select(*stored_bars.columns, reason.alias("reason"))


def compute_split_coverage(stored_bars: DataFrame, cutoff: date) -> DataFrame:
    """Count each symbol's rows by category: bad date, superseded, warm-up, training or test."""
    bar_date = col("date")
    typed_bars = with_typed_date(stored_bars.where(col("symbol").isNotNull()))
    symbol_counts = (
        typed_bars.groupBy(*BAR_KEY)
        .count()
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("raw_rows"),
            F.sum(when(bar_date.isNull(), col("count")).otherwise(0)).alias(
                "bad_date_rows"
            ),
            count(bar_date).alias("bars"),
            count_if(bar_date <= cutoff).alias("early_bars"),
        )
    )
    bar_count = col("bars")
    warm_up_count = least(bar_count, lit(WARM_UP_BARS))
    train_count = greatest(col("early_bars") - WARM_UP_BARS, lit(0))
    return symbol_counts.select(
        "symbol",
        "raw_rows",
        "bad_date_rows",
        (col("raw_rows") - col("bad_date_rows") - bar_count).alias("superseded_rows"),
        warm_up_count.alias("warm_up_rows"),
        train_count.alias("train_rows"),
        (bar_count - warm_up_count - train_count).alias("test_rows"),
    )


def reconcile_bars_with_quotes(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count unmatched, equal and differing bars per symbol, with the maximum close difference."""
    stored, quoted = col("stored"), col("quoted")
    both_finite = is_finite(stored["close"]) & is_finite(quoted["close"])
    metrics = {
        "only_stored": count_if(quoted.isNull()),
        "only_quoted": count_if(stored.isNull()),
        "equal_bars": count_if(stored == quoted),
        "different_bars": count_if(stored != quoted),
        "max_close_gap": F.max(
            when(both_finite, F.abs(stored["close"] - quoted["close"]))
        ),
    }
    return (
        join_bars_and_quotes(bars, quotes)
        .groupBy("symbol")
        .agg(*alias_columns(metrics))
    )


def find_session_gaps(stored_bars: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find ranges of missing trading days per symbol, which distort moving averages and lags."""
    session_number = col("session_number")
    bar_keys = filter_valid_keys(stored_bars.select(*BAR_KEY)).distinct()
    sessions = calendar.with_number(bar_keys).where(session_number.isNotNull())
    gaps = sessions.select(
        "symbol",
        (lag(session_number).over(history_window()) + 1).alias("first_number"),
        (session_number - 1).alias("last_number"),
    ).where(col("first_number") <= col("last_number"))
    gaps = calendar.with_date(gaps, "first_number", "first_missing")
    gaps = calendar.with_date(gaps, "last_number", "last_missing")
    gap_length = col("last_number") - col("first_number") + 1
    return gaps.select(
        "symbol", "first_missing", "last_missing", gap_length.alias("sessions")
    )


def find_misspelled_symbols(stored_bars: DataFrame) -> DataFrame:
    """Find symbols that differ only in case or padding from the most common spelling, ``likely``.

    Symbols are matched exactly everywhere, so these rows are missing from the likely symbol's
    history. Ties in row count go to the trimmed, uppercase spelling.
    """
    spellings = (
        stored_bars.where(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(count("*").alias("stored_rows"))
        .withColumn("plain", upper(trim("symbol")))
    )
    candidates = spellings.withColumn("is_plain", col("symbol") == col("plain"))
    canonical = get_latest_by_key(
        candidates, ["plain"], "stored_rows", "is_plain", "symbol"
    ).select(
        "plain", col("symbol").alias("likely"), col("stored_rows").alias("likely_rows")
    )
    return (
        spellings.join(canonical, "plain")
        .where(col("symbol") != col("likely"))
        .drop("plain")
    )


def is_spike(
    close: Column, prev_close: Column, next_close: Column, factor: float = SPIKE_FACTOR
) -> Column:
    """Check whether a close is at least ``factor`` times above or below both adjacent closes."""
    too_high = (close >= prev_close * factor) & (close >= next_close * factor)
    too_low = (close * factor <= prev_close) & (close * factor <= next_close)
    return too_high | too_low


def find_price_spikes(bars: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Find closes that are at least ``factor`` times above or below both adjacent closes.

    Splits and crashes cause lasting price changes; an immediate reversal indicates a data error.
    """
    window, close = history_window(), col("close")
    adjacent_closes = bars.where(is_positive(close)).select(
        *BAR_KEY,
        lag(close).over(window).alias("previous_close"),
        close,
        lead(close).over(window).alias("next_close"),
    )
    return adjacent_closes.where(
        is_spike(close, col("previous_close"), col("next_close"), factor)
    )


def estimate_coverage(stored_bars: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars per month, per year and overall (``all``).

    A single scan builds monthly HyperLogLog sketches, which are unioned into the yearly and
    overall estimates, so no raw rows are shuffled. Sketches are merged in two stages so that no
    single task receives one from every file.
    """
    monthly_sketches = (
        filter_valid_keys(stored_bars)
        .withColumn("merger", spark_partition_id() % _MERGE_BUCKETS_PER_MONTH)
        .groupBy(trunc("date", "month").alias("month"), "merger")
        .agg(
            count("*").alias("stored_rows"),
            hll_sketch_agg(xxhash64("symbol"), _HLL_LG_CONFIG_K).alias("symbols"),
            hll_sketch_agg(xxhash64(*BAR_KEY), _HLL_LG_CONFIG_K).alias("bars"),
        )
    )
    month_start = format_date("month")
    periods = array(
        substring(month_start, 1, 7), substring(month_start, 1, 4), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            _estimate_distinct_count(hll_union_agg("symbols")).alias("symbols"),
            _estimate_distinct_count(hll_union_agg("bars")).alias("bars"),
        )
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself so that the estimate does not depend on input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
