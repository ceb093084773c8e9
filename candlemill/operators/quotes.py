"""Operators for vendor quotes from the live feed and downloaded history files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from candlemill.functions.dates import timestamp_ntz_literal, is_midnight, parse_date
from candlemill.functions.numbers import parse_decimal, parse_integer
from candlemill.operators.bars import bar_values, rename_columns
from candlemill.operators.hot_keys import (
    HOT_GROUP_ROWS,
    OrderedGroups,
    max_preceding,
    min_following,
    sum_preceding,
)
from candlemill.operators.keyed import get_latest_by_key, get_earliest_by_key
from candlemill.schemas import BAR_KEY, BAR_VALUES, PRICES

# Columns of a downloaded history file, in header order.
DOWNLOAD_FIELDS = ("Date", "Open", "High", "Low", "Close", "Adj Close", "Volume")


def normalize_quotes(feed: DataFrame, symbol: str | None = None) -> DataFrame:
    """Map feed rows to the bar schema, dropping those with a null symbol or timestamp.

    ``is_final`` distinguishes a completed bar from an intraday snapshot. Pass ``symbol`` for a
    single-symbol feed that has no symbol column.
    """
    if symbol is not None:
        feed = feed.withColumn("symbol", lit(symbol))
    return feed.where(col("symbol").isNotNull() & col("quoted_at").isNotNull()).select(
        "symbol",
        col("quoted_at").cast("date").alias("date"),
        "quote_id",
        *BAR_VALUES,
        is_midnight("quoted_at").alias("is_final"),
        "fetched_at",
    )


def get_current_quotes(feed: DataFrame) -> DataFrame:
    """Return the latest quote received for each symbol and date."""
    return get_latest_by_key(normalize_quotes(feed), BAR_KEY, "quote_id")


def get_first_quotes(feed: DataFrame) -> DataFrame:
    """Return the first quote received for each symbol and date."""
    return get_earliest_by_key(normalize_quotes(feed), BAR_KEY, "quote_id")


def quote_revisions(feed: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Build the SCD Type 2 history of each bar, with ``valid_from`` and ``valid_to`` timestamps.

    A new version starts whenever a quote's values differ from the previously fetched quote. The
    current version has a null ``valid_to``.
    """
    order_by = ("fetched_at", "quote_id")
    quotes = normalize_quotes(feed).select(*BAR_KEY, *order_by, *BAR_VALUES).distinct()
    versions = (
        OrderedGroups.of(quotes, BAR_KEY, order_by, hot_rows)
        .with_running(
            previous=max_preceding(struct(*order_by, bar_values().alias("values")))
        )
        .where(~bar_values().eqNullSafe(col("previous.values")))
        .with_running(
            earlier=sum_preceding(lit(1)), valid_to=min_following(col("fetched_at"))
        )
    )
    return versions.rows.select(
        *BAR_KEY,
        (zeroifnull("earlier") + 1).cast("int").alias("version"),
        *BAR_VALUES,
        col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def get_quotes_as_of(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time view of ``get_current_quotes``, using quotes fetched by ``as_of``.

    ``revised`` flags quotes whose values differ from the latest version in the feed.
    """
    version = struct("quote_id", bar_values().alias("values"))
    was_fetched = col("fetched_at") <= timestamp_ntz_literal(as_of)
    bars = (
        normalize_quotes(feed)
        .groupBy(*BAR_KEY)
        .agg(
            F.max(when(was_fetched, version)).alias("then"), F.max(version).alias("now")
        )
    )
    is_revised = (col("then.values") != col("now.values")).alias("revised")
    snapshot = bars.where(isnotnull("then"))
    return snapshot.select(*BAR_KEY, "then.quote_id", "then.values.*", is_revised)


def download_lines(files: DataFrame) -> DataFrame:
    """Split downloaded history files into one row per line, with a string column per field.

    Headers and empty lines are skipped. ``reason`` is the rejection reason, or null if valid.
    """
    lines = files.select(
        "file_id",
        "symbol",
        "fetched_at",
        posexplode(split("body", r"\r?\n")).alias("position", "line"),
    ).where((col("position") > 0) & (col("line") != ""))
    fields = split("line", ",")
    reason = when(size(fields) != len(DOWNLOAD_FIELDS), "field_count").when(
        parse_date(fields[0]).isNull(), "bad_date"
    )
    return lines.select(
        "file_id",
        (col("position") + 1).alias("line_number"),
        "line",
        reason.alias("reason"),
        "symbol",
        "fetched_at",
        *[get(fields, index).alias(name) for index, name in enumerate(DOWNLOAD_FIELDS)],
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid rows from ``download_lines``, with their location and rejection reason."""
    return lines.where(col("reason").isNotNull()).select(
        "file_id", "line_number", "reason", "line"
    )


def extract_downloaded_bars(lines: DataFrame) -> DataFrame:
    """Parse valid ``download_lines`` into bars, keeping the latest file's last line per bar key."""
    parsed = rename_columns(lines.where(col("reason").isNull())).select(
        "symbol",
        col("date").try_cast("date"),
        *[parse_decimal(name).alias(name) for name in PRICES],
        parse_integer("volume").alias("volume"),
        "fetched_at",
        "file_id",
        "line_number",
    )
    return get_latest_by_key(parsed, BAR_KEY, "file_id", "line_number").drop(
        "file_id", "line_number"
    )
