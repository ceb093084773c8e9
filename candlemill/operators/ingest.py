"""Operators that select the quotes to load into the bar store.

``stored_bars`` always holds the store's raw rows; when it is joined to quotes, only the months
covered by those quotes are needed. ``quotes`` and ``bars`` have one row per symbol and date, which
prevents skew in these joins.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, when

from candlemill.functions.dates import add_days
from candlemill.operators.bars import bar_values, get_current_bars, get_latest_date
from candlemill.operators.keyed import get_latest_by_key, filter_valid_keys
from candlemill.operators.quotes import get_current_quotes, normalize_quotes
from candlemill.schemas import BAR_KEY

_MAX_BROADCAST_SYMBOLS = 1_000_000


def get_watchlist_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols in a manually maintained watchlist."""
    return watchlist.where(col("symbol").isNotNull()).select("symbol").distinct()


def get_high_watermarks(stored_bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the latest stored date for each watchlist symbol, or null if it has none."""
    return get_watchlist_symbols(watchlist).join(
        get_latest_date(stored_bars), "symbol", "left"
    )


def filter_new_quotes(
    quotes: DataFrame, watermarks: DataFrame, as_of: date
) -> DataFrame:
    """Return the quotes to append for the symbols in ``watermarks``.

    Symbols with a null watermark get a full load. Those with a watermark before ``as_of`` get only
    the quotes after it. Corrections and gaps before the watermark are not picked up.
    """
    return (
        quotes.join(watermarks, "symbol")
        .where(_should_ingest(as_of))
        .select(*quotes.columns)
    )


def get_incremental_quotes(
    feed: DataFrame, last_dates: DataFrame, as_of: date
) -> DataFrame:
    """Apply the ``filter_new_quotes`` rule to every symbol in a raw feed, using stored watermarks.

    If ``last_dates`` is small enough to broadcast, old quotes are filtered out before the shuffle.
    Otherwise the quotes are deduplicated first to avoid a skewed join.
    """

    def filter_new(quotes: DataFrame, watermarks: DataFrame) -> DataFrame:
        return (
            quotes.join(watermarks, "symbol", "left")
            .where(_should_ingest(as_of))
            .drop("last_date")
        )

    if last_dates.count() > _MAX_BROADCAST_SYMBOLS:
        return filter_new(get_current_quotes(feed), last_dates)
    return get_latest_by_key(
        filter_new(normalize_quotes(feed), broadcast(last_dates)), BAR_KEY, "quote_id"
    )


def _should_ingest(as_of: date) -> Column:
    last_date = col("last_date")
    return last_date.isNull() | ((last_date < as_of) & (col("date") > last_date))


def build_ingest_plan(
    watermarks: DataFrame, quotes: DataFrame, as_of: date
) -> DataFrame:
    """Return the load mode and pending bar count per symbol in ``watermarks``, as of a date."""
    last_date = col("last_date")
    pending_counts = (
        watermarks.join(quotes.select(*BAR_KEY), "symbol", "left")
        .groupBy("symbol", "last_date")
        .agg(count(when(_should_ingest(as_of), col("date"))).alias("pending_bars"))
    )
    mode = (
        when(last_date.isNull(), "full")
        .when(last_date < as_of, "incremental")
        .otherwise("up_to_date")
    )
    return pending_counts.select(
        "symbol",
        "last_date",
        mode.alias("mode"),
        when(last_date < as_of, add_days(last_date, 1)).alias("start_date"),
        "pending_bars",
    )


def count_inserted_rows(appended: DataFrame) -> DataFrame:
    """Count the rows appended per symbol."""
    return appended.groupBy("symbol").agg(count("*").alias("inserted"))


def exclude_stored_quotes(quotes: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return the quotes whose symbol and date are not already in the store.

    An anti join alone would always shuffle the store. Running a semi join first lets Spark
    broadcast a small batch of quotes instead.
    """
    stored_keys = filter_valid_keys(stored_bars.select(*BAR_KEY)).distinct()
    matched_keys = stored_keys.join(quotes, list(BAR_KEY), "left_semi")
    return quotes.join(matched_keys, list(BAR_KEY), "left_anti")


def get_backfill_quotes(
    quotes: DataFrame, stored_bars: DataFrame, last_dates: DataFrame
) -> DataFrame:
    """Return the quotes that are missing from the store and predate their symbol's watermark."""
    missing = exclude_stored_quotes(quotes, stored_bars).join(last_dates, "symbol")
    return missing.where(col("date") < col("last_date")).drop("last_date")


def get_changed_quotes(quotes: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return the quotes that would insert a bar or update any of its OHLCV values."""
    current_bars = get_current_bars(stored_bars).select(
        *BAR_KEY, bar_values().alias("stored")
    )
    joined = quotes.join(current_bars, list(BAR_KEY), "left")
    return joined.where(~bar_values().eqNullSafe(col("stored"))).drop("stored")


def join_bars_and_quotes(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Full outer join on symbol and date into nullable OHLCV structs ``stored`` and ``quoted``."""
    stored = bars.select(*BAR_KEY, bar_values().alias("stored"))
    quoted = quotes.select(*BAR_KEY, bar_values().alias("quoted"))
    return stored.join(quoted, list(BAR_KEY), "full")


def overlay_quotes(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Upsert quotes into bars; ``changed`` flags the bars that are new or have different values."""
    stored, quoted = col("stored"), col("quoted")
    merged = join_bars_and_quotes(bars, quotes).withColumn(
        "values", coalesce(quoted, stored)
    )
    is_changed = ~col("values").eqNullSafe(stored)
    return merged.select(*BAR_KEY, "values.*", is_changed.alias("changed"))
