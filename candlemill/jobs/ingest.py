"""Idempotent jobs that add bars to the store. A rerun appends only what is still missing."""

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from candlemill.functions.dates import timestamp_ntz_literal
from candlemill.functions.numbers import is_finite
from candlemill.operators import ingest, quotes
from candlemill.operators.bars import normalize_external_bars, filter_valid_rows
from candlemill.operators.keyed import get_latest_by_key
from candlemill.schemas import BAR_KEY, BAR_VALUES
from candlemill.sources import folders
from candlemill.sources.bar_store import BarStore
from candlemill.sources.files import scan_json, write_json

logger = logging.getLogger(__name__)

# A watchlist table with a ``symbol`` column, or a plain list.
Symbols = DataFrame | list[str]

INSERTED_SCHEMA = "symbol string, inserted bigint"
REJECTED_SCHEMA = "file_id bigint, line_number int, reason string, line string"


class MergeResult(NamedTuple):
    """A store's rows after a merge, each with its ``action``, and the row count per action."""

    rows: DataFrame
    counts: dict[str, int]


def load_history(downloads: DataFrame, store: BarStore, report_dir: str) -> DataFrame:
    """Append the bars from downloaded history files that are not stored yet, and return them.

    Invalid lines are published in ``report_dir`` as ``rejected``, and the number of new rows per
    symbol as ``inserted``.
    """
    lines = quotes.download_lines(downloads)
    write_json(quotes.get_rejected_lines(lines), folders.join(report_dir, "rejected"))
    new_bars = ingest.exclude_stored_quotes(
        quotes.extract_downloaded_bars(lines), store.read(missing_ok=True)
    )
    appended = store.append(new_bars)
    write_json(
        ingest.count_inserted_rows(appended), folders.join(report_dir, "inserted")
    )
    return appended


def import_bars(source_df: DataFrame, store: BarStore) -> DataFrame:
    """Import the bars from an external source that are not stored yet, and return them."""
    bars = normalize_external_bars(source_df).withColumn(
        "fetched_at", lit(None).cast("timestamp_ntz")
    )
    return store.append(ingest.exclude_stored_quotes(bars, store.read(missing_ok=True)))


def incremental_ingest(
    feed: DataFrame,
    store: BarStore,
    symbols: Symbols,
    today: date,
    report_dir: str,
) -> DataFrame:
    """Append each symbol's quotes after its last stored date, and return the appended rows.

    If the store is empty or missing, each symbol's full history is loaded. Use
    ``read_inserted_counts`` to read the report written to ``report_dir``.
    """
    if not isinstance(symbols, DataFrame):
        symbols = store.spark.createDataFrame(
            [[symbol] for symbol in symbols], "symbol string"
        )
    new_quotes = ingest.get_incremental_quotes(feed, store.last_dates(), today)
    new_quotes = new_quotes.join(
        ingest.get_watchlist_symbols(symbols), "symbol", "left_semi"
    )
    if store.has_unfinished_append():
        new_quotes = ingest.exclude_stored_quotes(
            new_quotes, store.read_months_of(new_quotes)
        )
    appended = store.append(new_quotes, today)
    # Advance the high-water marks now, so the next run need not scan the months just written.
    store.last_dates()
    write_json(
        ingest.count_inserted_rows(store.appended_rows(today)),
        get_report_path(report_dir, today),
    )
    return appended


def scheduled_ingest(
    feed: DataFrame,
    store: BarStore,
    symbols: Symbols,
    run_time: datetime,
    report_dir: str,
) -> DataFrame:
    """Run an incremental ingest using only the quotes fetched at or before ``run_time``.

    A delayed or repeated run therefore stores the same data as an on-time run.
    """
    available_quotes = feed.where(col("fetched_at") <= timestamp_ntz_literal(run_time))
    return incremental_ingest(
        available_quotes, store, symbols, run_time.date(), report_dir
    )


def get_report_path(report_dir: str, day: date) -> str:
    """Return the path of a day's ingest report, which the job publishes as its final step."""
    return folders.join(report_dir, f"inserted-{day}")


def read_inserted_counts(spark: SparkSession, report_dir: str, day: date) -> DataFrame:
    """Read the number of rows a day's ingest inserted per symbol, across all attempts."""
    return scan_json(spark, get_report_path(report_dir, day), INSERTED_SCHEMA)


def backfill(feed: DataFrame, store: BarStore) -> DataFrame:
    """Append and return late-arriving quotes that fill gaps before each symbol's last date."""
    stored_bars = store.read_months_of(quotes.normalize_quotes(feed), missing_ok=False)
    late_quotes = ingest.get_backfill_quotes(
        quotes.get_current_quotes(feed), stored_bars, store.last_dates()
    )
    return store.append(late_quotes)


def merge_corrections(feed: DataFrame, store: BarStore) -> MergeResult:
    """Merge every new or changed quote that has a finite close, regardless of its date.

    The latest row for a bar takes precedence, so the merge is append-only. Nothing is rewritten,
    and an interrupted run cannot lose a stored bar.
    """
    last_id = store.last_id()
    priced_quotes = quotes.get_current_quotes(feed).where(is_finite("close"))
    store.append(
        ingest.get_changed_quotes(
            priced_quotes, store.read_months_of(quotes.normalize_quotes(feed))
        )
    )

    stored_bars = filter_valid_rows(store.read(missing_ok=True))
    merged = get_latest_by_key(
        stored_bars, BAR_KEY, "bar_id", totals=[F.min("bar_id").alias("first_id")]
    )
    action = (
        when(col("first_id") > last_id, "inserted")
        .when(col("bar_id") > last_id, "updated")
        .otherwise("kept")
    )
    result_df = merged.select(*BAR_KEY, *BAR_VALUES, action.alias("action"))
    counts = dict.fromkeys(("inserted", "updated", "kept"), 0)
    counts.update(result_df.groupBy("action").count().collect())
    logger.info("Merged quotes into the store: %s", counts)
    return MergeResult(result_df, counts)
