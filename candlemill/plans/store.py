"""Maintenance and data quality queries for the bar store."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, lit

from candlemill.jobs import upkeep
from candlemill.operators import bars, quotes, store_checks
from candlemill.plans.inputs import CUTOFF, TODAY, Inputs
from candlemill.schemas import BAR_KEY, BAR_VALUES
from candlemill.sources.scratch import new_scratch_path

PAST_RUN_TIMESTAMP = datetime(2024, 4, 1, 8, 43)


def compact_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store to one typed row per bar, with a count of each bar's stored versions."""
    store = Inputs(spark, data_dir).store()
    return upkeep.compact_store(store, new_scratch_path(spark, "compacted")).bars


def validate_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored rows and return the quarantined ones with their rejection reason."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "validated")
    validation = upkeep.validate_store(inputs.store(), inputs.calendar(), output_dir)
    return validation.quarantined.select("bar_id", *BAR_KEY, "reason")


def latest_bar(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each symbol's latest bar (its forecast origin) and the bar's age in days."""
    latest_df = bars.get_latest_bar(
        bars.filter_valid_rows(Inputs(spark, data_dir).table("stored_bars"))
    )
    return latest_df.select(
        *BAR_KEY, *BAR_VALUES, datediff(lit(today), "date").alias("age_days")
    )


def split_coverage(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Count each symbol's stored rows by category: dropped, superseded, warm-up, train or test."""
    return store_checks.compute_split_coverage(
        Inputs(spark, data_dir).table("stored_bars"), cutoff
    )


def reconcile_store_with_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each symbol's stored bars against the latest vendor quotes."""
    inputs = Inputs(spark, data_dir)
    return store_checks.reconcile_bars_with_quotes(inputs.bars(), inputs.quotes())


def missing_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days missing within each symbol's history."""
    inputs = Inputs(spark, data_dir)
    return store_checks.find_session_gaps(
        inputs.table("stored_bars"), inputs.calendar()
    )


def quote_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quoted bar's versions and validity intervals, so past runs can be reproduced."""
    quotes_df = Inputs(spark, data_dir).table("vendor_quotes")
    return upkeep.record_revisions(quotes_df, new_scratch_path(spark, "revisions"))


def bars_as_known_then(
    spark: SparkSession, data_dir: str, then: datetime = PAST_RUN_TIMESTAMP
) -> DataFrame:
    """Return a point-in-time snapshot of the quoted bars, flagging those revised after ``then``."""
    return quotes.get_quotes_as_of(Inputs(spark, data_dir).table("vendor_quotes"), then)


def misspelled_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored symbols that are likely case or whitespace variants of another symbol."""
    return store_checks.find_misspelled_symbols(
        Inputs(spark, data_dir).table("stored_bars")
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes at least 5x above or below both adjacent ones. Each corrupts 20 feature rows."""
    return store_checks.find_price_spikes(Inputs(spark, data_dir).bars())


def approx_store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the store's distinct symbol and bar counts per month, per year and overall."""
    return store_checks.estimate_coverage(Inputs(spark, data_dir).table("stored_bars"))
