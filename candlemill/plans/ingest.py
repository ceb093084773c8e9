"""Queries that ingest bars into the store."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from candlemill.jobs import ingest as jobs
from candlemill.operators import ingest
from candlemill.operators.keyed import with_typed_date
from candlemill.plans.inputs import TODAY, Inputs
from candlemill.schemas import BAR_KEY, BAR_VALUES
from candlemill.sources.bar_store import BarStore
from candlemill.sources.scratch import new_scratch_path

# One run each morning, from three days before TODAY through the day after.
RUN_TIMES = tuple(
    datetime.combine(TODAY + timedelta(days=offset), time(8, 43))
    for offset in range(-3, 2)
)


def initial_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded history files into an empty store, and return its bars."""
    store = BarStore(spark, new_scratch_path(spark, "store"))
    downloads = Inputs(spark, data_dir).table("quote_files")
    jobs.load_history(downloads, store, new_scratch_path(spark, "load-report"))
    return with_typed_date(store.read(missing_ok=True)).select(*BAR_KEY, *BAR_VALUES)


def ingest_plan(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each watchlist symbol's load mode (full, incremental or none) and pending bar count."""
    inputs = Inputs(spark, data_dir)
    watermarks = ingest.get_high_watermarks(
        inputs.table("stored_bars"), inputs.table("watchlist")
    )
    return ingest.build_ingest_plan(watermarks, inputs.quotes(), today)


def incremental_ingest(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Incrementally load the watchlist symbols, and return the rows appended to the store."""
    inputs = Inputs(spark, data_dir)
    appended = jobs.incremental_ingest(
        inputs.table("vendor_quotes"),
        inputs.working_store(),
        inputs.table("watchlist"),
        today,
        new_scratch_path(spark, "load-report"),
    )
    return appended.select(*BAR_KEY, *BAR_VALUES)


def scheduled_daily_ingest(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Run the ingest for each scheduled time, and return the appended bars with their run date."""
    inputs = Inputs(spark, data_dir)
    quotes = inputs.table("vendor_quotes")
    watchlist = inputs.table("watchlist")
    store = inputs.working_store()
    report_dir = new_scratch_path(spark, "load-report")
    for run_time in run_times:
        jobs.scheduled_ingest(quotes, store, watchlist, run_time, report_dir)
    return with_typed_date(store.appended_rows()).select(
        *BAR_KEY, *BAR_VALUES, "run_date"
    )


def backfill_missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing bars from late-arriving quotes, and return them with their delay in days."""
    inputs = Inputs(spark, data_dir)
    appended = jobs.backfill(inputs.table("vendor_quotes"), inputs.working_store())
    days_late = datediff(col("fetched_at").cast("date"), "date")
    return with_typed_date(appended).select(
        *BAR_KEY, *BAR_VALUES, days_late.alias("days_late")
    )


def upsert_corrected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected quotes, and return every bar with its merge action."""
    inputs = Inputs(spark, data_dir)
    return jobs.merge_corrections(
        inputs.table("vendor_quotes"), inputs.working_store()
    ).rows
