"""Steps that read, write and ingest data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions import dates
from candlemill.jobs import features as feature_jobs
from candlemill.jobs import ingest as ingest_jobs
from candlemill.operators import bars, ingest, quotes
from candlemill.plans.inputs import TODAY, Inputs
from candlemill.plans.scores import attach_predictions
from candlemill.schemas import BAR_KEY, BAR_VALUES
from candlemill.sources import files, tables
from candlemill.sources.bar_store import BarStore
from candlemill.sources.scratch import new_scratch_path
from candlemill.streaming import bars as streamed_bars
from candlemill.streaming.replay import Deliveries


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw stored rows, with the object ID as a string."""
    return (
        Inputs(spark, data_dir)
        .store()
        .read()
        .select("bar_id", "_id.oid", *BAR_KEY, *BAR_VALUES)
    )


def scan_quotes(
    spark: SparkSession, data_dir: str, start: date | None = None
) -> DataFrame:
    """Read the raw vendor feed, optionally from the ``start`` date onward."""
    return tables.scan_quotes(
        spark, tables.table_path(data_dir, "vendor_quotes"), start=start
    )


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize quotes to the bar schema, dropping rows without a symbol or timestamp."""
    return quotes.normalize_quotes(Inputs(spark, data_dir).table("vendor_quotes"))


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's timestamp with its date string in the store's format."""
    feed = Inputs(spark, data_dir).table("vendor_quotes")
    return feed.select(
        "quote_id", "quoted_at", dates.format_date("quoted_at").alias("date")
    )


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored date for each symbol."""
    return bars.get_latest_date(Inputs(spark, data_dir).table("stored_bars"))


def add_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one day to each symbol's latest stored date to get the start date of its next load."""
    return latest_date(spark, data_dir).withColumn(
        "next_date", dates.add_days("last_date", 1)
    )


def new_quotes(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Dry-run the incremental ingest and return the quotes it would append."""
    inputs = Inputs(spark, data_dir)
    watermarks = ingest.get_high_watermarks(
        inputs.table("stored_bars"), inputs.table("watchlist")
    )
    return ingest.filter_new_quotes(inputs.quotes(), watermarks, today).select(
        *BAR_KEY, *BAR_VALUES
    )


def append_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the current vendor quotes to a new store and return the stored rows."""
    store = BarStore(spark, new_scratch_path(spark, "store"))
    return store.append(Inputs(spark, data_dir).quotes()).select(*BAR_KEY, *BAR_VALUES)


def inserted_count(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run the incremental ingest and return the inserted row count per symbol."""
    inputs = Inputs(spark, data_dir)
    report_dir = new_scratch_path(spark, "load-report")
    feed = inputs.table("vendor_quotes")
    watchlist = inputs.table("watchlist")
    ingest_jobs.incremental_ingest(
        feed, inputs.working_store(), watchlist, today, report_dir
    )
    return ingest_jobs.read_inserted_counts(spark, report_dir, today)


def ingest_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a new store in two runs and return the stored bars."""
    feed = Deliveries(
        Inputs(spark, data_dir).table("vendor_quotes"), "quote_id", parts=2
    )
    store = BarStore(spark, new_scratch_path(spark, "store"))
    ingest_dir = new_scratch_path(spark, "ingest")
    for batch_index in range(feed.parts):
        feed.land(batch_index)
        streamed_bars.ingest_available(feed.landing_dir, store, ingest_dir)
    return store.read(missing_ok=True).select(*BAR_KEY, *BAR_VALUES)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars as CSV and read them back with the same schema."""
    current_bars = Inputs(spark, data_dir).bars()
    output_dir = new_scratch_path(spark, "bars")
    files.write_csv(current_bars, output_dir)
    return files.scan_csv(spark, output_dir, current_bars.schema).fillna({"symbol": ""})


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the features and read them back with schema inference."""
    feature_dir = new_scratch_path(spark, "features")
    feature_jobs.export_features(Inputs(spark, data_dir).store(), feature_dir)
    return feature_jobs.read_export(spark, feature_dir, infer_types=True)


def write_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars with their logged predictions as JSON and read them back."""
    history = attach_predictions(spark, data_dir)
    output_dir = new_scratch_path(spark, "history")
    files.write_json(history, output_dir)
    return files.scan_json(spark, output_dir, history.schema)


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged forecasts as JSON and read back only the fields in an explicit schema."""
    output_dir = new_scratch_path(spark, "forecasts")
    files.write_json(Inputs(spark, data_dir).forecasts(), output_dir)
    schema = "symbol string, origin_date date, date string, predicted_close double"
    return files.scan_json(spark, output_dir, schema)
