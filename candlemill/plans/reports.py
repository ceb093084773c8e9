"""Queries that list, look up and export the saved JSON reports."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from candlemill.functions.dates import timestamp_ntz_literal
from candlemill.jobs.exports import EXPORT_DATASETS, Exporter
from candlemill.jobs.saved_reports import read_saved_reports
from candlemill.operators import saved_reports
from candlemill.operators.saved_reports import FORECASTS, PREDICTIONS, ReportKind
from candlemill.plans.inputs import Inputs
from candlemill.sources.scratch import new_scratch_path, materialize_parquet

PREDICTION_DAY = "2023-12-15"
FORECAST_DAY = "2024-01-03"
EARLIER_EXPORT = datetime(2023, 12, 15)


def _load_report_entries(inputs: Inputs, kind: ReportKind) -> DataFrame:
    reports = saved_reports.get_current_reports(inputs.table("report_files"), kind)
    return saved_reports.explode_report_entries(reports)


def list_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries in each symbol's latest prediction report, with values as raw strings."""
    files = Inputs(spark, data_dir).table("report_files")
    return read_saved_reports(files, PREDICTIONS, new_scratch_path(spark, "unreadable"))


def list_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries in each symbol's latest forecast file."""
    files = Inputs(spark, data_dir).table("report_files")
    return read_saved_reports(files, FORECASTS, new_scratch_path(spark, "unreadable"))


def prediction_by_date(
    spark: SparkSession,
    data_dir: str,
    day: str = PREDICTION_DAY,
    symbol: str | None = None,
) -> DataFrame:
    """Return the saved predicted and actual close for a date, optionally filtered by symbol."""
    entries = _load_report_entries(Inputs(spark, data_dir), PREDICTIONS)
    return saved_reports.get_prediction_by_date(entries, day, symbol)


def forecast_by_date(
    spark: SparkSession,
    data_dir: str,
    day: str = FORECAST_DAY,
    symbol: str | None = None,
) -> DataFrame:
    """Return the saved forecasts for a date, optionally filtered by symbol."""
    return saved_reports.get_forecast_by_date(
        _load_report_entries(Inputs(spark, data_dir), FORECASTS), day, symbol
    )


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the saved prediction reports to numeric series of actual and predicted closes."""
    return saved_reports.build_dashboard_series(
        _load_report_entries(Inputs(spark, data_dir), PREDICTIONS)
    )


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve logged lookups, distinguishing missing dates from missing or malformed files."""
    inputs = Inputs(spark, data_dir)
    return saved_reports.answer_requests(
        inputs.table("lookup_requests"), inputs.table("report_files")
    )


def export_published_results(
    spark: SparkSession, data_dir: str, earlier: datetime = EARLIER_EXPORT
) -> DataFrame:
    """Export the reports as of ``earlier``, then export the current ones and compare row counts.

    Returns both row counts and the second export's date range for each listing and symbol.
    """
    files = Inputs(spark, data_dir).table("report_files")
    exporter = Exporter(spark, new_scratch_path(spark, "export"))
    report_dir = new_scratch_path(spark, "unreadable")
    keys = ["listing", "symbol"]

    def export_and_read(report_files: DataFrame) -> DataFrame:
        exporter.export_saved_reports(report_files, report_dir)
        reader = spark.read.schema("symbol string, date string")
        datasets = [
            reader.json(exporter.path(name)).withColumn("listing", lit(name))
            for name in EXPORT_DATASETS
        ]
        return reduce(DataFrame.union, datasets)

    first_export = export_and_read(
        files.where(col("written_at") < timestamp_ntz_literal(earlier))
    )
    counts_before = materialize_parquet(
        first_export.groupBy(*keys).agg(count("*").alias("rows_before")), "counts"
    )
    second_export = export_and_read(files)
    counts_after = second_export.groupBy(*keys).agg(
        count("*").alias("rows_after"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return counts_before.join(counts_after, keys, "full").fillna(
        0, ["rows_before", "rows_after"]
    )
