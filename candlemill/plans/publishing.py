"""Queries that publish predictions and forecasts from stored bars. Each trains its model first."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import publishing
from candlemill.jobs.daily_refresh import DailyRefresh
from candlemill.ml.trees import TreeSettings
from candlemill.operators.forecasts import PathSettings
from candlemill.plans.inputs import CUTOFF, TODAY, Inputs
from candlemill.plans.models import train_and_save_model
from candlemill.sources.scratch import new_scratch_path


def publish_predictions(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Score the serving features with a saved model, and return the published text report."""
    store = Inputs(spark, data_dir).store()
    output_dir = new_scratch_path(spark, "predictions")
    model_dir = train_and_save_model(spark, data_dir, cutoff, settings)
    publishing.publish_predictions(
        store, model_dir, cutoff, output_dir, as_trained=False
    )
    return publishing.read_report(spark, output_dir)


def publish_consistent_predictions(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Score using the training feature definitions, and return the published numeric report."""
    store = Inputs(spark, data_dir).store()
    output_dir = new_scratch_path(spark, "predictions")
    model_dir = train_and_save_model(spark, data_dir, cutoff, settings)
    publishing.publish_predictions(
        store, model_dir, cutoff, output_dir, formatted=False
    )
    return publishing.read_report(spark, output_dir, formatted=False)


def publish_forecasts(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    settings: TreeSettings = TreeSettings(),
    path: PathSettings = PathSettings(),
) -> DataFrame:
    """Publish historical predictions, then forecast from each symbol's last scored bar."""
    store = Inputs(spark, data_dir).store()
    history_dir = new_scratch_path(spark, "predictions")
    model_dir = train_and_save_model(spark, data_dir, cutoff, settings)
    publishing.publish_predictions(
        store, model_dir, cutoff, history_dir, as_trained=False
    )
    output_dir = new_scratch_path(spark, "forecasts")
    publishing.publish_forecasts(spark, history_dir, model_dir, output_dir, path)
    return publishing.read_forecasts(spark, output_dir)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    cutoff: date = CUTOFF,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Run ingest, features, training, scoring and forecasting, and return a per-symbol summary."""
    inputs = Inputs(spark, data_dir)
    return DailyRefresh(
        inputs.table("vendor_quotes"),
        inputs.working_store(),
        inputs.table("watchlist"),
        today,
        cutoff,
        new_scratch_path(spark, "refresh"),
        settings,
    ).run()
