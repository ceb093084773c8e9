"""Queries that adjust as-traded bars for corporate actions and reconcile splits with prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.adjustments import adjust_history
from candlemill.operators.adjustments import get_current_actions, reconcile_splits
from candlemill.operators.bars import get_current_bars, filter_priced_bars
from candlemill.plans.inputs import TODAY, Inputs
from candlemill.sources.bar_store import BarStore
from candlemill.sources.scratch import new_scratch_path
from candlemill.sources.tables import table_path


def adjust_price_history(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Write bars and features adjusted for splits and payouts, and return the adjusted bars."""
    store = BarStore(spark, table_path(data_dir, "traded_bars"))
    corporate_actions = Inputs(spark, data_dir).table("corporate_actions")
    output_paths = [
        new_scratch_path(spark, name) for name in ("adjusted", "features", "ignored")
    ]
    return adjust_history(store, corporate_actions, today, *output_paths)


def reconcile_splits_with_prices(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Check recorded splits against price changes, and flag jumps with no matching split."""
    inputs = Inputs(spark, data_dir)
    bars = filter_priced_bars(get_current_bars(inputs.table("traded_bars")))
    return reconcile_splits(
        bars, get_current_actions(inputs.table("corporate_actions"), today)
    )
