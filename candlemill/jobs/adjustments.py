"""Adjust stored as-traded bars for splits and dividends."""

from datetime import date

from pyspark.sql import DataFrame

from candlemill.operators.adjustments import (
    adjust_bars,
    get_current_actions,
    find_ignored_actions,
)
from candlemill.operators.bars import get_current_bars, filter_priced_bars
from candlemill.operators.features import build_training_features
from candlemill.schemas import BAR_KEY, BAR_VALUES
from candlemill.sources.bar_store import BarStore
from candlemill.sources.files import write_csv, write_json, write_parquet
from candlemill.sources.versions import VersionedFolder

IGNORED_SCHEMA = "action_id bigint, symbol string, ex_date date, kind string, value double, reason string"


def adjust_history(
    store: BarStore,
    corporate_actions: DataFrame,
    today: date,
    bar_dir: str,
    feature_dir: str,
    report_dir: str,
) -> DataFrame:
    """Publish the adjusted bars, their features and the ignored actions; return the bars.

    Every run recomputes from the store without modifying it, so no bar is adjusted twice.
    """
    bars = filter_priced_bars(get_current_bars(store.read()))
    actions = get_current_actions(corporate_actions, today)
    adjusted_bars = write_parquet(adjust_bars(bars, actions), bar_dir)
    with VersionedFolder(store.spark, feature_dir).publish() as version:
        write_csv(
            build_training_features(adjusted_bars.select(*BAR_KEY, *BAR_VALUES)),
            version.path,
        )
    write_json(find_ignored_actions(bars, actions), report_dir)
    return adjusted_bars
