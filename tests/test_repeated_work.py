"""Test that model jobs run expensive steps once and materialize reused data for cheap reads."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from candlemill.jobs import daily_refresh
from candlemill.ml import trees
from candlemill.ml.trees import TreeSettings
from candlemill.plans import forecasts, models, publishing
from candlemill.plans.inputs import CUTOFF, Inputs
from candlemill.plans.steps import modelling
from candlemill.sources.tables import table_path
from tests.support.spark import (
    day,
    feed,
    frame,
    create_bar_store,
    collect_sorted_tuples,
)

ONE_TREE = TreeSettings(trees=1, depth=2)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Create tables for two symbols, each with 40 bars through the default cutoff and 70 after."""
    path = str(tmp_path_factory.mktemp("tables"))
    base_prices = {"A": 50.0, "B": 500.0}
    rows = [
        (symbol, str(day(n)), base_prices[symbol] + n)
        for symbol in base_prices
        for n in range(-39, 71)
    ]
    create_bar_store(spark, table_path(path, "stored_bars"), rows)
    sessions = frame(spark, [(day(n),) for n in range(-39, 81)], "session_date date")
    sessions.write.parquet(table_path(path, "trading_days"))
    return path


def plan_contains_udf(df):
    return "UDF" in df._jdf.queryExecution().optimizedPlan().toString()


def test_backtest_reuses_scores_for_metrics_and_output(spark, data_dir):
    scored = models.walk_forward_backtest(spark, data_dir, [day(0), day(31)], ONE_TREE)
    assert scored.count() == 2 * 70
    assert not plan_contains_udf(scored)


@pytest.mark.parametrize(
    "query",
    [
        models.retrain_and_promote,
        forecasts.recursive_model_forecast,
        publishing.publish_predictions,
        modelling.train_and_evaluate,
        models.train_boosted_trees,
    ],
)
def test_training_reads_parquet_without_dictionary_encoding(
    spark, data_dir, monkeypatch, query
):
    def training_set_spy(train, *args, **kwargs):
        files_per_call.append(train.inputFiles())
        return original_training_set(train, *args, **kwargs)

    files_per_call = []
    original_training_set = trees.training_set
    monkeypatch.setattr(trees, "training_set", training_set_spy)
    assert not query(spark, data_dir, settings=ONE_TREE).isEmpty()
    assert files_per_call and all(files_per_call)
    for files in files_per_call:
        metadata = pq.read_metadata(files[0])
        month_column = metadata.row_group(0).column(
            metadata.schema.names.index("month")
        )
        assert not month_column.has_dictionary_page


def test_refresh_parses_feature_export_once(spark, data_dir, folder, monkeypatch):
    def corrupt_export_and_train(session, feature_dir, *args, **kwargs):
        files = list(Path(feature_dir).glob("*.csv"))
        assert files
        for file in files:
            # Deliberately corrupt the export so that any further read fails.
            file.write_text("not,an,export\n1,2,3\n")
        return original_train_model(session, feature_dir, *args, **kwargs)

    original_train_model = daily_refresh.training.train_model
    monkeypatch.setattr(daily_refresh.training, "train_model", corrupt_export_and_train)
    sources = (
        feed(spark, [("A", str(day(71)), 121.0)]),
        Inputs(spark, data_dir).working_store(),
    )
    refresh = daily_refresh.DailyRefresh(
        *sources, ["A"], day(71), CUTOFF, folder("work"), ONE_TREE
    )
    assert collect_sorted_tuples(refresh.run().drop("rmse")) == [
        ("A", 1, 111, day(71), 26, 71, 10),
        ("B", 0, 110, day(70), 26, 70, 10),
    ]


def test_both_algorithms_share_one_training_set(spark, data_dir, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        trees, "default_partitions", lambda row_count: row_counts.append(row_count) or 1
    )
    assert (
        models.feature_importances(spark, data_dir, settings=ONE_TREE).count() == 2 * 15
    )
    assert row_counts == [2 * 26]


def test_model_comparison_reuses_scores_for_metrics_and_output(spark, data_dir):
    scored = models.compare_tree_models(spark, data_dir, settings=ONE_TREE)
    assert scored.count() == 3 * 2 * 70
    assert not plan_contains_udf(scored)


def test_forecasts_and_series_share_one_history_scan(spark, data_dir, monkeypatch):
    def publish_paths_spy(history, origins, *args):
        files_per_call.append(history.inputFiles() + origins.inputFiles())
        original_publish_paths(history, origins, *args)

    files_per_call = []
    original_publish_paths = publishing.publishing._publish_paths
    monkeypatch.setattr(publishing.publishing, "_publish_paths", publish_paths_spy)
    assert (
        publishing.publish_forecasts(spark, data_dir, settings=ONE_TREE).count()
        == 2 * 10
    )
    assert files_per_call == [[]]


def test_train_and_save_model_does_not_materialize_warm_up_rows(
    spark, data_dir, monkeypatch
):
    def training_set_spy(train, *args):
        row_counts.append(train.count())
        return original_training_set(train, *args)

    row_counts = []
    original_training_set = trees.training_set
    monkeypatch.setattr(trees, "training_set", training_set_spy)
    models.train_and_save_model(spark, data_dir, CUTOFF, ONE_TREE)
    assert row_counts == [2 * 26]
