"""Large training sets use packed-block boosting, which produces the same trees as Spark ML."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql.functions import lit

from candlemill.ml import block_boosting, boosting, trees
from candlemill.ml.experiments import compute_error_curve, run_grid_search
from candlemill.ml.trees import TreeSettings, fit_gbt, score
from candlemill.operators.features import MODEL_INPUTS
from candlemill.plans import forecasts, models, publishing
from candlemill.plans.inputs import CUTOFF
from candlemill.plans.models import TUNING_CUTOFF
from candlemill.plans.steps import modelling
from tests.support.spark import collect_sorted_tuples

INPUTS = ["open", "low", "month"]
ONE_TREE = TreeSettings(trees=1, depth=2)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a dataset larger than the bin-edge sample, with negative values and many zeros."""
    return spark.range(30_000, numPartitions=3).selectExpr(
        "CAST(id % 300 AS string) AS symbol",
        "date_from_unix_date(CAST(id / 300 AS int)) AS date",
        "CAST(hash(id) / 1e9 AS float) AS open",
        "greatest(hash(id, 1) / 1e9, 0) AS low",
        "pmod(hash(id, 2), 12) + 1 AS month",
        "CAST(open * low + month / 9 + hash(id, 3) / 1e10 AS float) AS close",
    )


@pytest.fixture
def count_as_large(monkeypatch):
    """Return a function that forces packed training and makes GBTRegressor.fit fail the test."""

    def force_packed_training():
        monkeypatch.setattr(trees, "PACKED_FROM_ROWS", 0)
        monkeypatch.setattr(
            GBTRegressor, "fit", lambda *_: pytest.fail("The rows were not packed")
        )

    return force_packed_training


@pytest.mark.parametrize(("depth", "bins"), [(0, 32), (3, 32), (4, 128), (9, 240)])
def test_histograms_match_row_by_row_aggregation(depth, bins):
    rng = np.random.default_rng(1)
    bin_indices = rng.integers(0, bins, (3, 500), np.uint8)
    residuals = rng.normal(size=500)
    levels = [
        (rng.integers(0, 3, 2**level), rng.integers(0, bins, 2**level, np.uint8))
        for level in range(depth)
    ]
    expected = np.zeros((2, 2**depth, 3, bins))
    for row, residual in zip(bin_indices.T, residuals):
        node = 0
        for split_feature, split_bin in levels:
            node = 2 * node + int(row[split_feature[node]] > split_bin[node])
        expected[:, node, range(3), row] += [[1], [residual]]
    nodes = np.arange(0, 2**depth, 3)
    (totals,) = block_boosting.histograms(
        levels, nodes, 3, bins, [(bin_indices, residuals, [])]
    )
    np.testing.assert_allclose(totals, expected[:, nodes], rtol=0, atol=1e-12)


@pytest.mark.parametrize(("count", "tasks"), [(500_000, 5), (10**8, 12), (10**9, 108)])
def test_num_tasks_scales_with_row_count(count, tasks):
    assert boosting._get_num_tasks(count, cores=12) == tasks


def test_constant_label_produces_no_splits_and_leaks_no_cached_rdds(
    spark, rows, count_as_large, monkeypatch
):
    count_as_large()
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 1)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = fit_gbt(
        rows.withColumn("close", lit(2.5)), INPUTS, TreeSettings(trees=2, depth=2)
    )
    assert model.ensemble.totalNumNodes == 2
    assert collect_sorted_tuples(
        score(model, rows).select("prediction").distinct()
    ) == [(2.5,)]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_packed_fit_computes_error_curve_without_scoring_training_set(
    rows, count_as_large, monkeypatch
):
    def spy_evaluate(model, dataset, loss):
        row_counts.append(dataset.count())
        return original_evaluate(model, dataset, loss)

    df = rows.withColumns(
        {name: lit(1.0) for name in MODEL_INPUTS if name not in INPUTS}
    )
    args = df, date(1970, 1, 30), TreeSettings(trees=3, depth=3)
    expected = collect_sorted_tuples(compute_error_curve(*args))
    count_as_large()
    row_counts = []
    original_evaluate = GBTRegressionModel.evaluateEachIteration
    monkeypatch.setattr(GBTRegressionModel, "evaluateEachIteration", spy_evaluate)
    np.testing.assert_allclose(
        collect_sorted_tuples(compute_error_curve(*args)), expected, rtol=1e-9
    )
    assert row_counts == [21_000]


def test_grid_search_bins_rows_once_for_all_depths(
    features, count_as_large, monkeypatch
):
    def get_ranked_trials():
        trials = run_grid_search(
            features, TUNING_CUTOFF, CUTOFF, (1, 3), (32,), ONE_TREE
        )
        return [(trial.settings, trial.fit_rows) for trial in trials]

    expected = get_ranked_trials()
    count_as_large()
    calls, bin_rows = [], boosting.bin_rows
    monkeypatch.setattr(
        boosting, "bin_rows", lambda *args: calls.append(1) or bin_rows(*args)
    )
    assert (get_ranked_trials(), len(calls)) == (expected, 1)


@pytest.mark.parametrize(
    ("query", "figure"),
    [
        (models.tune_boosted_trees, "validation_rmse"),
        (models.walk_forward_backtest, "prediction"),
        (models.retrain_and_promote, "rmse"),
        (publishing.daily_refresh, "rmse"),
        (models.feature_importances, "importance"),
        (models.boosting_error_curve, "test_rmse"),
        (forecasts.recursive_model_forecast, "predicted_close"),
        (publishing.publish_predictions, "predicted_close"),
        (models.compare_tree_models, "prediction"),
        (modelling.train_and_evaluate, "rmse"),
        (models.train_boosted_trees, "prediction"),
        (publishing.publish_forecasts, "predicted_close"),
    ],
)
def test_queries_use_packed_fit_for_large_tables(
    spark, samples, count_as_large, query, figure
):
    count_as_large()
    result_df = query(spark, str(samples / "sf0.001"), settings=ONE_TREE)
    assert not result_df.dropna(subset=figure).isEmpty()
