"""Check full-size models against accuracy thresholds. Queries using the same model share one fit."""

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, stddev_pop
from candlemill.ml.trees import ALGORITHMS, TreeSettings, score
from candlemill.operators.bars import get_latest_bar
from candlemill.operators.metrics import regression_metrics
from candlemill.plans import features, forecasts, models, publishing
from candlemill.plans.inputs import CUTOFF
from candlemill.sources.scratch import materialize
from tests.support.spark import settings, collect_sorted_tuples

# For queries that train their own models. Later boosting rounds only refine the first tree.
ONE_TREE = TreeSettings(trees=1)


@pytest.fixture(scope="module")
def larger(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def spread(spark, larger):
    """Return a function computing the mean-baseline RMSE of complete rows matching a condition."""
    inputs_df = materialize(features.model_inputs(spark, larger))
    return (
        lambda condition: inputs_df.where(condition).agg(stddev_pop("label")).first()[0]
    )


def test_compared_methods_outperform_constant_baseline(spark, larger):
    predictions_df = models.compare_tree_models(spark, larger, settings=ONE_TREE)
    metrics = regression_metrics(predictions_df, ["method"]).collect()
    assert len(metrics) == 3 and min(row.r2 for row in metrics) >= 0.6


def test_tuning_trials_outperform_constant_baseline(spark, larger, spread):
    trials = models.tune_boosted_trees(spark, larger, settings=ONE_TREE).collect()
    is_validation = (col("date") > models.TUNING_CUTOFF) & (col("date") <= CUTOFF)
    assert max(trial.validation_rmse for trial in trials) < 0.7 * spread(is_validation)


def test_final_boosting_round_outperforms_constant_baseline(spark, larger, spread):
    curve_df = models.boosting_error_curve(
        spark, larger, settings=TreeSettings(trees=3)
    )
    first, second, last = curve_df.orderBy("rounds").collect()
    assert first.train_rmse > second.train_rmse > last.train_rmse
    assert last.train_rmse < 0.7 * spread("split = 'train'")
    assert last.test_rmse < 0.7 * spread("split = 'test'")


def test_promotion_candidates_outperform_constant_baseline(spark, larger, spread):
    candidates = models.retrain_and_promote(spark, larger, settings=ONE_TREE).collect()
    is_holdout = col("date") > models.RETRAINING_CUTOFF
    assert max(candidate.rmse for candidate in candidates) < 0.7 * spread(is_holdout)


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_model_is_independent_of_cluster_size(spark, monkeypatch, algorithm):
    def fit_and_predict(num_cores):
        train_df = spark.range(60_000, numPartitions=num_cores).selectExpr(
            "CAST(id % 300 AS string) AS symbol",
            "date_from_unix_date(CAST(id / 300 AS int)) AS date",
            "hash(id) / 1e9 AS open",
            "hash(id, 1) / 1e9 AS low",
            "open * low + hash(id, 2) / 1e10 AS close",
        )
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_cores)}):
            model = ALGORITHMS[algorithm](
                train_df, ["open", "low"], TreeSettings(trees=2, depth=3)
            )
        assert model.settings.partitions == 2
        scored_df = score(model, train_df.where("symbol = '7'"))
        return [
            value for _, value in collect_sorted_tuples(scored_df, "date", "prediction")
        ]

    assert fit_and_predict(1) == pytest.approx(fit_and_predict(5), rel=1e-9)
