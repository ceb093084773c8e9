import inspect

import pytest
from candlemill.ml.trees import evaluate
from candlemill.operators.features import MODEL_INPUTS, filter_scoring_period
from candlemill.plans.forecasts_sql import FORECAST_INPUTS
from candlemill.plans.inputs import CUTOFF
from candlemill.plans.steps import modelling
from tests.support.models import (
    HOLDOUT_SQL,
    SMALL_TREE_SETTINGS,
    count_feature_rows_through,
)
from tests.support.spark import collect_sorted_tuples
from tests.support.sql import assert_matches_duckdb, assert_same_rows, connect


def test_gbt_downweights_later_trees_and_random_forest_uses_equal_weights(
    spark, tables, sql
):
    boosted = modelling.fit_gbt(spark, tables, SMALL_TREE_SETTINGS)
    forest = modelling.fit_random_forest(spark, tables)
    assert collect_sorted_tuples(boosted, "tree", "weight", "depth") == [
        (1, 1, 3),
        (2, 0.1, 3),
    ]
    assert (
        collect_sorted_tuples(forest.drop("tree", "nodes"))
        == [(1, 5, count_feature_rows_through(sql, CUTOFF))] * 20
    )


@pytest.mark.parametrize(
    "name", ["score", "save_model", "load_model", "forecast_scores"]
)
def test_steps_use_full_size_model_by_default(name):
    assert (
        inspect.signature(getattr(modelling, name)).parameters["settings"].default.trees
        == 20
    )


def test_model_save_and_load_preserves_predictions(spark, tables, sql, features, model):
    reloaded = modelling.load_model(spark, tables, SMALL_TREE_SETTINGS)
    assert reloaded.where("prediction != before_saving").isEmpty()

    scored = modelling.score(spark, tables, SMALL_TREE_SETTINGS)
    assert_same_rows(
        scored, evaluate(model, filter_scoring_period(features, CUTOFF)).scored
    )
    assert_matches_duckdb(
        scored.select("symbol", "date", "close"), sql.sql(HOLDOUT_SQL)
    )
    assert_same_rows(reloaded.drop("before_saving"), scored)


def test_both_algorithms_are_evaluated_on_the_same_split(
    spark, tables, features, model
):
    boosted, forest = collect_sorted_tuples(
        modelling.train_and_evaluate(spark, tables, SMALL_TREE_SETTINGS)
    )
    metrics = evaluate(model, filter_scoring_period(features, CUTOFF)).metrics
    assert boosted == pytest.approx(("boosted_trees", model.train_rows, *metrics))
    assert forest[:3] == ("random_forest", model.train_rows, metrics.scores)


def test_forecast_scores_correlate_with_input_price_paths(spark, samples):
    price_paths = (
        connect(samples / "sf0.01").sql(FORECAST_INPUTS).select("symbol, date, close")
    )
    scores = modelling.forecast_scores(spark, str(samples / "sf0.01"))
    assert_matches_duckdb(
        scores.drop("predicted_close"), price_paths.select("symbol, date")
    )
    joined = scores.join(
        spark.createDataFrame(price_paths.to_arrow_table()), ["symbol", "date"]
    )
    assert joined.corr("close", "predicted_close") > 0.9
