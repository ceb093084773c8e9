from datetime import date

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, when

from candlemill.jobs import training
from candlemill.ml import forecasting
from candlemill.ml.trees import TreeSettings, fit_gbt, score, train_and_evaluate
from candlemill.operators.features import MODEL_INPUTS, time_split
from candlemill.plans import forecasts, models
from candlemill.plans.inputs import CUTOFF, Inputs
from candlemill.plans.inputs_sql import INPUT_CTES, metrics
from candlemill.sources.files import scan_json
from tests.support.models import (
    HOLDOUT_SQL,
    SMALL_TREE_SETTINGS,
    count_feature_rows_through,
)
from tests.support.spark import collect_sorted_tuples
from tests.support.sql import assert_matches_duckdb, assert_same_rows, connect


@pytest.fixture(scope="module")
def unseen(features):
    return time_split(features, CUTOFF)[1]


@pytest.fixture(scope="module")
def weak_model(features):
    return fit_gbt(
        time_split(features, CUTOFF)[0], ["month"], TreeSettings(trees=1, depth=1)
    )


@pytest.mark.parametrize(
    "query", [models.train_boosted_trees, models.train_random_forest]
)
def test_full_size_models_are_accurate_on_held_out_bars(spark, samples, query):
    sql = connect(samples / "sf0.01")
    scored = query(spark, str(samples / "sf0.01"))
    assert_matches_duckdb(
        scored.select("symbol", "date", "close"), sql.sql(HOLDOUT_SQL)
    )

    reported_metrics = scored.select("rmse", "mae", "r2").distinct()
    assert_matches_duckdb(
        reported_metrics, sql.from_arrow(scored.toArrow()).aggregate(metrics())
    )
    assert reported_metrics.first().r2 > 0.9


def test_model_records_training_metadata(model, sql):
    assert (model.train_rows, model.last_train_date) == (
        count_feature_rows_through(sql, CUTOFF),
        CUTOFF,
    )
    assert model.inputs == list(MODEL_INPUTS)
    assert model.ensemble.getNumTrees == SMALL_TREE_SETTINGS.trees


def test_training_is_independent_of_post_cutoff_bars_and_row_order(
    features, model, unseen
):
    close = when(col("date") > CUTOFF, col("close") * 2).otherwise(col("close"))
    modified_features = features.withColumn("close", close.cast("float")).repartition(5)
    retrained_model = train_and_evaluate(
        modified_features, CUTOFF, settings=SMALL_TREE_SETTINGS
    ).model
    assert_same_rows(score(retrained_model, unseen), score(model, unseen))


@pytest.mark.parametrize(
    ("cutoff", "inputs", "message"),
    [
        (date(2000, 1, 1), MODEL_INPUTS, "training set is empty"),
        (date(2100, 1, 1), MODEL_INPUTS, "test set is empty"),
        (CUTOFF, ["open", "close"], "label"),
    ],
)
def test_training_raises_on_empty_split_or_label_leakage(
    features, cutoff, inputs, message
):
    with pytest.raises(ValueError, match=message):
        train_and_evaluate(features, cutoff, inputs=inputs)


def test_scoring_error_names_missing_input_column(model, unseen):
    with pytest.raises(ValueError, match="lag_7"):
        score(model, unseen.drop("lag_7"))


def test_recursive_forecast_matches_reference_loop(spark, tables, sql):
    settings = TreeSettings(trees=2)
    actual = forecasts.recursive_model_forecast(spark, tables, settings=settings)
    model = forecasting.fit_recursive_model(
        Inputs(spark, tables).sound_bars(), settings
    )

    sessions = sorted(
        day for (day,) in sql.sql("SELECT * FROM trading_days").fetchall()
    )
    histories = sql.sql(
        f"""{INPUT_CTES} SELECT symbol, max(date), list(close ORDER BY date)
        FROM sound_bars GROUP BY symbol HAVING count(*) >= 20"""
    )
    expected = []
    for symbol, origin, closes in histories.fetchall():
        for step, day in enumerate(
            [day for day in sessions if day > origin][:10], start=1
        ):
            moving_averages = [
                sum(closes[-window_size:]) / window_size for window_size in (5, 10, 20)
            ]
            lags = [closes[-offset] for offset in (1, 2, 3, 5, 7, 14)]
            vector = Vectors.dense(
                [day.isoweekday() % 7 + 1, day.month, *moving_averages, *lags]
            )
            closes.append(model.ensemble.predict(vector))
            expected.append((symbol, step, day, closes[-1]))
    assert collect_sorted_tuples(actual) == sorted(expected)
