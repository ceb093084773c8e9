from datetime import date

import pytest
from pyspark.sql.functions import col

from candlemill.jobs import training
from candlemill.ml import trees
from candlemill.ml.trees import Metrics, TreeSettings, evaluate, score
from candlemill.operators.features import CALENDAR_FIELDS, MODEL_INPUTS, time_split
from candlemill.operators.metrics import regression_metrics
from candlemill.plans import models
from candlemill.plans.inputs import CUTOFF
from candlemill.plans.inputs_sql import HISTORY_WINDOW, INPUT_CTES
from candlemill.sources.files import scan_json
from tests.support.models import (
    HOLDOUT_SQL,
    SMALL_TREE_SETTINGS,
    count_feature_rows_through,
)
from tests.support.spark import collect_sorted_tuples
from tests.support.sql import assert_matches_duckdb, assert_same_rows


@pytest.fixture
def reported(spark, folder):
    """Return a function that reads an experiment's published metrics, keyed by variant."""

    def read_metrics():
        report_df = scan_json(spark, folder("metrics"), training.EXPERIMENT_SCHEMA)
        return {
            variant: Metrics(*values)
            for variant, *values in collect_sorted_tuples(report_df)
        }

    return read_metrics


def test_methods_are_compared_on_same_holdout_set(spark, tables, sql, folder, reported):
    result_df = models.compare_tree_models(
        spark, tables, CUTOFF, SMALL_TREE_SETTINGS, folder("metrics")
    )
    expected_sql = f"""SELECT unnest(['boosted_trees', 'random_forest', 'previous_close']) AS method, *
        FROM ({HOLDOUT_SQL})"""
    assert_matches_duckdb(
        result_df.drop("prediction", "method_rmse"), sql.sql(expected_sql)
    )

    expected_rmse = sql.from_arrow(result_df.toArrow()).aggregate(
        "method, sqrt(avg(pow(close - prediction, 2))) AS method_rmse"
    )
    assert_matches_duckdb(
        result_df.select("method", "method_rmse").distinct(), expected_rmse
    )
    reported_rmse = {method: metrics.rmse for method, metrics in reported().items()}
    assert reported_rmse == pytest.approx(dict(expected_rmse.fetchall()))
    baseline_df = result_df.where("method = 'previous_close'").select(
        "symbol", "date", "prediction"
    )
    baseline_sql = f"""{INPUT_CTES} SELECT symbol, date, lag_1::DOUBLE AS prediction
        FROM complete_features WHERE date > '{CUTOFF}'"""
    assert_matches_duckdb(baseline_df, sql.sql(baseline_sql))


def test_next_close_model_splits_on_target_date(spark, tables, sql, folder, reported):
    scored_df = models.next_close_model(
        spark, tables, CUTOFF, SMALL_TREE_SETTINGS, folder("metrics")
    )
    expected = sql.sql(
        f"""{INPUT_CTES}
        SELECT symbol, date, lead(date) OVER history AS target_date,
               lead(close) OVER history AS next_close
        FROM complete_features {HISTORY_WINDOW} QUALIFY target_date > '{CUTOFF}' AND next_close > 0"""
    )
    assert_matches_duckdb(scored_df.drop("prediction"), expected)

    metrics = reported()
    assert metrics["own_close"].scores == len(expected)
    expected_metrics = regression_metrics(scored_df, actual="next_close").first()
    assert metrics["boosted_trees"] == pytest.approx(tuple(expected_metrics))


def test_backtest_uses_latest_model_trained_before_each_date(
    spark, tables, sql, features, model, folder, reported
):
    scored_df = models.walk_forward_backtest(
        spark, tables, settings=SMALL_TREE_SETTINGS, report_dir=folder("metrics")
    )
    assert_matches_duckdb(
        scored_df.select("symbol", "date", "close"), sql.sql(HOLDOUT_SQL)
    )
    train_counts = {
        cutoff: count_feature_rows_through(sql, cutoff) for cutoff in models.MONTH_ENDS
    }
    for day, cutoff, train_rows in collect_sorted_tuples(
        scored_df, "date", "cutoff", "train_rows"
    ):
        assert cutoff == max(month_end for month_end in train_counts if month_end < day)
        assert train_rows == train_counts[cutoff]
    assert list(reported()) == list(map(str, train_counts))

    in_january = col("date").between(date(2024, 1, 1), date(2024, 1, 31))
    january_df = scored_df.where(in_january).select("symbol", "date", "prediction")
    assert_same_rows(january_df, score(model, features.where(in_january)))


def test_tuning_selects_best_trial_and_reuses_partitioning(
    spark, tables, sql, monkeypatch
):
    row_counts = []
    monkeypatch.setattr(
        trees, "default_partitions", lambda count: row_counts.append(count) or 1
    )
    trials_df = models.tune_boosted_trees(spark, tables, settings=TreeSettings(trees=1))
    assert row_counts == [
        count_feature_rows_through(sql, models.TUNING_CUTOFF),
        count_feature_rows_through(sql, CUTOFF),
    ]
    ranked = collect_sorted_tuples(
        trials_df, "validation_rmse", "depth", "bins", "chosen"
    )
    assert sorted(row[1:3] for row in ranked) == [
        (d, b) for d in (3, 5, 7) for b in (32, 128)
    ]
    assert [row[3] for row in ranked] == [True] + [False] * 5


def test_error_curve_decreases_to_full_model_rmse(spark, tables, features, model):
    first, last = collect_sorted_tuples(
        models.boosting_error_curve(spark, tables, settings=SMALL_TREE_SETTINGS)
    )
    train, test = (evaluate(model, df).metrics for df in time_split(features, CUTOFF))
    assert last == pytest.approx((2, train.scores, test.scores, train.rmse, test.rmse))
    assert first[3] > train.rmse


def test_feature_importances_are_ranked_and_sum_to_one(spark, tables):
    importances = models.feature_importances(
        spark, tables, settings=SMALL_TREE_SETTINGS
    ).collect()
    for algorithm in ("boosted_trees", "random_forest"):
        rows = [row for row in importances if row.algorithm == algorithm]
        rows.sort(key=lambda row: (-row.importance, MODEL_INPUTS.index(row.feature)))
        assert [row.place for row in rows] == list(range(1, 16))
        assert sum(row.importance for row in rows) == pytest.approx(1)
        assert (
            sum(r.importance for r in rows if r.feature in ("volume", *CALENDAR_FIELDS))
            < 0.5
        )


def test_challenger_and_incumbent_are_evaluated_on_same_holdout_set(spark, tables, sql):
    decision_df = models.retrain_and_promote(
        spark, tables, settings=SMALL_TREE_SETTINGS
    )
    challenger, incumbent = sorted(decision_df.collect())
    new_cutoff = models.RETRAINING_CUTOFF
    test_count = count_feature_rows_through(
        sql, date(9999, 1, 1)
    ) - count_feature_rows_through(sql, new_cutoff)
    assert incumbent[1:4] == (
        CUTOFF,
        count_feature_rows_through(sql, CUTOFF),
        test_count,
    )
    assert challenger[1:4] == (
        new_cutoff,
        count_feature_rows_through(sql, new_cutoff),
        test_count,
    )
    assert challenger.serving == (challenger.rmse < incumbent.rmse) != incumbent.serving
