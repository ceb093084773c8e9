import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from candlemill.jobs.training import load_symbol_models, train_symbol_models
from candlemill.ml import task_boosting
from candlemill.ml.per_symbol import fit_per_symbol, score_per_symbol
from candlemill.ml.trees import TreeSettings, fit_gbt, score
from candlemill.operators.features import MODEL_INPUTS, time_split
from candlemill.plans import models
from candlemill.plans.inputs import CUTOFF
from candlemill.plans.inputs_sql import INPUT_CTES, metrics
from candlemill.sources.files import scan_json
from tests.support.models import HOLDOUT_SQL
from tests.support.spark import day, frame
from tests.support.sql import assert_matches_duckdb, assert_same_rows

TRAIN_ROW_COUNTS_SQL = f"""{INPUT_CTES} SELECT symbol, count(*) AS train_rows FROM complete_features
    WHERE date <= '{CUTOFF}' GROUP BY symbol"""


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("symbol-models"))


@pytest.fixture(scope="module")
def scored(features, output_dir):
    return train_symbol_models(features, CUTOFF, output_dir)


def test_per_symbol_model_matches_spark_ml(spark):
    # With fewer distinct values than bins, both implementations use the same split candidates.
    rng = random.Random(3)
    points = [(rng.randrange(9), rng.randrange(20)) for _ in range(300)]
    rows = [
        ("A", day(n), a, b, a * b + rng.random()) for n, (a, b) in enumerate(points)
    ]
    history = frame(spark, rows, "symbol string, date date, a int, b int, close float")
    inputs = ["a", "b"]
    settings = TreeSettings(trees=4, depth=3)

    actual = score_per_symbol(
        fit_per_symbol(history, inputs, settings), history, inputs
    )
    assert_same_rows(
        actual.drop("train_rows"), score(fit_gbt(history, inputs, settings), history)
    )


def test_every_symbol_is_either_scored_or_listed_as_untrained(
    spark, scored, output_dir, sql
):
    expected = sql.sql(
        f"SELECT * FROM ({HOLDOUT_SQL}) JOIN ({TRAIN_ROW_COUNTS_SQL}) USING (symbol)"
    )
    assert_matches_duckdb(scored.drop("prediction"), expected)

    report_dir = f"{output_dir}/report"
    untrained_sql = f"{INPUT_CTES} SELECT symbol FROM bars EXCEPT SELECT symbol FROM ({TRAIN_ROW_COUNTS_SQL})"
    assert_matches_duckdb(
        scan_json(spark, report_dir, "symbol string", "untrained"),
        sql.sql(untrained_sql),
    )
    metrics_schema = "symbol string, rmse double, mae double, r2 double"
    reported_metrics = scan_json(spark, report_dir, metrics_schema, "metrics")
    assert_matches_duckdb(
        reported_metrics,
        sql.from_arrow(scored.toArrow()).aggregate(f"symbol, {metrics()}"),
    )


def test_model_loads_by_symbol_and_ignores_other_symbols(
    spark, features, scored, output_dir
):
    is_hot = col("symbol") == "HOT"
    train, test = time_split(features, CUTOFF)
    loaded_models = load_symbol_models(spark, output_dir, ["HOT"])
    assert_same_rows(score_per_symbol(loaded_models, test), scored.where(is_hot))
    assert_same_rows(fit_per_symbol(train.where(is_hot).repartition(3)), loaded_models)
    with pytest.raises(Exception, match="other inputs"):
        score_per_symbol(loaded_models, test, MODEL_INPUTS[::-1]).collect()


def test_per_symbol_models_are_accurate_on_held_out_bars(spark, samples):
    predictions = models.per_symbol_models(spark, str(samples / "sf0.01")).where(
        "close > 0"
    )
    assert (
        predictions.selectExpr("median(abs(prediction - close) / close)").first()[0]
        < 0.05
    )


def test_split_search_skips_empty_nodes(monkeypatch):
    histogram_sizes = []
    original_bincount = np.bincount

    def bincount_spy(*args, **kwargs):
        histogram_sizes.append(len(counts := original_bincount(*args, **kwargs)))
        return counts

    monkeypatch.setattr(np, "bincount", bincount_spy)
    table = pa.table(
        {
            "symbol": ["A", "A"],
            "date": [1, 2],
            "close": [3.0, 5.0],
            "features": [[1.0], [2.0]],
        }
    )
    model = task_boosting.fit_group(table, trees=2, depth=5, bins=32, step=0.1)
    assert task_boosting.score_group(model, table)["prediction"].to_pylist() == [
        3.0,
        5.0,
    ]
    assert max(histogram_sizes) == 2 * 32
