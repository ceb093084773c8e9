"""Queries that train, compare and explain closing price models."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from candlemill.functions.columns import map_lookup
from candlemill.jobs import training
from candlemill.jobs.features import export_features
from candlemill.ml import experiments
from candlemill.ml.saved_models import save_model
from candlemill.ml.trees import Evaluation, TreeSettings, fit_gbt, run_concurrently
from candlemill.operators.features import (
    drop_warm_up_rows,
    filter_scoring_period,
    time_split,
    build_training_features,
)
from candlemill.plans.inputs import CUTOFF, Inputs
from candlemill.schemas import BAR_KEY
from candlemill.sources.literals import create_literal_df
from candlemill.sources.scratch import (
    materialize,
    materialize_numeric_parquet,
    new_scratch_path,
)

TUNING_CUTOFF = date(2023, 9, 30)
RETRAINING_CUTOFF = date(2024, 2, 29)
MONTH_ENDS = (CUTOFF, date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_numeric_parquet(Inputs(spark, data_dir).features(), "features")


def _export(spark: SparkSession, data_dir: str) -> str:
    feature_dir = new_scratch_path(spark, "features")
    export_features(Inputs(spark, data_dir).store(), feature_dir)
    return feature_dir


def _with_metrics(evaluation: Evaluation) -> DataFrame:
    metrics = evaluation.metrics._asdict()
    metric_cols = [
        lit(metrics[name]).cast("double").alias(name) for name in ("rmse", "mae", "r2")
    ]
    return evaluation.scored.select(*BAR_KEY, "close", "prediction", *metric_cols)


def _report_experiment(
    experiment: experiments.Experiment, report_dir: str | None
) -> DataFrame:
    report_dir = report_dir or new_scratch_path(
        experiment.scored.sparkSession, "metrics"
    )
    training.report_experiment(experiment, report_dir)
    return experiment.scored


def train_and_save_model(
    spark: SparkSession, data_dir: str, cutoff: date, settings: TreeSettings
) -> str:
    """Train and save a GBT model on the stored bars through the cutoff, and return its directory.

    Features never depend on later rows, so bars after the cutoff are filtered out at the scan.
    Warm-up rows have missing features, so they are dropped before materializing.
    """
    bars = Inputs(spark, data_dir).bars_through(cutoff)
    features = materialize_numeric_parquet(
        drop_warm_up_rows(build_training_features(bars)), "features"
    )
    model_dir = new_scratch_path(spark, "model")
    save_model(spark, fit_gbt(features, settings=settings), model_dir)
    return model_dir


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train and save a GBT model, and return test set predictions with overall metrics."""
    feature_dir = _export(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    return _with_metrics(
        training.train_model(spark, feature_dir, cutoff, model_dir, settings=settings)
    )


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a random forest and return test set predictions with overall metrics."""
    evaluation = training.train_model(
        spark,
        _export(spark, data_dir),
        cutoff,
        algorithm="random_forest",
        settings=settings,
    )
    return _with_metrics(evaluation)


def compare_tree_models(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    settings: TreeSettings = TreeSettings(),
    report_dir: str | None = None,
) -> DataFrame:
    """Score the test set with a GBT model, a random forest and the previous-close baseline.

    Each method's metrics are written to ``report_dir``, which defaults to a scratch directory.
    """
    comparison = experiments.compare_methods(
        _features(spark, data_dir), cutoff, settings
    )
    rmse_by_method = {
        method: metrics.rmse for method, metrics in comparison.metrics.items()
    }
    scored = _report_experiment(comparison, report_dir)
    return scored.withColumn(
        "method_rmse", map_lookup("method", rmse_by_method).cast("double")
    )


def per_symbol_models(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train and save one GBT model per symbol, and score that symbol's test set."""
    output_dir = new_scratch_path(spark, "symbol-models")
    return training.train_symbol_models(
        _features(spark, data_dir), cutoff, output_dir, settings
    )


def next_close_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    settings: TreeSettings = TreeSettings(),
    report_dir: str | None = None,
) -> DataFrame:
    """Predict each close from the previous bar and report metrics free of target leakage."""
    labeled = materialize(
        experiments.with_next_close(Inputs(spark, data_dir).features())
    )
    return _report_experiment(
        experiments.predict_next_close(labeled, cutoff, settings), report_dir
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = MONTH_ENDS,
    settings: TreeSettings = TreeSettings(),
    report_dir: str | None = None,
) -> DataFrame:
    """Retrain at each month end, score the following month and report metrics per fold."""
    backtest = experiments.run_walk_forward_validation(
        _features(spark, data_dir), cutoffs, settings
    )
    return _report_experiment(backtest, report_dir)


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    fit_through: date = TUNING_CUTOFF,
    cutoff: date = CUTOFF,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Tune tree depth and bin count on a validation quarter, then refit and save the best model.

    Returns one row per trial, with the best trial flagged as ``chosen``.
    """
    features = _features(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    trials, _ = training.tune_model(
        features, fit_through, cutoff, model_dir, settings=settings
    )
    rows = [
        (params.depth, params.bins, fit_rows, metrics.scores, metrics.rmse, rank == 0)
        for rank, (params, fit_rows, metrics) in enumerate(trials)
    ]
    schema = (
        "depth int, bins int, fit_rows bigint, validation_rows bigint, validation_rmse double, "
        "chosen boolean"
    )
    return create_literal_df(spark, rows, schema)


def boosting_error_curve(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Compute training and test error per boosting iteration to help choose the number of trees."""
    return experiments.compute_error_curve(_features(spark, data_dir), cutoff, settings)


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Rank features by importance for the GBT and random forest models."""
    return experiments.compute_feature_importances(
        _features(spark, data_dir), cutoff, settings
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    new_cutoff: date = RETRAINING_CUTOFF,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Save an incumbent model, then promote a challenger trained on newer bars if it does better.

    Both models are evaluated on the holdout period after ``new_cutoff``.
    """
    features = _features(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    cutoffs = {"incumbent": cutoff, "challenger": new_cutoff}
    train_sets = [
        time_split(features, split_date)[0] for split_date in cutoffs.values()
    ]
    tasks = [partial(fit_gbt, train, settings=settings) for train in train_sets]
    incumbent, challenger = run_concurrently(spark, tasks)
    save_model(spark, incumbent, model_dir)
    holdout = filter_scoring_period(features, new_cutoff)
    return training.promote_if_better(challenger, holdout, model_dir).select(
        "role",
        map_lookup("role", cutoffs).alias("trained_through"),
        "train_rows",
        "test_rows",
        "rmse",
        "serving",
    )
