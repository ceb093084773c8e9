"""Model experiments: comparison, backtesting, hyperparameter tuning and feature importance.

Each experiment reads ``features_df`` several times, so pass a stored or materialized table.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from itertools import product, zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lead, lit

from candlemill.ml.inputs import LABEL_COL, assemble_features
from candlemill.ml.trees import (
    Metrics,
    Model,
    TrainingSet,
    TreeSettings,
    evaluate,
    fit_gbt,
    require_test_rows,
    run_concurrently,
    score,
    training_set,
)
from candlemill.operators.bars import history_window
from candlemill.operators.features import lag_name, drop_warm_up_rows, time_split
from candlemill.operators.metrics import regression_metrics
from candlemill.schemas import BAR_KEY
from candlemill.sources.literals import create_literal_df
from candlemill.sources.scratch import materialize

logger = logging.getLogger(__name__)


class Experiment(NamedTuple):
    """Predictions on the holdout set and evaluation metrics for each variant."""

    scored: DataFrame
    metrics: dict[object, Metrics]


class Trial(NamedTuple):
    """A grid search candidate with its training row count and validation metrics."""

    settings: TreeSettings
    fit_rows: int
    validation: Metrics


def _compute_metrics_by_variant(
    df: DataFrame, variant_col: str, actual: str = LABEL_COL
) -> dict[object, Metrics]:
    rows = regression_metrics(df, [variant_col], actual).collect()
    metrics = {variant: Metrics(*values) for variant, *values in sorted(rows)}
    for variant, values in metrics.items():
        logger.info("%s %s: %s", variant_col, variant, values)
    return metrics


def _fit_all_algorithms(
    train_df: DataFrame, settings: TreeSettings
) -> dict[str, Model]:
    with training_set(train_df, partitions=settings.partitions) as dataset:
        fit_fns = {
            "boosted_trees": partial(dataset.fit_gbt, settings),
            "random_forest": partial(dataset.fit_random_forest, settings),
        }
        return dict(
            zip(fit_fns, run_concurrently(train_df.sparkSession, fit_fns.values()))
        )


def compare_methods(
    features_df: DataFrame, cutoff: date, settings: TreeSettings = TreeSettings()
) -> Experiment:
    """Evaluate each algorithm and a previous-close baseline on the same holdout set."""
    train_df, test_df = time_split(features_df, cutoff)
    predictions = {
        name: score(model, test_df)
        for name, model in _fit_all_algorithms(train_df, settings).items()
    }
    prev_close = col(lag_name(1)).cast("double")
    predictions["previous_close"] = drop_warm_up_rows(test_df).withColumn(
        "prediction", prev_close
    )
    method_dfs = [
        df.select(lit(name).alias("method"), *BAR_KEY, LABEL_COL, "prediction")
        for name, df in predictions.items()
    ]
    scored_df = materialize(reduce(DataFrame.union, method_dfs))
    return Experiment(scored_df, _compute_metrics_by_variant(scored_df, "method"))


def with_next_close(features_df: DataFrame) -> DataFrame:
    """Add the next bar's ``target_date`` and ``next_close``, keeping only positive next closes."""
    window = history_window()
    return features_df.withColumns(
        {
            "target_date": lead("date").over(window),
            "next_close": lead(LABEL_COL).over(window),
        }
    ).where(col("next_close") > 0)


def predict_next_close(
    labeled_df: DataFrame, cutoff: date, settings: TreeSettings = TreeSettings()
) -> Experiment:
    """Evaluate a next-close model on ``with_next_close`` output against a current-close baseline.

    The standard models estimate the close from the same day's high, low and averages. This model
    uses no data from the target date, and the train/test split is on that date.
    """
    train_df, test_df = time_split(labeled_df, cutoff, on="target_date")
    scored_df = score(fit_gbt(train_df, settings=settings, label="next_close"), test_df)
    unpivoted_df = scored_df.select(
        "next_close",
        col("prediction").alias("boosted_trees"),
        col(LABEL_COL).alias("own_close"),
    ).unpivot("next_close", None, "method", "prediction")
    return Experiment(
        scored_df.select(*BAR_KEY, "target_date", "next_close", "prediction"),
        _compute_metrics_by_variant(unpivoted_df, "method", actual="next_close"),
    )


def run_walk_forward_validation(
    features_df: DataFrame,
    cutoffs: Sequence[date],
    settings: TreeSettings = TreeSettings(),
) -> Experiment:
    """Refit at each cutoff and score rows up to the next, simulating retraining in production."""
    cutoffs = sorted(set(cutoffs))
    splits = [time_split(features_df, cutoff) for cutoff in cutoffs]
    fit_fns = [partial(fit_gbt, train_df, settings=settings) for train_df, _ in splits]
    models = run_concurrently(features_df.sparkSession, fit_fns)
    fold_dfs = []
    for model, (_, test_df), cutoff, end_date in zip_longest(
        models, splits, cutoffs, cutoffs[1:]
    ):
        period_df = (
            test_df if end_date is None else test_df.where(col("date") <= end_date)
        )
        fold_dfs.append(
            score(model, period_df).select(
                *BAR_KEY,
                lit(cutoff).alias("cutoff"),
                lit(model.train_rows).cast("bigint").alias("train_rows"),
                LABEL_COL,
                "prediction",
            )
        )
    scored_df = materialize(reduce(DataFrame.union, fold_dfs))
    return Experiment(scored_df, _compute_metrics_by_variant(scored_df, "cutoff"))


def run_grid_search(
    features_df: DataFrame,
    train_end: date,
    validation_end: date,
    depths: Sequence[int],
    bin_counts: Sequence[int],
    settings: TreeSettings = TreeSettings(),
) -> list[Trial]:
    """Evaluate boosted trees for every combination of depth and bin count on a validation period.

    Trials are sorted by ascending validation RMSE, with ties going to the simpler model.
    """
    train_df, holdout_df = time_split(features_df, train_end)
    validation_df, _ = time_split(holdout_df, validation_end)
    require_test_rows(validation_df)

    def run_trial(dataset: TrainingSet, depth: int, bin_count: int) -> Trial:
        candidate = replace(settings, depth=depth, bins=bin_count)
        model = dataset.fit_gbt(candidate)
        return Trial(
            candidate, model.train_rows, evaluate(model, validation_df).metrics
        )

    with training_set(train_df, partitions=settings.partitions) as dataset:
        trial_fns = [
            partial(run_trial, dataset, *params)
            for params in product(depths, bin_counts)
        ]
        trials = run_concurrently(features_df.sparkSession, trial_fns)
    return sorted(
        trials, key=lambda t: (t.validation.rmse, t.settings.depth, t.settings.bins)
    )


def compute_error_curve(
    features_df: DataFrame, cutoff: date, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit one boosted model and return its training and test RMSE after each iteration."""
    train_df, test_df = time_split(features_df, cutoff)
    require_test_rows(test_df)
    model = fit_gbt(train_df, settings=settings)
    train_df = assemble_features(train_df)
    test_df = assemble_features(test_df)
    compute_losses = partial(model.ensemble.evaluateEachIteration, loss="squared")
    losses = model.train_losses or compute_losses(train_df), compute_losses(test_df)
    test_rows = test_df.count()
    points = [
        (
            num_trees,
            model.train_rows,
            test_rows,
            math.sqrt(train_loss),
            math.sqrt(test_loss),
        )
        for num_trees, (train_loss, test_loss) in enumerate(zip(*losses), start=1)
    ]
    schema = "rounds int, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double"
    return create_literal_df(features_df.sparkSession, points, schema)


def compute_feature_importances(
    features_df: DataFrame, cutoff: date, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return each feature's impurity-based importance and rank for each algorithm."""
    train_df, _ = time_split(features_df, cutoff)
    rows = []
    for algorithm, model in _fit_all_algorithms(train_df, settings).items():
        importances = zip(
            model.inputs, model.ensemble.featureImportances.toArray().tolist()
        )
        ranked = sorted(importances, key=lambda pair: -pair[1])
        rows += [(algorithm, *pair, rank) for rank, pair in enumerate(ranked, start=1)]
    schema = "algorithm string, feature string, importance double, place int"
    return create_literal_df(features_df.sparkSession, rows, schema)
