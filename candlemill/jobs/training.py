"""Jobs that train models and promote them to serving."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.jobs.features import read_export
from candlemill.ml.experiments import Experiment, Trial, run_grid_search
from candlemill.ml.inputs import select_features
from candlemill.ml.per_symbol import fit_per_symbol, score_per_symbol
from candlemill.ml.saved_models import load_model, save_model
from candlemill.ml.trees import (
    Evaluation,
    Model,
    TreeSettings,
    evaluate,
    fit_gbt,
    require_test_rows,
    train_and_evaluate,
)
from candlemill.operators.features import MODEL_INPUTS, time_split
from candlemill.operators.metrics import regression_metrics
from candlemill.sources import folders
from candlemill.sources.files import (
    scan_parquet,
    write_json,
    write_json_parts,
    write_parquet,
)
from candlemill.sources.literals import create_literal_df
from candlemill.sources.scratch import materialize_numeric_parquet

logger = logging.getLogger(__name__)

EXPERIMENT_SCHEMA = "variant string, scores bigint, rmse double, mae double, r2 double"
DECISION_SCHEMA = (
    "role string, last_train_date date, train_rows bigint, test_rows bigint, "
    "rmse double, mae double, r2 double, serving boolean"
)


class TuningResult(NamedTuple):
    """Grid search trials, best first, and the test evaluation of the refitted best model."""

    trials: list[Trial]
    winner: Evaluation


def train_model(
    spark: SparkSession,
    feature_dir: str,
    cutoff: date,
    model_dir: str | None = None,
    algorithm: str = "boosted_trees",
    settings: TreeSettings = TreeSettings(),
    inputs: Sequence[str] = MODEL_INPUTS,
    infer_types: bool = False,
    parsed: DataFrame | None = None,
) -> Evaluation:
    """Train on a feature export through the cutoff and evaluate on the remaining rows.

    If ``model_dir`` is set, the model and its metrics overwrite those saved there. Pass an already
    materialized export as ``parsed`` to avoid parsing the CSV again.
    """
    export = read_export(spark, feature_dir, infer_types)
    inputs = select_features(export, inputs)
    features = (
        materialize_numeric_parquet(export, "features") if parsed is None else parsed
    )
    evaluation = train_and_evaluate(features, cutoff, algorithm, settings, inputs)
    if model_dir is not None:
        save_model(spark, evaluation.model, model_dir, evaluation.metrics)
    return evaluation


def report_experiment(experiment: Experiment, report_dir: str) -> None:
    """Publish the metrics of each experiment variant (method or cutoff)."""
    rows = [(str(variant), *metrics) for variant, metrics in experiment.metrics.items()]
    write_json(
        create_literal_df(experiment.scored.sparkSession, rows, EXPERIMENT_SCHEMA),
        report_dir,
    )


def tune_model(
    features: DataFrame,
    train_end: date,
    cutoff: date,
    model_dir: str,
    depths: Sequence[int] = (3, 5, 7),
    bins: Sequence[int] = (32, 128),
    settings: TreeSettings = TreeSettings(),
) -> TuningResult:
    """Tune tree depth and bin count, validating on the rows between ``train_end`` and the cutoff.

    The best model is refitted through the cutoff, evaluated on the later rows and saved.
    """
    trials = run_grid_search(features, train_end, cutoff, depths, bins, settings)
    evaluation = train_and_evaluate(features, cutoff, settings=trials[0].settings)
    save_model(features.sparkSession, evaluation.model, model_dir, evaluation.metrics)
    return TuningResult(trials, evaluation)


def promote_if_better(
    challenger: Model, holdout_df: DataFrame, model_dir: str
) -> DataFrame:
    """Promote the challenger only if its holdout RMSE is lower than the incumbent's.

    ``holdout_df`` must exclude the training rows of both models. Their metrics and the decision
    are returned, and published in ``model_dir`` as ``decisions``.
    """
    spark = holdout_df.sparkSession
    require_test_rows(holdout_df, challenger.inputs)
    evaluations = {
        "incumbent": evaluate(load_model(spark, model_dir), holdout_df),
        "challenger": evaluate(challenger, holdout_df),
    }
    should_promote = (
        evaluations["challenger"].metrics.rmse < evaluations["incumbent"].metrics.rmse
    )
    serving_role = "challenger" if should_promote else "incumbent"
    if should_promote:
        save_model(spark, challenger, model_dir, evaluations["challenger"].metrics)
    rows = [
        (role, model.last_train_date, model.train_rows, *metrics, role == serving_role)
        for role, (model, _, metrics) in evaluations.items()
    ]
    decision = create_literal_df(spark, rows, DECISION_SCHEMA)
    write_json(decision, folders.join(model_dir, "decisions"))
    logger.info(
        "The %s serves from %s: %s",
        serving_role,
        model_dir,
        evaluations[serving_role].metrics,
    )
    return decision


def retrain_and_promote(
    features: DataFrame,
    cutoff: date,
    model_dir: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a challenger through the cutoff and promote it if it has lower RMSE on later rows."""
    train_df, holdout_df = time_split(features, cutoff)
    require_test_rows(holdout_df)
    return promote_if_better(
        fit_gbt(train_df, settings=settings), holdout_df, model_dir
    )


def train_symbol_models(
    features: DataFrame,
    cutoff: date,
    output_dir: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a model per symbol through the cutoff, and return the later rows with predictions.

    Writes ``models``, ``predictions`` and a ``report`` to ``output_dir``. The report has each
    symbol's ``metrics`` and the ``untrained`` symbols, which have no complete training row.
    """
    train_df, test_df = time_split(features, cutoff)
    fitted_models = fit_per_symbol(train_df, settings=settings)
    models = write_parquet(fitted_models, folders.join(output_dir, "models"))
    scored = write_parquet(
        score_per_symbol(models, test_df), folders.join(output_dir, "predictions")
    )
    report = {
        "metrics": regression_metrics(scored, ["symbol"]),
        "untrained": features.select("symbol")
        .distinct()
        .join(models, "symbol", "left_anti"),
    }
    write_json_parts(features.sparkSession, report, folders.join(output_dir, "report"))
    return scored


def load_symbol_models(
    spark: SparkSession, output_dir: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Load the models saved by ``train_symbol_models``, optionally filtered by symbol."""
    models = scan_parquet(spark, folders.join(output_dir, "models"))
    return (
        models if symbols is None else models.where(col("symbol").isin(list(symbols)))
    )
