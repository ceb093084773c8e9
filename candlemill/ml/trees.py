"""Train and score a single tree ensemble model across all symbols."""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cache, partial
from threading import Lock
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from candlemill.ml import boosting
from candlemill.ml.inputs import (
    LABEL_COL,
    FEATURES_COL,
    build_assembler,
    filter_complete_rows,
    select_features,
)
from candlemill.operators.features import MODEL_INPUTS, time_split
from candlemill.operators.forecasts import DEFAULT_SEED
from candlemill.operators.metrics import regression_metrics
from candlemill.schemas import BAR_KEY

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

# Minimum row count at which boosting uses packed rows. Affects performance only, not the model.
PACKED_FROM_ROWS = 500_000

_ROWS_IN_ONE_PARTITION = 25_000
_MAX_CONCURRENT_FITS = 6


@dataclass(frozen=True)
class TreeSettings:
    """Tree ensemble hyperparameters. ``step`` is the learning rate and applies to boosting only.

    Spark samples bin edges and bootstraps per partition, so the number of ``partitions`` affects
    the model just as the seed does. By default it depends only on the training row count, so the
    same data and settings produce the same model on any cluster.
    """

    trees: int = 20
    depth: int = 5
    bins: int = 32
    step: float = 0.1
    seed: int = DEFAULT_SEED
    partitions: int | None = None


@dataclass(frozen=True)
class Model:
    """A fitted pipeline with its training row count, last training date and hyperparameters.

    Training on packed rows also records ``train_losses``, the MSE after each boosting iteration.
    """

    pipeline: PipelineModel
    train_rows: int | None = None
    last_train_date: date | None = None
    settings: TreeSettings | None = None
    train_losses: tuple[float, ...] | None = None

    @property
    def inputs(self) -> list[str]:
        """The feature columns, in the order the model expects."""
        return self.pipeline.stages[0].getInputCols()

    @property
    def ensemble(self) -> GBTRegressionModel | RandomForestRegressionModel:
        """The fitted tree ensemble, which is the last pipeline stage."""
        return self.pipeline.stages[-1]


class Metrics(NamedTuple):
    """Regression metrics over ``scores`` rows. ``r2`` is None if the actual close is constant."""

    scores: int
    rmse: float | None
    mae: float | None
    r2: float | None


class Evaluation(NamedTuple):
    """A model with its test set predictions and metrics."""

    model: Model
    scored: DataFrame
    metrics: Metrics


@dataclass(frozen=True)
class TrainingSet:
    """Complete rows assembled into feature vectors, partitioned once and reused across fits."""

    examples: DataFrame
    inputs: Sequence[str]
    label: str
    rows: int
    last_date: date
    partitions: int
    binned: Callable[[int, int], boosting.BinnedRows]
    _binning: Lock = field(default_factory=Lock, init=False)

    def fit_gbt(self, settings: TreeSettings) -> Model:
        """Fit gradient-boosted trees with squared loss."""
        regressor = GBTRegressor(
            maxIter=settings.trees, stepSize=settings.step, lossType="squared"
        )
        return self._fit(regressor, settings)

    def fit_random_forest(self, settings: TreeSettings) -> Model:
        """Fit a random forest that considers a third of the features at each split."""
        regressor = RandomForestRegressor(
            numTrees=settings.trees, featureSubsetStrategy="onethird"
        )
        return self._fit(regressor, settings)

    def _fit(
        self, regressor: GBTRegressor | RandomForestRegressor, settings: TreeSettings
    ) -> Model:
        regressor.setParams(
            featuresCol=FEATURES_COL,
            labelCol=self.label,
            maxDepth=settings.depth,
            maxBins=settings.bins,
            seed=settings.seed,
        )
        if isinstance(regressor, GBTRegressor) and self._is_packed(settings):
            with self._binning:
                binned = self.binned(settings.bins, settings.seed)
            ensemble, losses = boosting.fit(
                self.examples.sparkSession, binned, regressor
            )
        else:
            ensemble = regressor.fit(self.examples)
            losses = None
        pipeline = PipelineModel([build_assembler(self.inputs), ensemble])
        resolved_settings = replace(settings, partitions=self.partitions)
        return Model(pipeline, self.rows, self.last_date, resolved_settings, losses)

    def _is_packed(self, settings: TreeSettings) -> bool:
        is_supported = (
            settings.depth in boosting.DEPTHS and settings.bins in boosting.BIN_COUNTS
        )
        return is_supported and settings.trees > 0 and self.rows >= PACKED_FROM_ROWS


@contextmanager
def training_set(
    train: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    label: str = LABEL_COL,
    partitions: int | None = None,
) -> Iterator[TrainingSet]:
    """Yield a ``TrainingSet`` of the complete rows, cached until the context exits.

    ``train`` is scanned several times, so pass a materialized table if it is large.
    """
    inputs = select_features(train, inputs, label=label)
    complete_df = filter_complete_rows(train, [*inputs, label])
    row_count, last_date = complete_df.agg(count("*"), F.max("date")).first()
    if row_count == 0:
        raise ValueError(
            "The training set is empty: no row has the label and all inputs"
        )

    # Spark samples bin edges and bootstraps by row position. Repartitioning and sorting by key
    # makes the model independent of the storage layout and of other rows in the source table.
    partitions = partitions or default_partitions(row_count)
    sorted_df = complete_df.repartition(partitions, *BAR_KEY).sortWithinPartitions(
        *BAR_KEY
    )
    examples = (
        build_assembler(inputs)
        .transform(sorted_df)
        .select(FEATURES_COL, label)
        .persist()
    )
    bin_rows = cache(
        partial(boosting.bin_rows, complete_df, [*inputs, label], sorted_df, row_count)
    )
    try:
        yield TrainingSet(
            examples, inputs, label, row_count, last_date, partitions, bin_rows
        )
    finally:
        examples.unpersist()


def default_partitions(row_count: int) -> int:
    """Return the partition count: 1 for 25,000 rows, 12 for a million, 1,170 for a billion.

    Training makes one pass per tree level, so the count scales sublinearly; the scheduling
    overhead of many small tasks would outweigh the extra parallelism.
    """
    return math.ceil((row_count / _ROWS_IN_ONE_PARTITION) ** (2 / 3))


def fit_gbt(
    train: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    settings: TreeSettings = TreeSettings(),
    label: str = LABEL_COL,
) -> Model:
    """Fit gradient-boosted trees on the complete rows."""
    with training_set(train, inputs, label, settings.partitions) as dataset:
        return dataset.fit_gbt(settings)


def fit_random_forest(
    train: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    settings: TreeSettings = TreeSettings(),
    label: str = LABEL_COL,
) -> Model:
    """Fit a random forest on the complete rows."""
    with training_set(train, inputs, label, settings.partitions) as dataset:
        return dataset.fit_random_forest(settings)


ALGORITHMS = {"boosted_trees": fit_gbt, "random_forest": fit_random_forest}


def run_concurrently(
    spark: SparkSession, fits: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent fits concurrently, as a single fit leaves the cluster idle between passes."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(fit)) for fit in fits]
        return [future.result() for future in futures]


def score(model: Model, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column, dropping rows with null or non-finite features."""
    inputs = select_features(df, model.inputs, label=model.ensemble.getLabelCol())
    return model.pipeline.transform(filter_complete_rows(df, inputs)).drop(FEATURES_COL)


def evaluate(model: Model, test: DataFrame) -> Evaluation:
    """Score the test set and compute regression metrics."""
    scored_df = score(model, test)
    metrics_row = regression_metrics(
        scored_df, actual=model.ensemble.getLabelCol()
    ).first()
    return Evaluation(model, scored_df, Metrics(*metrics_row))


def require_test_rows(test: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> None:
    """Fail fast, before an expensive fit, if the test set has no complete rows."""
    if filter_complete_rows(test, inputs).isEmpty():
        raise ValueError(
            "The test set is empty: no row after the cutoff has all inputs"
        )


def train_and_evaluate(
    features: DataFrame,
    cutoff: date,
    algorithm: str = "boosted_trees",
    settings: TreeSettings = TreeSettings(),
    inputs: Sequence[str] = MODEL_INPUTS,
) -> Evaluation:
    """Fit one of ``ALGORITHMS`` on rows on or before the cutoff and evaluate it on later rows."""
    inputs = select_features(features, inputs)
    train, test = time_split(features, cutoff)
    require_test_rows(test, inputs)
    evaluation = evaluate(ALGORITHMS[algorithm](train, inputs, settings), test)
    logger.info("%s trained through %s: %s", algorithm, cutoff, evaluation.metrics)
    return evaluation
