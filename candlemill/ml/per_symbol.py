"""Per-symbol boosted tree models, stored as a table with one row per model.

Each task processes one symbol's feature rows at a time. Rows are unique per date, so group size is
bounded by the number of dates.
"""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, lit

from candlemill.ml import task_boosting
from candlemill.ml.inputs import (
    LABEL_COL,
    filter_complete_rows,
    input_array,
    select_features,
)
from candlemill.ml.trees import TreeSettings
from candlemill.operators.features import MODEL_INPUTS
from candlemill.schemas import BAR_KEY

# Pickle by value so that executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(task_boosting)

_MODEL_SCHEMA = (
    "symbol string, train_rows bigint, split_inputs array<array<int>>, "
    "thresholds array<array<double>>, leaves array<array<double>>"
)
_SCORED_SCHEMA = (
    "symbol string, date date, close float, prediction double, train_rows bigint"
)


def _prepare_examples(features_df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    df = filter_complete_rows(
        features_df, [*select_features(features_df, input_cols), LABEL_COL]
    )
    return df.select(*BAR_KEY, col(LABEL_COL).cast("float"), input_array(input_cols))


def fit_per_symbol(
    train_df: DataFrame,
    input_cols: Sequence[str] = MODEL_INPUTS,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit a model for each symbol with a complete row, recording feature names in ``inputs``."""
    params = (settings.trees, settings.depth, settings.bins, settings.step)
    grouped = _prepare_examples(train_df, input_cols).groupBy("symbol")
    models_df = grouped.applyInArrow(
        lambda rows: task_boosting.fit_group(rows, *params), _MODEL_SCHEMA
    )
    return models_df.withColumn("inputs", lit(list(input_cols)))


def score_per_symbol(
    models_df: DataFrame,
    features_df: DataFrame,
    input_cols: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Score complete rows per symbol, returning the close, ``prediction`` and ``train_rows``.

    Symbols without a model are dropped. The job fails if a model was fitted on different features.
    """
    df = _prepare_examples(features_df, input_cols)
    check = assert_true(
        col("inputs") == lit(list(input_cols)), "A model takes other inputs"
    )
    cogrouped = (
        models_df.where(check.isNull()).groupBy("symbol").cogroup(df.groupBy("symbol"))
    )
    return cogrouped.applyInArrow(task_boosting.score_group, _SCORED_SCHEMA)
