"""Feature selection and vector assembly."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from candlemill.functions.numbers import is_finite
from candlemill.operators.features import MODEL_INPUTS, split_name
from candlemill.schemas import BAR_KEY

LABEL_COL = "close"
FEATURES_COL = "features"


def select_features(
    df: DataFrame,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = BAR_KEY,
    label: str = LABEL_COL,
) -> list[str]:
    """Return the feature names: ``include``, or all columns except the label and ``exclude``.

    Raises ValueError if ``include`` contains the label (target leakage) or a missing column.
    """
    if include is None:
        return [name for name in df.columns if name.lower() not in {*exclude, label}]
    if label.lower() in map(str.lower, include):
        raise ValueError(f"The label {label!r} cannot be one of the model's inputs")
    available = set(map(str.lower, df.columns))
    if missing := [name for name in include if name.lower() not in available]:
        raise ValueError(
            f"The model's inputs {missing} are not among the columns {df.columns}"
        )
    return list(include)


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all the given columns are finite."""
    return df.where(reduce(and_, map(is_finite, columns)))


def build_assembler(input_cols: Sequence[str]) -> VectorAssembler:
    """Build the vector assembler stage, which is saved with the model to record feature order."""
    return VectorAssembler(
        inputCols=list(input_cols), outputCol=FEATURES_COL, handleInvalid="skip"
    )


def assemble_features(
    df: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Drop incomplete rows and add the feature vector column."""
    return build_assembler(input_cols).transform(filter_complete_rows(df, input_cols))


def input_array(input_cols: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, for use outside Spark ML."""
    return array(*[col(name).cast("double") for name in input_cols]).alias(FEATURES_COL)


def build_model_inputs(
    features_df: DataFrame, cutoff: date, input_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the label and feature array of each complete row, tagged ``train`` or ``test``."""
    input_cols = select_features(features_df, input_cols)
    return filter_complete_rows(features_df, input_cols).select(
        *BAR_KEY,
        split_name(cutoff),
        col(LABEL_COL).cast("double").alias("label"),
        input_array(input_cols),
    )
