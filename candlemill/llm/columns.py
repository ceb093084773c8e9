"""Helpers for adding result columns to DataFrames with arbitrary column names."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline_outer
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from candlemill.llm.arrays import chunks

SLICE_SIZE = 1 << 18

BatchFunction = Callable[..., Sequence[pa.Array | np.ndarray | list]]


def private_name(purpose: str) -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return f"_{purpose}_{uuid.uuid4().int % 10**12}"


def as_text(name: str) -> Column:
    """Cast a column to string, even if it holds only untyped nulls."""
    return col(name).cast("string")


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of a string or list array, each with about ``size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return chunks(length_fn(values).fill_null(0).to_numpy(), size)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema_ddl: str,
    make_batch_fn: Callable[[], BatchFunction],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the ``schema_ddl`` columns, computed from ``inputs`` on Arrow batches, without a shuffle.

    Each task calls ``make_batch_fn`` once. The resulting function takes one array per input and
    returns one array per output field. Batches are split by applying ``iter_slices`` to the first
    input. Only ``inputs`` leave the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_columns(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], slice_size):
                results = batch_fn(*(column[row_slice] for column in columns))
                typed_arrays = [
                    (
                        result.cast(field.type)
                        if isinstance(result, pa.Array)
                        else pa.array(result, field.type)
                    )
                    for result, field in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(typed_arrays, fields=arrow_fields)

    result_col = private_name("result")
    result_df = df.select(
        "*", arrow_udf(compute_columns, schema)(*inputs).alias(result_col)
    )
    # Unlike a projection, a generator prevents a downstream filter from re-evaluating the UDF.
    return (
        result_df.drop(*schema.names)
        .select("*", inline_outer(array(result_col)))
        .drop(result_col)
    )
