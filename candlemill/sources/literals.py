"""Small DataFrames built from literal values, such as settings or model metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, avoiding ``createDataFrame``'s Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    values = array(*[struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows])
    return spark.range(1, numPartitions=1).select(inline(values))
