"""Key validation, deduplication and per-group ranking."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from candlemill.functions.dates import parse_date

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)


def with_typed_date(df: DataFrame) -> DataFrame:
    """Parse the ``date`` column unless it is already a date. Malformed values become null."""
    return df if _has_typed_date(df) else df.withColumn("date", parse_date("date"))


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null symbol and a valid date, casting the date to ``DateType``."""
    with_symbol = df.where(col("symbol").isNotNull())
    date_col = col("date")
    if _has_typed_date(df):
        return with_symbol.where(date_col.isNotNull())
    # Filtering on the parsed column would validate each string twice: to filter and to convert.
    return with_symbol.where(parse_date(date_col).isNotNull()).withColumn(
        "date", date_col.try_cast("date")
    )


def _has_typed_date(df: DataFrame) -> bool:
    return isinstance(df.schema["date"].dataType, DateType)


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: str, totals: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus any ``totals`` over all the key's rows.

    Tied rows must be exact duplicates. This uses an aggregation rather than a window, so rows are
    partially aggregated before the shuffle and keys with many versions do not cause skew.
    """
    return _deduplicate_by_key(max_by, df, keys, order_by, totals)


def get_earliest_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Return the earliest row per key by ``order_by``. See ``get_latest_by_key``."""
    return _deduplicate_by_key(min_by, df, keys, order_by, ())


def _deduplicate_by_key(
    agg_func: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Sequence[Column],
) -> DataFrame:
    fields = [field for field in df.schema if field.name not in keys]
    value_cols = [field.name for field in fields]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1 and all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in fields
    ):
        # Fixed-width buffers allow hash aggregation; a struct would force sort aggregation.
        return grouped.agg(
            *[agg_func(name, order_by[0]).alias(name) for name in value_cols], *totals
        )
    deduped = grouped.agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row"), *totals
    )
    return deduped.select(
        *["_row.*" if name == "_row" else name for name in deduped.columns]
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so groups may be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def prune_by_lower_bound(
    df: DataFrame, other: DataFrame, column: str = "date"
) -> DataFrame:
    """Keep rows whose ``column`` is at least the minimum of that column in ``other``.

    Applied before a join on that column, this leaves the result unchanged, but the bound is pushed
    down to the scan, skipping history that cannot match. Valid date strings sort chronologically.
    """
    lower_bound = other.agg(F.min(column).cast(df.schema[column].dataType))
    return df.where(col(column) >= lower_bound.scalar())
