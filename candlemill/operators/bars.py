"""Clean and deduplicate stored rows into bars: one typed row per symbol and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, struct

from candlemill.functions.numbers import finite_or, is_finite, is_positive
from candlemill.operators.keyed import get_latest_by_key, filter_valid_keys
from candlemill.schemas import BAR_KEY, BAR_VALUES


def history_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by symbol and any extra keys, ordered by date.

    Apply it only to rows that are unique per date. Partition size is then bounded by the number of
    dates, regardless of how often a symbol was loaded.
    """
    return Window.partitionBy("symbol", *keys).orderBy("date")


def bar_values() -> Column:
    """Return the OHLCV columns as a struct. In structs, null equals null and NaN equals NaN."""
    return struct(*BAR_VALUES)


def rename_columns(df: DataFrame) -> DataFrame:
    """Lowercase the vendor's bar column names (``Date``, ``Open`` and so on)."""
    bar_cols = {*BAR_KEY, *BAR_VALUES}
    return df.toDF(
        *[name.lower() if name.lower() in bar_cols else name for name in df.columns]
    )


def drop_store_id(df: DataFrame) -> DataFrame:
    """Drop the ``_id`` column, which is internal to the store and cannot be written to CSV."""
    return df.drop("_id")


def cast_bars(bars: DataFrame, dtype: str = "float") -> DataFrame:
    """Cast OHLCV columns, by default to the float32 models use. Malformed values become null."""
    return bars.withColumns({name: col(name).try_cast(dtype) for name in BAR_VALUES})


def fill_missing(
    df: DataFrame, columns: Sequence[str] = BAR_VALUES, value: float = 0
) -> DataFrame:
    """Replace null, NaN and infinite values with ``value``, preserving column types."""
    dtypes = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {name: finite_or(name, lit(value).cast(dtypes[name])) for name in columns}
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=None if columns is None else list(columns))


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the stored rows that have a symbol and a valid date, without deduplicating."""
    missing_id_error = raise_error(
        "A stored row has no bar_id; import such a collection first"
    )
    bar_id = coalesce("bar_id", missing_id_error).alias("bar_id")
    return filter_valid_keys(raw_df.select(*BAR_KEY, *BAR_VALUES, bar_id))


def get_current_bars(raw_df: DataFrame) -> DataFrame:
    """Return the latest version of each bar, with its values unchanged."""
    return get_latest_by_key(filter_valid_rows(raw_df), BAR_KEY, "bar_id").drop(
        "bar_id"
    )


def normalize_external_bars(df: DataFrame) -> DataFrame:
    """Normalize column names and types and deduplicate a collection that has no ``bar_id``.

    Object IDs increase over time, so ``_id`` determines the latest version when present.
    """
    typed_df = cast_bars(rename_columns(df), "double")
    typed_df = filter_valid_keys(
        typed_df.withColumn("volume", col("volume").try_cast("bigint"))
    )
    order_by = ["_id", *BAR_VALUES] if "_id" in df.columns else BAR_VALUES
    return drop_store_id(
        get_latest_by_key(typed_df.select(*BAR_KEY, *order_by), BAR_KEY, *order_by)
    )


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Return the bars whose close is finite and positive."""
    return bars.where(is_positive("close"))


def sound_bars(bars: DataFrame) -> DataFrame:
    """Return the bars with a valid close: finite, positive and within the day's low-high range."""
    low = col("low")
    close = col("close")
    high = col("high")
    return bars.where((low > 0) & (low <= close) & (close <= high) & is_finite(high))


def get_latest_date(raw_df: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return the latest valid date per symbol as ``last_date``, or overall if ``by`` is empty."""
    return filter_valid_keys(raw_df).groupBy(*by).agg(F.max("date").alias("last_date"))


def get_latest_bar(history: DataFrame) -> DataFrame:
    """Return the row with the latest valid date for each symbol.

    Stored rows need no prior deduplication: ``bar_id`` breaks ties in the same pass.
    """
    order_by = ["date", "bar_id"] if "bar_id" in history.columns else ["date"]
    return get_latest_by_key(filter_valid_keys(history), ["symbol"], *order_by)
