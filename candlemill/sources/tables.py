"""Input tables, each stored as a Parquet dataset and read with an explicit schema."""

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill import schemas
from candlemill.functions.dates import timestamp_ntz_literal
from candlemill.sources import folders
from candlemill.sources.bar_store import BarStore

TABLES = {
    "stored_bars": schemas.STORED_BARS,
    "vendor_quotes": schemas.VENDOR_QUOTES,
    "quote_files": schemas.QUOTE_FILES,
    "watchlist": schemas.WATCHLIST,
    "trading_days": schemas.TRADING_DAYS,
    "score_log": schemas.SCORE_LOG,
    "forecast_log": schemas.FORECAST_LOG,
    "report_files": schemas.REPORT_FILES,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "traded_bars": schemas.TRADED_BARS,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return folders.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def open_store(spark: SparkSession, data_dir: str) -> BarStore:
    """Open the ``stored_bars`` table in ``data_dir`` as a ``BarStore``."""
    return BarStore(spark, table_path(data_dir, "stored_bars"))


def scan_quotes(
    spark: SparkSession,
    path: str,
    symbols: Iterable[str] | None = None,
    start: date | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Read landed vendor quotes, optionally filtered by symbol and inclusive start date.

    Both filters are pushed down to the file scan.
    """
    quotes_df = spark.read.load(path, format=format, schema=schemas.VENDOR_QUOTES)
    if symbols is not None:
        quotes_df = quotes_df.where(col("symbol").isin(list(symbols)))
    if start is not None:
        quotes_df = quotes_df.where(
            col("quoted_at") >= timestamp_ntz_literal(datetime.combine(start, time()))
        )
    return quotes_df
