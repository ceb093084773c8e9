"""Helpers for creating the test SparkSession and small DataFrames."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.session import build_session
from candlemill.sources.bar_store import BarStore

NAN, INF = float("nan"), float("inf")


def start_session(shared_dir):
    """Start a SparkSession tuned for many small jobs, in a time zone that observes DST."""
    conf = {
        "spark.checkpoint.dir": str(shared_dir),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
        ),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark config values, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def frame(spark, rows, schema_ddl):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def values(df, column, order="date"):
    """Collect one column as a list, sorted by the ``order`` column."""
    return [value for _, value in collect_sorted_tuples(df, order, column)]


def day(day_number):
    """Convert a day number to a date, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def bars(spark, first=1, **closes_by_symbol):
    """Create consecutive daily bars for each symbol, with all OHLC prices set to the close."""
    rows = [
        (symbol, day(day_number), close, close, close, close, 100)
        for symbol, closes in closes_by_symbol.items()
        for day_number, close in enumerate(closes, start=first)
    ]
    return frame(spark, rows, f"symbol string, date date, {schemas.BAR_VALUE_FIELDS}")


def stored(spark, rows):
    """Create stored bars from ``(symbol, date string, close)`` tuples, with sequential IDs."""
    bar_rows = [
        (
            bar_id,
            {"oid": f"{bar_id:024x}"},
            symbol,
            date_str,
            close,
            close,
            close,
            close,
            100,
        )
        for bar_id, (symbol, date_str, close) in enumerate(rows, start=1)
    ]
    return frame(spark, bar_rows, schemas.STORED_BARS)


def create_bar_store(spark, path, rows):
    """Create a BarStore at ``path`` from rows in the format accepted by ``stored``."""
    stored(spark, rows).coalesce(1).write.parquet(path)
    return BarStore(spark, path)


def feed(spark, rows, first_id=1):
    """Create vendor quotes from ``(symbol, timestamp string, close)`` and an optional fetch time."""
    quote_rows = []
    for quote_id, (symbol, timestamp_str, close, *fetch_times) in enumerate(
        rows, start=first_id
    ):
        quoted_at = datetime.fromisoformat(timestamp_str)
        fetched_at = (
            datetime.fromisoformat(fetch_times[0])
            if fetch_times
            else quoted_at.replace(hour=18)
        )
        quote_rows.append(
            (
                quote_id,
                symbol,
                quoted_at,
                close,
                close,
                close,
                close,
                close,
                100,
                fetched_at,
            )
        )
    return frame(spark, quote_rows, schemas.VENDOR_QUOTES)
