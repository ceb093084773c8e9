"""Helpers for testing predefined queries with hand-written input rows and expected results."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.sources.tables import TABLES, table_path
from tests.support.spark import day, collect_sorted_tuples


def write_tables(data_dir, tables):
    """Write dict rows as Parquet tables. Missing fields are null; missing IDs are sequential."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
        records = [
            {schema.names[0]: row_id} | row for row_id, row in enumerate(rows, start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(data_dir, name)
        )


def assert_rows(df, expected):
    """Assert that a DataFrame's sorted rows equal ``expected``, comparing floats approximately."""
    expected_approx = [
        tuple(pytest.approx(v, nan_ok=True) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
    assert collect_sorted_tuples(df) == expected_approx


def at(day_number, hour=0):
    """Return the timestamp for ``hour`` on ``day(day_number)``."""
    return datetime.fromisoformat(f"{day(day_number)} {hour:02d}:00")


def make_bar_row(symbol, day_number, close, **overrides):
    """Build a stored bar row with all OHLC prices set to the close."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    return {
        "symbol": symbol,
        "date": str(day(day_number)),
        **prices,
        "volume": 100,
    } | overrides


def series(symbol, closes, first=1):
    """Build stored bar rows for consecutive days."""
    return [
        make_bar_row(symbol, day_number, close)
        for day_number, close in enumerate(closes, start=first)
    ]


def quote(symbol, day_number, close, **overrides):
    """Build a final end-of-day quote row, fetched on the evening of the same day."""
    timestamps = {"quoted_at": at(day_number), "fetched_at": at(day_number, 18)}
    return make_bar_row(symbol, day_number, close) | timestamps | overrides


def make_score_row(model, symbol, day_number, close, prediction):
    """Build a score log row."""
    return make_bar_row(symbol, day_number, close) | {
        "model": model,
        "prediction": prediction,
    }


def forecast(symbol, origin_day, target_day, prediction, issued_at=None):
    """Build a forecast log row. ``issued_at`` defaults to 20:00 on the origin date."""
    metadata = {
        "origin_date": day(origin_day),
        "issued_at": issued_at or at(origin_day, 20),
    }
    return {
        "symbol": symbol,
        "date": str(day(target_day)),
        "predicted_close": prediction,
    } | metadata


def action(symbol, day_number, kind, value):
    """Build a corporate action row for a split or payout."""
    return {"symbol": symbol, "ex_date": day(day_number), "kind": kind, "value": value}
