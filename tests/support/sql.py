"""Assertions for comparing DataFrames with DuckDB results and with each other."""

import math

import duckdb

from candlemill.sources.tables import TABLES, table_path


def connect(data_dir):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        connection.read_parquet(table_path(str(data_dir), name)).create_view(name)
    return connection


def assert_matches_duckdb(df, relation):
    """Assert that a DataFrame has a DuckDB result's columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = relation.to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    _assert_tables_equal(actual, expected)


def assert_same_rows(actual_df, expected_df):
    """Assert that two DataFrames contain the same rows, treating NaN values as equal."""
    _assert_tables_equal(
        actual_df.toArrow(), expected_df.select(*actual_df.columns).toArrow()
    )


def _get_column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _assert_tables_equal(actual, expected):
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(left, right), f"{actual.column_names}\n{left}\n{right}"


def _sorted_rows(table):
    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list | None)
        ]
        return exact_values, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=sort_key)


def _is_close(left, right):
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
