"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression with its key, for use in ``select``, ``agg`` or ``struct``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def stack_rows(
    label_col: str, rows: Mapping[object, Mapping[str, ColumnOrName]]
) -> Column:
    """Unpivot each input row into one row per entry of ``rows``, with its key in ``label_col``."""
    structs = [
        struct(lit(key).alias(label_col), *alias_columns(fields))
        for key, fields in rows.items()
    ]
    return inline(array(*structs))


def map_lookup(key: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up each row's key in a small mapping; return null if the key is missing."""
    matches = [
        when(as_column(key) == map_key, lit(value))
        for map_key, value in mapping.items()
    ]
    return coalesce(*matches, lit(None))
