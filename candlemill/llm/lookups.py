"""Join helpers for narrow lookup tables, from broadcastable to corpus-sized."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from candlemill.operators.hot_keys import SaltedJoin

BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``BROADCAST_ROWS``.

    Assumes a narrow table with only a few numeric values per row.
    """
    return broadcast(table) if row_count <= BROADCAST_ROWS else table


def join_lookup(
    df: DataFrame, table: DataFrame, row_count: int, key: str, spread: str
) -> DataFrame:
    """Left-join a lookup table that is unique on ``key`` and has at most ``row_count`` rows.

    Falls back to a shuffle join if the table is too large to broadcast. Hot keys are then salted
    using the ``spread`` column to distribute their rows across tasks.
    """
    if row_count <= BROADCAST_ROWS:
        return df.join(broadcast(table), key, "left")
    return SaltedJoin(df, [key]).join(df, table, spread, "left")
