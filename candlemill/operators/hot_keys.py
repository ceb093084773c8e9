"""Skew-resistant joins and running aggregates for data with hot keys.

Most operators never need these: they first deduplicate by symbol and date, which limits each
symbol to one row per calendar day. Use these for results that retain every row of a log. Both
produce exactly the same results as a plain join or window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from candlemill.functions.columns import alias_columns
from candlemill.sources.scratch import materialize

HOT_GROUP_ROWS = 50_000
_MAX_HOT_KEYS = 100_000
_MAX_SALTS = 10_000
_SLICE = "_slice"


class SaltedJoin:
    """Joins to a lookup table that is unique on ``keys``, salting hot keys across many tasks.

    Only the lookup rows of hot keys are replicated. The hot key table is broadcast and holds at
    most ``_MAX_HOT_KEYS`` (key hash, salt count) pairs. Any other key accounts for too small a
    share of the rows to cause skew and is joined without salting.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_GROUP_ROWS
    ):
        self._keys = list(keys)
        counts = df.groupBy(xxhash64(*keys).alias("_key")).count()
        hot_keys = counts.where(col("count") > hot_rows).orderBy(desc("count"), "_key")
        salts = least(ceil(col("count") / hot_rows), lit(_MAX_SALTS))
        self._hot = broadcast(
            hot_keys.limit(_MAX_HOT_KEYS).select("_key", salts.alias("_salts"))
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, id_col: str, how: str
    ) -> DataFrame:
        """Run a salted inner or left join. ``id_col`` distinguishes rows with the same join key."""
        df = self._with_salt(df, pmod(xxhash64(id_col), col("_salts")))
        lookup = self._with_salt(lookup, explode(sequence(lit(0), col("_salts") - 1)))
        return df.join(lookup, [*self._keys, "_salt"], how).drop("_salt")

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key", xxhash64(*self._keys)).join(
            self._hot, "_key", "left"
        )
        return (
            joined.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows of a group, or the following rows if ``backward``.

    ``merge`` combines two partial results of ``aggregate``; either may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    backward: bool = False

    def frame(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        """Build the window. Always an expanding frame, which Spark evaluates in linear time."""
        sort_cols = map(desc if self.backward else asc, order_by)
        window = Window.partitionBy(*keys).orderBy(*sort_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)


def max_preceding(value: Column) -> RunningAggregate:
    """Return a running maximum over the preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def min_following(value: Column) -> RunningAggregate:
    """Return a running minimum over the following rows."""
    return RunningAggregate(value, F.min, least, backward=True)


def sum_preceding(value: Column) -> RunningAggregate:
    """Return a running sum over the preceding rows; null if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and ordered, for running aggregates over any group size.

    If any key is hot, the rows are range-partitioned into slices. Each slice is aggregated
    independently, and only the per-slice totals are exchanged between slices.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_rows: int = HOT_GROUP_ROWS,
    ) -> "OrderedGroups":
        """Create ordered groups, range-partitioning if the largest group exceeds ``hot_rows``."""
        max_group_size = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        if max_group_size > hot_rows:
            # Range bounds are sampled, so materialize the slices to keep them stable across reads.
            partitioned = df.repartitionByRange(*keys, *order_by)
            df = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        return cls(df, keys, order_by)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows, preserving their groups and slices."""
        return OrderedGroups(self.rows.where(condition), self.keys, self.order)

    def with_running(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add a column for each running aggregate."""
        is_sliced = _SLICE in self.rows.columns
        partition_cols = [*self.keys, _SLICE] if is_sliced else self.keys
        running_cols = {
            name: agg.aggregate(agg.value).over(agg.frame(partition_cols, self.order))
            for name, agg in aggregates.items()
        }
        df = self.rows.withColumns(running_cols)
        if is_sliced:
            df = df.join(self._carried(aggregates), partition_cols, "left")
            merged_cols = {
                name: agg.merge(col(name), col("_carried")[name])
                for name, agg in aggregates.items()
            }
            df = df.withColumns(merged_cols).drop("_carried")
        return OrderedGroups(df, self.keys, self.order)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the partial aggregates carried into each slice from the group's other slices.

        Only a slice's first and last group can span multiple slices, so this broadcast holds
        at most two rows per shuffle partition.
        """
        totals = self.rows.groupBy(*self.keys, _SLICE).agg(
            *alias_columns(
                {name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
            )
        )
        carried_cols = {
            name: agg.aggregate(col(name)).over(agg.frame(self.keys, [_SLICE]))
            for name, agg in aggregates.items()
        }
        totals = totals.select(
            *self.keys,
            _SLICE,
            struct(*alias_columns(carried_cols)).alias("_carried"),
            count("*").over(Window.partitionBy(*self.keys)).alias("_slices"),
        )
        return broadcast(totals.where(col("_slices") > 1).drop("_slices"))
