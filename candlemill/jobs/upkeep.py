"""Maintenance jobs that derive cleaned tables from the store and feed without modifying either."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from candlemill.operators.bars import get_current_bars
from candlemill.operators.quotes import quote_revisions
from candlemill.operators.store_checks import validate_rows, compact_bars
from candlemill.operators.trading_calendar import TradingCalendar
from candlemill.schemas import BAR_KEY
from candlemill.sources.bar_store import BarStore
from candlemill.sources.files import write_parquet

logger = logging.getLogger(__name__)


class CompactionResult(NamedTuple):
    """The compacted bars as read back, with counts of kept, superseded and missing-key rows."""

    bars: DataFrame
    kept: int
    superseded: int
    without_key: int


class ValidationResult(NamedTuple):
    """The accepted and quarantined rows as read back, with failure counts by reason."""

    accepted: DataFrame
    quarantined: DataFrame
    reasons: dict[str, int]


def compact_store(store: BarStore, output_dir: str) -> CompactionResult:
    """Publish the store as a typed table, deduplicated by symbol and date."""
    raw_df = store.read()
    bars = write_parquet(
        compact_bars(raw_df).sortWithinPartitions("date", "symbol"), output_dir
    )
    n_bars, n_versions = bars.agg(count("*"), zeroifnull(F.sum("versions"))).first()
    result = CompactionResult(
        bars, n_bars, n_versions - n_bars, raw_df.count() - n_versions
    )
    logger.info(
        "Compacted the store: %d rows kept, %d superseded, %d without a key",
        *result[1:]
    )
    return result


def bucket_store(
    store: BarStore, table_name: str, location: str, n_buckets: int
) -> DataFrame:
    """Save the current bars as a new catalog table bucketed by symbol, and return it.

    Features and other per-symbol operators need two shuffles on the raw store and none on this
    table, which pays off when many of them run on the same bars.
    """
    bars = get_current_bars(store.read()).repartition(n_buckets, "symbol")
    writer = bars.write.bucketBy(n_buckets, "symbol").sortBy(*BAR_KEY)
    writer.saveAsTable(
        table_name, format="parquet", mode="errorifexists", path=location
    )
    return store.spark.table(table_name)


def validate_store(
    store: BarStore, calendar: TradingCalendar, output_dir: str
) -> ValidationResult:
    """Write each stored row in full to partition ``verdict=accepted`` or ``verdict=quarantined``."""
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    validated_df = validate_rows(store.read(), calendar).withColumn("verdict", verdict)
    output_df = write_parquet(validated_df, output_dir, partition_by=["verdict"])
    accepted_df = output_df.where(col("verdict") == "accepted").drop(
        "verdict", "reason"
    )
    quarantined_df = output_df.where(col("verdict") == "quarantined").drop("verdict")
    reason_counts = dict(quarantined_df.groupBy("reason").count().collect())
    logger.info("Quarantined rows by reason: %s", reason_counts)
    return ValidationResult(accepted_df, quarantined_df, reason_counts)


def record_revisions(feed: DataFrame, output_dir: str) -> DataFrame:
    """Publish the revision history of each quoted bar, and return the table as read back."""
    return write_parquet(quote_revisions(feed), output_dir)
