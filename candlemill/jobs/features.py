"""Jobs that export features as CSV or update a stored feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from candlemill.operators.bars import get_current_bars, filter_valid_rows
from candlemill.operators.features import (
    FEATURE_SCHEMA,
    get_lookback_start_dates,
    recompute_affected_features,
    build_training_features,
)
from candlemill.operators.hot_keys import SaltedJoin
from candlemill.operators.ingest import get_changed_quotes, overlay_quotes
from candlemill.operators.keyed import get_latest_by_key
from candlemill.operators.quotes import get_current_quotes, normalize_quotes
from candlemill.schemas import BAR_KEY
from candlemill.sources.bar_store import BarStore
from candlemill.sources.files import scan_csv, write_csv
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.scratch import workspace
from candlemill.sources.versions import VersionedFolder


def export_features(
    store: BarStore, output_dir: str, single_file: bool = False
) -> None:
    """Write training features for the stored bars as CSV. ``output_dir`` must not exist yet."""
    write_csv(
        build_training_features(get_current_bars(store.read())), output_dir, single_file
    )


def read_export(
    spark: SparkSession, feature_dir: str, infer_types: bool = False
) -> DataFrame:
    """Read a feature export, using the latest published version if the directory is versioned.

    Schema inference costs a second pass, but supports reordered and extra columns. The symbol is
    always read as a string, so that ``0700`` is not parsed as a number.
    """
    if version := VersionedFolder(spark, feature_dir).latest():
        feature_dir = version.path
    schema = StructType.fromDDL(FEATURE_SCHEMA)
    if infer_types:
        inferred_schema = scan_csv(spark, feature_dir).schema
        symbol_field = schema["symbol"]
        schema = StructType(
            [
                symbol_field if field.name == "symbol" else field
                for field in inferred_schema
            ]
        )
    # The CSV reader turns empty strings into nulls. Exported symbols are never null, so undo that.
    return scan_csv(spark, feature_dir, schema).fillna({"symbol": ""})


def open_feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a stored feature table that supports upserts."""
    return KeyedTable(spark, path, FEATURE_SCHEMA, ("date", "symbol"))


def rebuild_features(table: KeyedTable, store: BarStore) -> None:
    """Rebuild a feature table from all stored bars."""
    table.replace(build_training_features(get_current_bars(store.read())))


def refresh_features(table: KeyedTable, store: BarStore, feed: DataFrame) -> DataFrame:
    """Merge new and changed quotes into a bar store and its feature table.

    For bars outside the window around a change, only the dates are shuffled. Only the affected
    feature rows are upserted; they are read back and returned. The store is updated last, so a
    rerun after an interruption still detects the changes.
    """
    stored_bars = store.read_months_of(normalize_quotes(feed))
    with workspace(store.spark, "refresh") as scratch:
        changes = scratch.table(
            get_changed_quotes(get_current_quotes(feed), stored_bars)
        )
        bar_versions = filter_valid_rows(store.read())
        start_dates = scratch.table(get_lookback_start_dates(bar_versions, changes))
        changed_symbol_bars = SaltedJoin(store.read(), ["symbol"]).join(
            bar_versions, start_dates, "bar_id", "inner"
        )
        bars_in_range = changed_symbol_bars.where(col("date") >= col("start")).drop(
            "start"
        )
        latest_bars = get_latest_by_key(bars_in_range, BAR_KEY, "bar_id")
        upserted = table.upsert(
            recompute_affected_features(
                overlay_quotes(latest_bars, changes), col("changed")
            )
        )
        store.append(changes)
    return upserted
