"""Append-only store of daily bars, in any format that Spark can read and append to.

The store does not enforce key uniqueness. For each symbol and date, the row with the highest
``bar_id`` is the current version, so corrections are appended as new rows.

File-based stores partition appended rows by month, alongside any pre-existing files. A small
manifest records the highest id and points to a table of each symbol's latest date, so a load reads
only the affected partitions. The manifest is a cache: if it is missing, the same metadata is
computed by scanning the store.
"""

import hashlib
import json
import logging
import operator
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    lit,
    monotonically_increasing_id,
    substring,
    year,
    zeroifnull,
)
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.functions.dates import format_date
from candlemill.operators.bars import get_latest_date
from candlemill.schemas import BAR_KEY, BAR_VALUES
from candlemill.sources import folders
from candlemill.sources.files import CSV_OPTIONS
from candlemill.sources.literals import create_empty_df
from candlemill.sources.scratch import workspace

logger = logging.getLogger(__name__)

# Appended rows also record their fetch time and the date of the run that stored them.
_SCHEMA = f"{schemas.STORED_BARS}, fetched_at timestamp_ntz, run_date date"
_MANIFEST_PATH = "_ledger/state.json"
_MONTH_PARTITION_PREFIX = "month="
_MAX_PUSHED_RANGES = 64


def _get_schema(format: str) -> StructType:
    fields = StructType.fromDDL(_SCHEMA).fields
    return StructType([f for f in fields if format != "csv" or f.name != "_id"])


def _get_format_options(format: str, options: Mapping[str, str]) -> dict[str, str]:
    return {**(CSV_OPTIONS if format == "csv" else {}), **options}


def scan_bars(
    spark: SparkSession, format: str, options: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Read all stored rows with an explicit schema. CSV cannot store the ``_id`` struct."""
    return spark.read.load(
        format=format,
        schema=_get_schema(format),
        **_get_format_options(format, options),
    )


def append_bars(rows: DataFrame, format: str, options: Mapping[str, str]) -> None:
    """Append rows that already match the store's schema. The store assigns any object ids."""
    rows.write.save(
        format=format, mode="append", **_get_format_options(format, options)
    )


def _extract_month(date_col: str) -> Column:
    return substring(date_col, 1, len("yyyy-MM"))


def _build_month_filter(months: Collection[str]) -> Column:
    """Build a filter for date strings in ``months``, using ranges to allow predicate pushdown."""
    indexed = enumerate(sorted(months))
    groups = groupby(
        indexed, key=lambda pair: 12 * int(pair[1][:4]) + int(pair[1][5:]) - pair[0]
    )
    spans = [[month for _, month in group] for _, group in groups]
    if len(spans) > _MAX_PUSHED_RANGES:
        return _extract_month("date").isin(list(months))
    predicates = [
        col("date").between(f"{span[0]}-01", f"{span[-1]}-31") for span in spans
    ]
    return reduce(operator.or_, predicates, lit(False))


@dataclass(frozen=True)
class _StoreManifest:
    """Store metadata as of the last completed append.

    ``months`` maps each month partition to an upper bound on its ids. The ``last_dates`` table
    covers ids up to and including ``last_dates_id``, and all rows for ``run_date`` have ids above
    ``run_start_id``. ``other_files`` is a hash of file names, used to detect external writes.
    """

    other_files: str
    last_id: int
    months: dict[str, int]
    unfinished: bool = False
    last_dates: str | None = None
    last_dates_id: int = 0
    run_date: str = ""
    run_start_id: int = 0


@dataclass(frozen=True)
class BarStore:
    """A bar store backed by files at ``location``, or by a connector configured with ``options``.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    base: "BarStore | None" = None

    def working_copy(self, location: str) -> "BarStore":
        """Create a shallow clone of this store that writes its own appends to ``location``.

        No data is copied, so the cost is independent of the store's size.
        This store must not change while the clone is in use.
        """
        return BarStore(self.spark, location, base=self)

    def read(
        self, missing_ok: bool = False, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the stored rows, optionally filtered to ``months`` such as ``2024-01``.

        With ``missing_ok``, return an empty DataFrame if the store does not exist yet.
        """
        df = self._own_rows(missing_ok or self.base is not None, months)
        if months is not None:
            df = df.where(_build_month_filter(months))
        if self.base is None:
            return df
        return self.base.read(missing_ok, months).unionByName(
            df, allowMissingColumns=True
        )

    def read_months_of(self, bars: DataFrame, missing_ok: bool = True) -> DataFrame:
        """Read the stored rows for the months present in ``bars``."""
        valid_df = bars.where(year("date").between(1, 9999))
        months = valid_df.select(_extract_month("date")).distinct().collect()
        return self.read(missing_ok, months={month for (month,) in months})

    def rows_after(self, bar_id: int) -> DataFrame:
        """Read rows with an id above ``bar_id``, pruning partitions that have not changed since."""
        manifest, months = self._saved_ledger(), None
        if manifest and not manifest.unfinished:
            months = {
                month for month, last_id in manifest.months.items() if last_id > bar_id
            }
        df = self._own_rows(True, months).where(col("bar_id") > bar_id)
        if self.base is None:
            return df
        return self.base.rows_after(bar_id).unionByName(df, allowMissingColumns=True)

    def appended_rows(self, run_date: date | None = None) -> DataFrame:
        """Read the fetched quotes appended to this store, optionally filtered by ``run_date``."""
        manifest, months = self._saved_ledger(), None
        if manifest and not manifest.unfinished and manifest.run_date == str(run_date):
            months = {
                month
                for month, last_id in manifest.months.items()
                if last_id > manifest.run_start_id
            }
        df = self._own_rows(True, months).where(col("fetched_at").isNotNull())
        return df if run_date is None else df.where(col("run_date") == run_date)

    def last_id(self) -> int:
        """Return the highest stored ``bar_id``, or 0 if the store is empty."""
        manifest = self._saved_ledger()
        if manifest and not manifest.unfinished:
            return manifest.last_id
        return self.read(missing_ok=True).agg(F.max("bar_id")).first()[0] or 0

    def has_unfinished_append(self) -> bool:
        """Return whether the last append was interrupted and may have left a partial write."""
        manifest = self._saved_ledger()
        return bool(manifest and manifest.unfinished)

    def last_dates(self) -> DataFrame:
        """Return each symbol's ``last_date`` as of the last completed append.

        Only the writer may call this. The result is persisted with the manifest and updated
        incrementally from newly appended rows.
        """
        if self.location is None:
            return get_latest_date(self.read())
        manifest = self._ledger()
        if manifest.last_dates and manifest.last_dates_id == manifest.last_id:
            return self._saved_last_dates(manifest)
        df = (
            self.rows_after(manifest.last_dates_id)
            if manifest.last_dates
            else self.read(True)
        )
        keys_df = df.where(zeroifnull("bar_id") <= manifest.last_id).select(*BAR_KEY)
        if manifest.last_dates:
            previous_df = self._saved_last_dates(manifest)
            keys_df = keys_df.union(
                previous_df.select("symbol", format_date("last_date"))
            )
        relative_path = f"_ledger/last-dates-{uuid.uuid4().hex}"
        get_latest_date(keys_df).write.parquet(
            folders.join(self.location, relative_path)
        )
        manifest = replace(
            manifest, last_dates=relative_path, last_dates_id=manifest.last_id
        )
        self._save(manifest)
        return self._saved_last_dates(manifest)

    def append(self, bars: DataFrame, run_date: date | None = None) -> DataFrame:
        """Append bars, one per symbol and date, and return them as read back from the store.

        Empty input writes no rows. An interrupted append may leave a partial write, and last dates
        do not advance until the next append completes, so rerun the interrupted job first.
        """
        bars = bars.select(*BAR_KEY, *BAR_VALUES, "fetched_at")
        if self.location is None:
            return self._append_through_connector(bars, run_date)
        manifest = self._ledger()
        previous = self._scanned_ledger() if manifest.unfinished else manifest
        if run_date and str(run_date) > manifest.run_date:
            start_id = manifest.last_id if manifest.run_date else 0
            manifest = replace(manifest, run_date=str(run_date), run_start_id=start_id)
        self._save(replace(manifest, unfinished=True))

        partitioned_df = bars.withColumn(
            "month", _extract_month("date")
        ).repartitionByRange("month", "symbol")
        output_df = partitioned_df.sortWithinPartitions("month", *BAR_KEY).select(
            *_build_stored_columns(previous.last_id, run_date), "month"
        )
        observation = Observation()
        metrics = F.count("*"), F.max("bar_id"), concat_ws(" ", collect_set("month"))
        options = {**self.options, "path": self.location, "partitionBy": "month"}
        append_bars(output_df.observe(observation, *metrics), self.format, options)

        count, last_id, written_months = observation.get.values()
        last_id = last_id if count else previous.last_id
        months = previous.months | dict.fromkeys(written_months.split(), last_id)
        self._save(replace(manifest, last_id=last_id, months=months, unfinished=False))
        logger.info(
            "Stored %d new bars%s",
            count,
            f" in the run of {run_date}" if run_date else "",
        )
        return self._own_rows(True, written_months.split()).where(
            col("bar_id") > previous.last_id
        )

    def _append_through_connector(
        self, bars: DataFrame, run_date: date | None
    ) -> DataFrame:
        """Materialize bars before modifying the collection, then append in symbol and date order."""
        last_id = self.last_id()
        with workspace(self.spark, "append") as scratch:
            sorted_df = (
                scratch.table(bars).repartition("symbol").sortWithinPartitions(*BAR_KEY)
            )
            output_df = sorted_df.select(*_build_stored_columns(last_id, run_date))
            append_bars(output_df, self.format, self.options)
        return self.rows_after(last_id)

    def _own_rows(
        self, missing_ok: bool, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read this store's rows, excluding ``base`` and pruning partitions not in ``months``."""
        if self.location is None:
            return scan_bars(self.spark, self.format, self.options)
        if not missing_ok and not folders.exists(self.spark, self.location):
            raise FileNotFoundError(f"There is no bar store at {self.location}")
        stored_months, other_files = self._contents()
        selected_months = [
            month for month in stored_months if months is None or month in months
        ]
        if not selected_months and not other_files:
            return create_empty_df(self.spark, _get_schema(self.format))
        options = {
            **self.options,
            "path": self.location,
            "recursiveFileLookup": bool(stored_months),
        }
        if selected_months != stored_months:
            names = [
                *other_files,
                *(_MONTH_PARTITION_PREFIX + month for month in selected_months),
            ]
            options["path"] = [folders.join(self.location, name) for name in names]
        return scan_bars(self.spark, self.format, options)

    def _contents(self) -> tuple[list[str], list[str]]:
        """List the month partition values and the names of all other data files and directories."""
        names = folders.list_names(self.spark, self.location)
        months = [
            name.removeprefix(_MONTH_PARTITION_PREFIX)
            for name in names
            if name.startswith(_MONTH_PARTITION_PREFIX)
        ]
        return months, [
            name
            for name in names
            if not name.startswith((_MONTH_PARTITION_PREFIX, "_", "."))
        ]

    def _ledger(self) -> _StoreManifest:
        return self._saved_ledger() or self._scanned_ledger()

    def _scanned_ledger(self) -> _StoreManifest:
        (months, other_files), last_id = self._contents(), self.last_id()
        return _StoreManifest(
            _hash_names(other_files), last_id, dict.fromkeys(months, last_id)
        )

    def _saved_ledger(self) -> _StoreManifest | None:
        metadata = self.location and folders.read_metadata(
            self.spark, folders.join(self.location, _MANIFEST_PATH)
        )
        if metadata and metadata["other_files"] == _hash_names(self._contents()[1]):
            return _StoreManifest(**metadata)
        return None

    def _save(self, manifest: _StoreManifest) -> None:
        folders.write_metadata(
            self.spark, folders.join(self.location, _MANIFEST_PATH), asdict(manifest)
        )

    def _saved_last_dates(self, manifest: _StoreManifest) -> DataFrame:
        reader = self.spark.read.schema("symbol string, last_date date")
        return reader.parquet(folders.join(self.location, manifest.last_dates))


def _hash_names(names: list[str]) -> str:
    return hashlib.sha256(json.dumps(names).encode()).hexdigest()


def _build_stored_columns(last_id: int, run_date: date | None) -> list[Column | str]:
    return [
        (monotonically_increasing_id() + last_id + 1).alias("bar_id"),
        "symbol",
        format_date("date").alias("date"),
        *BAR_VALUES,
        "fetched_at",
        lit(run_date).cast("date").alias("run_date"),
    ]
