"""Streaming jobs that turn the vendor's feed into bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lag, lead, struct

from candlemill import schemas
from candlemill.functions.numbers import is_positive
from candlemill.operators.bars import history_window
from candlemill.operators.features import FEATURE_COLUMNS
from candlemill.operators.ingest import exclude_stored_quotes
from candlemill.operators.keyed import get_latest_by_key, with_typed_date
from candlemill.operators.quotes import (
    get_current_quotes,
    get_first_quotes,
    normalize_quotes,
)
from candlemill.schemas import BAR_KEY, BAR_VALUE_FIELDS, BAR_VALUES
from candlemill.sources.bar_store import BarStore
from candlemill.streaming.features import FeatureHistory, versioned
from candlemill.streaming.job import StreamJob, landed_files


class QuoteIngest(StreamJob):
    """Appends the first quote for each symbol and date not already in the bar store.

    Deduplication uses keys rather than a date high-water mark, so files may arrive out of order,
    and replaying a partially appended batch adds only the missing rows. Only the months present
    in the batch are read.
    """

    def __init__(self, store: BarStore, folder: str):
        super().__init__(store.spark, folder)
        self._store = store

    def apply(self, batch: DataFrame, label: str) -> None:
        stored_bars = self._store.read_months_of(normalize_quotes(batch))
        self._store.append(exclude_stored_quotes(get_first_quotes(batch), stored_bars))

    def read(self) -> DataFrame:
        return with_typed_date(self._store.appended_rows()).select(
            *BAR_KEY, *BAR_VALUES
        )


def ingest_available(landing_dir: str, store: BarStore, folder: str) -> None:
    """Ingest the quotes that arrived since the last run checkpointed in ``folder``, then stop."""
    QuoteIngest(store, folder).run(
        landed_files(store.spark, landing_dir, schemas.VENDOR_QUOTES)
    )


class CurrentBars(StreamJob):
    """Upserts the latest quote for each symbol and date as final values replace snapshots."""

    def __init__(self, spark: SparkSession, folder: str, expire: bool = False):
        super().__init__(spark, folder, expire)
        schema = f"symbol string, date date, quote_id bigint, {BAR_VALUE_FIELDS}, is_final boolean"
        self._bars = self.table("bars", schema, ("date", "symbol"))

    def apply(self, batch: DataFrame, label: str) -> None:
        self._bars.upsert_newer(get_current_quotes(batch), "quote_id", label)

    def read(self) -> DataFrame:
        return self._bars.read()


class LatestCloses(StreamJob):
    """Maintains each symbol's latest close and its return since the previous close.

    Dates are never deleted, so the state only needs the two most recent dates per symbol.
    """

    def __init__(self, spark: SparkSession, folder: str, expire: bool = False):
        super().__init__(spark, folder, expire)
        close_type = "struct<date: date, quote_id: bigint, close: double>"
        schema = f"symbol string, latest {close_type}, previous {close_type}"
        self._board = self.table("board", schema, ["symbol"])

    def apply(self, batch: DataFrame, label: str) -> None:
        quotes = normalize_quotes(batch).where(is_positive("close"))
        quotes = quotes.select(*BAR_KEY, "quote_id", "close")
        stored_closes = (
            self._board.matching(quotes, ["symbol"])
            .select("symbol", inline(array("latest", "previous")))
            .where(col("date").isNotNull())
        )
        close_struct = struct("date", "quote_id", "close")
        window = history_window()
        closes = get_latest_by_key(
            quotes.unionByName(stored_closes), BAR_KEY, "quote_id"
        ).select(
            "symbol",
            close_struct.alias("latest"),
            lag(close_struct).over(window).alias("previous"),
            lead("date").over(window).alias("next_date"),
        )
        self._board.upsert(closes.where(col("next_date").isNull()), label)

    def read(self) -> DataFrame:
        return self._board.read().select(
            "symbol",
            "latest.date",
            "latest.close",
            col("previous.date").alias("previous_date"),
            col("previous.close").alias("previous_close"),
            (col("latest.close") / col("previous.close") - 1).alias("move"),
        )


class LiveFeatures(StreamJob):
    """Maintains training features for quoted bars, recomputing rows affected by late quotes."""

    def __init__(self, spark: SparkSession, folder: str, expire: bool = False):
        super().__init__(spark, folder, expire)
        self._history = FeatureHistory(self)

    def apply(self, batch: DataFrame, label: str) -> None:
        self._history.merge(
            versioned(normalize_quotes(batch), "quote_id", is_quoted=True), label
        )

    def read(self) -> DataFrame:
        return self._history.table.read().select(*FEATURE_COLUMNS)
