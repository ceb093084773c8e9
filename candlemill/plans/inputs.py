"""Default dates and cleaned input tables shared by the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.bars import get_current_bars, sound_bars
from candlemill.operators.features import (
    filter_scoring_period,
    time_split,
    build_training_features,
)
from candlemill.operators.forecast_checks import get_current_forecasts
from candlemill.operators.keyed import prune_by_lower_bound
from candlemill.operators.quotes import get_current_quotes
from candlemill.operators.scores import get_current_scores
from candlemill.operators.trading_calendar import TradingCalendar
from candlemill.sources.bar_store import BarStore
from candlemill.sources.scratch import new_scratch_path
from candlemill.sources.tables import open_store, read_table

TODAY = date(2024, 4, 12)
CUTOFF = date(2023, 12, 31)


class Inputs:
    """Reader for the raw tables in a data directory and their commonly used cleaned views."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self._spark, self._data_dir, name)

    def store(self) -> BarStore:
        """Open the bar store for reading."""
        return open_store(self._spark, self._data_dir)

    def working_store(self) -> BarStore:
        """Create a working copy of the bar store for jobs that append to it."""
        return self.store().working_copy(new_scratch_path(self._spark, "store"))

    def bars(self) -> DataFrame:
        """Return the latest version of each stored bar."""
        return get_current_bars(self.table("stored_bars"))

    def bars_after(self, cutoff: date) -> DataFrame:
        """Return the bars after the cutoff, without scanning older data."""
        return get_current_bars(
            filter_scoring_period(self.table("stored_bars"), cutoff)
        )

    def bars_through(self, cutoff: date) -> DataFrame:
        """Return the bars on or before the cutoff, without scanning newer data."""
        return get_current_bars(time_split(self.table("stored_bars"), cutoff)[0])

    def bars_for(self, df: DataFrame) -> DataFrame:
        """Return the bars, pruning those too old to match any date in ``df``."""
        return get_current_bars(prune_by_lower_bound(self.table("stored_bars"), df))

    def sound_bars(self) -> DataFrame:
        """Return the bars with a valid closing price."""
        return sound_bars(self.bars())

    def features(self) -> DataFrame:
        """Build the training features for all bars."""
        return build_training_features(self.bars())

    def quotes(self) -> DataFrame:
        """Return the latest vendor quote per symbol and date."""
        return get_current_quotes(self.table("vendor_quotes"))

    def scores(self) -> DataFrame:
        """Return the latest logged score per model, symbol and date."""
        return get_current_scores(self.table("score_log"))

    def forecasts(self) -> DataFrame:
        """Return the latest logged forecast per symbol, origin and date."""
        return get_current_forecasts(self.table("forecast_log"))

    def calendar(self) -> TradingCalendar:
        """Load the exchange's trading calendar."""
        return TradingCalendar(self.table("trading_days"))
