"""Trading day arithmetic."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    sort_array,
    year,
)

from candlemill.functions.dates import add_days

_MAX_BROADCAST_DAYS = 200_000


class TradingCalendar:
    """The exchange's sessions, numbered from 1 so that trading days can be added and subtracted.

    The lookup tables have at most one row per calendar day from the first session to the last,
    and are broadcast only if that date range is small enough.
    """

    def __init__(self, trading_days: DataFrame):
        day = col("session_date")
        per_year = trading_days.groupBy(year(day).alias("year")).agg(
            count("*").alias("sessions"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
        )
        year_stats = sorted(per_year.collect())
        self._first = year_stats[0].first if year_stats else date.max
        self._is_small = (
            not year_stats
            or (year_stats[-1].last - self._first).days < _MAX_BROADCAST_DAYS
        )

        year_offset = map_from_arrays(
            lit([row.year for row in year_stats]).cast("array<int>"),
            lit([0, *accumulate(row.sessions for row in year_stats)][:-1]).cast(
                "array<int>"
            ),
        )[year(day)]
        number_in_year = row_number().over(Window.partitionBy(year(day)).orderBy(day))
        self._sessions = trading_days.select(
            day, (year_offset + number_in_year).alias("session_number")
        )

    def with_number(self, df: DataFrame, date_col: str = "date") -> DataFrame:
        """Add the ``session_number`` for each row's date, or null if the exchange was closed."""
        sessions = self._sessions.withColumnRenamed("session_date", date_col)
        return df.join(self._hinted(sessions), date_col, "left")

    def with_date(self, df: DataFrame, number_col: str, output_col: str) -> DataFrame:
        """Add the date for each row's session number, dropping rows outside the calendar."""
        return df.join(
            self._hinted(self._sessions.toDF(output_col, number_col)), number_col
        )

    def following_sessions(
        self, df: DataFrame, date_col: str, num_sessions: int
    ) -> DataFrame:
        """Add ``sessions``, an array of the next trading dates strictly after each row's date.

        The array is shorter near the calendar's end, and rows with no later session are dropped.
        """
        number = col("session_number")
        sessions = col("sessions")
        preceding_numbers = sequence(
            greatest(number - num_sessions, lit(0)), number - 1
        )
        next_sessions = (
            self._sessions.withColumn("session_number", explode(preceding_numbers))
            .groupBy("session_number")
            .agg(sort_array(collect_list("session_date")).alias("sessions"))
            .join(self._sessions, "session_number", "left")
        )
        # Non-trading days reuse the previous session's array; number 0 precedes the first session.
        range_end = add_days(sessions[0], -1)
        date_range = sequence(coalesce("session_date", range_end), range_end)
        sessions_by_day = next_sessions.select(
            explode(date_range).alias("_day"), "sessions"
        )
        df = df.withColumn("_day", greatest(date_col, add_days(lit(self._first), -1)))
        return df.join(self._hinted(sessions_by_day), "_day").drop("_day")

    def _hinted(self, lookup: DataFrame) -> DataFrame:
        return broadcast(lookup) if self._is_small else lookup
