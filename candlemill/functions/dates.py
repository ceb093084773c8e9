"""Date and time expressions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    dayofweek,
    hour,
    lit,
    make_dt_interval,
    month,
    weekday,
    when,
)

from candlemill.functions.columns import ColumnOrName, as_column

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; return null for anything else.

    A plain cast is too lenient: it accepts ``2024-1-5``, padding and a trailing time.
    """
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def format_date(moment: ColumnOrName) -> Column:
    """Format a date or timestamp as a ``yyyy-MM-dd`` string."""
    return as_column(moment).cast("date").cast("string")


def day_of_week(day: ColumnOrName) -> Column:
    """Return the weekday as encoded for model training: Sunday is 1 and Saturday is 7."""
    return dayofweek(day)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday: Monday is 1 and Sunday is 7."""
    return weekday(day) + 1


def month_of_year(day: ColumnOrName) -> Column:
    """Return the month number, from 1 to 12."""
    return month(day)


def add_days(day: ColumnOrName, days: ColumnOrName | int) -> Column:
    """Add calendar days to a date, counting weekends and holidays."""
    return date_add(day, days)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal; ``lit`` would apply a time zone."""
    if moment.tzinfo is not None:
        raise ValueError(
            f"Exchange time has no time zone, but got {moment.isoformat()}"
        )
    return lit(moment.isoformat()).cast("timestamp_ntz")


def truncate_to_day(moment: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to midnight."""
    return as_column(moment).cast("date").cast("timestamp_ntz")


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` converts to the session time zone, which would shift timestamps that fall in a
    daylight saving gap.
    """
    return truncate_to_day(moment) + make_dt_interval(hours=hour(moment))


def is_midnight(moment: ColumnOrName) -> Column:
    """Check whether a ``timestamp_ntz`` is exactly midnight, as it is for a completed bar."""
    return as_column(moment) == truncate_to_day(moment)
