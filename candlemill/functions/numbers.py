"""Numeric validation, parsing, rounding and formatting, and deterministic random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    format_number,
    lit,
    md5,
    replace,
    right,
    substring,
    when,
)

from candlemill.functions.columns import ColumnOrName, as_column

_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_PLAIN_INTEGER = r"\A-?[0-9]+\z"
_DRAW_HEX_DIGITS = 13
# At or above this threshold, doubles are so far apart that the fractional part never rounds to 1.
_LARGE_PRICE = 2.0**42


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark sorts NaN above infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def is_positive(value: ColumnOrName) -> Column:
    """Return true if the value is finite and greater than zero."""
    return is_finite(value) & (as_column(value) > 0)


def finite_or(value: ColumnOrName, fallback: Column) -> Column:
    """Return the value if it is finite, otherwise the fallback."""
    return when(is_finite(value), as_column(value)).otherwise(fallback)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double; return null for exponents, padding, ``NaN``, etc."""
    text = as_column(text)
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a plain integer as a bigint; return null if it is malformed or out of range."""
    text = as_column(text)
    return when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint"))


def parse_price(text: ColumnOrName) -> Column:
    """Parse a formatted price such as ``1,234.568`` as a double; return null if it is invalid."""
    return parse_decimal(replace(as_column(text), lit(",")))


def format_price(price: ColumnOrName) -> Column:
    """Format a price with thousands separators and three decimal places.

    Rounding is half-even on the binary value. Above 9.2e18, only the digits needed to uniquely
    identify the double are exact.
    """
    price = as_column(price)
    # Java's formatter is limited to 17 digits, so format a large price's fraction separately.
    integer_part = price.try_cast("bigint")
    large_formatted = concat(
        format_number(integer_part, 0), right(format_number(price % 1, 3), lit(4))
    )
    # The double nearest to 0.0005 is just above the tie, but Java's formatter rounds it down.
    default_formatted = format_number(
        when(F.abs(price) == 0.0005, price * 2).otherwise(price), 3
    )
    is_large = (F.abs(price) >= _LARGE_PRICE) & (F.abs(price) < 2.0**63)
    return when(is_large, large_formatted).otherwise(default_formatted)


def round_price(price: ColumnOrName) -> Column:
    """Round a price to match ``format_price``; return null if it is not finite.

    ``bround`` uses the shortest decimal representation, so it differs on near ties like 2.6745.
    """
    return parse_price(format_price(price))


def deterministic_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    digest = md5(concat_ws(":", lit(seed), *keys))
    hash_value = conv(substring(digest, 1, _DRAW_HEX_DIGITS), 16, 10).cast("bigint")
    return hash_value / float(16**_DRAW_HEX_DIGITS)
