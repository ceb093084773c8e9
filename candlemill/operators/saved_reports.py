"""Parsing and lookups for saved JSON reports, stored as one file per symbol and report kind."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from candlemill.functions.columns import stack_rows
from candlemill.functions.numbers import parse_price
from candlemill.operators.hot_keys import HOT_GROUP_ROWS, SaltedJoin
from candlemill.operators.keyed import (
    get_latest_by_key,
    get_earliest_by_key,
    filter_valid_keys,
)
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class ReportKind:
    """A kind of report: its endpoint, file name, and string and numeric entry fields."""

    endpoint: str
    file_name: str
    texts: tuple[str, ...]
    numbers: tuple[str, ...] = ()

    @property
    def entry_schema(self) -> str:
        """The entry DDL schema. Numbers use variants to distinguish ``12.5`` from ``"12.5"``."""
        fields = [f"{name} string" for name in self.texts]
        fields += [f"{name} variant" for name in self.numbers]
        return f"struct<{', '.join(fields)}>"

    def price(self, name: str) -> Column:
        """Return a price field as a number, or null if this report kind has no such field."""
        if name in self.texts:
            return parse_price(name)
        return col(name) if name in self.numbers else lit(None).cast("double")


PREDICTIONS = ReportKind(
    "prediction", "predictions.json", texts=("date", "predicted_close", "real_close")
)
FORECASTS = ReportKind(
    "forecast", "forecasts.json", texts=("date",), numbers=("predicted_close",)
)
REPORT_KINDS = (PREDICTIONS, FORECASTS)


def get_current_reports(files: DataFrame, kind: ReportKind) -> DataFrame:
    """Parse each symbol's latest file of the given kind into ``entries``.

    ``entries`` is null unless the body is one complete JSON array of objects. There is no fallback
    to an older file if the latest is malformed.
    """
    files = files.where(col("file_name") == kind.file_name)
    latest = get_latest_by_key(
        files.select("symbol", "file_id", "body"), ["symbol"], "file_id"
    )

    # Spark's parser accepts a single object as an array and ignores text after the first value.
    # Wrapping the body in an outer array with a trailing sentinel ensures only a complete array
    # passes. The sentinel is the body's hash, which the body cannot contain.
    sentinel = xxhash64("body").cast("string")
    wrapped = concat(lit("["), "body", lit(',[{"date": "'), sentinel, lit('"}]]'))
    parsed = from_json(wrapped, f"array<array<{kind.entry_schema}>>", _STRICT_JSON)
    body = get("parsed", 0)
    trailer = get("parsed", 1)
    is_valid = (get(trailer, 0)["date"] == sentinel) & forall(body, isnotnull)

    def cast_entry(entry: Column) -> Column:
        string_cols = [entry[name].alias(name) for name in kind.texts]
        return struct(
            *string_cols,
            *[_json_number(entry[name]).alias(name) for name in kind.numbers],
        )

    return latest.withColumn("parsed", parsed).select(
        "symbol",
        "file_id",
        when(is_valid, transform(body, cast_entry)).alias("entries"),
    )


def _json_number(value: Column) -> Column:
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(value, "$", "double"))


def find_malformed_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that ``get_current_reports`` could not parse."""
    return reports.where(col("entries").isNull()).select("symbol", "file_id")


def explode_report_entries(reports: DataFrame) -> DataFrame:
    """Explode ``get_current_reports`` output to one row per entry, with a 1-based ``position``."""
    # With a plain explode, Spark adds an empty-array filter that parses each body again.
    entries = reports.select(
        "symbol", posexplode_outer("entries").alias("place", "entry")
    )
    return entries.where(col("place").isNotNull()).select(
        "symbol", (col("place") + 1).alias("position"), "entry.*"
    )


def first_entries(entries: DataFrame) -> DataFrame:
    """Keep the first entry per symbol and date. Input without ``position`` is assumed unique."""
    if "position" not in entries.columns:
        return entries
    return get_earliest_by_key(entries, BAR_KEY, "position").drop("position")


def _get_entries_by_date(
    entries: DataFrame, date_str: str, symbol: str | None
) -> DataFrame:
    if symbol is not None:
        entries = entries.where(col("symbol") == symbol)
    return first_entries(entries.where(col("date") == date_str))


def get_prediction_by_date(
    report: DataFrame, date_str: str, symbol: str | None = None
) -> DataFrame:
    """Look up predicted and actual closes by exact date string, optionally for one symbol."""
    return _get_entries_by_date(report, date_str, symbol).select(
        "symbol", "predicted_close", "real_close"
    )


def get_forecast_by_date(
    forecasts: DataFrame, date_str: str, symbol: str | None = None
) -> DataFrame:
    """Look up forecasts by exact date string, optionally for one symbol."""
    return _get_entries_by_date(forecasts, date_str, symbol).select(
        *BAR_KEY, "predicted_close"
    )


def build_dashboard_series(report: DataFrame) -> DataFrame:
    """Unpivot a formatted report's actual and predicted closes into two numeric time series."""
    series = {
        "Real Close": {"value": parse_price("real_close")},
        "Predicted Close": {"value": parse_price("predicted_close")},
    }
    return first_entries(filter_valid_keys(report)).select(
        *BAR_KEY, stack_rows("series", series)
    )


def answer_requests(
    requests: DataFrame, files: DataFrame, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Look up the prices for each logged request, with a ``status`` explaining any failed lookup.

    Requests are skewed toward popular symbols, so both joins are salted.
    """
    status_dfs, price_dfs = [], []
    for kind in REPORT_KINDS:
        reports = materialize(get_current_reports(files, kind))
        endpoint = lit(kind.endpoint).alias("endpoint")
        status_dfs.append(
            reports.select(endpoint, "symbol", isnotnull("entries").alias("readable"))
        )
        price_dfs.append(
            first_entries(explode_report_entries(reports)).select(
                endpoint,
                *BAR_KEY,
                lit(True).alias("found"),
                *[
                    kind.price(name).alias(name)
                    for name in ("predicted_close", "real_close")
                ],
            )
        )

    responses = requests.select("request_id", "endpoint", *BAR_KEY).distinct()
    for join_keys, dfs in (
        (["endpoint", "symbol"], status_dfs),
        (["endpoint", *BAR_KEY], price_dfs),
    ):
        lookup = reduce(DataFrame.unionByName, dfs)
        responses = SaltedJoin(requests, join_keys, hot_rows).join(
            responses, lookup, "request_id", "left"
        )

    endpoint = col("endpoint")
    is_known_endpoint = endpoint.isNotNull() & endpoint.isin(
        [kind.endpoint for kind in REPORT_KINDS]
    )
    status = (
        when(~is_known_endpoint, "unknown_endpoint")
        .when(col("readable").isNull(), "no_file")
        .when(~col("readable"), "unreadable")
        .when(col("found").isNull(), "no_date")
        .otherwise("ok")
    )
    return responses.select(
        "request_id", status.alias("status"), "predicted_close", "real_close"
    )
