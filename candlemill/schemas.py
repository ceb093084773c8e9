"""Column names and explicit schemas shared across the library."""

BAR_KEY = ("symbol", "date")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

BAR_VALUE_FIELDS = "open double, high double, low double, close double, volume bigint"

STORED_BARS = f"bar_id bigint, _id struct<oid: string>, symbol string, date string, {BAR_VALUE_FIELDS}"
TRADED_BARS = f"bar_id bigint, symbol string, date string, {BAR_VALUE_FIELDS}"
CORPORATE_ACTIONS = (
    "action_id bigint, symbol string, ex_date date, kind string, value double, "
    "recorded_at timestamp_ntz"
)
VENDOR_QUOTES = (
    "quote_id bigint, symbol string, quoted_at timestamp_ntz, open double, high double, "
    "low double, close double, adj_close double, volume bigint, fetched_at timestamp_ntz"
)
QUOTE_FILES = "file_id bigint, symbol string, fetched_at timestamp_ntz, body string"
WATCHLIST = "symbol string, added_on date"
TRADING_DAYS = "session_date date"
SCORE_LOG = (
    "score_id bigint, model string, symbol string, date string, close double, "
    "prediction double, scored_at timestamp_ntz"
)
FORECAST_LOG = (
    "forecast_id bigint, symbol string, origin_date date, date string, "
    "predicted_close double, issued_at timestamp_ntz"
)
REPORT_FILES = "file_id bigint, symbol string, file_name string, written_at timestamp_ntz, body string"
LOOKUP_REQUESTS = "request_id bigint, endpoint string, symbol string, date string, requested_at timestamp_ntz"
