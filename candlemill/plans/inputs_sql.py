"""DuckDB CTEs for the cleaned inputs, and SQL fragments shared by the other SQL modules."""

CUTOFF = "DATE '2023-12-31'"
TODAY = "DATE '2024-04-12'"
BAR_VALUES = "open, high, low, close, volume"
AVERAGES = '"5_day_moving_avg", "10_day_moving_avg", "20_day_moving_avg"'
LAGS = "lag_1, lag_2, lag_3, lag_5, lag_7, lag_14"
MODEL_INPUTS = f"high, low, open, volume, day_of_week, month, {AVERAGES}, {LAGS}"
HISTORY_WINDOW = "WINDOW history AS (PARTITION BY symbol ORDER BY date)"
CALENDAR_FIELDS = "(dayofweek(date) + 1)::INT AS day_of_week, month(date)::INT AS month"

MOVING_AVERAGES = ", ".join(
    f'avg(close) OVER (history ROWS {n - 1} PRECEDING) AS "{n}_day_moving_avg"'
    for n in (5, 10, 20)
)
LAG_LEVELS = ", ".join(
    f"lag(close, {k}) OVER history AS lag_{k}" for k in (1, 2, 3, 5, 7, 14)
)
LAG_DIFFERENCES = LAG_LEVELS.replace("lag(close", "close - lag(close")
AS_FLOATS = ", ".join(
    f"TRY_CAST({name} AS FLOAT) AS {name}" for name in BAR_VALUES.split(", ")
)
ZERO_FILLED = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} ELSE 0 END AS {name}"
    for name in BAR_VALUES.split(", ")
)


def try_parse_date(expr: str) -> str:
    """Build SQL to parse a strict ``yyyy-MM-dd`` date, yielding null for any other input."""
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso} THEN TRY_CAST({expr} AS DATE) END"


def try_parse_decimal(expr: str) -> str:
    """Build SQL to parse plain decimal notation as a double, yielding null for any other input."""
    is_decimal = f"regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?')"
    return f"CASE WHEN {is_decimal} THEN TRY_CAST({expr} AS DOUBLE) END"


def null_safe_values_equal(left: str, right: str) -> str:
    """Build a null-safe equality predicate on the OHLCV columns of two table aliases."""
    columns = BAR_VALUES.split(", ")
    return " AND ".join(
        f"({left}.{name} IS NOT DISTINCT FROM {right}.{name})" for name in columns
    )


def metrics(error: str = "(close - prediction)") -> str:
    """Build the ``rmse``, ``mae`` and ``r2`` aggregates of an error, with ``close`` as the label."""
    return f"""
        sqrt(avg({error} * {error})) AS rmse,
        avg(abs({error})) AS mae,
        CASE WHEN count(DISTINCT close) > 1 THEN 1 - avg({error} * {error}) / var_pop(close) END
            AS r2"""


def build_features_query(table: str) -> str:
    """Build the query that computes training features from a table of bars."""
    return f"""
        SELECT symbol, date, {BAR_VALUES}, {CALENDAR_FIELDS}, {MOVING_AVERAGES}, {LAG_LEVELS}
        FROM (
            SELECT symbol, date, {ZERO_FILLED} FROM (SELECT symbol, date, {AS_FLOATS} FROM {table})
        )
        {HISTORY_WINDOW}"""


INPUT_CTES = f"""
WITH RECURSIVE keyed_rows AS (
    SELECT * FROM (SELECT symbol, {try_parse_date("date")} AS date, {BAR_VALUES}, bar_id FROM stored_bars)
    WHERE symbol IS NOT NULL AND date IS NOT NULL
), bars AS (
    SELECT symbol, date, {BAR_VALUES} FROM keyed_rows
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_id DESC) = 1
), sound_bars AS (
    SELECT * FROM bars
    WHERE isfinite(low) AND isfinite(close) AND isfinite(high)
      AND 0 < low AND low <= close AND close <= high
), features AS (
    {build_features_query("bars")}
), complete_features AS (
    SELECT * FROM features {HISTORY_WINDOW} QUALIFY row_number() OVER history > 14
), last_dates AS (
    SELECT symbol, max(date) AS last_date FROM keyed_rows GROUP BY symbol
), quote_versions AS (
    SELECT DISTINCT *, quoted_at::DATE AS date FROM vendor_quotes
    WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL
), quotes AS (
    SELECT * FROM quote_versions
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY quote_id DESC) = 1
), estimates AS (
    SELECT * FROM (SELECT * REPLACE ({try_parse_date("date")} AS date) FROM score_log)
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND isfinite(prediction)
), scores AS (
    SELECT * FROM estimates WHERE isfinite(close)
    QUALIFY row_number() OVER (PARTITION BY model, symbol, date ORDER BY score_id DESC) = 1
), forecast_versions AS (
    SELECT *, (date - origin_date)::INT AS horizon
    FROM (SELECT * REPLACE ({try_parse_date("date")} AS date) FROM forecast_log)
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND isfinite(predicted_close)
), forecasts AS (
    SELECT * FROM forecast_versions
    QUALIFY row_number() OVER (PARTITION BY symbol, origin_date, date ORDER BY forecast_id DESC) = 1
)"""
