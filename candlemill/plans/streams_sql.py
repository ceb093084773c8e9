"""DuckDB reference SQL for the queries in ``streams``, run as one batch over the full log."""

from candlemill.plans.inputs_sql import (
    HISTORY_WINDOW,
    INPUT_CTES,
    BAR_VALUES,
    build_features_query,
    metrics,
)

STREAM_INGEST_QUOTES = f"""{INPUT_CTES}
SELECT symbol, date, {BAR_VALUES} FROM quote_versions ANTI JOIN keyed_rows USING (symbol, date)
QUALIFY quote_id = min(quote_id) OVER (PARTITION BY symbol, date)
"""

STREAM_UPSERT_BARS = f"""{INPUT_CTES}
SELECT symbol, date, quote_id, {BAR_VALUES}, quoted_at::TIME = TIME '00:00:00' AS is_final FROM quotes
"""

STREAM_LATEST_BAR = f"""{INPUT_CTES}, priced AS (
    SELECT * FROM quote_versions WHERE isfinite(close) AND close > 0
    QUALIFY quote_id = max(quote_id) OVER (PARTITION BY symbol, date)
)
SELECT symbol, date, close, lag(date) OVER history AS previous_date,
       lag(close) OVER history AS previous_close, close / previous_close - 1 AS move
FROM priced {HISTORY_WINDOW} QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""

STREAM_FEATURES = f"{INPUT_CTES} {build_features_query('quotes')}"

STREAM_FEED_HEALTH = """
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS deliveries,
       count(DISTINCT quote_id) AS quotes,
       count(DISTINCT quote_id) FILTER (NOT usable) AS unusable,
       count(DISTINCT quote_id) FILTER (usable AND fetched_at::DATE > quoted_at::DATE) AS late
FROM (
    SELECT *, (symbol IS NOT NULL AND quoted_at IS NOT NULL AND isfinite(close)) IS TRUE AS usable
    FROM vendor_quotes
)
GROUP BY 1
"""

STREAM_ERROR_METRICS = f"""{INPUT_CTES}
SELECT model, date, count(*) AS scores, {metrics()} FROM scores GROUP BY model, date
"""

STREAM_FORECAST_OUTCOMES = f"""{INPUT_CTES}, finished AS (
    SELECT * FROM quote_versions WHERE quoted_at::TIME = TIME '00:00:00' AND isfinite(close)
    QUALIFY quote_id = max(quote_id) OVER (PARTITION BY symbol, date)
)
SELECT forecast_id, symbol, date, horizon, predicted_close, close AS real_close,
       close - predicted_close AS error
FROM forecast_versions JOIN finished USING (symbol, date)
"""
