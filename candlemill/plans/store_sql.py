"""DuckDB reference SQL for the queries in ``store``."""

from candlemill.plans.inputs_sql import (
    CUTOFF,
    HISTORY_WINDOW,
    INPUT_CTES,
    TODAY,
    BAR_VALUES,
    null_safe_values_equal,
    try_parse_date,
)

COMPACT_BAR_STORE = f"""{INPUT_CTES}
SELECT *, count(*) OVER bar AS versions FROM keyed_rows
WINDOW bar AS (PARTITION BY symbol, date)
QUALIFY bar_id = max(bar_id) OVER bar
"""

VALIDATE_STORED_BARS = f"""
SELECT bar_id, symbol, date,
       CASE WHEN symbol IS NULL THEN 'no_symbol'
            WHEN day IS NULL THEN 'bad_date'
            WHEN bar_id < max(bar_id) OVER (PARTITION BY symbol, date) THEN 'superseded'
            WHEN (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                  AND volume IS NOT NULL) IS NOT TRUE THEN 'missing_value'
            WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0 THEN 'bad_sign'
            WHEN open < low OR open > high OR close < low OR close > high THEN 'outside_range'
            WHEN day NOT IN (SELECT session_date FROM trading_days) THEN 'market_closed'
       END AS reason
FROM (SELECT *, {try_parse_date("date")} AS day FROM stored_bars)
QUALIFY reason IS NOT NULL
"""

LATEST_BAR = f"""{INPUT_CTES}
SELECT *, ({TODAY} - date)::INT AS age_days FROM bars
QUALIFY date = max(date) OVER (PARTITION BY symbol)
"""

SPLIT_COVERAGE = f"""
WITH dated AS (
    SELECT bar_id, symbol, {try_parse_date("date")} AS date FROM stored_bars WHERE symbol IS NOT NULL
), fates AS (
    SELECT symbol,
           CASE WHEN date IS NULL THEN 'bad_date'
                WHEN bar_id < max(bar_id) OVER (PARTITION BY symbol, date) THEN 'superseded'
                WHEN dense_rank() OVER history <= 14 THEN 'warm_up'
                WHEN date <= {CUTOFF} THEN 'train'
                ELSE 'test' END AS fate
    FROM dated {HISTORY_WINDOW}
)
SELECT symbol, count(*) AS raw_rows,
       count(*) FILTER (fate = 'bad_date') AS bad_date_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'warm_up') AS warm_up_rows,
       count(*) FILTER (fate = 'train') AS train_rows,
       count(*) FILTER (fate = 'test') AS test_rows
FROM fates GROUP BY symbol
"""

RECONCILE_STORE_WITH_VENDOR = f"""{INPUT_CTES}
SELECT coalesce(b.symbol, q.symbol) AS symbol,
       count(*) FILTER (q.symbol IS NULL) AS only_stored,
       count(*) FILTER (b.symbol IS NULL) AS only_quoted,
       count(*) FILTER (b.symbol = q.symbol AND {null_safe_values_equal("b", "q")}) AS equal_bars,
       count(*) FILTER (b.symbol = q.symbol AND NOT ({null_safe_values_equal("b", "q")})) AS different_bars,
       max(abs(b.close - q.close)) FILTER (isfinite(b.close) AND isfinite(q.close)) AS max_close_gap
FROM bars b FULL JOIN quotes q ON b.symbol = q.symbol AND b.date = q.date
GROUP BY 1
"""

MISSING_SESSION_GAPS = f"""{INPUT_CTES}, neighbours AS (
    SELECT symbol, date, lead(date) OVER history AS next_date
    FROM bars WHERE date IN (SELECT session_date FROM trading_days) {HISTORY_WINDOW}
)
SELECT symbol, min(session_date) AS first_missing, max(session_date) AS last_missing,
       count(*)::INT AS sessions
FROM neighbours JOIN trading_days ON date < session_date AND session_date < next_date
GROUP BY symbol, date
"""

QUOTE_REVISION_HISTORY = f"""{INPUT_CTES}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at, quote_id) AS n
    FROM quote_versions
), starts AS (
    SELECT q.* FROM numbered q ANTI JOIN numbered p
    ON p.symbol = q.symbol AND p.date = q.date AND p.n = q.n - 1 AND {null_safe_values_equal("p", "q")}
)
SELECT symbol, date, (row_number() OVER bar)::INT AS version, {BAR_VALUES},
       fetched_at AS valid_from, lead(fetched_at) OVER bar AS valid_to
FROM starts WINDOW bar AS (PARTITION BY symbol, date ORDER BY n)
"""

POINT_IN_TIME_BARS = f"""{INPUT_CTES}, known AS (
    SELECT symbol, date, quote_id, {BAR_VALUES} FROM quote_versions
    WHERE fetched_at <= TIMESTAMP '2024-04-01 08:43:00'
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY quote_id DESC) = 1
)
SELECT known.*, NOT ({null_safe_values_equal("known", "quotes")}) AS revised
FROM known JOIN quotes USING (symbol, date)
"""

MISSPELLED_SYMBOLS = """
SELECT *, first(symbol) OVER alike AS likely, first(stored_rows) OVER alike AS likely_rows
FROM (SELECT symbol, count(*) AS stored_rows FROM stored_bars GROUP BY symbol)
WINDOW alike AS (
    PARTITION BY upper(trim(symbol, ' '))
    ORDER BY stored_rows DESC, symbol = upper(trim(symbol, ' ')) DESC, symbol DESC
)
QUALIFY symbol <> likely
"""

PRICE_SPIKES = f"""{INPUT_CTES}
SELECT symbol, date, lag(close) OVER history AS previous_close, close,
       lead(close) OVER history AS next_close
FROM bars WHERE isfinite(close) AND close > 0 {HISTORY_WINDOW}
QUALIFY previous_close + next_close IS NOT NULL
    AND (close >= 5 * greatest(previous_close, next_close)
         OR 5 * close <= least(previous_close, next_close))
"""
