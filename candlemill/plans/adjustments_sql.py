"""DuckDB reference SQL for the queries in ``adjustments``, using simple date range joins."""

from candlemill.plans.inputs_sql import HISTORY_WINDOW, TODAY, try_parse_date

_TRADED_CTES = f"""
WITH traded AS (
    SELECT * FROM (
        SELECT * FROM (SELECT * REPLACE ({try_parse_date("date")} AS date) FROM traded_bars)
        QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_id DESC) = 1
    ) WHERE symbol IS NOT NULL AND date IS NOT NULL AND isfinite(close) AND close > 0
), actions AS (
    SELECT * FROM (
        SELECT * FROM corporate_actions
        QUALIFY row_number() OVER (PARTITION BY symbol, ex_date, kind ORDER BY action_id DESC) = 1
    ) WHERE isfinite(value) AND value > 0 AND ex_date <= {TODAY}
), splits AS (
    SELECT * FROM actions WHERE kind = 'split'
)"""

ADJUST_PRICE_HISTORY = f"""{_TRADED_CTES}, factors AS (
    SELECT symbol, ex_date, 1 / value AS price, value AS shares FROM splits
    UNION ALL
    SELECT symbol, ex_date, 1 - value / close, 1 FROM (
        SELECT a.symbol, ex_date, value, arg_max(close, date) AS close
        FROM actions a JOIN traded t ON a.symbol = t.symbol AND date < ex_date
        WHERE kind = 'payout' GROUP BY ALL
    ) WHERE close > value
), per_bar AS (
    SELECT bar_id, coalesce(product(price), 1) AS price_factor,
           coalesce(product(shares), 1) AS volume_factor
    FROM traded t LEFT JOIN factors f ON t.symbol = f.symbol AND ex_date > date GROUP BY bar_id
)
SELECT symbol, date, open * price_factor AS open, high * price_factor AS high,
       low * price_factor AS low, close * price_factor AS close, volume * volume_factor AS volume,
       price_factor, volume_factor
FROM traded JOIN per_bar USING (bar_id)
"""

RECONCILE_SPLITS_WITH_PRICES = f"""{_TRADED_CTES}, remaining AS (
    SELECT * FROM (
        SELECT t.symbol, date, close, close / coalesce(product(value), 1) AS level
        FROM traded t LEFT JOIN splits s ON t.symbol = s.symbol AND ex_date > date
        GROUP BY t.symbol, date, close
    ) {HISTORY_WINDOW}
    QUALIFY (level >= 5 * lag(level) OVER history AND level >= 5 * lead(level) OVER history
        OR 5 * level <= lag(level) OVER history AND 5 * level <= lead(level) OVER history)
        IS NOT TRUE
), steps AS (
    SELECT b.*, count(value)::INT AS splits, coalesce(product(value), 1) AS split_ratio
    FROM (
        SELECT symbol, date, lag(date) OVER history AS previous_date,
               lag(close) OVER history / close AS price_ratio
        FROM remaining {HISTORY_WINDOW}
    ) b LEFT JOIN splits s ON b.symbol = s.symbol AND ex_date > previous_date AND ex_date <= date
    WHERE previous_date IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN greatest(price_ratio, split_ratio) <= 1.400001 * least(price_ratio, split_ratio)
                   THEN 'confirmed_split'
               WHEN splits = 0 THEN 'unexplained_jump' ELSE 'split_mismatch' END AS verdict
FROM steps WHERE splits > 0 OR verdict <> 'confirmed_split'
"""
