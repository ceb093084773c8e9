"""DuckDB SQL equivalents of the queries in ``market``."""

from candlemill.plans.inputs_sql import HISTORY_WINDOW, INPUT_CTES

_DAILY_MOVES_CTES = f"""{INPUT_CTES}, daily_moves AS (
    SELECT symbol, date, close, close / lag(close) OVER history - 1 AS move
    FROM sound_bars {HISTORY_WINDOW} QUALIFY move IS NOT NULL
)"""

VOLATILITY_CALIBRATION = f"""{_DAILY_MOVES_CTES}
SELECT symbol, count(*) AS moves, stddev_samp(move) AS volatility,
       count(*) FILTER (abs(move) > 0.020000001) AS outside_band,
       list_sort(list(abs(move)))[(95 * count(*) + 99) // 100] AS band_95
FROM daily_moves GROUP BY symbol
"""

MOVING_AVERAGE_CROSSOVERS = f"""{INPUT_CTES}, averaged AS (
    SELECT symbol, date, close,
           avg(close) OVER (history ROWS 4 PRECEDING) AS short_avg,
           avg(close) OVER (history ROWS 19 PRECEDING) AS long_avg
    FROM sound_bars {HISTORY_WINDOW} QUALIFY row_number() OVER history >= 20
), sided AS (
    SELECT *, CASE WHEN short_avg - long_avg > long_avg * 1e-9 THEN 'up'
                   WHEN long_avg - short_avg > long_avg * 1e-9 THEN 'down' END AS direction
    FROM averaged
)
SELECT symbol, date, direction, close, short_avg, long_avg FROM sided {HISTORY_WINDOW}
QUALIFY direction <> lag(direction IGNORE NULLS) OVER history
"""

TOP_DAILY_MOVERS = f"""{_DAILY_MOVES_CTES}
SELECT date, CASE WHEN move > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY date, move > 0 ORDER BY abs(move) DESC, symbol))::INT
           AS place,
       symbol, close, move
FROM daily_moves WHERE move <> 0 QUALIFY place <= 10
"""

CALENDAR_EFFECTS = f"""{_DAILY_MOVES_CTES}
SELECT month(date)::INT AS month, (dayofweek(date) + 1)::INT AS day_of_week,
       count(*) AS moves, count(*) FILTER (move > 0) AS up_moves,
       avg(move) AS mean_move, stddev_samp(move) AS volatility
FROM daily_moves GROUP BY ALL
"""

CHART_PERIOD_BARS = f"""{INPUT_CTES}, in_periods AS (
    SELECT *, 'week' AS period, date_trunc('week', date)::DATE AS period_start FROM sound_bars
    UNION ALL
    SELECT *, 'month', date_trunc('month', date)::DATE FROM sound_bars
)
SELECT symbol, period, period_start,
       first(open ORDER BY date) FILTER (isfinite(open) AND open > 0) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
       coalesce(sum(volume) FILTER (volume >= 0), 0)::BIGINT AS volume, count(*)::INT AS bars
FROM in_periods GROUP BY ALL
"""
