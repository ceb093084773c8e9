"""DuckDB reference SQL for the queries in ``forecasts``."""

from candlemill.plans.inputs_sql import AVERAGES, CUTOFF, INPUT_CTES, LAGS

PRICE_PATHS = f"""{INPUT_CTES}, starts AS (
    SELECT symbol, date, close, volume FROM bars WHERE isfinite(close) AND close > 0
    QUALIFY date = max(date) OVER (PARTITION BY symbol)
), paths AS (
    SELECT *, 0 AS step FROM starts
    UNION ALL
    SELECT symbol, date + 1, close * (0.98 + 0.04 * draw), volume, step + 1
    FROM (
        SELECT *, ('0x' || md5('42:' || (step + 1) || ':' || symbol)[:13])::BIGINT / 2 ** 52 AS draw
        FROM paths WHERE step < 10
    )
)"""

FORECAST_INPUTS = f"""{PRICE_PATHS}
SELECT symbol, step, date, close AS open, close * 1.02 AS high, close * 0.98 AS low, close,
       coalesce(volume, 0)::DOUBLE AS volume, isodow(date)::INT AS day_of_week,
       month(date)::INT AS month,
       {", ".join(f"close AS {name}" for name in f"{AVERAGES}, {LAGS}".split(", "))}
FROM paths WHERE step > 0
"""

RECURSIVE_AVERAGE_FORECAST = f"""{INPUT_CTES}, origins AS (
    SELECT symbol, max(date) AS origin_date, list(close ORDER BY date)[-5:] AS latest
    FROM sound_bars GROUP BY symbol HAVING count(*) >= 5
), steps AS (
    SELECT symbol, 0 AS step, latest FROM origins
    UNION ALL
    SELECT symbol, step + 1, list_append(latest[2:], list_avg(latest)) FROM steps WHERE step < 10
), sessions AS (
    SELECT symbol, origin_date, session_date AS date,
           row_number() OVER (PARTITION BY symbol ORDER BY session_date) AS step
    FROM origins JOIN trading_days ON session_date > origin_date
)
SELECT symbol, steps.step, origin_date, date, latest[5] AS predicted_close
FROM steps JOIN sessions USING (symbol, step)
"""

HISTORY_WITH_FORECAST = f"""{INPUT_CTES}
SELECT symbol, date, 'Real Close' AS series, close AS value
FROM bars WHERE date > {CUTOFF} AND isfinite(close)
UNION ALL
SELECT symbol, date, 'Forecasted Close', predicted_close FROM forecasts
QUALIFY origin_date = max(origin_date) OVER (PARTITION BY symbol)
"""

FORECAST_ACCURACY_BY_HORIZON = f"""{INPUT_CTES}
SELECT horizon, count(*) AS forecasts, count(close) AS matched,
       sqrt(avg(pow(close - predicted_close, 2))) AS rmse,
       avg(abs(close - predicted_close)) AS mae,
       avg(abs(close - predicted_close) / close) AS mape
FROM forecasts LEFT JOIN sound_bars USING (symbol, date) GROUP BY horizon
"""

FORECAST_INSTABILITY = f"""{INPUT_CTES}
SELECT symbol, date, count(*) AS versions,
       first(predicted_close ORDER BY forecast_id) AS first_forecast,
       last(predicted_close ORDER BY forecast_id) AS last_forecast,
       min(predicted_close) AS lowest, max(predicted_close) AS highest,
       avg(abs(predicted_close - previous)) AS mean_revision
FROM (
    SELECT *, lag(predicted_close) OVER (PARTITION BY symbol, date ORDER BY forecast_id) AS previous
    FROM forecast_versions
)
GROUP BY symbol, date
"""

FORECAST_INPUT_FRESHNESS = f"""{INPUT_CTES}
SELECT r.*, quote_id, date AS quote_date, close, (date - origin_date)::INT AS days_behind
FROM (SELECT DISTINCT symbol, origin_date, issued_at FROM forecast_log WHERE symbol IS NOT NULL) r
LEFT JOIN quote_versions q ON q.symbol = r.symbol AND fetched_at <= issued_at
QUALIFY row_number() OVER (
    PARTITION BY r.symbol, origin_date, issued_at ORDER BY date DESC, quote_id DESC
) = 1
"""

BACKTEST_FORECAST_TRADING = f"""{INPUT_CTES}, candidates AS (
    SELECT date, close / open - 1 AS gain, arg_max(predicted_close, forecast_id) > open AS bought
    FROM sound_bars JOIN forecast_versions USING (symbol, date)
    WHERE open BETWEEN low AND high AND issued_at < date
    GROUP BY symbol, date, open, close
), days AS (
    SELECT date, count(*) AS candidates, count(*) FILTER (bought) AS bought,
           coalesce(avg(gain) FILTER (bought), 0) AS strategy_return, avg(gain) AS baseline_return
    FROM candidates GROUP BY date
)
SELECT *, 1 - strategy_equity / greatest(1, max(strategy_equity) OVER (ORDER BY date)) AS drawdown
FROM (
    SELECT *, product(1 + strategy_return) OVER (ORDER BY date) AS strategy_equity,
           product(1 + baseline_return) OVER (ORDER BY date) AS baseline_equity
    FROM days
)
"""
