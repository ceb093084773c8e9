"""DuckDB SQL equivalents of the queries in ``scores``."""

from candlemill.plans.inputs_sql import CUTOFF, HISTORY_WINDOW, INPUT_CTES, metrics

ATTACH_PREDICTIONS = f"""{INPUT_CTES}
SELECT model, bars.*, prediction AS predicted_close FROM bars JOIN scores USING (symbol, date)
"""

PREDICTION_REPORT = f"""{INPUT_CTES}
SELECT model, symbol, date::VARCHAR AS date,
       format('{{:,.3f}}', prediction) AS predicted_close, format('{{:,.3f}}', close) AS real_close
FROM scores
"""

UPSERT_PREDICTION_STORE = f"""{INPUT_CTES}
SELECT symbol, date, score_id, model, close, prediction,
       CASE WHEN scored_at < TIMESTAMP '2024-04-01' THEN 'kept'
            WHEN min(scored_at) OVER bar < TIMESTAMP '2024-04-01' THEN 'replaced'
            ELSE 'inserted' END AS action
FROM estimates WINDOW bar AS (PARTITION BY symbol, date)
QUALIFY score_id = max(score_id) OVER bar
"""

REGRESSION_METRICS = f"""{INPUT_CTES}
SELECT model, count(*) AS scores, {metrics()} FROM scores GROUP BY model
"""

METRICS_BY_SYMBOL_MONTH = f"""{INPUT_CTES}
SELECT model, symbol, date_trunc('month', date)::DATE AS month_start, count(*) AS scores,
       {metrics()}
FROM scores GROUP BY 1, 2, 3
"""

NAIVE_BASELINE_METRICS = f"""{INPUT_CTES}, tested AS (
    SELECT symbol, close,
           list(close) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS earlier
    FROM sound_bars {HISTORY_WINDOW} QUALIFY date > {CUTOFF} AND len(earlier) = 20
), errors AS (
    SELECT symbol, close, lookback, close - list_avg(earlier[-lookback:]) AS miss,
           CASE WHEN abs(miss) < close * 1e-9 THEN 0 ELSE miss END AS error
    FROM (SELECT *, unnest([1, 5, 10, 20]) AS lookback FROM tested)
)
SELECT symbol, lookback, count(*) AS test_rows, {metrics("error")} FROM errors GROUP BY 1, 2
"""

SKILL_AGAINST_PREVIOUS_CLOSE = f"""{INPUT_CTES}, outcomes AS (
    SELECT symbol, date, close AS actual, lag(close) OVER history AS previous
    FROM sound_bars {HISTORY_WINDOW} QUALIFY previous IS NOT NULL
)
SELECT model, symbol, count(*) AS cases,
       sqrt(avg(pow(prediction - actual, 2))) AS model_rmse,
       sqrt(avg(pow(previous - actual, 2))) AS baseline_rmse,
       count(*) FILTER ((prediction > previous) = (actual > previous)
                        AND (prediction < previous) = (actual < previous)) AS direction_hits
FROM scores JOIN outcomes USING (symbol, date) GROUP BY ALL
"""

ROLLING_PREDICTION_ERROR = f"""{INPUT_CTES}
SELECT model, symbol, date, close - prediction AS error,
       (count(*) OVER recent)::INT AS recent_scores,
       avg(abs(close - prediction)) OVER recent AS recent_mae,
       sqrt(avg(pow(close - prediction, 2)) OVER recent) AS recent_rmse
FROM scores WINDOW recent AS (PARTITION BY model, symbol ORDER BY date ROWS 19 PRECEDING)
"""

WORST_PREDICTIONS = f"""{INPUT_CTES}
SELECT model, date,
       (row_number() OVER (PARTITION BY model, date ORDER BY relative_error DESC, symbol))::INT
           AS place,
       symbol, close, prediction, relative_error
FROM (SELECT *, abs(prediction - close) / close AS relative_error FROM scores WHERE close > 0)
QUALIFY place <= 10
"""

BEST_MODEL_PER_SYMBOL = f"""{INPUT_CTES}, entrants AS (
    SELECT symbol, count(DISTINCT model)::INT AS candidates FROM scores GROUP BY symbol
), shared AS (
    SELECT symbol, date, candidates FROM scores JOIN entrants USING (symbol)
    GROUP BY ALL HAVING count(*) = candidates
), errors AS (
    SELECT symbol, candidates, count(*) AS shared_dates, model,
           sqrt(list_avg(list(pow(close - prediction, 2) ORDER BY date))) AS rmse
    FROM scores JOIN shared USING (symbol, date) GROUP BY ALL
)
SELECT *, lead(rmse) OVER ranking AS runner_up_rmse FROM errors
WINDOW ranking AS (PARTITION BY symbol ORDER BY rmse, model)
QUALIFY row_number() OVER ranking = 1
"""
