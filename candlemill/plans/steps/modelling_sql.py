"""DuckDB SQL equivalents of the steps in ``modelling`` that do not need a fitted model."""

from candlemill.plans.forecasts_sql import FORECAST_INPUTS, PRICE_PATHS
from candlemill.plans.inputs_sql import INPUT_CTES, metrics

_ACCURACY = f"({INPUT_CTES} SELECT model, symbol, {metrics()} FROM scores GROUP BY model, symbol)"

RMSE_PER_SYMBOL = f"SELECT model, symbol, rmse FROM {_ACCURACY}"

MAE_PER_SYMBOL = f"SELECT model, symbol, mae FROM {_ACCURACY}"

R2_PER_SYMBOL = f"SELECT model, symbol, r2 FROM {_ACCURACY}"

FORMATTED_PREDICTIONS = f"""{INPUT_CTES}
SELECT score_id, prediction, format('{{:,.3f}}', prediction) AS text FROM scores
"""

ROUNDED_PREDICTIONS = f"""{INPUT_CTES}
SELECT score_id, prediction, printf('%.3f', prediction)::DOUBLE AS rounded FROM scores
"""

FORECAST_HORIZON = f"""{PRICE_PATHS}
SELECT * REPLACE (date + step AS date)
FROM (SELECT *, unnest(range(1, 11))::INT AS step FROM starts)
"""

FORECAST_WEEKDAYS = f"SELECT symbol, date, day_of_week FROM ({FORECAST_INPUTS})"

FORECAST_PATH = f"{PRICE_PATHS} SELECT * FROM paths WHERE step > 0"

FORECAST_FEATURES = f"""
SELECT * REPLACE ((dayofweek(date) + 1)::INT AS day_of_week) FROM ({FORECAST_INPUTS})
"""
