"""DuckDB SQL equivalents of the steps in ``preparation``."""

from candlemill.plans import inputs_sql
from candlemill.plans.ingest_sql import DOWNLOAD_LINES
from candlemill.plans.inputs_sql import (
    AS_FLOATS,
    CUTOFF,
    HISTORY_WINDOW,
    INPUT_CTES,
    BAR_VALUES,
    try_parse_date,
)

_CLOSES = f"(SELECT symbol, date, TRY_CAST(close AS FLOAT) AS close FROM bars) {HISTORY_WINDOW}"

DOWNLOADED_FIELDS = f"""{DOWNLOAD_LINES}
SELECT file_id, line_number, symbol, fields[1] AS date, fields[2] AS open, fields[3] AS high,
       fields[4] AS low, fields[5] AS close, fields[7] AS volume
FROM download_lines
"""

ROWS_WITHOUT_OBJECT_ID = "SELECT * EXCLUDE (_id) FROM stored_bars"

PARSED_DATES = f"SELECT bar_id, date, {try_parse_date('date')} AS day FROM stored_bars"

COMPLETE_ROWS = f"""{INPUT_CTES}
SELECT bar_id, symbol, date, {BAR_VALUES} FROM keyed_rows
WHERE NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)) AND volume IS NOT NULL
"""

FLOAT_BARS = f"{INPUT_CTES} SELECT symbol, date, {AS_FLOATS} FROM bars"

FILLED_BARS = f"{INPUT_CTES} SELECT symbol, date, {inputs_sql.ZERO_FILLED} FROM bars"

WEEKDAYS = f"{INPUT_CTES} SELECT symbol, date, (dayofweek(date) + 1)::INT AS day_of_week FROM bars"

MONTHS = f"{INPUT_CTES} SELECT symbol, date, month(date)::INT AS month FROM bars"

MOVING_AVERAGES = f"{INPUT_CTES} SELECT *, {inputs_sql.MOVING_AVERAGES} FROM {_CLOSES}"

LAG_LEVELS = f"{INPUT_CTES} SELECT *, {inputs_sql.LAG_LEVELS} FROM {_CLOSES}"

LAG_DIFFERENCES = f"{INPUT_CTES} SELECT *, {inputs_sql.LAG_DIFFERENCES} FROM {_CLOSES}"

SPLIT_BARS = f"""{INPUT_CTES}
SELECT *, CASE WHEN date <= {CUTOFF} THEN 'train' ELSE 'test' END AS split FROM bars
"""

BARS_AFTER_CUTOFF = f"{INPUT_CTES} SELECT * FROM bars WHERE date > {CUTOFF}"

FEATURES_WITHOUT_LABEL = f"{INPUT_CTES} SELECT * EXCLUDE (close) FROM features"

FEATURE_VECTORS = f"""{INPUT_CTES}
SELECT symbol, date, [{inputs_sql.MODEL_INPUTS}]::DOUBLE[] AS features FROM complete_features
"""
