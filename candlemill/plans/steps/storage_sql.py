"""DuckDB SQL equivalents of the steps in ``storage``."""

from candlemill.plans.ingest_sql import INCREMENTAL_INGEST
from candlemill.plans.inputs_sql import INPUT_CTES, BAR_VALUES

STORED_ROWS = (
    f"SELECT bar_id, _id.oid AS oid, symbol, date, {BAR_VALUES} FROM stored_bars"
)

LANDED_QUOTES = "SELECT * FROM vendor_quotes"

NORMALIZED_QUOTES = f"""
SELECT symbol, quoted_at::DATE AS date, quote_id, {BAR_VALUES},
       quoted_at::TIME = TIME '00:00:00' AS is_final, fetched_at
FROM vendor_quotes WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL
"""

QUOTE_DATE_TEXTS = """
SELECT quote_id, quoted_at, strftime(quoted_at, '%Y-%m-%d') AS date FROM vendor_quotes
"""

LAST_DATES = f"{INPUT_CTES} SELECT * FROM last_dates"

NEXT_DATES = f"{INPUT_CTES} SELECT *, last_date + 1 AS next_date FROM last_dates"

NEW_QUOTES = f"SELECT * REPLACE (date::DATE AS date) FROM ({INCREMENTAL_INGEST})"

STORED_CURRENT_QUOTES = (
    f"{INPUT_CTES} SELECT symbol, date::VARCHAR AS date, {BAR_VALUES} FROM quotes"
)

INSERTED_COUNTS = (
    f"SELECT symbol, count(*) AS inserted FROM ({INCREMENTAL_INGEST}) GROUP BY symbol"
)

STORED_FIRST_QUOTES = f"""{INPUT_CTES}
SELECT symbol, date::VARCHAR AS date, {BAR_VALUES} FROM quote_versions
QUALIFY quote_id = min(quote_id) OVER (PARTITION BY symbol, date)
"""

CURRENT_BARS = f"{INPUT_CTES} SELECT * FROM bars"

CURRENT_FORECASTS = f"""{INPUT_CTES}
SELECT symbol, origin_date, date::VARCHAR AS date, predicted_close FROM forecasts
"""
