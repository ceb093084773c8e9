"""DuckDB SQL equivalents of the queries in ``reports``."""

from candlemill.plans.inputs_sql import try_parse_decimal, try_parse_date


def _price(expr: str) -> str:
    return try_parse_decimal(f"replace({expr}, ',', '')")


_ENTRIES_CTES = f"""
WITH current_files AS (
    SELECT symbol, file_name, CASE WHEN json_valid(body) THEN body END AS document
    FROM report_files QUALIFY file_id = max(file_id) OVER (PARTITION BY symbol, file_name)
), checked_files AS (
    SELECT symbol, file_name, json_extract(document, '$[*]') AS items,
           (json_type(document) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(document, '$[*]'))) IS TRUE AS readable
    FROM current_files
), entries AS (
    SELECT symbol, file_name, position::INT AS position, item ->> 'date' AS date,
           item ->> 'predicted_close' AS predicted_text, item ->> 'real_close' AS real_text,
           CASE WHEN file_name = 'predictions.json' THEN {_price("predicted_text")}
                WHEN json_type(item -> 'predicted_close') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(predicted_text AS DOUBLE) END AS predicted_close,
           CASE WHEN file_name = 'predictions.json' THEN {_price("real_text")} END AS real_close
    FROM (
        SELECT symbol, file_name, unnest(items) AS item, generate_subscripts(items, 1) AS position
        FROM checked_files WHERE readable
    )
), first_entries AS (
    SELECT * FROM entries
    QUALIFY position = min(position) OVER (PARTITION BY symbol, file_name, date)
)"""

LIST_PREDICTIONS = f"""{_ENTRIES_CTES}
SELECT symbol, position, date, predicted_text AS predicted_close, real_text AS real_close
FROM entries WHERE file_name = 'predictions.json'
"""

LIST_FORECASTS = f"""{_ENTRIES_CTES}
SELECT symbol, position, date, predicted_close FROM entries WHERE file_name = 'forecasts.json'
"""

PREDICTION_BY_DATE = f"""{_ENTRIES_CTES}
SELECT symbol, predicted_text AS predicted_close, real_text AS real_close
FROM first_entries WHERE file_name = 'predictions.json' AND date = '2023-12-15'
"""

FORECAST_BY_DATE = f"""{_ENTRIES_CTES}
SELECT symbol, date, predicted_close
FROM first_entries WHERE file_name = 'forecasts.json' AND date = '2024-01-03'
"""

DASHBOARD_SERIES = f"""{_ENTRIES_CTES}, dated AS (
    SELECT * REPLACE ({try_parse_date("date")} AS date)
    FROM first_entries WHERE file_name = 'predictions.json'
)
SELECT symbol, date, unnest(['Real Close', 'Predicted Close']) AS series,
       unnest([real_close, predicted_close]) AS value
FROM dated WHERE date IS NOT NULL
"""

ANSWER_LOOKUP_REQUESTS = f"""{_ENTRIES_CTES}, requests AS (
    SELECT DISTINCT request_id, symbol, date,
           CASE endpoint WHEN 'prediction' THEN 'predictions.json'
                         WHEN 'forecast' THEN 'forecasts.json' END AS file_name
    FROM lookup_requests
)
SELECT request_id,
       CASE WHEN file_name IS NULL THEN 'unknown_endpoint'
            WHEN readable IS NULL THEN 'no_file'
            WHEN NOT readable THEN 'unreadable'
            WHEN position IS NULL THEN 'no_date'
            ELSE 'ok' END AS status,
       predicted_close, real_close
FROM requests
LEFT JOIN checked_files USING (symbol, file_name)
LEFT JOIN first_entries USING (symbol, file_name, date)
"""
