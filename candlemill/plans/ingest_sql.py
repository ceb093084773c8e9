"""DuckDB reference SQL for the queries in ``ingest``."""

from candlemill.plans.inputs_sql import (
    INPUT_CTES,
    TODAY,
    BAR_VALUES,
    try_parse_decimal,
    null_safe_values_equal,
    try_parse_date,
)

DOWNLOAD_LINES = r"""
WITH split_files AS (
    SELECT file_id, symbol, string_split_regex(body, '\r?\n') AS lines FROM quote_files
), download_lines AS (
    SELECT file_id, symbol, line_number::INT AS line_number, string_split(line, ',') AS fields
    FROM (
        SELECT file_id, symbol, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM split_files
    )
    WHERE line_number > 1 AND line <> ''
)"""

INITIAL_HISTORY_LOAD = f"""{DOWNLOAD_LINES}
SELECT symbol, {try_parse_date("fields[1]")} AS date,
       {try_parse_decimal("fields[2]")} AS open,
       {try_parse_decimal("fields[3]")} AS high,
       {try_parse_decimal("fields[4]")} AS low,
       {try_parse_decimal("fields[5]")} AS close,
       CASE WHEN regexp_full_match(fields[7], '-?[0-9]+') THEN TRY_CAST(fields[7] AS BIGINT) END
           AS volume
FROM download_lines
WHERE len(fields) = 7 AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY file_id DESC, line_number DESC) = 1
"""

INGEST_PLAN = f"""{INPUT_CTES}, modes AS (
    SELECT symbol, last_date,
           CASE WHEN last_date IS NULL THEN 'full'
                WHEN last_date < {TODAY} THEN 'incremental'
                ELSE 'up_to_date' END AS mode,
           CASE WHEN mode = 'incremental' THEN last_date + 1 END AS start_date
    FROM (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL)
    LEFT JOIN last_dates USING (symbol)
)
SELECT *, (
    SELECT count(*) FROM quotes q
    WHERE q.symbol = modes.symbol AND (mode = 'full' OR q.date >= start_date)
) AS pending_bars
FROM modes
"""

INCREMENTAL_INGEST = f"""{INPUT_CTES}
SELECT symbol, date::VARCHAR AS date, {BAR_VALUES}
FROM quotes LEFT JOIN last_dates USING (symbol)
WHERE symbol IN (SELECT symbol FROM watchlist)
  AND (last_date IS NULL OR (last_date < {TODAY} AND quotes.date > last_date))
"""


def _build_daily_run_cte(day: int) -> str:
    """Build a CTE that adds the rows ingested on a day in April 2024 to the previous day's CTE."""
    run_date = f"make_date(2024, 4, {day})"
    return f"""added_{day} AS MATERIALIZED (
    SELECT * FROM added_{day - 1}
    UNION ALL
    SELECT symbol, date, {BAR_VALUES}, {run_date}
    FROM (
        SELECT * FROM quote_versions
        WHERE fetched_at <= {run_date} + TIME '08:43:00'
          AND symbol IN (SELECT symbol FROM watchlist)
        QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY quote_id DESC) = 1
    )
    LEFT JOIN (
        SELECT symbol, max(date) AS mark
        FROM (SELECT symbol, date FROM bars UNION ALL SELECT symbol, date FROM added_{day - 1})
        GROUP BY symbol
    ) USING (symbol)
    WHERE mark IS NULL OR (mark < {run_date} AND date > mark)
)"""


SCHEDULED_DAILY_INGEST = f"""{INPUT_CTES},
added_8 AS (SELECT *, date AS run_date FROM bars WHERE false),
{", ".join(map(_build_daily_run_cte, range(9, 14)))}
SELECT * FROM added_13
"""

BACKFILL_MISSING_BARS = f"""{INPUT_CTES}
SELECT symbol, date, {BAR_VALUES}, (fetched_at::DATE - date)::INT AS days_late
FROM quotes JOIN last_dates USING (symbol) ANTI JOIN keyed_rows USING (symbol, date)
WHERE date < last_date
"""

UPSERT_CORRECTED_BARS = f"""{INPUT_CTES}, priced AS (
    SELECT symbol, date, {BAR_VALUES} FROM quotes WHERE isfinite(close)
)
SELECT *, 'kept' AS action FROM bars ANTI JOIN priced USING (symbol, date)
UNION ALL
SELECT q.*, CASE WHEN b.symbol IS NULL THEN 'inserted'
                 WHEN {null_safe_values_equal("q", "b")} THEN 'kept'
                 ELSE 'updated' END
FROM priced q LEFT JOIN bars b ON q.symbol = b.symbol AND q.date = b.date
"""
