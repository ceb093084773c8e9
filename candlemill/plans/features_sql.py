"""DuckDB reference SQL for the queries in ``features``."""

from candlemill.plans.inputs_sql import (
    AS_FLOATS,
    AVERAGES,
    CALENDAR_FIELDS,
    CUTOFF,
    HISTORY_WINDOW,
    INPUT_CTES,
    LAG_DIFFERENCES,
    LAGS,
    MODEL_INPUTS,
    MOVING_AVERAGES,
    BAR_VALUES,
    build_features_query,
    null_safe_values_equal,
)


def unpivot_features(table: str, feature_cols: str, id_cols: str) -> str:
    """Build SQL to unpivot features into ``feature`` and ``value`` rows, keeping ``id_cols``."""
    return " UNION ALL ".join(
        f"""SELECT {id_cols}, '{name.strip('"')}' AS feature, {name}::DOUBLE AS value FROM {table}"""
        for name in feature_cols.split(", ")
    )


def _names(feature_cols: str) -> str:
    return f"""(SELECT unnest(string_split('{feature_cols.replace('"', "")}', ', ')) AS feature)"""


_SERVING = f"""
    SELECT symbol, date, {BAR_VALUES}, {CALENDAR_FIELDS}, {MOVING_AVERAGES}, {LAG_DIFFERENCES}
    FROM (SELECT symbol, date, {AS_FLOATS} FROM bars WHERE date > {CUTOFF}) {HISTORY_WINDOW}"""

TRAINING_FEATURES = f"{INPUT_CTES} SELECT * FROM features"

SERVING_FEATURES = f"{INPUT_CTES} {_SERVING}"

PACKED_MODEL_INPUTS = f"""{INPUT_CTES}
SELECT symbol, date, CASE WHEN date <= {CUTOFF} THEN 'train' ELSE 'test' END AS split,
       close::DOUBLE AS label, [{MODEL_INPUTS}]::DOUBLE[] AS features
FROM complete_features
"""

REFRESH_CHANGED_FEATURES = f"""{INPUT_CTES}, merged AS (
    SELECT symbol, date, {BAR_VALUES} FROM quotes
    UNION ALL
    SELECT * FROM bars ANTI JOIN quotes USING (symbol, date)
), numbered AS (
    SELECT *, row_number() OVER history AS n FROM merged {HISTORY_WINDOW}
), changed AS (
    SELECT m.* FROM numbered m
    ANTI JOIN bars b ON m.symbol = b.symbol AND m.date = b.date AND {null_safe_values_equal("m", "b")}
), reached AS (
    SELECT m.* FROM numbered m
    SEMI JOIN changed c ON m.symbol = c.symbol AND m.n BETWEEN c.n AND c.n + 19
)
SELECT * FROM ({build_features_query("merged")}) SEMI JOIN reached USING (symbol, date)
"""

TRAIN_SERVE_SKEW = f"""{INPUT_CTES}, serving AS ({_SERVING}), pairs AS (
    SELECT feature, date, (isfinite(t.value) AND isfinite(s.value)) IS TRUE AS finite,
           abs(t.value - s.value) AS gap
    FROM ({unpivot_features("features", f"{AVERAGES}, {LAGS}", "symbol, date")}) t
    JOIN ({unpivot_features("serving", f"{AVERAGES}, {LAGS}", "symbol, date")}) s
    USING (symbol, date, feature)
)
SELECT feature, count(*) FILTER (finite) AS compared, count(*) FILTER (NOT finite) AS not_compared,
       avg(gap) FILTER (finite) AS mean_gap, max(gap) FILTER (finite) AS max_gap
FROM {_names(f"{AVERAGES}, {LAGS}")} LEFT JOIN pairs USING (feature)
GROUP BY feature
"""

FEATURE_DRIFT = f"""{INPUT_CTES}, feature_values AS (
    {unpivot_features("complete_features", MODEL_INPUTS, "symbol, date")}
), trained AS (
    SELECT symbol, feature, min(value) AS train_min, max(value) AS train_max,
           avg(value) AS train_mean
    FROM feature_values WHERE date <= {CUTOFF} GROUP BY ALL
)
SELECT symbol, feature, train_min, train_max, train_mean,
       avg(value) AS test_mean, count(*) AS test_rows,
       count(*) FILTER (train_min - value > 1e-9 OR value - train_max > 1e-9) AS outside_rows
FROM feature_values JOIN trained USING (symbol, feature)
WHERE date > {CUTOFF} GROUP BY ALL
"""

FEATURE_LABEL_CORRELATION = f"""{INPUT_CTES}, paired AS (
    SELECT *, lead(close) OVER history AS next_close FROM complete_features {HISTORY_WINDOW}
    QUALIFY lead(date) OVER history <= {CUTOFF}
)
SELECT feature, count(value) AS pairs,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT close) > 1
            THEN corr(value, close) END AS same_bar,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT next_close) > 1
            THEN corr(value, next_close) END AS next_bar
FROM {_names(MODEL_INPUTS)}
LEFT JOIN ({unpivot_features("paired", MODEL_INPUTS, "close, next_close")}) USING (feature)
GROUP BY feature
"""

ZERO_FILL_IMPACT = f"""{INPUT_CTES}, numbered AS (
    SELECT symbol, date, close, isfinite(close) IS NOT TRUE AS missing,
           row_number() OVER history AS n
    FROM (SELECT symbol, date, {AS_FLOATS} FROM bars) {HISTORY_WINDOW}
)
SELECT bar.symbol, bar.date,
       (count(*) FILTER (span.missing))::INT AS missing_closes,
       avg(CASE WHEN span.missing THEN 0 ELSE span.close END) AS filled_avg,
       avg(span.close) FILTER (NOT span.missing) AS known_avg,
       (count(*) FILTER (span.missing AND bar.n - span.n IN (1, 2, 3, 5, 7, 14)))::INT
           AS filled_lags
FROM numbered bar
JOIN numbered span ON bar.symbol = span.symbol AND span.n BETWEEN bar.n - 19 AND bar.n
GROUP BY bar.symbol, bar.date HAVING missing_closes > 0
"""
