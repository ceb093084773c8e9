from datetime import date

import pytest
from pyspark.sql.functions import col, isnotnull

from candlemill.jobs import daily_refresh, publishing
from candlemill.ml.trees import score
from candlemill.operators.features import filter_scoring_period
from candlemill.operators.saved_reports import build_dashboard_series
from candlemill.plans import publishing as queries
from candlemill.plans.ingest_sql import INCREMENTAL_INGEST
from candlemill.plans.inputs import CUTOFF, TODAY, Inputs
from candlemill.plans.inputs_sql import HISTORY_WINDOW, INPUT_CTES
from tests.support.models import SMALL_TREE_SETTINGS
from tests.support.spark import day, feed, create_bar_store, collect_sorted_tuples
from tests.support.sql import assert_matches_duckdb, assert_same_rows

SERVED_BARS_SQL = f"""{INPUT_CTES}
SELECT symbol, date, close::FLOAT::DOUBLE AS close FROM bars WHERE date > '{CUTOFF}' {HISTORY_WINDOW}
QUALIFY isfinite(open + high + low + bars.close + volume
                 + {" + ".join(f"lag(bars.close, {k}) OVER history" for k in (1, 2, 3, 5, 7, 14))})
    AND bool_and(isfinite(bars.close)) OVER (history ROWS 19 PRECEDING)
"""

REFRESHED_COUNTS_SQL = f"""{INPUT_CTES}, days AS (
    SELECT *, row_number() OVER history > 14 AS complete
    FROM (
        SELECT symbol, date, false AS added FROM bars
        UNION ALL SELECT symbol, date::DATE, true FROM ({INCREMENTAL_INGEST})
    ) {HISTORY_WINDOW}
)
SELECT symbol, count(*) FILTER (added) AS inserted, count(*) AS bars, max(date) AS last_date,
       count(*) FILTER (complete AND date <= '{CUTOFF}') AS train_rows,
       count(*) FILTER (complete AND date > '{CUTOFF}') AS scored_rows,
       least(scored_rows, 1) * 10 AS forecast_rows, scored_rows > 0 AS rmse
FROM days GROUP BY symbol
"""


def test_serving_scores_only_bars_with_complete_lookback(spark, tables, sql):
    report = queries.publish_predictions(spark, tables, settings=SMALL_TREE_SETTINGS)
    is_well_formed = col("predicted_close").rlike(r"^-?\d{1,3}(,\d{3})*\.\d{3}$")
    expected_sql = f"""SELECT symbol, date::VARCHAR AS date, true AS predicted_close,
        format('{{:,.3f}}', close) AS real_close FROM ({SERVED_BARS_SQL})"""
    assert_matches_duckdb(
        report.withColumn("predicted_close", is_well_formed), sql.sql(expected_sql)
    )


def test_consistent_predictions_match_training_pipeline(spark, tables, features, model):
    report = queries.publish_consistent_predictions(
        spark, tables, settings=SMALL_TREE_SETTINGS
    )
    actual = report.withColumnsRenamed(
        {"real_close": "close", "predicted_close": "prediction"}
    )
    expected = score(model, filter_scoring_period(features, CUTOFF))
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        expected, *actual.columns
    )


def test_forecasts_start_after_last_scored_bar_per_symbol(spark, tables, sql):
    forecasts = queries.publish_forecasts(spark, tables, settings=SMALL_TREE_SETTINGS)
    expected_sql = f"""SELECT symbol, (last_date + unnest(range(1, 11))::INT)::VARCHAR AS date
        FROM (SELECT symbol, max(date) AS last_date FROM ({SERVED_BARS_SQL}) GROUP BY symbol)"""
    assert_matches_duckdb(forecasts.drop("predicted_close"), sql.sql(expected_sql))
    assert all(
        value == round(value, 3)
        for (value,) in collect_sorted_tuples(forecasts, "predicted_close")
    )


def test_interrupted_refresh_resumes_from_failed_stage(
    spark, tables, sql, folder, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    inputs = Inputs(spark, tables)
    sources = (
        inputs.table("vendor_quotes"),
        inputs.working_store(),
        inputs.table("watchlist"),
    )
    refresh = daily_refresh.DailyRefresh(
        *sources, TODAY, CUTOFF, folder("work"), SMALL_TREE_SETTINGS
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_refresh.training, "save_model", raise_interrupted)
        refresh.run()

    monkeypatch.setattr(daily_refresh.ingest, "incremental_ingest", raise_interrupted)
    monkeypatch.setattr(daily_refresh.features, "export_features", raise_interrupted)
    summary = refresh.run()
    assert_matches_duckdb(
        summary.withColumn("rmse", isnotnull("rmse")), sql.sql(REFRESHED_COUNTS_SQL)
    )

    monkeypatch.undo()
    assert_same_rows(
        summary, queries.daily_refresh(spark, tables, settings=SMALL_TREE_SETTINGS)
    )


def test_refresh_does_not_forecast_from_null_close(spark, folder):
    prices = {"CHEAP": 1.0, "DEAR": 1000.0}
    rows = [
        (symbol, str(day(n)), close)
        for symbol, close in prices.items()
        for n in range(-20, 2)
    ]
    sources = feed(spark, [("DEAR", str(day(2)), None)]), create_bar_store(
        spark, folder("store"), rows
    )
    refresh = daily_refresh.DailyRefresh(
        *sources, ["DEAR"], day(2), CUTOFF, folder("work"), SMALL_TREE_SETTINGS
    )
    refresh.run()
    forecasts = publishing.read_forecasts(spark, refresh.path("forecasts")).where(
        "symbol = 'DEAR'"
    )
    assert collect_sorted_tuples(forecasts) == [
        ("DEAR", str(day(n)), 1000) for n in range(3, 13)
    ]
