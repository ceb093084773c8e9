"""Query tests with hand-calculated results, covering ties, boundary values and nulls.

Day 1 is Monday, 1 January 2024, the first day after the training cutoff.
"""

from datetime import date
from math import sqrt

from candlemill.plans import features, forecasts, ingest, market, reports, store
from tests.support.spark import NAN, day
from tests.support.worked import assert_rows, at, make_bar_row, forecast, quote, series


def test_ingest_plan(run_on):
    plan_df = run_on(
        ingest.ingest_plan,
        day(4),
        stored_bars=[
            make_bar_row("A", 2, 1),
            make_bar_row("B", 4, 1),
            make_bar_row("C", 9, 1, date="2024-1-9"),
        ],
        vendor_quotes=[
            quote(symbol, day_num, 1) for symbol in "ABCE" for day_num in (2, 3, 3, 5)
        ],
        watchlist=[{"symbol": symbol} for symbol in [*"AABCD", None]],
    )
    assert_rows(
        plan_df,
        [
            ("A", day(2), "incremental", day(3), 2),
            ("B", day(4), "up_to_date", None, 0),
            ("C", None, "full", None, 3),
            ("D", None, "full", None, 0),
        ],
    )


def test_latest_bar(run_on):
    rows = [
        make_bar_row("A", 3, 1),
        make_bar_row("A", 3, None),
        make_bar_row("A", 2, 5),
        make_bar_row("A", 9, 5, date="2024-02-30"),
    ]
    latest_df = run_on(
        store.latest_bar,
        day(5),
        stored_bars=[*rows, make_bar_row("B", 6, 2), make_bar_row(None, 7, 2)],
    )
    expected = [("A", day(3), None, 2), ("B", day(6), 2, -1)]
    assert_rows(latest_df.select("symbol", "date", "close", "age_days"), expected)


def test_split_coverage(run_on):
    extra_rows = [
        make_bar_row("A", 0, 2),
        make_bar_row("A", 0, 2, date=None),
        make_bar_row("C", 0, 2, date="NaT"),
    ]
    rows = [
        *series("A", [1] * 18, first=-15),
        *series("B", [1] * 15, first=-2),
        *extra_rows,
    ]
    expected = [
        ("A", 20, 1, 1, 14, 2, 2),
        ("B", 15, 0, 0, 14, 0, 1),
        ("C", 1, 1, 0, 0, 0, 0),
    ]
    assert_rows(run_on(store.split_coverage, stored_bars=rows), expected)


def test_reconcile_store_with_vendor(run_on):
    quotes = [
        quote("A", 2, NAN),
        quote("A", 3, None),
        quote("A", 4, 6.5),
        quote("A", 5, NAN),
    ]
    report_df = run_on(
        store.reconcile_store_with_vendor,
        stored_bars=series("A", [1, NAN, None, 4, 5]),
        vendor_quotes=[quote("A", 4, 4), *quotes, quote("a", 1, 1)],
    )
    assert_rows(report_df, [("A", 1, 0, 2, 2, 2.5), ("a", 0, 1, 0, 0, None)])


def test_missing_session_gaps(run_on):
    gaps_df = run_on(
        store.missing_session_gaps,
        stored_bars=[make_bar_row("A", day_num, 1) for day_num in (2, 4, 4, 6, 9)],
        trading_days=[
            {"session_date": day(day_num)} for day_num in (1, 2, 3, 4, 5, 8, 9, 10)
        ],
    )
    assert_rows(gaps_df, [("A", day(3), day(3), 1), ("A", day(5), day(8), 2)])


def test_quote_revision_history(run_on):
    fetches = [(19, None), (17, 1), (18, 1), (20, None), (21, 1)]
    quotes = [quote("A", 1, close, fetched_at=at(1, hour)) for hour, close in fetches]
    history_df = run_on(store.quote_revision_history, vendor_quotes=quotes)
    assert_rows(
        history_df.select("version", "close", "valid_from", "valid_to"),
        [
            (1, 1, at(1, 17), at(1, 19)),
            (2, None, at(1, 19), at(1, 21)),
            (3, 1, at(1, 21), None),
        ],
    )


def test_point_in_time_bars_use_highest_id_fetched_by_cutoff(run_on):
    fetches = [("A", 10, 19), ("A", 20, 18), ("B", 1, 19), ("B", 2, 20), ("C", 3, 20)]
    quotes = [
        quote(symbol, 1, close, fetched_at=at(1, hour))
        for symbol, close, hour in fetches
    ]
    snapshot_df = run_on(store.bars_as_known_then, at(1, 19), vendor_quotes=quotes)
    assert_rows(
        snapshot_df.select("symbol", "close", "revised"),
        [("A", 20, False), ("B", 1, True)],
    )


def test_misspelled_symbols(run_on):
    rows = [
        make_bar_row(symbol, 1, 1)
        for symbol in ("ABC", "abc", " ABC", "xy", "xy", "XY", "Z", None)
    ]
    expected = [(" ABC", 1, "ABC", 1), ("XY", 1, "xy", 2), ("abc", 1, "ABC", 1)]
    assert_rows(run_on(store.misspelled_symbols, stored_bars=rows), expected)


def test_price_spikes(run_on):
    rows = [
        *series("A", [99, 10, 10, 50, None, 10, 49, 10, 2, 10]),
        *series("SPLIT", [50, 5, 5]),
    ]
    expected = [("A", day(4), 10, 50, 10), ("A", day(9), 10, 2, 10)]
    assert_rows(run_on(store.price_spikes, stored_bars=rows), expected)


def test_feature_drift(run_on):
    rows = [
        *series("A", [99] * 14 + [2, 4, 4, 5, 0], first=-15),
        *series("NEW", [1] * 16),
    ]
    drift_df = run_on(features.feature_drift, stored_bars=rows).where(
        "feature IN ('open', 'month')"
    )
    assert_rows(
        drift_df, [("A", "month", 12, 12, 12, 1, 3, 3), ("A", "open", 2, 4, 3, 3, 3, 2)]
    )


def test_zero_fill_impact(run_on):
    impact_df = run_on(
        features.zero_fill_impact, stored_bars=series("A", [NAN] + [20] * 21)
    )
    assert_rows(
        impact_df.where("day(date) NOT BETWEEN 3 AND 19").drop("symbol"),
        [(day(1), 1, 0, None, 0), (day(2), 1, 10, 20, 1), (day(20), 1, 19, 20, 0)],
    )


def test_history_with_forecast(run_on):
    forecast_specs = [(2, 3, 7), (2, 3, 8), (1, 4, 9), (3, 4, NAN)]
    chart_df = run_on(
        forecasts.history_with_forecast,
        stored_bars=series("A", [4, 5, None], first=0),
        forecast_log=[forecast("A", *spec) for spec in forecast_specs],
    )
    assert_rows(
        chart_df, [("A", day(1), "Real Close", 5), ("A", day(3), "Forecasted Close", 8)]
    )


def test_forecast_accuracy_by_horizon(run_on):
    forecast_specs = [(0, 1, 99), (0, 1, 11), (1, 2, 13), (2, 3, 5), (2, 4, 5)]
    accuracy_df = run_on(
        forecasts.forecast_accuracy_by_horizon,
        stored_bars=series("A", [10, 20, 0]),
        forecast_log=[forecast("A", *spec) for spec in forecast_specs],
    )
    assert_rows(accuracy_df, [(1, 3, 2, 5.0, 4.0, 0.225), (2, 1, 0, None, None, None)])


def test_forecast_instability(run_on):
    forecast_specs = [
        (2, 5, 10),
        (1, 5, 14),
        (1, 5, None),
        (1, 5, 8),
        (3, 5, 10),
        (1, 6, 3),
    ]
    forecast_rows = [forecast("A", *spec) for spec in forecast_specs]
    expected = [
        ("A", day(5), 4, 10, 10, 8, 14, 4.0),
        ("A", day(6), 1, 3, 3, 3, 3, None),
    ]
    assert_rows(
        run_on(forecasts.forecast_instability, forecast_log=forecast_rows), expected
    )


def test_forecast_input_freshness(run_on):
    freshness_df = run_on(
        forecasts.forecast_input_freshness,
        forecast_log=[forecast("A", 1, 9, 1, at(3, hour)) for hour in (17, 18, 20, 20)],
        vendor_quotes=[quote("A", 3, 30), quote("A", 2, 20, fetched_at=at(3, 19))],
    )
    assert_rows(
        freshness_df.drop("symbol", "origin_date"),
        [
            (at(3, 17), *[None] * 4),
            (at(3, 18), 1, day(3), 30, 2),
            (at(3, 20), 1, day(3), 30, 2),
        ],
    )


def test_backtest_forecast_trading(run_on):
    closes = [("A", 1, 8), ("B", 1, 12), ("A", 2, 15), ("B", 2, 5), ("A", 3, 11)]
    rows = [make_bar_row(*row, open=10, low=1, high=20) for row in closes] + [
        make_bar_row("C", 1, 5, open=4)
    ]
    forecast_rows = [
        forecast(symbol, 0, day_num, 11)
        for symbol, day_num in [("A", 1), ("A", 2), ("C", 1)]
    ]
    forecast_rows += [
        forecast("B", 0, 1, 10),
        forecast("B", 0, 2, 11, at(2)),
        forecast("A", 0, 3, 9),
    ]
    assert_rows(
        run_on(
            forecasts.backtest_forecast_trading,
            stored_bars=rows,
            forecast_log=forecast_rows,
        ),
        [
            (day(1), 2, 1, -0.2, 0.0, 0.8, 1.0, 0.2),
            (day(2), 1, 1, 0.5, 0.5, 1.2, 1.5, 0.0),
            (day(3), 1, 0, 0.0, 0.1, 1.2, 1.65, 0.0),
        ],
    )


def test_answer_lookup_requests(run_on):
    body = (
        '[{"date": "2024-01-01", "predicted_close": "1,234.500", "real_close": "n/a"}]'
    )
    request_specs = [("prediction", "A", "2024-01-01"), ("prediction", "A", "2024-1-1")]
    request_specs += [
        ("forecast", "A", "2024-01-01"),
        ("prediction", "B", None),
        (None, "A", None),
    ]
    requests = [
        dict(zip(("endpoint", "symbol", "date"), spec)) for spec in request_specs
    ]
    responses_df = run_on(
        reports.answer_lookup_requests,
        lookup_requests=[*requests, requests[0] | {"request_id": 1}],
        report_files=[
            {"symbol": "A", "file_name": "predictions.json", "body": body},
            {"symbol": "B", "file_name": "predictions.json", "body": None},
        ],
    )
    expected_errors = enumerate(
        ["no_date", "no_file", "unreadable", "unknown_endpoint"], start=2
    )
    assert_rows(
        responses_df,
        [(1, "ok", 1234.5, None), *[(*row, None, None) for row in expected_errors]],
    )


def test_volatility_calibration(run_on):
    rows = [
        *series("A", [100] * 19 + [103, 206]),
        *series("EDGE", [100, 102]),
        make_bar_row("ONE", 1, 5),
    ]
    expected_stddev = sqrt((0.03**2 + 1 - 1.03**2 / 20) / 19)
    expected = [("A", 20, expected_stddev, 2, 0.03), ("EDGE", 1, None, 0, 0.02)]
    assert_rows(run_on(market.volatility_calibration, stored_bars=rows), expected)


def test_moving_average_crossovers(run_on):
    initial_closes = [10] * 19 + [11, 9]
    rows = [
        *series("A", [*initial_closes, 5, 20]),
        *series("TOUCH", [*initial_closes, 15]),
    ]
    expected = [
        ("A", day(22), "down", 5, 9.0, 9.75),
        ("A", day(23), "up", 20, 11.0, 10.25),
    ]
    assert_rows(run_on(market.moving_average_crossovers, stored_bars=rows), expected)


def test_top_daily_movers(run_on):
    closes = dict.fromkeys("KJIHGFEDCBA", 5) | {"Z": 8, "FLAT": 4, "Y": 1, "X": 2}
    rows = [
        row for symbol, close in closes.items() for row in series(symbol, [4, close])
    ]
    gainers = [
        ("gainer", rank, symbol) for rank, symbol in enumerate("ZABCDEFGHI", start=1)
    ]
    movers_df = run_on(market.top_daily_movers, stored_bars=rows).select(
        "side", "place", "symbol"
    )
    assert_rows(movers_df, [*gainers, ("loser", 1, "Y"), ("loser", 2, "X")])


def test_calendar_effects(run_on):
    rows = [
        make_bar_row("A", day_num, close)
        for day_num, close in [(-2, 4), (1, 6), (8, 6), (9, 3)]
    ]
    expected = [(1, 2, 2, 1, 0.25, sqrt(0.125)), (1, 3, 1, 0, -0.5, None)]
    assert_rows(run_on(market.calendar_effects, stored_bars=rows), expected)


def test_chart_period_bars(run_on):
    rows = [
        make_bar_row("A", 31, 5, open=None, volume=-1),
        make_bar_row("A", 32, 7, high=9),
        make_bar_row("A", 36, 6),
    ]
    assert_rows(
        run_on(market.chart_period_bars, stored_bars=rows).drop("symbol"),
        [
            ("month", date(2024, 1, 1), None, 5, 5, 5, 0, 1),
            ("month", date(2024, 2, 1), 7, 9, 6, 6, 200, 2),
            ("week", date(2024, 1, 29), 7, 9, 5, 7, 100, 2),
            ("week", date(2024, 2, 5), 6, 6, 6, 6, 100, 1),
        ],
    )
