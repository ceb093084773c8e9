from datetime import date

import pytest

from candlemill import schemas
from candlemill.operators.forecasts import (
    PathSettings,
    expand_forecast_horizon,
    build_forecast_inputs,
    get_last_bars_with_price,
    recursive_average_forecast,
)
from candlemill.operators.trading_calendar import TradingCalendar
from tests.support.spark import bars, day, frame, collect_sorted_tuples, values


def make_calendar(spark, *days):
    return TradingCalendar(frame(spark, [[d] for d in days], schemas.TRADING_DAYS))


def test_forecast_horizon_includes_weekends(spark):
    friday_df = bars(spark, first=103, A=[100.0])
    dates = values(expand_forecast_horizon(friday_df), "date", order="step")
    assert dates == [date(2024, 4, day_of_month) for day_of_month in range(13, 23)]


def test_price_path_is_deterministic_per_symbol_and_seed(spark):
    def simulate_closes(df, symbol, **overrides):
        inputs_df = build_forecast_inputs(df, PathSettings(**overrides))
        return values(inputs_df.where(inputs_df.symbol == symbol), "close")

    single_df = bars(spark, A=[100.0])
    multi_df = bars(spark, B=[100.0], A=[100.0]).repartition(3)
    closes = simulate_closes(single_df, "A")
    assert closes == simulate_closes(multi_df, "A")
    assert closes != simulate_closes(multi_df, "B")
    assert closes != simulate_closes(single_df, "A", seed=1)
    assert all(
        0.98 <= curr / prev <= 1.02 for prev, curr in zip([100, *closes], closes)
    )


def test_zero_volatility_produces_constant_prices(spark):
    inputs_df = build_forecast_inputs(
        bars(spark, A=[12.34]), PathSettings(days=3, volatility=0)
    )
    assert (
        collect_sorted_tuples(inputs_df, "low", "close", "high", "lag_14")
        == [(12.34,) * 4] * 3
    )


@pytest.mark.parametrize(
    "choices", [{"days": 0}, {"volatility": -0.1}, {"volatility": 1}]
)
def test_rejects_invalid_path_settings(choices):
    with pytest.raises(ValueError):
        PathSettings(**choices)


def test_average_forecast_recurses_until_end_of_calendar(spark):
    history_df = bars(spark, A=[9.0, 1.0, 2.0, 3.0, 4.0, 5.0], SHORT=[1.0] * 4)
    calendar = make_calendar(spark, day(-3), day(6), day(9), day(400))
    assert collect_sorted_tuples(recursive_average_forecast(history_df, calendar)) == [
        ("A", 1, day(6), day(9), 3.0),
        ("A", 2, day(6), day(400), 3.4),
    ]


def test_empty_calendar_produces_no_forecast(spark):
    assert recursive_average_forecast(
        bars(spark, A=[1.0] * 5), make_calendar(spark)
    ).isEmpty()


def test_last_bar_falls_back_to_latest_positive_close(spark):
    last_bars_df = get_last_bars_with_price(
        bars(spark, A=[9.0, 5.0, 0.0], B=[1.0, 2.0], NEVER=[-1.0, 0.0])
    )
    assert collect_sorted_tuples(last_bars_df.drop("volume")) == [
        ("A", day(3), 5),
        ("B", day(2), 2),
        ("NEVER", day(2), 0),
    ]
