"""Approximate counts and quantiles match the exact values within their error bounds."""

from pyspark.sql.functions import col

from candlemill.operators.store_checks import estimate_coverage
from candlemill.plans import features, forecasts, store
from candlemill.plans.features_sql import unpivot_features
from candlemill.plans.inputs import Inputs
from candlemill.plans.inputs_sql import CUTOFF, INPUT_CTES, MODEL_INPUTS
from tests.support.spark import collect_sorted_tuples
from tests.support.sql import connect

RANK_ERROR = 0.002


def assert_quantile(estimate, probability, population):
    tolerance = abs(estimate) * 1e-12
    count_below = sum(value < estimate - tolerance for value in population)
    count_at_or_below = sum(value <= estimate + tolerance for value in population)
    assert count_below < count_at_or_below, "the estimate is not a value that occurs"
    assert count_below / len(population) <= probability + RANK_ERROR
    assert count_at_or_below / len(population) >= probability - RANK_ERROR


def test_feature_bins(spark, tables, sql):
    populations = dict(sql.sql(f"""{INPUT_CTES} SELECT feature, list(value)
            FROM ({unpivot_features("complete_features", MODEL_INPUTS, "date")})
            WHERE date <= {CUTOFF} GROUP BY feature""").fetchall())
    edges = collect_sorted_tuples(features.approx_feature_bins(spark, tables))
    assert [row[:2] for row in edges] == [
        (f, n) for f in sorted(populations) for n in range(1, 32)
    ]
    for feature, edge_index, threshold in edges:
        assert_quantile(threshold, edge_index / 32, populations[feature])


def test_forecast_intervals(spark, tables, sql):
    populations = dict(
        sql.sql(f"""{INPUT_CTES} SELECT horizon, list(close / predicted_close)
            FROM forecasts JOIN sound_bars USING (symbol, date)
            WHERE predicted_close > 0 GROUP BY horizon""").fetchall()
    )
    rows = collect_sorted_tuples(forecasts.approx_forecast_intervals(spark, tables))
    assert [row[:2] for row in rows] == sorted(
        (key, len(v)) for key, v in populations.items()
    )
    for horizon, _, *factors in rows:
        for factor, probability in zip(factors, (0.05, 0.5, 0.95), strict=True):
            assert_quantile(factor, probability, populations[horizon])


def test_store_coverage(spark, samples):
    exact = connect(samples / "sf0.1").sql(f"""{INPUT_CTES}
        SELECT period, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, date))
        FROM (
            SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
            FROM keyed_rows
        )
        GROUP BY period ORDER BY period""")
    estimated = collect_sorted_tuples(
        store.approx_store_coverage(spark, str(samples / "sf0.1"))
    )
    for row, exact_row in zip(estimated, exact.fetchall(), strict=True):
        assert row[:2] == exact_row[:2]
        assert all(
            abs(a - b) <= max(2, 0.05 * b) for a, b in zip(row[2:], exact_row[2:])
        )


def test_duplicate_bars_do_not_change_estimates(spark, samples):
    stored_df = Inputs(spark, str(samples / "sf0.01")).table("stored_bars")
    duplicated_df = stored_df.union(stored_df.where(col("close") > 50)).repartition(5)
    before, after = (
        estimate_coverage(df).drop("stored_rows") for df in (stored_df, duplicated_df)
    )
    assert collect_sorted_tuples(after) == collect_sorted_tuples(before)
