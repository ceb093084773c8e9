"""Test the physical plan properties that queries need in order to scale."""

import re

import pytest

from candlemill.jobs.upkeep import bucket_store
from candlemill.operators.features import build_training_features
from candlemill.plans import features, forecasts, ingest, market, reports, store
from candlemill.plans.inputs import CUTOFF, Inputs
from candlemill.plans.steps import preparation
from tests.support.spark import settings
from tests.support.sql import assert_same_rows

LAZY_QUERIES = [
    features.feature_drift,
    features.feature_label_correlation,
    features.model_inputs,
    features.serving_features,
    features.train_serve_skew,
    features.zero_fill_impact,
    forecasts.forecast_accuracy_by_horizon,
    forecasts.forecast_input_freshness,
    forecasts.forecast_inputs,
    forecasts.history_with_forecast,
    forecasts.recursive_average_forecast,
    ingest.ingest_plan,
    market.chart_period_bars,
    market.moving_average_crossovers,
    market.volatility_calibration,
    reports.dashboard_series,
    store.approx_store_coverage,
    store.missing_session_gaps,
    store.reconcile_store_with_vendor,
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}$", plan, re.MULTILINE))


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_avoids_single_partition_cross_joins_and_python_udfs(
    spark, tables, plan_of, query
):
    plan = plan_of(query(spark, tables))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)
    # Only a date-bound subquery may use a single partition, as it gets one row per upstream task.
    assert plan.count("SinglePartition") == plan.count(
        "Functions [1]: [partial_min(date"
    )


def test_features_use_one_sort_after_partial_aggregation(spark, tables, plan_of):
    plan = plan_of(Inputs(spark, tables).features())
    assert [nodes(plan, name) for name in ("Exchange", "Sort", "Window")] == [2, 1, 1]
    assert plan.index("partial_max_by") < plan.index(") Exchange")
    assert "oid" not in plan


def test_features_from_bucketed_store_need_no_shuffle(spark, tables, plan_of, folder):
    inputs = Inputs(spark, tables)
    bucketed = build_training_features(
        bucket_store(inputs.store(), "bucketed_bars", folder("bars"), 4)
    )
    assert nodes(plan_of(bucketed), "Exchange") == 0
    assert_same_rows(bucketed, inputs.features())


@pytest.mark.parametrize("query", [market.top_daily_movers])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, tables, plan_of, query
):
    assert "row_number(), 10, Partial" in plan_of(query(spark, tables))


def test_latest_bar_uses_one_shuffle(spark, tables, plan_of):
    assert nodes(plan_of(store.latest_bar(spark, tables)), "Exchange") == 1


def test_stored_date_strings_are_validated_once(spark, tables, plan_of):
    assert plan_of(Inputs(spark, tables).bars()).count("RLIKE") == 1


def test_unused_columns_are_pruned(spark, tables, plan_of):
    plan = plan_of(features.zero_fill_impact(spark, tables))
    assert (
        "ReadSchema: struct<bar_id:bigint,symbol:string,date:string,close:double>"
        in plan
    )


def test_lookup_pushes_down_symbol_filter_and_parses_json_once(spark, tables, plan_of):
    plan = plan_of(reports.prediction_by_date(spark, tables, symbol="HOT"))
    assert "EqualTo(symbol,HOT)" in plan
    assert plan.count("from_json") == 1


@pytest.mark.parametrize(
    "query", [features.serving_features, preparation.scoring_period]
)
def test_scoring_cutoff_filter_is_pushed_down(spark, tables, plan_of, query):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(date,2023-12-31", plan_of(query(spark, tables))
    )


def test_training_cutoff_filter_is_pushed_down(spark, tables, plan_of):
    plan = plan_of(Inputs(spark, tables).bars_through(CUTOFF))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(date,2023-12-31", plan)


def test_time_split_uses_one_scan_and_one_shuffle(spark, tables, plan_of):
    plan = plan_of(preparation.time_split(spark, tables))
    assert (plan.count("ReadSchema"), nodes(plan, "Exchange")) == (1, 1)
