"""Skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64

from candlemill.operators import forecast_checks, quotes, saved_reports
from candlemill.operators.hot_keys import (
    OrderedGroups,
    SaltedJoin,
    max_preceding,
    min_following,
    sum_preceding,
)
from candlemill.plans import forecasts_sql, reports_sql, store_sql
from candlemill.plans.inputs import Inputs
from tests.support.spark import settings, collect_sorted_tuples
from tests.support.sql import assert_matches_duckdb

ROWS, HOT_ROWS = 3000, 2000


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Prevent small test data from being broadcast or coalesced into a single partition."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def skewed(spark):
    row_id = col("id")
    key = when(row_id < HOT_ROWS, 0).otherwise(row_id % 50 + 1)
    value = when(row_id % 7 > 0, pmod(xxhash64(row_id), lit(10_000)))
    return spark.range(ROWS).select(key.alias("key"), row_id, value.alias("value"))


def get_max_partition_rows(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(30).select(
        col("id").alias("key"), (col("id") * 2).alias("found")
    )
    joined_df = SaltedJoin(skewed, ["key"], hot_rows=25).join(
        skewed, lookup_df, "id", how
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )
    assert get_max_partition_rows(joined_df) < HOT_ROWS / 3


def test_running_aggregates_split_hot_keys_and_remain_exact(skewed):
    value = col("value")
    groups = OrderedGroups.of(skewed, ["key"], ["id"], hot_rows=100).with_running(
        most=max_preceding(value),
        total=sum_preceding(value),
        least=min_following(value),
    )
    assert get_max_partition_rows(groups.rows.where("most > 0")) < HOT_ROWS / 2

    rows, expected = collect_sorted_tuples(skewed), []
    for key, row_id, _ in rows:
        before = [v for k, n, v in rows if k == key and n < row_id and v is not None]
        after = [v for k, n, v in rows if k == key and n > row_id and v is not None]
        total = sum(before) if before else None
        expected.append(
            (key, row_id, max(before, default=None), total, min(after, default=None))
        )
    assert (
        collect_sorted_tuples(groups.rows, "key", "id", "most", "total", "least")
        == expected
    )


@pytest.mark.parametrize(
    ("operator", "names", "statement"),
    [
        (quotes.quote_revisions, ["vendor_quotes"], store_sql.QUOTE_REVISION_HISTORY),
        (
            forecast_checks.instability,
            ["forecast_log"],
            forecasts_sql.FORECAST_INSTABILITY,
        ),
        (
            forecast_checks.input_freshness,
            ["forecast_log", "vendor_quotes"],
            forecasts_sql.FORECAST_INPUT_FRESHNESS,
        ),
        (
            saved_reports.answer_requests,
            ["lookup_requests", "report_files"],
            reports_sql.ANSWER_LOOKUP_REQUESTS,
        ),
    ],
    ids=["revisions", "instability", "freshness", "lookups"],
)
def test_results_are_unchanged_when_all_keys_are_hot(
    spark, tables, sql, operator, names, statement
):
    input_dfs = map(Inputs(spark, tables).table, names)
    assert_matches_duckdb(operator(*input_dfs, hot_rows=1), sql.sql(statement))
