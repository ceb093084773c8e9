"""Test that streaming results are independent of arrival order, replays and restarts."""

import threading

import pytest
from candlemill.ml.trees import score
from candlemill.operators.features import filter_scoring_period, build_training_features
from candlemill.operators.ingest import overlay_quotes
from candlemill.plans import streams_sql
from candlemill.plans.inputs import Inputs
from candlemill.sources.scratch import materialize
from candlemill.streaming.bars import (
    CurrentBars,
    LatestCloses,
    LiveFeatures,
    QuoteIngest,
    ingest_available,
)
from candlemill.streaming.monitoring import ErrorMetrics, FeedHealth, ForecastOutcomes
from tests.support.spark import day, feed, create_bar_store, collect_sorted_tuples
from tests.support.sql import assert_matches_duckdb


def apply_in_random_batches(job, log):
    """Apply a log in random batches, spreading duplicates across them, then replay the last one."""
    batches = log.randomSplit([3.0, 2.0, 1.0], seed=5)
    for batch_id in (0, 1, 2, 2):
        job.apply(batches[batch_id], f"batch-{batch_id}")
    return job.read()


@pytest.mark.parametrize(
    ("kind", "log", "statement"),
    [
        (CurrentBars, "vendor_quotes", streams_sql.STREAM_UPSERT_BARS),
        (LatestCloses, "vendor_quotes", streams_sql.STREAM_LATEST_BAR),
        (LiveFeatures, "vendor_quotes", streams_sql.STREAM_FEATURES),
        (FeedHealth, "vendor_quotes", streams_sql.STREAM_FEED_HEALTH),
        (ErrorMetrics, "score_log", streams_sql.STREAM_ERROR_METRICS),
    ],
    ids=["bars", "board", "features", "health", "errors"],
)
def test_out_of_order_stream_matches_batch_query(
    spark, tables, sql, folder, kind, log, statement
):
    result = apply_in_random_batches(
        kind(spark, folder("job")), Inputs(spark, tables).table(log)
    )
    assert_matches_duckdb(result, sql.sql(statement))


def test_forecast_outcomes_are_independent_of_arrival_order(spark, tables, sql, folder):
    logs = map(Inputs(spark, tables).table, ["forecast_log", "vendor_quotes"])
    job = ForecastOutcomes(spark, folder("job"))
    outcomes = apply_in_random_batches(job, job.interleave(*logs))
    assert_matches_duckdb(outcomes, sql.sql(streams_sql.STREAM_FORECAST_OUTCOMES))


@pytest.fixture(scope="module")
def quotes_scored_at_once(spark, tables, model):
    inputs = Inputs(spark, tables)
    features = build_training_features(overlay_quotes(inputs.bars(), inputs.quotes()))
    return materialize(
        score(model, features.join(inputs.quotes(), ["symbol", "date"], "left_semi"))
    )


def test_streaming_ingest_inserts_only_missing_bars(spark, folder):
    store = create_bar_store(spark, folder("store"), [("A", "2024-01-05", 1.0)])
    first_batch = feed(
        spark, [("A", "2024-01-05", 2.0), ("A", "2024-01-08 10:00", 3.0)]
    )
    second_batch = feed(
        spark, [("A", "2024-01-08", 4.0), ("A", "2024-01-02", 5.0)], first_id=3
    )
    for quotes in (first_batch, second_batch):
        quotes.write.mode("append").parquet(folder("landing"))
        ingest_available(folder("landing"), store, folder("job"))
    ingest_available(folder("landing"), store, folder("job"))
    QuoteIngest(store, folder("job")).apply(second_batch, "replayed")
    assert collect_sorted_tuples(store.read(), "close") == [(1.0,), (3.0,), (5.0,)]
