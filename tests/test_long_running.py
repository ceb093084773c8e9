"""Test that the data scanned and left behind per run or batch does not grow with store size."""

from contextlib import contextmanager
from pathlib import Path

from pyspark.sql.functions import col

from candlemill.jobs import ingest
from candlemill.ml.trees import score
from candlemill.operators.features import (
    get_history_with_lookback,
    build_training_features,
)
from candlemill.operators.quotes import get_current_quotes
from candlemill.sources.bar_store import BarStore
from candlemill.streaming.bars import LiveFeatures, QuoteIngest
from tests.support.spark import bars, day, feed, settings, stored, collect_sorted_tuples
from tests.support.sql import assert_same_rows

# Simulate tables too large to broadcast, with partitions too large to coalesce.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def unreadable(folder, pattern):
    """Temporarily corrupt the matching Parquet files so that any attempt to read them fails."""
    contents = {
        file: file.read_bytes() for file in Path(folder).glob(f"{pattern}/*.parquet")
    }
    assert contents
    for file in contents:
        file.write_bytes(b"garbled")
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def make_daily_quotes(spark, day_numbers, first_id, close_fn=float):
    return feed(
        spark,
        [("A", str(day(number)), close_fn(number)) for number in day_numbers],
        first_id,
    )


def test_incremental_runs_and_batches_prune_unaffected_month_partitions(spark, folder):
    def make_quotes(*dates):
        return feed(spark, [("A", date_str, 1.0) for date_str in dates])

    store = BarStore(spark, folder("store"))
    report_dir = folder("reports")
    history = ["2019-02-18", "2021-06-01", "2023-11-30", "2024-01-02"]
    ingest.incremental_ingest(make_quotes(*history), store, ["A"], day(3), report_dir)
    with unreadable(store.location, "month=202[13]-*"):
        incoming_quotes = make_quotes("2019-02-19", "2024-01-02", "2024-01-03")
        inserted = ingest.incremental_ingest(
            incoming_quotes, store, ["A"], day(4), report_dir
        )
        assert collect_sorted_tuples(inserted, "date") == [("2024-01-03",)]
        late_quotes = make_quotes(
            "2019-02-18", "2019-02-19", "2024-01-03", "2024-01-04"
        )
        QuoteIngest(store, folder("job")).apply(late_quotes, "batch")
    dates_in_id_order = [
        date_str
        for _, date_str in collect_sorted_tuples(store.read(), "bar_id", "date")
    ]
    assert dates_in_id_order == [*history, "2024-01-03", "2019-02-19", "2024-01-04"]


def test_ledger_handles_external_writes_and_missing_state_files(spark, folder):
    store = BarStore(spark, folder("store"))
    store.append(get_current_quotes(make_daily_quotes(spark, [1], 1)))
    assert (store.last_id(), collect_sorted_tuples(store.last_dates())) == (
        1,
        [("A", day(1))],
    )

    external_bars = stored(spark, [("A", "2024-01-05", 1.0)]).withColumn(
        "bar_id", col("bar_id") + 6
    )
    external_bars.write.mode("append").parquet(store.location)
    assert (store.last_id(), collect_sorted_tuples(store.last_dates())) == (
        7,
        [("A", day(5))],
    )

    store.append(get_current_quotes(make_daily_quotes(spark, [6], 1)))
    for state_file in Path(store.location, "_ledger").glob("*state.json*"):
        state_file.unlink()
    assert (store.last_id(), collect_sorted_tuples(store.last_dates())) == (
        8,
        [("A", day(6))],
    )


def test_on_time_quotes_read_only_recent_history_and_leave_no_scratch_files(
    spark, folder
):
    job = LiveFeatures(spark, folder("job"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    job.apply(make_daily_quotes(spark, range(1, 101), 1), "history")
    initial_paths = set(checkpoint_dir.iterdir())
    with unreadable(folder("job"), "features/*"):
        job.apply(make_daily_quotes(spark, [101], 101), "next")
        job.apply(make_daily_quotes(spark, [82], 102, lambda _: 7.0), "correction")
    job.apply(make_daily_quotes(spark, [81], 103, lambda _: 7.0), "late")
    job.apply(make_daily_quotes(spark, [102], 104), "last")
    closes = [7.0 if number in (81, 82) else float(number) for number in range(1, 103)]
    assert_same_rows(job.read(), build_training_features(bars(spark, A=closes)))
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_lookback_includes_only_rows_near_changed_bar(spark):
    history = bars(spark, A=[1.0] * 100, B=[1.0] * 100)
    window_bars = get_history_with_lookback(history, bars(spark, first=98, A=[2.0]))
    assert collect_sorted_tuples(window_bars, "symbol", "date") == [
        ("A", day(number)) for number in range(79, 101)
    ]


def apply_a_late_quote_after_two_batches(spark, job):
    """Apply three batches with broadcast joins disabled and return the expected features."""
    with settings(spark, SHUFFLE_JOIN_CONF):
        job.apply(make_daily_quotes(spark, range(1, 61), 1), "first")
        job.apply(make_daily_quotes(spark, [61], 61), "second")
        job.apply(make_daily_quotes(spark, [20], 62, lambda _: 7.0), "late")
    return build_training_features(
        bars(spark, A=[7.0 if n == 20 else float(n) for n in range(1, 62)])
    )


def test_late_quotes_update_features_with_broadcast_disabled(spark, folder):
    job = LiveFeatures(spark, folder("job"))
    expected = apply_a_late_quote_after_two_batches(spark, job)
    assert_same_rows(job.read(), expected)
