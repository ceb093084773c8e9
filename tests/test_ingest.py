from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from candlemill import schemas
from candlemill.jobs import ingest, upkeep
from candlemill.jobs.prediction_store import merge_predictions, open_prediction_store
from candlemill.operators.bars import get_current_bars, get_latest_date
from candlemill.operators.quotes import normalize_quotes
from candlemill.operators.store_checks import compact_bars
from candlemill.plans.inputs import Inputs
from candlemill.sources import bar_store
from candlemill.sources.bar_store import BarStore
from candlemill.sources.files import scan_json
from tests.support.spark import (
    day,
    feed,
    frame,
    settings,
    create_bar_store,
    collect_sorted_tuples,
)
from tests.support.sql import assert_same_rows

CLOSE_COLUMNS = ("symbol", "date", "close")
QUOTES = [
    (name, f"2024-01-0{number}", float(number))
    for name in "ABCD"
    for number in (2, 3, 4)
]


def test_single_symbol_feed_does_not_require_symbol_column(spark):
    quotes = feed(spark, [("A", "2024-01-02 15:30", 1.0)]).drop("symbol")
    assert collect_sorted_tuples(
        normalize_quotes(quotes, "B"), *CLOSE_COLUMNS, "is_final"
    ) == [("B", day(2), 1, False)]


def test_load_history_rejects_malformed_lines_and_is_idempotent(spark, folder):
    # The download contains deliberately malformed lines.
    body = "Date\n2024-01-02,1,1,1,1,1,1\n\n01/03/2024,1,1,1,1,1,1\n2024-01-02,2,2,2,2,2,2\n2024-01"
    downloads = frame(
        spark, [(7, "A", datetime(2024, 1, 5), body)], schemas.QUOTE_FILES
    )
    store = BarStore(spark, folder("store"))
    ingest.load_history(downloads, store, folder("report"))

    rejected = scan_json(spark, folder("report/rejected"), ingest.REJECTED_SCHEMA)
    assert collect_sorted_tuples(rejected.drop("line")) == [
        (7, 4, "bad_date"),
        (7, 6, "field_count"),
    ]
    assert collect_sorted_tuples(
        scan_json(spark, folder("report/inserted"), ingest.INSERTED_SCHEMA)
    ) == [("A", 1)]
    assert ingest.load_history(downloads, store, folder("report")).isEmpty()
    assert collect_sorted_tuples(store.read(), *CLOSE_COLUMNS) == [
        ("A", "2024-01-02", 2.0)
    ]


def test_collection_without_bar_ids_requires_import(spark, folder):
    versions = [("02", "2024-01-02", "2"), ("01", "2024-01-02", "9"), ("03", "", "")]
    documents = [
        ({"oid": oid}, "A", date_str, 1, 1, 1, close, 100)
        for oid, date_str, close in versions
    ]
    price_schema = "Open double, High double, Low double, Close string, Volume int"
    df = frame(
        spark,
        documents,
        f"_id struct<oid: string>, symbol string, date string, {price_schema}",
    )
    df.write.json(folder("foreign"))
    with pytest.raises(Exception, match="no bar_id"):
        get_current_bars(BarStore(spark, folder("foreign"), "json").read()).collect()

    store = BarStore(spark, folder("store"))
    assert collect_sorted_tuples(
        ingest.import_bars(df, store), *CLOSE_COLUMNS, "volume"
    ) == [(*QUOTES[0], 100)]
    assert ingest.import_bars(df.drop("_id"), store).isEmpty()


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_ingest_into_missing_store_loads_full_history_once(
    spark, folder, tmp_path, format
):
    store = BarStore(spark, folder("store"), format)
    quotes = feed(spark, [*QUOTES, (" E ", "2024-01-02", None)])
    symbols = ["A", " E "]
    ingest.incremental_ingest(quotes, store, symbols, day(9), folder("report"))
    written_paths = set((tmp_path / "store").iterdir())

    assert ingest.incremental_ingest(
        quotes, store, symbols, day(9), folder("report")
    ).isEmpty()
    assert set((tmp_path / "store").iterdir()) == written_paths
    assert collect_sorted_tuples(store.read(), *CLOSE_COLUMNS) == [
        (" E ", "2024-01-02", None),
        *QUOTES[:3],
    ]
    assert collect_sorted_tuples(
        ingest.read_inserted_counts(spark, folder("report"), day(9))
    ) == [(" E ", 1), ("A", 3)]


def test_incremental_ingest_uses_per_symbol_high_water_mark(spark, folder):
    rows = [("A", "2024-01-02", 9.0), ("B", "2024-01-03", 9.0), ("C", "2024-1-9", 9.0)]
    original = create_bar_store(spark, folder("store"), rows)
    store = original.working_copy(folder("copy"))
    quotes = feed(spark, QUOTES)
    inserted = ingest.incremental_ingest(
        quotes, store, ["A", "B", "C"], day(3), folder("report")
    )

    assert collect_sorted_tuples(inserted, *CLOSE_COLUMNS) == QUOTES[1:3] + QUOTES[6:9]
    assert collect_sorted_tuples(original.read(), *CLOSE_COLUMNS) == rows
    ids = [bar_id for (bar_id,) in collect_sorted_tuples(store.read(), "bar_id")]
    assert ids[:3] == [1, 2, 3] and len(set(ids)) == 8


def test_retry_completes_ingest_interrupted_between_files(spark, folder, monkeypatch):
    store = BarStore(spark, folder("store"))
    original_append = bar_store.append_bars

    def append_one_file_and_fail(df, *args):
        first_partition_id = df.select(spark_partition_id()).first()[0]
        original_append(df.where(spark_partition_id() == first_partition_id), *args)
        raise InterruptedError

    def run_ingest():
        quotes = feed(spark, QUOTES)
        run_time = datetime(2024, 1, 5, 8, 43)
        ingest.scheduled_ingest(quotes, store, list("ABCD"), run_time, folder("report"))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(bar_store, "append_bars", append_one_file_and_fail)
            run_ingest()
    assert 0 < store.read().count() < len(QUOTES)
    run_ingest()
    assert collect_sorted_tuples(store.read(), *CLOSE_COLUMNS) == QUOTES
    assert collect_sorted_tuples(
        ingest.read_inserted_counts(spark, folder("report"), day(5))
    ) == [(s, 3) for s in "ABCD"]


def test_retry_leaves_no_gaps_after_interruption_between_months(
    spark, folder, monkeypatch
):
    store = BarStore(spark, folder("store"))
    original_append = bar_store.append_bars
    quotes = [("A", "2023-12-29", 1.0), *QUOTES[:3]]

    def append_latest_month_and_fail(df, *args):
        original_append(df.where("month = '2024-01'"), *args)
        raise InterruptedError

    def run_ingest():
        ingest.incremental_ingest(
            feed(spark, quotes), store, ["A"], day(5), folder("report")
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(bar_store, "append_bars", append_latest_month_and_fail)
        run_ingest()
    run_ingest()
    assert collect_sorted_tuples(store.read(), *CLOSE_COLUMNS) == quotes
    assert store.read().select("bar_id").distinct().count() == len(quotes)


def test_backfill_fills_gaps_without_advancing_high_water_mark(spark, folder):
    store = create_bar_store(spark, folder("store"), [("A", "2024-01-03", 9.0)])
    assert (
        collect_sorted_tuples(
            ingest.backfill(feed(spark, QUOTES), store), *CLOSE_COLUMNS
        )
        == QUOTES[:1]
    )
    assert ingest.backfill(feed(spark, QUOTES), store).isEmpty()
    assert collect_sorted_tuples(get_latest_date(store.read(), by=())) == [(day(3),)]


def test_merge_corrections_is_idempotent(spark, folder):
    store = create_bar_store(
        spark, folder("store"), [QUOTES[0], ("A", "2024-01-03", 9.0), QUOTES[3]]
    )
    quotes = feed(spark, [*QUOTES[:3], ("B", "2024-01-02", None)])
    first, second = (ingest.merge_corrections(quotes, store) for _ in range(2))
    assert first.counts == {"inserted": 1, "updated": 1, "kept": 2}
    assert second.counts == {"inserted": 0, "updated": 0, "kept": 4}
    assert collect_sorted_tuples(get_current_bars(store.read()), "close") == [
        (2,),
        (2,),
        (3,),
        (4,),
    ]


def test_compaction_reconciles_row_counts_and_is_idempotent(spark, folder):
    store = create_bar_store(
        spark, folder("store"), [*QUOTES[:2], QUOTES[0], (None, "2024-01-02", 1.0)]
    )
    compacted, *counts = upkeep.compact_store(store, folder("compacted"))
    assert counts == [2, 1, 1]
    assert_same_rows(compact_bars(compacted).drop("versions"), compacted)


def test_validation_accepts_or_quarantines_every_row_unchanged(spark, tables, folder):
    inputs = Inputs(spark, tables)
    result = upkeep.validate_store(
        inputs.store(), inputs.calendar(), folder("validated")
    )
    combined = result.accepted.union(result.quarantined.drop("reason"))
    assert_same_rows(combined, inputs.store().read())
    assert (
        result.accepted.groupBy("symbol", "date").count().where("count > 1").isEmpty()
    )
    assert (
        len(result.reasons) == 7
        and sum(result.reasons.values()) == result.quarantined.count()
    )


def test_merge_predictions_is_independent_of_batching(spark, tables, folder):
    log = Inputs(spark, tables).table("score_log")
    bulk_store, batched_store = (
        open_prediction_store(spark, folder(name)) for name in ("once", "parts")
    )
    merge_predictions(bulk_store, log)
    for batch in log.randomSplit([1.0, 1.0], seed=1):
        merge_predictions(batched_store, batch)
    assert_same_rows(batched_store.read(), bulk_store.read())
    assert collect_sorted_tuples(
        merge_predictions(batched_store, log).select("action").distinct()
    ) == [("kept",)]


def test_store_configured_only_by_options_does_not_require_ledger(spark, folder):
    create_bar_store(spark, folder("store"), QUOTES[:1])
    store = BarStore(spark, options={"path": folder("store")})
    for expected in (QUOTES[1:3], []):
        inserted = ingest.incremental_ingest(
            feed(spark, QUOTES), store, ["A"], day(9), folder("out")
        )
        assert collect_sorted_tuples(inserted, *CLOSE_COLUMNS) == expected
    assert collect_sorted_tuples(store.read(), "bar_id") == [(1,), (2,), (3,)]
