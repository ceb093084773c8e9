"""Feature refresh handles bars with multiple stored versions."""

from candlemill.jobs import features as jobs
from candlemill.operators.features import build_training_features
from tests.support.spark import bars, day, feed, create_bar_store, collect_sorted_tuples
from tests.support.sql import assert_same_rows


def test_deduplicates_versions_before_shuffling_by_symbol(
    spark, folder, monkeypatch, capsys
):
    overlay = jobs.overlay_quotes
    monkeypatch.setattr(
        jobs, "overlay_quotes", lambda *args: args[0].explain() or overlay(*args)
    )
    versions = [
        ("A", str(day(n)), float(n * batch))
        for batch in (3, 2, 1)
        for n in range(1, 61)
    ]
    store = create_bar_store(
        spark, folder("store"), [*versions, ("B", str(day(2)), 2.0)]
    )
    table = jobs.open_feature_table(spark, folder("features"))
    jobs.rebuild_features(table, store)

    quotes_df = feed(
        spark,
        [(symbol, str(day(n)), 7.0) for symbol, n in [("A", 30), ("B", 1), ("C", 1)]],
    )
    upserted_df = jobs.refresh_features(table, store, quotes_df)
    plan = capsys.readouterr().out
    assert "partial_max_by" in plan and "Window" not in plan
    assert collect_sorted_tuples(upserted_df.groupBy("symbol").count()) == [
        ("A", 20),
        ("B", 2),
        ("C", 1),
    ]
    closes = [7.0 if n == 30 else float(n) for n in range(1, 61)]
    assert_same_rows(
        table.read(),
        build_training_features(bars(spark, A=closes, B=[7.0, 2.0], C=[7.0])),
    )
