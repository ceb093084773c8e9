from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from candlemill.jobs import features as jobs
from candlemill.ml.inputs import assemble_features, build_model_inputs, select_features
from candlemill.operators.bars import cast_bars, get_current_bars
from candlemill.operators.feature_checks import (
    estimate_feature_bins,
    compute_label_correlation,
    compute_train_serve_skew,
)
from candlemill.operators.features import (
    AVERAGES,
    FEATURE_COLUMNS,
    MODEL_INPUTS,
    serving_features,
    time_split,
    build_training_features,
)
from tests.support.spark import (
    INF,
    NAN,
    bars,
    day,
    feed,
    create_bar_store,
    stored,
    collect_sorted_tuples,
    values,
)
from tests.support.sql import assert_same_rows

# Twenty real January 2024 trading days and closes, with expected features for bars 15 and 20.
JANUARY_DAYS = "02 03 04 05 08 09 10 11 12 16 17 18 19 22 23 24 25 26 29 30"
JANUARY_CLOSES = (
    "128.27 122.35 122.90 122.21 122.34 121.00 121.53 119.92 119.34 118.25 "
    "116.98 117.09 119.08 120.97 118.98 120.63 123.49 124.57 127.83 127.20"
)
EXPECTED_FEATURES = {
    "day_of_week": (3, 3),
    "5_day_moving_avg": (118.62000122070313, 124.74399871826172),
    "10_day_moving_avg": (119.31399993896484, 121.68199996948242),
    "20_day_moving_avg": (120.74733327229818, 121.74649963378906),
    "lag_1": (-1.9899978637695312, -0.6300048828125),
    "lag_7": (-0.9399948120117188, 8.1199951171875),
    "lag_14": (-9.290000915527344, 6.1999969482421875),
}


def test_serving_features_reproduce_known_values_exactly(spark):
    rows = [
        ("A", f"2024-01-{day_of_month}", float(close))
        for day_of_month, close in zip(JANUARY_DAYS.split(), JANUARY_CLOSES.split())
    ]
    history_df = get_current_bars(stored(spark, [("A", "2023-12-29", 130.0), *rows]))
    feature_rows = (
        assemble_features(serving_features(history_df, day(0)))
        .orderBy("date")
        .collect()
    )
    assert [row.date.day for row in feature_rows] == [23, 24, 25, 26, 29, 30]
    for name, expected in EXPECTED_FEATURES.items():
        assert (feature_rows[0][name], feature_rows[-1][name]) == expected


@pytest.mark.parametrize("missing", [None, NAN, INF, 1e300])
def test_training_features_fill_missing_close_with_zero(spark, missing):
    features_df = build_training_features(bars(spark, A=[10.0, missing, 20.0]))
    assert collect_sorted_tuples(
        features_df, "date", "close", AVERAGES[0], "lag_1"
    ) == [
        (day(1), 10, 10, None),
        (day(2), 0, 5, 10),
        (day(3), 20, 10, 0),
    ]


def test_serving_features_skip_null_close(spark):
    features_df = serving_features(bars(spark, A=[10.0, None, 20.0]), day(0))
    assert collect_sorted_tuples(features_df, AVERAGES[0], "lag_1") == [
        (10, None),
        (10, None),
        (15, None),
    ]


def test_window_sizes_lags_and_fill_value_are_configurable(spark):
    features_df = build_training_features(
        bars(spark, A=[1.0, None, 5.0]), [2], [2], fill=3
    )
    assert collect_sorted_tuples(features_df, "2_day_moving_avg", "lag_2") == [
        (1, None),
        (2, None),
        (4, 1),
    ]


def test_large_volume_loses_precision_unless_cast_to_double(spark):
    bars_df = bars(spark, A=[1.0]).replace(100, 16_777_217, "volume")
    assert values(cast_bars(bars_df), "volume") == [16_777_216]
    assert values(cast_bars(bars_df, "double"), "volume") == [16_777_217]


def test_model_inputs_require_fifteen_bars_per_symbol(spark):
    features_df = build_training_features(
        bars(spark, SHORT=[1.0] * 14, LONG=[2.0] * 15)
    )
    assert collect_sorted_tuples(
        build_model_inputs(features_df, day(15)), "symbol", "split"
    ) == [("LONG", "train")]


def test_training_split_includes_cutoff_date(spark):
    train_df, test_df = time_split(
        bars(spark, first=0, A=[1.0, 2.0]), date(2023, 12, 31)
    )
    assert (values(train_df, "close"), values(test_df, "close")) == ([1], [2])


def test_feature_selection_rejects_label_and_unknown_columns(spark):
    features_df = build_training_features(bars(spark, A=[1.0]))
    assert sorted(select_features(features_df)) == sorted(MODEL_INPUTS)
    with pytest.raises(ValueError, match="label"):
        build_model_inputs(features_df, day(0), ["open", "Close"])
    with pytest.raises(ValueError, match="lag_4"):
        select_features(features_df, ["lag_4"])


def test_checks_list_every_feature_even_without_usable_rows(spark):
    bars_df = bars(spark, first=-5, A=[1.0, 2.0])
    assert {
        row[1:]
        for row in collect_sorted_tuples(compute_train_serve_skew(bars_df, day(0)))
    } == {(0, 0, None, None)}
    correlations = collect_sorted_tuples(
        compute_label_correlation(build_training_features(bars_df), day(0))
    )
    assert correlations == [(name, 0, None, None) for name in sorted(MODEL_INPUTS)]
    assert estimate_feature_bins(build_training_features(bars_df), day(0)).isEmpty()


def test_export_supports_single_file_and_fails_if_output_exists(spark, folder):
    store = create_bar_store(
        spark, folder("store"), [(symbol, "2024-01-02", 1.5) for symbol in "ABCD"]
    )
    jobs.export_features(store, folder("export"), single_file=True)
    (csv_path,) = Path(folder("export")).glob("*.csv")
    assert csv_path.read_text().splitlines()[0] == ",".join(FEATURE_COLUMNS)
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.export_features(store, folder("export"))
    assert jobs.read_export(spark, folder("export")).count() == 4


def test_schema_inference_preserves_numeric_symbols_as_strings(spark, folder):
    store = create_bar_store(spark, folder("store"), [("0700", "2024-01-02", 1.5)])
    jobs.export_features(store, folder("export"))
    assert_same_rows(
        jobs.read_export(spark, folder("export"), infer_types=True),
        jobs.read_export(spark, folder("export")),
    )


def test_refresh_upserts_affected_rows_and_matches_full_rebuild(spark, folder):
    rows = [
        (symbol, str(day(offset)), float(offset))
        for symbol in "AB"
        for offset in range(1, 41)
    ]
    store = create_bar_store(spark, folder("store"), rows)
    changes = [
        ("A", str(day(5)), 99.0),
        ("B", str(day(5)), 5.0),
        ("C", str(day(1)), 7.0),
    ]
    rebuilt_df = build_training_features(
        get_current_bars(stored(spark, rows + changes))
    )
    table = jobs.open_feature_table(spark, folder("features"))
    jobs.rebuild_features(table, store)
    affected_keys = [("A", day(offset)) for offset in range(5, 25)] + [("C", day(1))]
    for expected in (affected_keys, []):
        upserted_df = jobs.refresh_features(table, store, feed(spark, changes))
        assert collect_sorted_tuples(upserted_df, "symbol", "date") == expected
        assert_same_rows(table.read(), rebuilt_df)

    jobs.refresh_features(table, store, feed(spark, [("A", str(day(5)), 5.0)]))
    assert values(table.read().where("symbol = 'A'"), "lag_1") == [None, *range(1, 40)]
