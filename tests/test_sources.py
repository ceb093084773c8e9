from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from candlemill.sources import files
from candlemill.sources.scratch import new_scratch_path, get_shared_folder
from candlemill.sources.tables import scan_quotes
from tests.support.spark import (
    INF,
    NAN,
    day,
    feed,
    frame,
    settings,
    collect_sorted_tuples,
)
from tests.support.sql import assert_same_rows

KEY_VALUE_SCHEMA = "key string, value double"
EDGE_CASE_ROWS = [
    (" a ", NAN),
    ('b,"c"\\', INF),
    ("d\r\ne", -INF),
    ("#f", None),
    ("null", 1e-300),
]


def inject_failure(df):
    """Return the DataFrame with a filter that raises an error when evaluated."""
    return df.repartition(2).where("assert_true(spark_partition_id() < 0) IS NULL")


def test_csv_round_trip_preserves_edge_case_values(spark, folder):
    df = frame(spark, EDGE_CASE_ROWS, KEY_VALUE_SCHEMA)
    files.write_csv(df, folder("csv"))
    assert_same_rows(files.scan_csv(spark, folder("csv"), KEY_VALUE_SCHEMA), df)


def test_scan_csv_rejects_header_schema_mismatch(spark, folder):
    files.write_csv(
        frame(spark, [(1.0, 2.0)], "high double, low double"), folder("csv")
    )
    with pytest.raises(Py4JJavaError, match="header"):
        files.scan_csv(spark, folder("csv"), "low double, high double").collect()


def test_write_json_overwrites_only_on_success(spark, folder):
    df = frame(spark, EDGE_CASE_ROWS, KEY_VALUE_SCHEMA)
    files.write_json(frame(spark, [("old", 1.0)], KEY_VALUE_SCHEMA), folder("json"))
    with pytest.raises(Exception, match="is not true"):
        files.write_json(inject_failure(df), folder("json"))
    assert collect_sorted_tuples(
        files.scan_json(spark, folder("json"), KEY_VALUE_SCHEMA)
    ) == [("old", 1.0)]
    files.write_json(df, folder("json"))
    assert_same_rows(files.scan_json(spark, folder("json"), KEY_VALUE_SCHEMA), df)


def test_write_json_parts_is_atomic(spark, folder):
    df = frame(spark, [("a", 1.0)], KEY_VALUE_SCHEMA)
    with pytest.raises(Exception, match="is not true"):
        files.write_json_parts(
            spark, {"first": df, "second": inject_failure(df)}, folder("json")
        )
    assert files.scan_json(
        spark, folder("json"), KEY_VALUE_SCHEMA, "first", missing_ok=True
    ).isEmpty()
    with pytest.raises(FileNotFoundError, match="first"):
        files.scan_json(spark, folder("json"), KEY_VALUE_SCHEMA, "first")


def test_scan_json_reads_plain_json_array(spark, folder):
    Path(folder("saved.json")).write_text('[{"key": "a", "value": 1.5}, {"key": "b"}]')
    assert collect_sorted_tuples(
        files.scan_json(spark, folder("saved.json"), KEY_VALUE_SCHEMA)
    ) == [("a", 1.5), ("b", None)]


def test_scan_json_reads_directory_of_json_lines_and_multiline_files(spark, folder):
    frame(spark, [("a", 1.0)], KEY_VALUE_SCHEMA).write.json(folder("plain"))
    assert collect_sorted_tuples(
        files.scan_json(spark, folder("plain"), KEY_VALUE_SCHEMA, missing_ok=True)
    ) == [("a", 1.0)]

    Path(folder("plain/in dented")).write_text(
        '\n[\n  {"key": "b"},\n  {"key":\n "c"}\n]\n'
    )
    Path(folder("plain/arrays")).write_text(
        '[{"key": "d"}]\n[{"key": "e"}, {"key": "f"}]\n'
    )
    assert collect_sorted_tuples(
        files.scan_json(spark, folder("plain"), KEY_VALUE_SCHEMA), "key"
    ) == list(zip("abcdef"))
    assert (
        files.scan_json(
            spark, folder("plain/in dented"), KEY_VALUE_SCHEMA, multi_line=True
        ).count()
        == 2
    )


def test_scan_json_detects_layout_of_split_files_without_sorting(
    spark, tmp_path, monkeypatch
):
    def collect_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    (tmp_path / "indented").write_text(
        "\n" * 300 + "[\n" + '{"key": "a"},\n' * 99 + "{}\n]\n"
    )
    (tmp_path / "lines").write_text('[{"key": "b"}]\n' * 50)
    plans = []
    original_collect = type(spark.range(0)).collect
    monkeypatch.setattr(type(spark.range(0)), "collect", collect_spy)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        assert files.scan_json(spark, str(tmp_path), KEY_VALUE_SCHEMA).count() == 150
    assert plans and not any("Sort" in plan for plan in plans)


# Deliberately malformed file contents.
@pytest.mark.parametrize("body", ["<html>", "null", '7\n[\n{"key": "b"}\n]'])
def test_scan_json_raises_on_malformed_file_among_multiline_files(
    spark, tmp_path, body
):
    (tmp_path / "indented").write_text('[\n{"key": "a"}\n]')
    (tmp_path / "damaged").write_text(body)
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        files.scan_json(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()


def test_scan_quotes_filters_by_symbol_and_start_date(spark, folder):
    rows = [
        ("A", "2024-01-01 23:59", 1.0),
        ("A", "2024-01-02", 2.0),
        ("B", "2024-01-02", 3.0),
    ]
    feed(spark, rows).write.parquet(folder("quotes"))
    assert collect_sorted_tuples(
        scan_quotes(spark, folder("quotes"), ["A"], day(2)), "close"
    ) == [(2.0,)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(new_scratch_path(spark, "test")) for _ in range(2))
    assert first != second
    assert str(first.parent) == spark.conf.get("spark.checkpoint.dir")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
