import json
from datetime import datetime
from pathlib import Path

import pytest

from candlemill.jobs import publishing
from candlemill.jobs.exports import Exporter
from candlemill.plans.inputs import Inputs
from candlemill.plans.reports import (
    dashboard_series,
    export_published_results,
    list_forecasts,
)
from tests.support.spark import day, collect_sorted_tuples
from tests.support.sql import assert_same_rows
from tests.support.worked import assert_rows

REPORT_ENTRY = {
    "symbol": "A",
    "date": "2024-01-01",
    "close": 50,
    "volume": 9,
    "_id": ["extra"],
}


def test_second_export_overwrites_first_per_symbol(run_on):
    def make_report_file(symbol, kind, day_of_month, *dates):
        body = json.dumps([{"date": date_str} for date_str in dates]) if dates else None
        timestamp = datetime(2023, 12, day_of_month)
        return {
            "symbol": symbol,
            "file_name": f"{kind}.json",
            "written_at": timestamp,
            "body": body,
        }

    files = [
        make_report_file("A", "predictions", 14, "2023-12-01"),
        make_report_file(
            "A", "predictions", 15, "2023-12-02", "2023-12-02", "soon", None
        ),
        make_report_file("GONE", "forecasts", 14, "2024-01-01"),
        make_report_file("GONE", "forecasts", 16),
        make_report_file("NEW", "forecasts", 15, None),
    ]
    assert_rows(
        run_on(export_published_results, report_files=files),
        [
            ("dashboard", "A", 2, 2, "2023-12-02", "2023-12-02"),
            ("forecasts", "GONE", 1, 0, None, None),
            ("forecasts", "NEW", 0, 1, None, None),
            ("predictions", "A", 1, 4, "2023-12-02", "soon"),
        ],
    )


def test_export_writes_complete_json_and_does_not_overwrite_unrelated_data(
    spark, tables, folder
):
    files_df = Inputs(spark, tables).table("report_files")
    exporter = Exporter(spark, folder("out"))
    exporter.export_saved_reports(files_df, folder("reports"))
    with pytest.raises(FileExistsError, match="other data"):
        Exporter(spark, folder("out"), ["forecasts"]).export_saved_reports(
            files_df, folder("reports")
        )
    for name, query in (("forecasts", list_forecasts), ("dashboard", dashboard_series)):
        expected_df = query(spark, tables)
        assert_same_rows(
            spark.read.json(exporter.path(name), expected_df.schema), expected_df
        )


# Intentionally malformed history files.
@pytest.mark.parametrize(
    "body", ["", "<html>", json.dumps([REPORT_ENTRY], indent=2)[:-2], '{"error": 1}']
)
def test_missing_or_malformed_history_raises(spark, folder, body):
    with pytest.raises(FileNotFoundError):
        publishing.read_saved_history(spark, folder("history"))
    Path(folder("history")).write_text(body)
    with pytest.raises(ValueError, match="history"):
        publishing.read_saved_history(spark, folder("history"))
