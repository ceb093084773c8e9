from datetime import datetime

from candlemill import schemas
from candlemill.jobs.saved_reports import UNREADABLE_SCHEMA, read_saved_reports
from candlemill.operators.saved_reports import (
    FORECASTS,
    PREDICTIONS,
    get_current_reports,
    get_prediction_by_date,
    explode_report_entries,
)
from candlemill.sources.files import scan_json
from tests.support.spark import frame, collect_sorted_tuples


def make_report_files(spark, report_type, bodies):
    rows = [
        (file_id, symbol, report_type.file_name, datetime(2024, 1, 1), body)
        for file_id, (symbol, body) in enumerate(bodies, start=1)
    ]
    return frame(spark, rows, schemas.REPORT_FILES)


def test_malformed_files_are_reported_without_fallback_to_older_versions(spark, folder):
    valid_body = '[{"date": "2024-01-03", "predicted_close": 1.5}]'
    # The last two bodies are deliberately malformed.
    bodies = [
        ("A", valid_body),
        ("B", valid_body),
        ("B", valid_body[:-1]),
        ("C", valid_body.replace("1.5", "NaN")),
    ]
    entries = read_saved_reports(
        make_report_files(spark, FORECASTS, bodies), FORECASTS, folder("broken")
    )
    assert collect_sorted_tuples(entries) == [("A", 1, "2024-01-03", 1.5)]
    assert collect_sorted_tuples(
        scan_json(spark, folder("broken"), UNREADABLE_SCHEMA)
    ) == [("B", 3), ("C", 4)]


def test_date_lookup_returns_first_match_even_with_null_prices(spark):
    body = '[{"date": "2024-01-03"}, {"date": "2024-01-03", "real_close": "2.000"}]'
    files = make_report_files(spark, PREDICTIONS, [("A", body), ("B", body)])
    entries = explode_report_entries(get_current_reports(files, PREDICTIONS))
    assert collect_sorted_tuples(
        get_prediction_by_date(entries, "2024-01-03", "B")
    ) == [("B", None, None)]
    assert get_prediction_by_date(entries, "2024-1-3").isEmpty()


def test_malformed_body_with_spoofed_end_sentinel_is_rejected(spark):
    # This body deliberately spoofs the end-of-report sentinel.
    body = '[{"date": "2024-01-03"}], [{"date": "end of the report body"}]'
    files = make_report_files(spark, PREDICTIONS, [("A", body), ("B", body + "]")])
    assert collect_sorted_tuples(
        get_current_reports(files, PREDICTIONS), "entries"
    ) == [(None,), (None,)]
