"""Job that reads saved JSON reports into a single DataFrame."""

from pyspark.sql import DataFrame

from candlemill.operators.saved_reports import (
    ReportKind,
    get_current_reports,
    explode_report_entries,
    find_malformed_reports,
)
from candlemill.sources.files import write_json
from candlemill.sources.scratch import materialize

UNREADABLE_SCHEMA = "symbol string, file_id bigint"


def read_saved_reports(
    files: DataFrame, kind: ReportKind, malformed_dir: str
) -> DataFrame:
    """Return the entries of each symbol's current report of the given kind.

    Malformed files are listed in ``malformed_dir`` instead of failing the job.
    """
    reports = materialize(get_current_reports(files, kind))
    write_json(find_malformed_reports(reports), malformed_dir)
    return explode_report_entries(reports)
