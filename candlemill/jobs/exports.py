"""Export predictions, forecasts and dashboard series as plain JSON Lines for downstream tools."""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import publishing
from candlemill.jobs.saved_reports import read_saved_reports
from candlemill.operators.saved_reports import (
    FORECASTS,
    PREDICTIONS,
    build_dashboard_series,
)
from candlemill.sources import folders
from candlemill.sources.scratch import workspace

EXPORT_DATASETS = ("predictions", "forecasts", "dashboard")


class Exporter:
    """Writes each dataset to its own subdirectory, which any JSON reader can load directly.

    Re-exporting replaces the files this instance wrote earlier. It never deletes other files, so
    it rejects a directory that already contains other data.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        listings: Collection[str] = EXPORT_DATASETS,
    ):
        if unknown := set(listings) - set(EXPORT_DATASETS):
            raise ValueError(f"There is no listing {sorted(unknown)}")
        self._spark = spark
        self._folder = output_dir
        self._listings = set(listings)
        self._written: dict[str, set[str]] = defaultdict(set)

    def path(self, dataset: str) -> str:
        """Return the output directory for a dataset."""
        return folders.join(self._folder, dataset)

    def export_saved_reports(self, report_files: DataFrame, report_dir: str) -> None:
        """Export each symbol's current report files; list the unreadable ones in ``report_dir``."""
        self._require_own_folders()
        if self._listings - {"forecasts"}:
            unreadable_dir = folders.join(report_dir, "unreadable-predictions")
            self._export_report(
                read_saved_reports(report_files, PREDICTIONS, unreadable_dir)
            )
        if "forecasts" in self._listings:
            unreadable_dir = folders.join(report_dir, "unreadable-forecasts")
            self._replace(
                "forecasts", read_saved_reports(report_files, FORECASTS, unreadable_dir)
            )

    def export_published(
        self, prediction_dir: str | None, forecast_dir: str | None
    ) -> None:
        """Export the current outputs of the publishing jobs."""
        source_dirs = {
            "predictions": prediction_dir,
            "dashboard": prediction_dir,
            "forecasts": forecast_dir,
        }
        if missing := sorted(
            name for name in self._listings if source_dirs[name] is None
        ):
            raise ValueError(
                f"Name the published folder from which to export {missing}"
            )
        self._require_own_folders()
        if self._listings - {"forecasts"}:
            self._export_report(publishing.read_report(self._spark, prediction_dir))
        if "forecasts" in self._listings:
            self._replace(
                "forecasts", publishing.read_forecasts(self._spark, forecast_dir)
            )

    def _export_report(self, report: DataFrame) -> None:
        for name, df in (
            ("predictions", report),
            ("dashboard", build_dashboard_series(report)),
        ):
            if name in self._listings:
                self._replace(name, df)

    def _require_own_folders(self) -> None:
        for name in sorted(self._listings):
            if self._data_files(self.path(name)) - self._written[name]:
                raise FileExistsError(
                    f"{self.path(name)} holds other data; export to a new folder"
                )

    def _replace(self, dataset: str, df: DataFrame) -> None:
        """Write the new files before deleting the old ones, so a failed export loses no data."""
        dataset_dir = self.path(dataset)
        previous_files = set(self._written[dataset])
        with workspace(self._spark, "_export", parent=dataset_dir) as scratch:
            staging_dir = folders.join(scratch.path, "rows")
            df.write.json(staging_dir, ignoreNullFields=False)
            for name in self._data_files(staging_dir):
                folders.move(
                    self._spark,
                    folders.join(staging_dir, name),
                    folders.join(dataset_dir, name),
                )
                self._written[dataset].add(name)
        for name in previous_files:
            fs, hadoop_path = folders.resolve_hadoop_path(
                self._spark, folders.join(dataset_dir, name)
            )
            fs.delete(hadoop_path, False)
            self._written[dataset].remove(name)

    def _data_files(self, directory: str) -> set[str]:
        names = folders.list_names(self._spark, directory)
        return {name for name in names if not name.startswith(("_", "."))}
