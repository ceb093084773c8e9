"""End-to-end daily pipeline: ingestion, features, training, predictions and forecasts."""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from candlemill.functions.statistics import rmse
from candlemill.jobs import features, ingest, publishing, training
from candlemill.ml.trees import TreeSettings
from candlemill.operators.features import WARM_UP_BARS, lag_name, filter_scoring_period
from candlemill.operators.forecasts import PathSettings
from candlemill.sources import folders
from candlemill.sources.bar_store import BarStore
from candlemill.sources.scratch import materialize_numeric_parquet
from candlemill.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRefresh:
    """Daily refresh of a bar store and all its downstream outputs.

    Each stage ends by publishing its output to a run-specific directory under ``work_dir``.
    Stages with published output are skipped, so calling ``run`` again after an interruption
    resumes from the first incomplete stage.
    """

    feed: DataFrame
    store: BarStore
    symbols: ingest.Symbols
    today: date
    cutoff: date
    work_dir: str
    settings: TreeSettings = TreeSettings()

    def path(self, output: str) -> str:
        """Return this run's path for ``features``, ``model``, ``predictions`` or ``forecasts``.

        A run with a different cutoff or settings uses a separate directory and reuses no outputs.
        """
        run_key = "_".join(map(str, [self.cutoff, *astuple(self.settings)]))
        return folders.join(self.work_dir, str(self.today), run_key, output)

    def run(self) -> DataFrame:
        """Run the incomplete stages and return the ``summary``."""
        stages: dict[str, Callable[[], None]] = {
            ingest.get_report_path(self.path("ingest"), self.today): self._ingest,
            self.path("features"): self._export_features,
            self.path("model"): self._train,
            self.path("predictions"): self._predict,
            self.path("forecasts"): self._forecast,
        }
        for output_path, stage in stages.items():
            if VersionedFolder(self.store.spark, output_path).latest():
                logger.info("Already finished: %s", output_path)
            else:
                stage()
        return self.summary()

    def summary(self) -> DataFrame:
        """Summarize each stage's published output for every symbol in the store."""
        spark = self.store.spark
        is_training_row = col(lag_name(WARM_UP_BARS)).isNotNull() & (
            col("date") <= self.cutoff
        )
        features_df = self._features
        history = publishing.read_history(spark, self.path("predictions"))
        forecasts = publishing.read_forecasts(spark, self.path("forecasts"))
        stage_metrics = [
            features_df.groupBy("symbol").agg(
                count("*").alias("bars"),
                F.max("date").alias("last_date"),
                count_if(is_training_row).alias("train_rows"),
            ),
            ingest.read_inserted_counts(spark, self.path("ingest"), self.today),
            history.groupBy("symbol").agg(
                count("*").alias("scored_rows"),
                rmse(col("close") - col("predicted_close")).alias("rmse"),
            ),
            forecasts.groupBy("symbol").agg(count("*").alias("forecast_rows")),
        ]
        joined = reduce(
            lambda left, right: left.join(right, "symbol", "left"), stage_metrics
        )
        return joined.fillna(0, ["inserted", "scored_rows", "forecast_rows"]).select(
            "symbol",
            "inserted",
            "bars",
            "last_date",
            "train_rows",
            "scored_rows",
            "forecast_rows",
            "rmse",
        )

    def _ingest(self) -> None:
        ingest.incremental_ingest(
            self.feed, self.store, self.symbols, self.today, self.path("ingest")
        )

    def _export_features(self) -> None:
        with self._exports().publish() as version:
            features.export_features(self.store, version.path)

    def _train(self) -> None:
        training.train_model(
            self.store.spark,
            self._exports().current().path,
            self.cutoff,
            self.path("model"),
            settings=self.settings,
            parsed=self._features,
        )

    def _predict(self) -> None:
        scoring_df = filter_scoring_period(self._features, self.cutoff)
        publishing.publish_scores(
            scoring_df, self.path("model"), self.path("predictions")
        )

    def _forecast(self) -> None:
        publishing.publish_forecasts(
            self.store.spark,
            self.path("predictions"),
            self.path("model"),
            self.path("forecasts"),
            PathSettings(seed=self.settings.seed, training_weekdays=True),
            from_last_price=True,
        )

    def _exports(self) -> VersionedFolder:
        return VersionedFolder(self.store.spark, self.path("features"))

    @cached_property
    def _features(self) -> DataFrame:
        """The published feature export, parsed once for training, scoring and the summary."""
        features_df = features.read_export(
            self.store.spark, self._exports().current().path
        )
        return materialize_numeric_parquet(features_df, "features")
