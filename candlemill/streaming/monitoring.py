"""Streaming jobs that monitor feed health, model accuracy and forecast outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from candlemill.functions.dates import hour_start
from candlemill.functions.numbers import is_finite
from candlemill.operators.forecast_checks import horizon, filter_valid_forecasts
from candlemill.operators.hot_keys import SaltedJoin
from candlemill.operators.keyed import get_latest_by_key, prune_by_lower_bound
from candlemill.operators.metrics import regression_metrics
from candlemill.operators.quotes import normalize_quotes
from candlemill.operators.scores import get_current_scores
from candlemill.schemas import BAR_KEY
from candlemill.streaming.job import StreamJob


class FeedHealth(StreamJob):
    """Maintains hourly counts of delivered rows and of distinct, invalid and late quotes."""

    _COUNTS = ("deliveries", "quotes", "unusable", "late")

    def __init__(self, spark: SparkSession, folder: str, expire: bool = False):
        super().__init__(spark, folder, expire)
        seen_schema = (
            "hour_start timestamp_ntz, quote_id bigint, unusable int, late int"
        )
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self._seen = self.table("seen", seen_schema, ("hour_start", "quote_id"))
        self._hours = self.table(
            "hours", f"hour_start timestamp_ntz, {counts_ddl}", ["hour_start"]
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        is_valid = (
            col("symbol").isNotNull()
            & col("quoted_at").isNotNull()
            & is_finite("close")
        )
        is_late = col("fetched_at").cast("date") > col("quoted_at").cast("date")
        incoming = batch.select(
            hour_start("fetched_at").alias("hour_start"),
            "quote_id",
            (~is_valid).cast("int").alias("unusable"),
            (is_valid & is_late).cast("int").alias("late"),
        )
        keys = list(self._seen.keys)
        unseen = incoming.distinct().join(
            self._seen.matching(incoming, keys), keys, "left_anti"
        )
        new_quotes = self._seen.upsert(unseen, label).withColumn("quotes", lit(1))

        partial_counts = (
            incoming.select("hour_start", lit(1).alias("deliveries"))
            .unionByName(new_quotes, allowMissingColumns=True)
            .unionByName(
                self._hours.matching(incoming, ["hour_start"]), allowMissingColumns=True
            )
        )
        totals = [zeroifnull(F.sum(name)).alias(name) for name in self._COUNTS]
        self._hours.upsert(partial_counts.groupBy("hour_start").agg(*totals), label)

    def read(self) -> DataFrame:
        return self._hours.read()


class ErrorMetrics(StreamJob):
    """Maintains each model's daily error metrics as scores are logged and dates are rescored.

    Dates affected by a batch are recomputed from their current scores. Subtracting replaced
    scores from running sums would be cheaper, but accumulates unbounded floating-point error.
    """

    def __init__(self, spark: SparkSession, folder: str, expire: bool = False):
        super().__init__(spark, folder, expire)
        self._scores = self.table(
            "scores",
            "model string, symbol string, date date, score_id bigint, close double, "
            "prediction double",
            ("date", "model", "symbol"),
        )
        self._metrics = self.table(
            "metrics",
            "model string, date date, scores bigint, rmse double, mae double, r2 double",
            ("date", "model"),
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        changed = self._scores.upsert_newer(
            get_current_scores(batch), "score_id", label
        )
        keys = self._metrics.keys
        self._metrics.upsert(
            regression_metrics(self._scores.matching(changed, keys), keys), label
        )

    def read(self) -> DataFrame:
        return self._metrics.read()


class ForecastOutcomes(StreamJob):
    """Joins each forecast to the final close for its date, regardless of arrival order.

    Stream-stream joins only support append mode, but a corrected close must update existing
    outcomes. Instead, ``interleave`` unions both streams into one query, which joins them through
    state tables.
    """

    def __init__(self, spark: SparkSession, folder: str, expire: bool = False):
        super().__init__(spark, folder, expire)
        forecast_schema = "forecast_id bigint, symbol string, date date, horizon int, predicted_close double"
        close_schema = "symbol string, date date, quote_id bigint, close double"
        self._forecasts = self.table(
            "forecasts", forecast_schema, ("date", "forecast_id")
        )
        self._closes = self.table("closes", close_schema, ("date", "symbol"))
        self._outcomes = self.table(
            "outcomes",
            f"{forecast_schema}, real_close double, error double",
            ("date", "forecast_id"),
        )

    @staticmethod
    def interleave(forecasts: DataFrame, quotes: DataFrame) -> DataFrame:
        """Union both streams so that each row holds either a ``forecast`` or a ``quote`` struct."""
        return forecasts.select(struct("*").alias("forecast")).unionByName(
            quotes.select(struct("*").alias("quote")), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        valid_forecasts = (
            filter_valid_forecasts(batch.select("forecast.*"))
            .select("*", horizon())
            .distinct()
        )
        quotes = normalize_quotes(batch.select("quote.*"))
        final_closes = get_latest_by_key(
            quotes.where(col("is_final") & is_finite("close")), BAR_KEY, "quote_id"
        )
        new_forecasts = self._forecasts.upsert(valid_forecasts, label)
        new_closes = self._closes.upsert_newer(final_closes, "quote_id", label)

        changed_keys = new_forecasts.select(*BAR_KEY).union(new_closes.select(*BAR_KEY))
        closes = self._closes.matching(changed_keys, BAR_KEY).withColumnRenamed(
            "close", "real_close"
        )
        forecasts = prune_by_lower_bound(self._forecasts.read(), changed_keys)
        outcomes = SaltedJoin(forecasts, BAR_KEY).join(
            forecasts, closes, "forecast_id", "inner"
        )
        error = col("real_close") - col("predicted_close")
        self._outcomes.upsert(outcomes.withColumn("error", error), label)

    def read(self) -> DataFrame:
        return self._outcomes.read()
