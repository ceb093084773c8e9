"""A stored table of the latest prediction for each symbol and date, across all models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from candlemill.operators.keyed import get_latest_by_key
from candlemill.operators.scores import filter_valid_predictions
from candlemill.schemas import BAR_KEY
from candlemill.sources.keyed_table import KeyedTable

_SCHEMA = "symbol string, date date, score_id bigint, model string, close double, prediction double"


def open_prediction_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the prediction store at ``path``. It is empty until the first merge."""
    return KeyedTable(spark, path, _SCHEMA, ("date", "symbol"))


def merge_predictions(store: KeyedTable, score_log: DataFrame) -> DataFrame:
    """Upsert logged scores, keeping the highest ``score_id`` per key, and return the full table.

    Each row's ``action`` indicates whether this merge ``inserted``, ``replaced`` or ``kept`` it.
    """
    previous_ids = store.read().select(*BAR_KEY, col("score_id").alias("earlier_id"))
    store.upsert_newer(
        get_latest_by_key(filter_valid_predictions(score_log), BAR_KEY, "score_id"),
        by="score_id",
    )
    action = (
        when(col("earlier_id").isNull(), "inserted")
        .when(col("earlier_id") != col("score_id"), "replaced")
        .otherwise("kept")
    )
    merged = store.read().join(previous_ids, list(BAR_KEY), "left")
    return merged.withColumn("action", action).drop("earlier_id")
