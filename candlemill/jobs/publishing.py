"""Jobs that publish predictions and forecasts as JSON, and readers for their output.

All outputs of a run replace those of the previous run together, so readers never see a mix of two.
"""

from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, replace

from candlemill.ml.forecasting import forecast_scores
from candlemill.ml.saved_models import load_model
from candlemill.ml.trees import score
from candlemill.operators.bars import get_current_bars, get_latest_bar
from candlemill.operators.features import (
    FEATURE_SCHEMA,
    filter_scoring_period,
    serving_features,
    build_training_features,
)
from candlemill.operators.forecasts import (
    PathSettings,
    build_forecast_inputs,
    union_history_and_forecast,
    get_last_bars_with_price,
)
from candlemill.operators.keyed import with_typed_date
from candlemill.operators.scores import build_prediction_report
from candlemill.schemas import BAR_KEY
from candlemill.sources.bar_store import BarStore
from candlemill.sources.files import scan_json, write_json_parts
from candlemill.sources.scratch import materialize, materialize_parquet

HISTORY_SCHEMA = f"{FEATURE_SCHEMA}, predicted_close double"
TEXT_REPORT_SCHEMA = (
    "symbol string, date string, predicted_close string, real_close string"
)
TYPED_REPORT_SCHEMA = (
    "symbol string, date date, real_close float, predicted_close double"
)
FORECAST_SCHEMA = "symbol string, date string, predicted_close double"
SERIES_SCHEMA = "symbol string, date date, series string, value double"
_SAVED_HISTORY_SCHEMA = (
    "symbol string, date string, close double, volume double, predicted_close string"
)


def publish_predictions(
    store: BarStore,
    model_dir: str,
    cutoff: date,
    output_dir: str,
    as_trained: bool = True,
    formatted: bool = True,
) -> None:
    """Score the stored bars after the cutoff with the saved model, and publish the results.

    By default, features are computed as in training. If ``as_trained`` is false,
    ``serving_features`` is used instead, which needs no older bars but has different lag semantics.
    """
    bars = store.read()
    if as_trained:
        features = filter_scoring_period(
            build_training_features(get_current_bars(bars)), cutoff
        )
    else:
        features = serving_features(
            get_current_bars(filter_scoring_period(bars, cutoff)), cutoff
        )
    publish_scores(features, model_dir, output_dir, formatted)


def publish_scores(
    features: DataFrame, model_dir: str, output_dir: str, formatted: bool = True
) -> None:
    """Score feature rows with the saved model and publish them as ``history`` and ``report``."""
    spark = features.sparkSession
    scored = materialize(score(load_model(spark, model_dir), features))
    outputs = {
        "history": scored.withColumnRenamed("prediction", "predicted_close"),
        "report": build_prediction_report(scored, formatted),
    }
    write_json_parts(spark, outputs, output_dir)


def publish_forecasts(
    spark: SparkSession,
    prediction_dir: str,
    model_dir: str,
    output_dir: str,
    settings: PathSettings = PathSettings(),
    from_last_price: bool = False,
) -> None:
    """Forecast from each symbol's latest bar in the published scored history.

    Publishes the ``forecasts``, and a ``series`` of actual and forecast closes for charts. Training
    features fill a missing close with zero; set ``from_last_price`` to start the forecast from the
    symbol's latest positive close, if it has one.
    """
    history = materialize(
        read_history(spark, prediction_dir).select(*BAR_KEY, "close", "volume")
    )
    start_bars = (
        get_last_bars_with_price(history)
        if from_last_price
        else get_latest_bar(history)
    )
    _publish_paths(history, start_bars, model_dir, output_dir, settings)


def forecast_from_saved_history(
    spark: SparkSession,
    history_path: str,
    model_dir: str,
    output_dir: str,
    settings: PathSettings = PathSettings(),
) -> DataFrame:
    """Like ``publish_forecasts``, but for a history saved by another tool. Return that history."""
    history = read_saved_history(spark, history_path)
    _publish_paths(
        history, get_last_bars_with_price(history), model_dir, output_dir, settings
    )
    return history


def _publish_paths(
    history: DataFrame,
    starts: DataFrame,
    model_dir: str,
    output_dir: str,
    settings: PathSettings,
) -> None:
    spark = history.sparkSession
    inputs = build_forecast_inputs(starts, settings)
    forecasts = materialize(forecast_scores(load_model(spark, model_dir), inputs))
    outputs = {
        "forecasts": forecasts,
        "series": union_history_and_forecast(history, forecasts),
    }
    write_json_parts(spark, outputs, output_dir)


def read_saved_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a scored history from a JSON file or directory, with string or numeric predictions.

    The read is eager. Blank files, malformed JSON and records without a symbol or date raise
    ``ValueError``, so that a corrupt history is never mistaken for a short one.
    """
    raw_df = scan_json(spark, path, _SAVED_HISTORY_SCHEMA)
    prediction = replace("predicted_close", lit(",")).try_cast("double")
    typed_df = with_typed_date(raw_df).withColumn("predicted_close", prediction)
    try:
        history = materialize_parquet(typed_df, "history")
    except Py4JJavaError as error:
        if "MALFORMED_RECORD" not in str(error):
            raise
        raise ValueError(f"The history in {path} is not well-formed JSON") from error
    n_rows, n_valid = history.agg(count("*"), count(concat(*BAR_KEY))).first()
    if n_valid < n_rows:
        raise ValueError(
            f"{n_rows - n_valid} entries in {path} lack a symbol or a valid date"
        )
    if not n_rows and spark.read.text(path).where(col("value").contains("[")).isEmpty():
        raise ValueError(f"There is no history in {path}")
    return history


def read_history(spark: SparkSession, prediction_dir: str) -> DataFrame:
    """Read the scored history: the features and ``predicted_close`` of each scored bar."""
    return scan_json(spark, prediction_dir, HISTORY_SCHEMA, "history")


def read_report(
    spark: SparkSession,
    prediction_dir: str,
    formatted: bool = True,
    missing_ok: bool = False,
) -> DataFrame:
    """Read the predicted vs. actual close report; ``formatted`` must match how it was published."""
    schema = TEXT_REPORT_SCHEMA if formatted else TYPED_REPORT_SCHEMA
    return scan_json(spark, prediction_dir, schema, "report", missing_ok)


def read_forecasts(spark: SparkSession, forecast_dir: str) -> DataFrame:
    """Read the published forecasts."""
    return scan_json(spark, forecast_dir, FORECAST_SCHEMA, "forecasts")


def read_series(spark: SparkSession, forecast_dir: str) -> DataFrame:
    """Read the actual and forecast closes as two labelled series."""
    return scan_json(spark, forecast_dir, SERIES_SCHEMA, "series")
