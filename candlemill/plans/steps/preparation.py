"""Steps that clean bars and derive their features."""

from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from candlemill.functions import dates
from candlemill.ml import inputs as ml_inputs
from candlemill.operators import bars, features
from candlemill.operators.keyed import with_typed_date
from candlemill.operators.quotes import download_lines
from candlemill.plans.inputs import CUTOFF, Inputs
from candlemill.schemas import BAR_KEY, BAR_VALUES


def _closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_bars(spark, data_dir).select(*BAR_KEY, "close")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields of each downloaded line, renamed to match the store schema."""
    lines = bars.rename_columns(
        download_lines(Inputs(spark, data_dir).table("quote_files"))
    )
    output_cols = {"file_id", "line_number", *BAR_KEY, *BAR_VALUES}
    return lines.select(*[name for name in lines.columns if name in output_cols])


def drop_store_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the object ID column from the stored rows."""
    return bars.drop_store_id(Inputs(spark, data_dir).table("stored_bars"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored date string into a ``day`` column, which is null for invalid dates."""
    stored_bars = Inputs(spark, data_dir).table("stored_bars")
    return stored_bars.select("bar_id", "date", dates.parse_date("date").alias("day"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that have a symbol, a valid date and all five OHLCV values."""
    return bars.drop_incomplete(with_typed_date(drop_store_id(spark, data_dir)))


def cast_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the OHLCV columns to the 32-bit floats used by the models."""
    return bars.cast_bars(Inputs(spark, data_dir).bars())


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing OHLCV values with zero."""
    return bars.fill_missing(Inputs(spark, data_dir).bars())


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week (Sunday = 1) of each bar."""
    weekday = dates.day_of_week("date").alias("day_of_week")
    return Inputs(spark, data_dir).bars().select(*BAR_KEY, weekday)


def month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of each bar."""
    month = dates.month_of_year("date").alias("month")
    return Inputs(spark, data_dir).bars().select(*BAR_KEY, month)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of the close without filling missing values."""
    return features.with_moving_averages(_closes(spark, data_dir))


def lag_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with the lagged closes for the same symbol."""
    return features.with_lag_levels(_closes(spark, data_dir))


def lag_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its differences from the lagged closes for the same symbol."""
    return features.with_lag_differences(_closes(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Add a ``split`` column that assigns each bar to the training or test set."""
    return Inputs(spark, data_dir).bars().select("*", features.split_name(cutoff))


def scoring_period(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the bars after the cutoff."""
    return Inputs(spark, data_dir).bars_after(cutoff)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and model input columns from the feature table."""
    feature_table = Inputs(spark, data_dir).features()
    return feature_table.select(*BAR_KEY, *ml_inputs.select_features(feature_table))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the Spark ML feature vector for each complete row and return it as an array."""
    assembled = ml_inputs.assemble_features(Inputs(spark, data_dir).features())
    return assembled.select(
        *BAR_KEY, vector_to_array(ml_inputs.FEATURES_COL).alias("features")
    )
