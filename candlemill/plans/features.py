"""Feature engineering and feature validation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import features as jobs
from candlemill.ml import inputs as ml_inputs
from candlemill.operators import feature_checks, features
from candlemill.plans.inputs import CUTOFF, Inputs
from candlemill.sources.scratch import new_scratch_path


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each bar's calendar fields, moving averages and lags as CSV, and read them back."""
    feature_dir = new_scratch_path(spark, "features")
    jobs.export_features(Inputs(spark, data_dir).store(), feature_dir)
    return jobs.read_export(spark, feature_dir)


def serving_features(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Build features from post-cutoff bars only, without cleaning and with differences as lags."""
    return features.serving_features(Inputs(spark, data_dir).bars_after(cutoff), cutoff)


def model_inputs(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the label, ordered feature array and train/test split of each complete feature row."""
    return ml_inputs.build_model_inputs(Inputs(spark, data_dir).features(), cutoff)


def refresh_changed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, refresh it from vendor quotes, and return the refreshed rows."""
    inputs = Inputs(spark, data_dir)
    store = inputs.working_store()
    feature_table = jobs.open_feature_table(spark, new_scratch_path(spark, "features"))
    jobs.rebuild_features(feature_table, store)
    return jobs.refresh_features(feature_table, store, inputs.table("vendor_quotes"))


def train_serve_skew(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Measure training-serving skew for each moving average and lag feature."""
    return feature_checks.compute_train_serve_skew(
        Inputs(spark, data_dir).bars(), cutoff
    )


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the training range per symbol and feature, and count test values outside it."""
    return feature_checks.compute_feature_drift(
        Inputs(spark, data_dir).features(), cutoff
    )


def feature_label_correlation(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Correlate each feature with the current and next close to detect target leakage."""
    return feature_checks.compute_label_correlation(
        Inputs(spark, data_dir).features(), cutoff
    )


def zero_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature rows affected by zero-filling missing closes, and measure the distortion."""
    return feature_checks.compute_zero_fill_impact(Inputs(spark, data_dir).bars())


def approx_feature_bins(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate the edges of the 32 quantile bins that the tree models use for each feature."""
    return feature_checks.estimate_feature_bins(
        Inputs(spark, data_dir).features(), cutoff
    )
