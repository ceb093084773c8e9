"""Steps for model training, persistence, scoring, evaluation and forecasting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions import dates, numbers
from candlemill.ml import forecasting, saved_models, trees
from candlemill.ml.trees import Model, TreeSettings
from candlemill.operators import forecasts, metrics
from candlemill.operators.features import time_split
from candlemill.plans.inputs import CUTOFF, Inputs
from candlemill.schemas import BAR_KEY
from candlemill.sources.literals import create_literal_df
from candlemill.sources.scratch import materialize_numeric_parquet, new_scratch_path


def _load_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return time_split(
        materialize_numeric_parquet(Inputs(spark, data_dir).features(), "features"),
        CUTOFF,
    )


def _get_tree_sizes(spark: SparkSession, model: Model) -> DataFrame:
    ensemble = model.ensemble
    rows = [
        (index, weight, tree.depth, tree.numNodes, model.train_rows)
        for index, (tree, weight) in enumerate(
            zip(ensemble.trees, ensemble.treeWeights), start=1
        )
    ]
    schema = "tree int, weight double, depth int, nodes int, train_rows bigint"
    return create_literal_df(spark, rows, schema)


def fit_gbt(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a GBT model on the training set and return per-tree statistics."""
    train, _ = _load_train_test_split(spark, data_dir)
    return _get_tree_sizes(spark, trees.fit_gbt(train, settings=settings))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and return per-tree statistics."""
    train, _ = _load_train_test_split(spark, data_dir)
    return _get_tree_sizes(spark, trees.fit_random_forest(train))


def score(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a GBT model and score the test rows that have no missing features."""
    train, test = _load_train_test_split(spark, data_dir)
    return trees.score(trees.fit_gbt(train, settings=settings), test)


def save_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit and save a GBT model, and list its features in the order recorded in its metadata."""
    train, _ = _load_train_test_split(spark, data_dir)
    model = trees.fit_gbt(train, settings=settings)
    version = saved_models.save_model(spark, model, new_scratch_path(spark, "model"))
    metadata = saved_models.training_notes(spark, version)
    rows = [
        (*entry, metadata["train_rows"])
        for entry in enumerate(metadata["inputs"], start=1)
    ]
    return create_literal_df(
        spark, rows, "position int, input string, train_rows bigint"
    )


def load_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return test set predictions from before and after a model save/load round trip."""
    train, test = _load_train_test_split(spark, data_dir)
    model = trees.fit_gbt(train, settings=settings)
    model_dir = new_scratch_path(spark, "model")
    saved_models.save_model(spark, model, model_dir)
    scored = trees.score(model, test).withColumnRenamed("prediction", "before_saving")
    rescored = trees.score(saved_models.load_model(spark, model_dir), scored)
    return rescored.select(*BAR_KEY, "before_saving", "prediction")


def train_and_evaluate(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train a model with each algorithm and return its test set metrics."""
    features = materialize_numeric_parquet(
        Inputs(spark, data_dir).features(), "features"
    )
    tasks = [
        partial(trees.train_and_evaluate, features, CUTOFF, algorithm, settings)
        for algorithm in trees.ALGORITHMS
    ]
    results = zip(trees.ALGORITHMS, trees.run_concurrently(spark, tasks))
    rows = [
        (name, model.train_rows, *test_metrics)
        for name, (model, _, test_metrics) in results
    ]
    base_schema = "algorithm string, train_rows bigint, test_rows bigint"
    return create_literal_df(
        spark, rows, f"{base_schema}, rmse double, mae double, r2 double"
    )


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error of the logged predictions per model and symbol."""
    return metrics.compute_rmse(Inputs(spark, data_dir).scores(), ["model", "symbol"])


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of the logged predictions per model and symbol."""
    return metrics.compute_mae(Inputs(spark, data_dir).scores(), ["model", "symbol"])


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the R2 of the logged predictions per model and symbol."""
    return metrics.compute_r2(Inputs(spark, data_dir).scores(), ["model", "symbol"])


def format_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction with the formatted string used in reports."""
    formatted = numbers.format_price("prediction").alias("text")
    return Inputs(spark, data_dir).scores().select("score_id", "prediction", formatted)


def round_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction with its value rounded to three decimal places."""
    rounded = numbers.round_price("prediction").alias("rounded")
    return Inputs(spark, data_dir).scores().select("score_id", "prediction", rounded)


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each symbol's starting bar to one row per forecast date."""
    return forecasts.expand_forecast_horizon(
        forecasts.get_starting_bars(Inputs(spark, data_dir).bars())
    )


def iso_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO weekday (Monday = 1) of each forecast date."""
    weekday = dates.iso_weekday("date").alias("day_of_week")
    return forecast_horizon(spark, data_dir).select(*BAR_KEY, weekday)


def forecast_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each symbol's close as a random walk over the forecast horizon."""
    return forecasts.simulate_price_path(forecast_horizon(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each simulated price path, with weekdays numbered as in training."""
    return forecasts.build_forecast_features(
        forecast_path(spark, data_dir), training_weekdays=True
    )


def forecast_scores(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a GBT model and predict the close for each symbol and forecast date."""
    train, _ = _load_train_test_split(spark, data_dir)
    model = trees.fit_gbt(train, settings=settings)
    return forecasting.forecast_scores(model, forecast_features(spark, data_dir))
