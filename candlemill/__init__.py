"""Daily price bars on Spark: ingestion, features, tree models, forecasts and reports."""

__version__ = "0.1.0"
