"""Shared settings and helpers for model tests."""

from candlemill.ml.trees import TreeSettings
from candlemill.plans.inputs_sql import CUTOFF, INPUT_CTES

# For tests that check which rows are used for training and scoring; ensemble size is irrelevant.
SMALL_TREE_SETTINGS = TreeSettings(trees=2, depth=3)

HOLDOUT_SQL = f"{INPUT_CTES} SELECT symbol, date, close FROM complete_features WHERE date > {CUTOFF}"


def count_feature_rows_through(connection, end_date):
    """Count the complete feature rows dated on or before ``end_date``."""
    query = f"{INPUT_CTES} SELECT count(*) FROM complete_features WHERE date <= ?"
    return connection.execute(query, [end_date]).fetchall()[0][0]
