import os
from pathlib import Path

import pytest
from candlemill.ml.trees import fit_gbt
from candlemill.operators.features import time_split
from candlemill.plans.inputs import CUTOFF, Inputs
from candlemill.sources.scratch import materialize
from tests.support.models import SMALL_TREE_SETTINGS
from tests.support.odd_tables import copy_with_edge_case_rows
from tests.support.spark import start_session
from tests.support.sql import connect
from tests.support.worked import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def samples():
    """The directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(samples, tmp_path_factory):
    """The path to a copy of the smallest sample tables, with edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(samples / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def sql(tables):
    """A DuckDB connection with ``tables`` registered as views."""
    return connect(tables)


@pytest.fixture(scope="session")
def features(spark, tables):
    """The training features computed from ``tables``."""
    return materialize(Inputs(spark, tables).features())


@pytest.fixture(scope="session")
def model(features):
    """A small gradient-boosted tree model fitted on ``features`` through the default cutoff."""
    return fit_gbt(time_split(features, CUTOFF)[0], settings=SMALL_TREE_SETTINGS)


@pytest.fixture
def folder(tmp_path):
    """A factory for paths under a new temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def run_on(spark, tmp_path):
    """A helper that runs a predefined query on only the rows supplied for each input table."""

    def run_query(query, *args, **rows_by_table):
        write_tables(str(tmp_path), rows_by_table)
        return query(spark, str(tmp_path), *args)

    return run_query
