import duckdb
import pyarrow.parquet as pq
import pytest

from candlemill.llm.pieces import load_piece_model
from candlemill.sources.tables import table_path


@pytest.fixture(scope="session")
def corpus(samples):
    """The directory containing the 1,000-document sample corpus."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    """The document texts in ``corpus``, sorted by ``doc_id``."""
    return (
        pq.read_table(table_path(corpus, "documents"))
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def corpus_sql(corpus):
    """A DuckDB connection with the ``corpus`` tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for name in ("documents", "benchmark", "pages", "embeddings"):
        connection.read_parquet(table_path(corpus, name)).create_view(name)
    return connection


@pytest.fixture(scope="session")
def piece_model(spark):
    return load_piece_model(spark)
