"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support.spark import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "aa": "ta ke mi so lu ra ne po".split(),
    "bb": "bür gäl zwö dri vex qua juf".split(),
}


def generate_text(seed, num_words=80, lang="aa"):
    """Generate random words in one of two synthetic languages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=4)) for _ in range(num_words)
    )


def create_text_df(spark, texts, text_col="text", id_col="doc_id"):
    """Create a DataFrame of texts with sequential ids starting at 0."""
    return frame(spark, list(enumerate(texts)), f"{id_col} long, {text_col} string")


def documents(spark, rows):
    """Create a DataFrame with the full documents schema from ``(doc_id, text, lang)`` tuples."""
    full_rows = [
        (*row, "test", None if row[1] is None else len(row[1])) for row in rows
    ]
    return frame(spark, full_rows, DOCUMENTS_SCHEMA)


def collect_by_id(df, column, id_col="doc_id"):
    """Collect one column into a list, sorted by id."""
    return [
        value
        for _, value in sorted(
            df.select(id_col, column).collect(), key=lambda row: row[0]
        )
    ]


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
