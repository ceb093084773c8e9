"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve their input columns,
even if a name collides with an operator's output column. Every stage accepts empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from candlemill.llm.credentials import redact_secrets
from candlemill.llm.decontamination import find_contamination
from candlemill.llm.language import fit_language_model, identify_language
from candlemill.llm.pieces import encode_pieces, load_piece_model
from candlemill.llm.queries import read_corpus_table
from candlemill.llm.simhash import drop_near_duplicates
from candlemill.session import build_session
from candlemill.sources.scratch import materialize_parquet, workspace

MIN_LANGUAGE_SCORE = 0.8


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an ambiguous language.

    The model is fitted on documents with a language label. If none are labeled, classification is
    skipped and only documents without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = identify_language(_nest_original_row(docs), model)
    return predictions.where(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    contamination = find_contamination(_nest_original_row(docs), benchmark)
    return contamination.where(col("n_hit") == 0).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No documents are dropped."""
    redacted = redact_secrets(_nest_original_row(docs))
    length = when(size("secrets") > 0, F.length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", length)
    return redacted.select(row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``token_ids`` and ``n_tokens``. A null or empty text has no tokens."""
    return encode_pieces(docs, load_piece_model(spark))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet in shared storage.

    If an executor is lost, only tasks from the current stage need to be rerun. Intermediate tables
    are deleted once the final result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark, "pipeline") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_parquet(final_stage(spark, docs, sf_dir), "corpus")


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct to avoid name collisions with an operator's output columns."""
    return docs.select("text", struct("*").alias("row"))


def main() -> None:
    """Run the pipeline on a folder of tables, and write the result to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
