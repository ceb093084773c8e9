"""Predefined queries that each apply one operator to a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Queries that fit a model hold out one fold of the documents, so their results also
show how well the model performs on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from candlemill.llm.credentials import RULES, scan_secrets
from candlemill.llm.decontamination import find_contamination
from candlemill.llm.html_extraction import extract_main_text
from candlemill.llm.language import fit_language_model, identify_language
from candlemill.llm.pieces import encode_pieces, load_piece_model
from candlemill.llm.quality import fit_quality_model, score_quality
from candlemill.llm.search import top_k_inner_products
from candlemill.llm.simhash import find_near_duplicate_groups
from candlemill.llm.toxicity import fit_toxicity_model, score_toxicity
from candlemill.llm.urls import apply_url_rules
from candlemill.sources.tables import table_path

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of ``num_folds`` roughly equal folds."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def token_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = load_piece_model(spark, model_path)
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), model, verify=True
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the ``lang`` labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predicted = identify_language(docs, fit_language_model(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, without exposing their values.

    The counts and digest cover only the kinds that do not require an accompanying match. Their
    spans cover the full match, so the span of an assignment starts at the variable name.
    """
    secrets = col("secrets")
    standalone_kinds = [rule.kind for rule in RULES if not rule.needs]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_secrets(docs, whole_matches=True).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in standalone_kinds
        ],
        sha2(format_spans(filter_by_kind(*standalone_kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matching items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    items = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the top ``k`` matches among all vectors for each id divisible by ``query_stride``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_k_inner_products(
        vectors.where(col("vec_id") % query_stride == 0), vectors, k
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _classify_by_threshold(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's fraction of good text, training on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _classify_by_threshold(
        score_quality(docs, model), held_out, QUALITY_THRESHOLD
    )


def _classify_by_threshold(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
