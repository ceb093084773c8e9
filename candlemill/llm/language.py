"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts n-grams within each task and shuffles only the counts. Feature hashing makes the
model size independent of the corpus size, so the model is broadcast and scoring needs no shuffle.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from candlemill.llm.arrays import CharacterMap, to_code_points, offsets, to_strings
from candlemill.llm.columns import as_text, iter_slices, with_computed_columns

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25

_HASH_SEED = np.uint32(0x811C9DC5)
_HASH_FACTOR = np.uint32(0x9E3779B1)


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else ord(" ")
    )


_LETTER_MAP = CharacterMap(_normalize_character)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``max_order`` characters into ``2 ** bits`` buckets.

    Letters are lowercased, and all other characters are treated as spaces.
    """

    max_order: int = 4
    bits: int = 17

    def __post_init__(self):
        if self.max_order < 1 or not 1 <= self.bits <= 24:
            raise ValueError("max_order must be at least 1, and bits between 1 and 24")

    @property
    def buckets(self) -> int:
        """Number of hash buckets."""
        return 1 << self.bits

    def hash(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return sparse text-by-bucket counts as row offsets and column indices per n-gram order.

        Each text is left-padded with spaces so n-grams from the previous text cannot overlap it.
        """
        padding = " " * (self.max_order - 1)
        padded = [f"{padding}{text} " for text in texts]
        row_offsets = offsets([len(text) for text in padded])
        code_points = _LETTER_MAP(to_code_points("".join(padded) + padding))
        hashes = np.full(row_offsets[-1], _HASH_SEED)
        column_indices = []
        for shift in range(self.max_order):
            hashes ^= code_points[shift : shift + len(hashes)]
            hashes *= _HASH_FACTOR
            column_indices.append((hashes >> np.uint32(32 - self.bits)).astype(np.intp))
        return row_offsets, column_indices


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted languages, each with a log prior and a row of log probabilities."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on the full text of every labelled row, without deduplication.

    Languages whose texts contain no letters are excluded. The number of labels times buckets must
    not exceed ``MAX_MODEL_CELLS``, which bounds the size of the collected counts and the broadcast.
    """
    examples = docs.select(as_text(text).alias("text"), as_text(label).alias("lang"))
    examples = examples.where(isnotnull("lang"))
    max_languages = MAX_MODEL_CELLS // hasher.buckets
    docs_per_language = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {hasher.bits} hash bits"
        )

    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, hasher), "lang string, bucket int, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    row_indices = pc.index_in(
        totals["lang"], pa.array(list(docs_per_language), totals["lang"].type)
    )
    counts = np.zeros((len(docs_per_language), hasher.buckets))
    counts[row_indices.to_numpy(), totals["bucket"].to_numpy()] = totals["n"].to_numpy()

    # Runs of digits and symbols normalize to all-space n-grams, which carry no language signal.
    whitespace_buckets = np.concatenate(hasher.hash([""])[1])
    counts[:, whitespace_buckets] = 0
    has_ngrams = counts.any(axis=1)
    counts = counts[has_ngrams] + smoothing
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    log_probabilities[:, whitespace_buckets] = 0
    doc_counts = np.array(list(docs_per_language.values()))[has_ngrams]
    languages = tuple(
        language
        for language, included in zip(docs_per_language, has_ngrams, strict=True)
        if included
    )
    return LanguageModel(
        hasher, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each full text's predicted language as ``lang_pred`` and its posterior as ``score``.

    Ties resolve to the language that sorts first. Texts that are null or contain no letters get
    ``und`` with score 0, as do all texts if the model has no languages.
    """
    hasher = model.hasher
    log_priors = model.log_priors
    labels = np.array([*model.languages, UNDETERMINED], dtype=object)
    broadcast_log_probabilities = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = to_strings(column)
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        rows_with_letters = [
            row for row, doc_text in enumerate(texts) if any(map(str.isalpha, doc_text))
        ]
        if rows_with_letters and len(log_priors):
            features = hasher.hash([texts[row] for row in rows_with_letters])
            log_joint = log_priors + _compute_log_likelihoods(
                *features, broadcast_log_probabilities.value
            )
            label_indices[rows_with_letters] = log_joint.argmax(axis=1)
            scores[rows_with_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return labels[label_indices], scores

    return with_computed_columns(
        docs, [as_text(text)], "lang_pred string, score double", lambda: predict
    )


def _compute_log_likelihoods(
    row_offsets: np.ndarray,
    column_indices: list[np.ndarray],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Multiply the sparse counts by the log probabilities to get a text-by-language matrix."""
    log_likelihoods = np.zeros((len(row_offsets) - 1, len(log_probabilities)))
    for buckets in column_indices:
        for language_index, row in enumerate(log_probabilities):
            log_likelihoods[:, language_index] += np.add.reduceat(
                row.take(buckets), row_offsets[:-1], dtype=float
            )
    return log_likelihoods


def _count_ngrams(
    hasher: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in one partition by language and bucket."""
    counts = defaultdict(lambda: np.zeros(hasher.buckets, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_slices(texts):
                for buckets in hasher.hash(to_strings(texts[row_slice]))[1]:
                    counts[language.as_py()] += np.bincount(
                        buckets, minlength=hasher.buckets
                    )
    for language, totals in counts.items():
        nonzero_buckets = np.flatnonzero(totals).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": [language] * len(nonzero_buckets),
                "bucket": nonzero_buckets,
                "n": totals[nonzero_buckets],
            }
        )
