"""Document quality scoring with a conditional random field that labels each line good or bad.

A line's label depends on its own features and on the features and labels of the adjacent lines.
A document's score is the expected fraction of its characters that are in good lines. The model
has a few dozen parameters, and scoring needs no shuffle.
"""

import operator
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, xxhash64

from candlemill.llm.arrays import (
    CharacterMap,
    to_code_points,
    expand_segment_indices,
    build_list_array,
    offsets,
    to_strings,
)
from candlemill.llm.columns import as_text, with_computed_columns
from candlemill.llm.crf import ChainCrf, fit_crf
from candlemill.llm.examples import sample_labelled_documents

MAX_DOCUMENTS = 6_000
MAX_CHUNKS = 8_000
LINES_PER_CHUNK = 32

LINE_FEATURES = (
    "log_length",
    "log_word_length",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "repeated_word_share",
    "stutter_share",
    "log_copies",
    "starts_in_lower_case",
    "ends_a_sentence",
)
_NUM_FEATURES = 3 * len(LINE_FEATURES)

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _SYMBOL = _CLASSES = range(7)


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _SPACE
    if character.isdigit():
        return _DIGIT
    if character in ".!?…。！？":
        return _STOP
    return _PAUSE if character in ",;:'\"()-–—‘’“”«»¿¡，、" else _SYMBOL


_CHARACTER_CLASS_MAP = CharacterMap(_classify_character, np.uint8)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id: str = "doc_id",
    text: str = "text",
    max_documents: int = MAX_DOCUMENTS,
    max_chunks: int = MAX_CHUNKS,
) -> ChainCrf:
    """Fit a CRF on up to ``max_documents`` documents from ``sample_labelled_documents``.

    Each line inherits its document's label. Features are computed on the full texts, then split
    into chunks of up to ``LINES_PER_CHUNK`` lines, and at most ``max_chunks`` are collected for
    training. Every third chunk is concatenated with the previous one, so the model sees label
    transitions and cannot learn that labels never change. If there are no labelled lines, the
    model assigns every line probability 0.5.
    """
    sample = sample_labelled_documents(docs, labels, label, max_documents, id, text)
    chunked_docs = with_computed_columns(
        sample,
        [col("text")],
        "cut array<array<float>>",
        lambda: _extract_feature_chunks,
    )
    chunks = chunked_docs.select(
        "doc_id", "label", posexplode("cut").alias("nth", "lines")
    )
    shuffled = chunks.orderBy(xxhash64("doc_id", "nth"), "doc_id", "nth", "lines")
    table = shuffled.limit(max_chunks).toArrow()
    lines = table["lines"].combine_chunks()
    features = lines.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    chunk_sizes = lines.value_lengths().to_numpy() // _NUM_FEATURES
    sequence_lengths = np.bincount(
        np.arange(len(chunk_sizes)) * 2 // 3, chunk_sizes
    ).astype(int)
    return fit_crf(
        features, np.repeat(table["label"].to_numpy(), chunk_sizes), sequence_lengths
    )


def score_quality(docs: DataFrame, model: ChainCrf, text: str = "text") -> DataFrame:
    """Add ``line_scores``, each line's probability of being good, and their weighted mean ``score``.

    Lines are split on line feeds and weighted by their stripped length. Blank lines get a null
    score and are skipped, so their neighbours count as adjacent. Null or blank text scores 0.
    """

    def score_batch(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        texts = _split_lines(column)
        features, line_counts = extract_line_features(texts)
        probabilities = model.marginals(features, line_counts)
        lengths = np.array([len(line) for lines in texts for line in lines])
        scores = np.zeros(len(lengths))
        scores[lengths > 0] = probabilities
        text_offsets = offsets([len(lines) for lines in texts])
        good_length, total_length = np.add.reduceat(
            [scores * lengths, lengths], text_offsets[:-1], axis=1
        )
        line_scores = build_list_array(
            text_offsets, pa.array(scores.astype(np.float32), mask=lengths == 0)
        )
        return line_scores, np.minimum(good_length / np.maximum(total_length, 1), 1)

    fields = "line_scores array<float>, score double"
    return with_computed_columns(docs, [as_text(text)], fields, lambda: score_batch)


def extract_line_features(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix for all non-blank lines, and the count of those lines per text.

    Each row holds the ``LINE_FEATURES`` of the current, previous and next line. At the start or end
    of a text, the line's own features replace those of the missing neighbour.
    """
    line_counts = np.array([len(lines) - lines.count("") for lines in texts])
    if not line_counts.any():
        return np.empty((0, _NUM_FEATURES), np.float32), line_counts
    base = _compute_base_features(texts)
    text_idx, position = expand_segment_indices(line_counts)
    line_idx = np.arange(len(base))
    return (
        np.hstack(
            [
                base,
                base[line_idx - (position > 0)],
                base[line_idx + (position < line_counts[text_idx] - 1)],
            ]
        ),
        line_counts,
    )


def _split_lines(column: pa.Array) -> list[list[str]]:
    return [[line.strip() for line in text.split("\n")] for text in to_strings(column)]


def _compute_base_features(texts: list[list[str]]) -> np.ndarray:
    lines, line_stats = [], []
    for text in texts:
        occurrences = Counter(text)
        for line in filter(None, text):
            words = line.split()
            adjacent_repeats = sum(map(operator.eq, words, words[1:]))
            lines.append(line)
            line_stats.append(
                (
                    len(line),
                    len(words),
                    len(set(words)),
                    adjacent_repeats,
                    occurrences[line],
                )
            )
    length, num_words, num_distinct, adjacent_repeats, num_copies = np.array(
        line_stats
    ).T

    classes = _CHARACTER_CLASS_MAP(to_code_points("".join(lines)))
    line_offsets = offsets(length)
    bin_indices = np.repeat(np.arange(len(lines)) * len(_CLASSES), length) + classes
    class_counts = (
        np.bincount(bin_indices, minlength=len(lines) * len(_CLASSES))
        .reshape(len(lines), -1)
        .T
    )
    columns = {
        "log_length": np.log(length),
        "log_word_length": np.log(length / num_words),
        "capital_share": class_counts[_UPPER]
        / (class_counts[_UPPER] + class_counts[_LOWER] + 2),
        "digit_share": class_counts[_DIGIT] / length,
        "punctuation_share": (class_counts[_STOP] + class_counts[_PAUSE]) / length,
        "symbol_share": np.sqrt(class_counts[_SYMBOL] / length),
        "repeated_word_share": 1 - num_distinct / num_words,
        "stutter_share": adjacent_repeats / num_words,
        "log_copies": np.log(num_copies),
        "starts_in_lower_case": classes[line_offsets[:-1]] == _LOWER,
        "ends_a_sentence": classes[line_offsets[1:] - 1] == _STOP,
    }
    return np.column_stack([columns[name] for name in LINE_FEATURES]).astype(np.float32)


def _extract_feature_chunks(column: pa.Array) -> tuple[pa.Array]:
    """Return each text's feature rows as flattened chunks of up to ``LINES_PER_CHUNK`` lines."""
    features, line_counts = extract_line_features(_split_lines(column))
    starts = np.flatnonzero(
        expand_segment_indices(line_counts)[1] % LINES_PER_CHUNK == 0
    )
    chunks = build_list_array(
        np.append(starts, len(features)) * _NUM_FEATURES, features.ravel()
    )
    return (build_list_array(np.searchsorted(starts, offsets(line_counts)), chunks),)
