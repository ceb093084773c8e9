"""Toxicity scoring with a weighted lexicon, either user-supplied or learned from labelled texts.

A text's match density is the total weight of its matches per word. A logistic function converts
that density to a probability. Scoring broadcasts the lexicon and requires no shuffle.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exists,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    log,
    sqrt,
)

from candlemill.llm.arrays import to_strings
from candlemill.llm.columns import BatchFunction, as_text, with_computed_columns
from candlemill.llm.examples import (
    sample_labelled_documents,
    downsample_near_duplicates,
)
from candlemill.llm.lexicon import Lexicon, Matcher, folded_words
from candlemill.llm.optimize import minimize, sigmoid
from candlemill.sources.scratch import ScratchWorkspace, workspace

MAX_DOCUMENTS = 20_000
MAX_TERMS = 20_000
MAX_LEXICON_CHARACTERS = 8 << 20

# Common phrases in which an otherwise offensive word is harmless.
HARMLESS_PHRASES = (
    "clown fish",
    "dumb terminal*",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)

# Smoothing added to each word count so one match cannot give a very short text an extreme score.
_PRIOR_WORDS = 50
_STEM_LENGTHS = range(3, 9)
_MIN_COUNT = 3
_MIN_LIFT, _HARMLESS_LIFT = 5.0, 2.0
# G-test critical values for p = 1e-3 and p = 1e-6.
_SIGNIFICANT, _BEYOND_DOUBT = 10.83, 23.93
_VOTES_PER_DOCUMENT, _MIN_VOTES = 3, 2
_MIN_VOTE_STRENGTH = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration curve, ``sigmoid(intercept + slope * sqrt(density))``.

    The default coefficients suit a hand-written lexicon in which ordinary insults have weight 1.
    """

    lexicon: Lexicon
    intercept: float = -4.0
    slope: float = 50.0


def match_lexicon(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add each full text's distinct ``hits`` (weight and term, descending) and match ``density``.

    Raises ``ValueError`` if the lexicon exceeds ``MAX_LEXICON_CHARACTERS``, which limits the
    broadcast size.
    """
    weights = dict(lexicon.weights)
    exceptions = sorted(lexicon.exceptions)
    if sum(map(len, [*weights, *exceptions])) > MAX_LEXICON_CHARACTERS:
        raise ValueError(f"A lexicon holds at most {MAX_LEXICON_CHARACTERS} characters")
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast((weights, exceptions))

    def make_batch_matcher() -> BatchFunction:
        matcher = Matcher(Lexicon(*broadcast_lexicon.value))

        def match_batch(
            texts: pa.Array,
        ) -> tuple[list[list[tuple[float, str]]], list[float]]:
            distinct_hits, densities = [], []
            for words in map(folded_words, to_strings(texts)):
                hits = matcher.hits(words)
                distinct_hits.append(sorted(set(hits), reverse=True))
                densities.append(
                    sum(weight for weight, _ in hits) / (len(words) + _PRIOR_WORDS)
                )
            return distinct_hits, densities

        return match_batch

    output_schema = "hits array<struct<weight:double,term:string>>, density double"
    return with_computed_columns(
        docs, [as_text(text)], output_schema, make_batch_matcher
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add the ``match_lexicon`` columns and ``score``, the probability that the text is toxic.

    Null and empty texts get the same score as a text with no matches.
    """
    logit = model.intercept + model.slope * _density_feature()
    return match_lexicon(docs, model.lexicon, text).withColumn(
        "score", 1 / (1 + exp(-logit))
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    id: str = "doc_id",
    text: str = "text",
    exceptions: Collection[str] = HARMLESS_PHRASES,
    max_documents: int = MAX_DOCUMENTS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit and calibrate a lexicon on ``max_documents`` drawn by ``sample_labelled_documents``.

    Words and stems that are significantly more frequent in toxic texts become terms, weighted by
    the log of their lift. Words that start with a selected stem but are no more frequent in toxic
    texts are added to ``exceptions``. Each list is limited to ``max_terms``. If either class has no
    examples, the lexicon is empty and every score is the smoothed fraction of toxic examples.
    """
    with workspace(docs.sparkSession, "toxicity") as work:
        sample = work.table(
            sample_labelled_documents(docs, labels, label, max_documents, id, text)
        )
        sample = work.table(downsample_near_duplicates(sample, max_documents))
        toxic_count, clean_count = sample.agg(*_class_counts()).first()
        lexicon = Lexicon({}, tuple(exceptions))
        if toxic_count and clean_count:
            term_stats = _compute_term_statistics(sample, work)
            weights = _select_terms_by_vote(
                sample, _select_top_terms(term_stats, max_terms)
            )
            lexicon = Lexicon(
                weights,
                (*exceptions, *_find_harmless_words(term_stats, weights, max_terms)),
            )
        return ToxicityModel(
            lexicon, *_calibrate(sample, lexicon, toxic_count, clean_count)
        )


def _density_feature() -> Column:
    return sqrt(greatest("density", lit(0.0)))


def _class_counts() -> list[Column]:
    label = col("label")
    return [count_if(label == 1).alias("toxic"), count_if(label == 0).alias("clean")]


def _extract_candidate_terms(texts: pa.Array) -> tuple[list[list[str]]]:
    """Return each text's distinct words, plus the stems (proper prefixes) of each of them."""
    candidates = []
    for words in map(set, map(folded_words, to_strings(texts))):
        stems = [
            word[:length] + "*"
            for length in _STEM_LENGTHS
            for word in words
            if len(word) > length
        ]
        candidates.append([*words, *stems])
    return (candidates,)


def _compute_term_statistics(sample: DataFrame, work: ScratchWorkspace) -> DataFrame:
    """Compute the per-class counts, ``lift`` and G statistic of each word and stem."""
    doc_terms = with_computed_columns(
        sample, [col("text")], "terms array<string>", lambda: _extract_candidate_terms
    )
    occurrences = doc_terms.select("label", explode("terms").alias("term"))
    counts = work.table(occurrences.groupBy("term").agg(*_class_counts()))
    toxic_total, clean_total = (
        total or 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    term_count = col("toxic") + col("clean")

    def g_contribution(count_col: str, class_total: int) -> Column:
        expected = term_count * class_total / (toxic_total + clean_total)
        return coalesce(2 * col(count_col) * log(col(count_col) / expected), lit(0.0))

    lift = (col("toxic") / toxic_total) / ((col("clean") + 0.5) / clean_total)
    return counts.where(term_count >= _MIN_COUNT).withColumns(
        {
            "lift": lift,
            "strength": g_contribution("toxic", toxic_total)
            + g_contribution("clean", clean_total),
        }
    )


def _select_top_terms(term_stats: DataFrame, max_terms: int) -> list[Row]:
    """Select the top terms by G statistic, skipping any that overlap a higher-ranked term."""
    significant = term_stats.where(
        (col("toxic") >= _MIN_COUNT)
        & (col("lift") >= _MIN_LIFT)
        & (col("strength") >= _SIGNIFICANT)
    )
    specificity_order = [col("term").endswith("*"), F.length("term").desc(), "term"]
    selected_rows = []
    selected_terms = set()
    overlapping_stems = set()
    for row in significant.orderBy(desc("strength"), *specificity_order).take(
        max_terms
    ):
        stems = _get_stems(row.term)
        if row.term not in overlapping_stems and selected_terms.isdisjoint(stems):
            selected_rows.append(row)
            selected_terms.add(row.term)
            overlapping_stems.update(stems)
    return selected_rows


def _get_stems(term: str) -> list[str]:
    word = term.removesuffix("*")
    return [word[:length] + "*" for length in _STEM_LENGTHS if len(word) >= length]


def _select_terms_by_vote(sample: DataFrame, candidates: list[Row]) -> dict[str, float]:
    """Return weights for the terms that rank among the top matches in multiple toxic texts.

    With so many words tested, some appear significant by chance. Voting filters them out because
    real insults in the same texts outrank them. A term of borderline significance also gets no vote
    if it is far weaker than another in the same text, since it adds no information.
    """
    strength_lexicon = Lexicon({row.term: row.strength for row in candidates})
    matched = match_lexicon(sample.where(col("label") == 1), strength_lexicon)
    max_strength = get("hits", 0)["weight"].alias("strongest")
    votes = matched.select(
        max_strength, inline(F.slice("hits", 1, _VOTES_PER_DOCUMENT))
    )
    threshold = least(_MIN_VOTE_STRENGTH * col("strongest"), lit(_BEYOND_DOUBT))
    votes = votes.where(col("weight") >= threshold)
    selected = votes.groupBy("term").count().where(col("count") >= _MIN_VOTES)
    selected_terms = {row.term for row in selected.collect()}
    return {
        row.term: float(np.log(row.lift))
        for row in candidates
        if row.term in selected_terms
    }


def _find_harmless_words(
    term_stats: DataFrame, weights: dict[str, float], max_terms: int
) -> list[str]:
    stems = [term for term in weights if term.endswith("*")]
    prefixes = array(
        *[concat(left("term", lit(length)), lit("*")) for length in _STEM_LENGTHS]
    )
    harmless = term_stats.where(
        ~col("term").endswith("*")
        & (col("lift") < _HARMLESS_LIFT)
        & exists(prefixes, lambda prefix: prefix.isin(stems))
    )
    return [row.term for row in harmless.orderBy(desc("clean"), "term").take(max_terms)]


def _calibrate(
    sample: DataFrame, lexicon: Lexicon, toxic_count: int, clean_count: int
) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of the density feature (at most a few thousand bins)."""
    bins = (
        match_lexicon(sample, lexicon)
        .groupBy(F.round(_density_feature(), 3))
        .agg(*_class_counts())
    )
    bin_values, toxic_per_bin, clean_per_bin = (
        np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    )
    totals = toxic_per_bin + clean_per_bin
    targets = toxic_per_bin * (toxic_count + 1) / (toxic_count + 2) + clean_per_bin / (
        clean_count + 2
    )
    features = np.column_stack([np.ones_like(bin_values), bin_values])

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        loss = totals @ np.logaddexp(0, logits) - targets @ logits
        return loss, (totals * sigmoid(logits) - targets) @ features

    intercept, slope = minimize(loss_and_gradient, np.zeros(2))
    return float(intercept), float(slope)
