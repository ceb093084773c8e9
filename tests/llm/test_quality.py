from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg

from candlemill.llm.crf import ChainCrf, fit_crf
from candlemill.llm.quality import (
    LINE_FEATURES,
    fit_quality_model,
    extract_line_features,
    score_quality,
)
from candlemill.llm.queries import quality_scores, read_corpus_table
from tests.llm.support import (
    collect_by_id,
    create_text_df,
    get_physical_plan,
    generate_text,
)
from tests.support.spark import frame, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"
KNOWN_CRF = ChainCrf(np.array([1.5, -1.0]), 0.3, np.array([[0.8, -0.2], [-0.9, 0.4]]))


def good_line(seed):
    return generate_text(seed, 20).capitalize() + "."


def bad_line(seed):
    """Generate a deliberately garbled line of text."""
    return "### ".join(generate_text(seed, 20).upper().split())


def enumerate_path_probabilities(model, features):
    paths = np.array(list(product((0, 1), repeat=len(features))))
    transition_scores = [
        sum(model.transitions[pair] for pair in pairwise(path)) for path in paths
    ]
    weights = np.exp(
        paths @ (features @ model.weights + model.bias) + transition_scores
    )
    return paths, weights / weights.sum()


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        "\n".join((good_line if n % 2 else bad_line)(9 * n + k) for k in range(5))
        for n in range(80)
    ]
    labels_df = frame(spark, [(n, n % 2) for n in range(82)], LABELS_SCHEMA)
    return create_text_df(spark, [*texts, None, ""]), labels_df


def test_crf_marginals_match_brute_force_enumeration():
    sequences = [
        np.random.default_rng(size).normal(size=(size, 2)) for size in (4, 0, 1, 7)
    ]
    expected = [
        p @ paths
        for paths, p in (
            enumerate_path_probabilities(KNOWN_CRF, seq) for seq in sequences
        )
    ]
    marginals = KNOWN_CRF.marginals(np.concatenate(sequences), np.array([4, 0, 1, 7]))
    assert marginals == pytest.approx(np.concatenate(expected))


def test_fit_crf_recovers_generating_model():
    rng = np.random.default_rng(1)
    sequences = rng.normal(size=(3000, 4, 2))
    labels = [
        rng.choice(paths, p=p)
        for paths, p in (
            enumerate_path_probabilities(KNOWN_CRF, seq) for seq in sequences
        )
    ]
    features = np.concatenate(sequences)
    lengths = np.full(len(sequences), 4)
    model = fit_crf(features, np.concatenate(labels), lengths, penalty=1e-6)
    assert model.marginals(features, lengths) == pytest.approx(
        KNOWN_CRF.marginals(features, lengths), abs=0.06
    )


def test_line_features_include_neighbours_from_same_document_only():
    features, counts = extract_line_features([["a", "", "bb", "ccc"], [""], ["dddd"]])
    lengths = np.exp(features[:, :: len(LINE_FEATURES)]).round().tolist()
    assert (lengths, counts.tolist()) == (
        [[1, 1, 2], [2, 1, 3], [3, 2, 3], [4, 4, 4]],
        [3, 0, 1],
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, examples):
    lines = [*map(good_line, range(3)), "", *map(bad_line, range(3))]
    texts = ["\n".join(lines), None, "", " \n ", "\n".join(map(good_line, range(5000)))]
    mixed_row, *blank_rows, long_row = sorted(
        score_quality(
            create_text_df(spark, texts), fit_quality_model(*examples)
        ).collect()
    )
    assert [score and round(score) for score in mixed_row.line_scores] == [
        1,
        1,
        1,
        None,
        0,
        0,
        0,
    ]
    weighted_sum = sum(
        len(line) * (score or 0) for line, score in zip(lines, mixed_row.line_scores)
    )
    assert mixed_row.score == pytest.approx(
        weighted_sum / len("".join(lines)), abs=1e-6
    )
    assert [row.score for row in blank_rows] == [0, 0, 0]
    assert long_row.score > 0.9 and len(long_row.line_scores) == 5000


def test_model_is_independent_of_partitioning(examples):
    first_model, second_model = (
        fit_quality_model(*(df.repartition(n) for df in examples)) for n in (1, 6)
    )
    assert first_model.weights == pytest.approx(second_model.weights)


def test_model_without_labels_returns_neutral_score(spark):
    docs_df = create_text_df(spark, ["one\ntwo"])
    model = fit_quality_model(docs_df, frame(spark, [], LABELS_SCHEMA))
    assert collect_by_id(score_quality(docs_df, model), "score") == [0.5]


def test_holdout_predictions_match_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored_df = quality_scores(spark, data_dir)
    assert "Exchange" not in get_physical_plan(scored_df)
    holdout_df = scored_df.where("held_out").join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_sorted_tuples(holdout_df.groupBy("quality").agg(avg("predicted")))
    )
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.05
