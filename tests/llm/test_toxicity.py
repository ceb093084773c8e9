"""Tests for toxicity scoring. The insults used as test data are either invented or mild."""

import pytest
from pyspark.sql.functions import avg, lit

from candlemill.llm.examples import (
    sample_labelled_documents,
    downsample_near_duplicates,
)
from candlemill.llm.lexicon import Lexicon, Matcher, folded_words
from candlemill.llm.queries import read_corpus_table, toxicity_scores
from candlemill.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    collect_by_id,
    create_text_df,
    get_physical_plan,
    generate_text,
)
from tests.support.spark import frame, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    {"loser": 1.0, "sore loser": 0.5, "trash*": 2.0, "trashy": 3.0},
    ["trash can", "trashed"],
)


@pytest.mark.parametrize(
    "disguise",
    ["LOSER!", "l0s3r", "1oser", "lo$er", "loser$$$"]
    + ["l\u043es\u0435r", "ｌｏｓｅｒ", "lo\u200bser", "lo\u0336ser"],
)
def test_matches_obfuscated_words(disguise):
    assert Matcher(LEXICON).hits(folded_words(f"a {disguise} b")) == [(1.0, "loser")]


def test_normalization_preserves_numbers_and_accents():
    assert folded_words("Pay $455 for 10 crêpes") == [
        "pay",
        "455",
        "for",
        "10",
        "crêpes",
    ]


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("closer losers", []),
        ("loser loser", [1, 1]),
        ("a sore,  loser", [0.5, 1]),
        ("trashiest trashy", [2, 3]),
        ("the trash-can was trashed", []),
        ("trash cannot", [2]),
    ],
)
def test_matcher_handles_whole_words_stems_and_exceptions(text, weights):
    assert (
        sorted(weight for weight, _ in Matcher(LEXICON).hits(folded_words(text)))
        == weights
    )


def test_scores_increase_with_weight_per_word(spark):
    texts = [
        None,
        "",
        "fine",
        generate_text(1, 100_000) + " loser",
        generate_text(1) + " loser",
        "loser",
        "trashy",
    ]
    scores = collect_by_id(
        score_toxicity(create_text_df(spark, texts), ToxicityModel(LEXICON)), "score"
    )
    assert 0 < scores[0] == scores[1] == scores[2] < scores[3] < 0.5
    assert 0.5 < scores[4] < scores[5] < scores[6] < 1


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir)
    assert "Exchange" not in get_physical_plan(scored_df)
    holdout_df = scored_df.where("held_out").join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_sorted_tuples(holdout_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_learns_stems_and_exceptions_but_ignores_words_from_duplicated_text(spark):
    toxic_texts = [
        f"{generate_text(n)} grumb{generate_text(n, 1)} zork, flarg, snib"
        for n in range(20)
    ]
    toxic_texts += [f"{generate_text(99, 40, 'bb')} grumbo zork flarg snib"] * 20
    clean_texts = [generate_text(n) + " grumble" * (n < 104) for n in range(100, 300)]
    labels_df = frame(
        spark, [(n, int(n < len(toxic_texts))) for n in range(240)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        create_text_df(spark, toxic_texts + clean_texts), labels_df
    )
    assert set(model.lexicon.weights) <= {"grumb*", "zork", "flarg", "snib"}

    toxic_stem_texts = [
        f"{generate_text(n)} grumb{generate_text(n, 1)}" for n in range(40)
    ]
    model = fit_toxicity_model(
        create_text_df(spark, toxic_stem_texts + clean_texts), labels_df, exceptions=()
    )
    assert (list(model.lexicon.weights), model.lexicon.exceptions) == (
        ["grumb*"],
        ("grumble",),
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 0), (1, 0), (2, None)], 0.25)]
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = create_text_df(spark, ["one", None, "three"])
    model = fit_toxicity_model(docs_df, frame(spark, labels, LABELS_SCHEMA))
    assert collect_by_id(score_toxicity(docs_df, model), "score") == pytest.approx(
        [score] * 3, abs=1e-3
    )


def test_sample_is_bounded_deterministic_and_excludes_invalid_or_conflicting_labels(
    spark,
):
    docs_df = create_text_df(spark, ["text"] * 1000)
    noisy_labels = [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (3, 1), (3, 1)]
    sample_df = sample_labelled_documents(
        docs_df, frame(spark, noisy_labels, LABELS_SCHEMA), "toxic", 9, "doc_id", "text"
    )
    assert collect_sorted_tuples(sample_df) == [(3, "text", 1)]

    labels_df = frame(spark, [(n, n % 2) for n in range(1000)], LABELS_SCHEMA)
    first_sample, second_sample = (
        collect_sorted_tuples(
            sample_labelled_documents(
                docs_df,
                labels_df.repartition(num_partitions),
                "toxic",
                9,
                "doc_id",
                "text",
            )
        )
        for num_partitions in (1, 7)
    )
    assert first_sample == second_sample and len(first_sample) == 9


def test_downsamples_near_duplicates_and_retains_distinct_texts(spark):
    words = generate_text(0, 400).split()
    near_duplicates = [
        " ".join([*words[:i], "edit", *words[i + 1 :]]) for i in range(100)
    ]
    sample_df = create_text_df(
        spark, near_duplicates + [generate_text(n) for n in range(1, 51)]
    ).withColumn("label", lit(1))
    retained_ids = collect_by_id(downsample_near_duplicates(sample_df, 150), "doc_id")
    assert (
        retained_ids[0] == 0
        and retained_ids[-50:] == list(range(100, 150))
        and len(retained_ids) <= 52
    )
