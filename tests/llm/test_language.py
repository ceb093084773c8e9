import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, when

from candlemill.llm.language import NgramHasher, fit_language_model, identify_language
from candlemill.llm.queries import document_languages, in_fold, read_corpus_table
from tests.llm.support import (
    collect_by_id,
    documents,
    create_text_df,
    get_physical_plan,
    generate_text,
)
from tests.support.spark import collect_sorted_tuples

EXAMPLES = [(0, "ab ba", "xx"), (1, "AB, c!", "xx"), (2, "cc cb a", "yy")]


def count_ngrams(text):
    letters = " " + "".join(c.lower() if c.isalpha() else " " for c in text) + "  "
    ngrams = [
        letters[start : start + n] for n in (1, 2) for start in range(len(letters) - 1)
    ]
    return Counter(ngram for ngram in ngrams if ngram.strip())


def test_posteriors_match_reference_naive_bayes(spark):
    hasher = NgramHasher(max_order=2)
    texts = ["a", "c b", "cab 12 ba"]
    model = fit_language_model(documents(spark, EXAMPLES), hasher=hasher, smoothing=0.5)

    def joint_score(text, lang):
        doc_counts = [
            count_ngrams(body) for _, body, label in EXAMPLES if label == lang
        ]
        counts = sum(doc_counts, Counter())
        total = counts.total() + 0.5 * hasher.buckets
        return len(doc_counts) * math.prod(
            ((counts[ngram] + 0.5) / total) ** n
            for ngram, n in count_ngrams(text).items()
        )

    posteriors = [
        joint_score(text, "xx") / (joint_score(text, "xx") + joint_score(text, "yy"))
        for text in texts
    ]
    result = identify_language(create_text_df(spark, texts), model)
    assert collect_by_id(result, "lang_pred") == [
        "xx" if p > 0.5 else "yy" for p in posteriors
    ]
    assert collect_by_id(result, "score") == pytest.approx(
        [max(p, 1 - p) for p in posteriors], abs=1e-5
    )


def test_classifies_held_out_documents_without_shuffle(spark, corpus):
    predictions = document_languages(spark, corpus)
    assert "Exchange" not in get_physical_plan(predictions)
    labeled_predictions = predictions.where("held_out").join(
        read_corpus_table(spark, corpus, "documents"), "doc_id"
    )
    correct, total = labeled_predictions.agg(
        count_if(col("lang") == col("lang_pred")), count("*")
    ).first()
    assert total > 300 and correct >= 0.98 * total


def test_held_out_fold_is_excluded_from_training(spark, tmp_path):
    docs = documents(spark, [(n, generate_text(n), "aa") for n in range(12)])
    relabeled = docs.withColumn("lang", when(in_fold(1, 3), "held").otherwise("aa"))
    relabeled.write.parquet(str(tmp_path / "documents.parquet"))
    result = (
        document_languages(spark, str(tmp_path))
        .select("held_out", "lang_pred")
        .distinct()
    )
    assert collect_sorted_tuples(result) == [(False, "aa"), (True, "aa")]


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark,
):
    rows = [
        (0, "same", "yy"),
        (1, "same", "xx"),
        (2, None, "zz"),
        (3, "123", "zz"),
        (4, "b", None),
    ]
    model = fit_language_model(documents(spark, rows))
    assert model.languages == ("xx", "yy")
    result = identify_language(
        create_text_df(spark, [None, "", "12 + 3 …", "same"]), model
    )
    assert collect_sorted_tuples(result.drop("text")) == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "xx", 0.5),
    ]


def test_predicts_undetermined_with_empty_training_set(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_by_id(
        identify_language(create_text_df(spark, ["word"]), model), "lang_pred"
    ) == ["und"]


def test_long_text_is_not_truncated_and_model_is_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(n, lang=lang), lang)
            for n, lang in enumerate(["aa", "bb"] * 3)
        ],
    )
    model, repartitioned_model = (
        fit_language_model(docs.repartition(n)) for n in (1, 5)
    )
    assert np.array_equal(
        model.log_probabilities, repartitioned_model.log_probabilities
    )
    mixed_df = create_text_df(
        spark, [generate_text(7, 30_000) + " " + generate_text(8, 90_000, "bb")]
    )
    assert collect_by_id(identify_language(mixed_df, model), "lang_pred") == ["bb"]


def test_raises_when_language_count_exceeds_broadcast_limit(spark):
    docs = documents(spark, [(n, "text", f"l{n}") for n in range(3)])
    with pytest.raises(ValueError, match="More than 2 languages"):
        fit_language_model(docs, hasher=NgramHasher(bits=24))
