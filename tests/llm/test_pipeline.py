from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from candlemill.llm.pieces import decode_pieces
from tests.llm.support import collect_by_id, documents, generate_text
from tests.support.spark import frame, collect_sorted_tuples

BENCHMARK_QUESTION = generate_text(50, 15)
# The password is fake test data.
TEXT_WITH_CREDENTIAL = (
    f"{generate_text(51)} password = hunter2hunter2 {generate_text(52)}"
)
CLEAN_DOCS = [
    (n, generate_text(n, lang=lang), lang) for n, lang in enumerate(["aa", "bb"] * 4)
]
RETAINED_DOCS = [
    *CLEAN_DOCS,
    (8, generate_text(8, 40_000), None),
    (None, generate_text(9), "aa"),
]
DROPPED_DOCS = [
    (20, None, "aa"),
    (21, "", None),
    (22, "1234 5678", "bb"),
    (23, CLEAN_DOCS[0][1].upper(), "aa"),
    (24, generate_text(8, 40_000) + " take", "aa"),
    CLEAN_DOCS[1],
    (25, f"{generate_text(53)} {BENCHMARK_QUESTION}", "aa"),
]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    docs_df = documents(
        spark, [*DROPPED_DOCS, *RETAINED_DOCS, (30, TEXT_WITH_CREDENTIAL, "aa")]
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = frame(spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages_and_retains_clean_documents(
    spark, planted, piece_model
):
    result_df = decode_pieces(corpus_pipeline.run(spark, planted), piece_model)
    expected_df = documents(
        spark,
        [
            *RETAINED_DOCS,
            (30, TEXT_WITH_CREDENTIAL.replace("hunter2hunter2", "[REDACTED]"), "aa"),
        ],
    )
    assert collect_sorted_tuples(
        result_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    assert result_df.where("decoded != text").isEmpty()
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("pipeline-*"))


@pytest.mark.parametrize(
    ("stage", "gone"),
    list(
        zip(
            corpus_pipeline.STAGES,
            [[20, 21, 22], [1, 21, 23, 24], [25], [], []],
            strict=True,
        )
    ),
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, planted, stage, gone
):
    _, run_stage = stage
    extra_cols = [
        "score",
        "lang_pred",
        "row",
        "fingerprint",
        "n_hit",
        "secrets",
        "rows",
        "leads",
    ]
    docs_df = spark.read.parquet(f"{planted}/documents.parquet").withColumns(
        dict.fromkeys(extra_cols, lit("mine"))
    )
    result_df = run_stage(spark, docs_df, planted)
    added_cols = (
        ["token_ids", "n_tokens"] if stage == corpus_pipeline.STAGES[-1] else []
    )
    assert result_df.drop(*added_cols).dtypes == docs_df.dtypes

    expected = collect_sorted_tuples(docs_df, "doc_id", *extra_cols)
    for doc_id in gone:
        expected.remove((doc_id, *["mine"] * len(extra_cols)))
    assert collect_sorted_tuples(result_df, "doc_id", *extra_cols) == expected

    empty_df = run_stage(spark, docs_df.where("doc_id < 0"), planted)
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, planted
):
    docs_df = documents(spark, [(0, "word", None), (1, "12", None), (2, None, None)])
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, planted)
    assert collect_by_id(filtered_df, "text") == ["word"]
