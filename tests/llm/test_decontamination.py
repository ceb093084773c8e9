import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.decontamination import BROADCAST_THRESHOLD_BYTES, find_contamination
from candlemill.llm.queries import benchmark_overlap, read_corpus_table
from candlemill.llm.queries_sql import BENCHMARK_OVERLAP
from candlemill.llm.winnowing import build_index, find_runs, winnow
from tests.llm.support import (
    collect_by_id,
    create_text_df,
    get_physical_plan,
    generate_text,
)
from tests.support.spark import frame
from tests.support.sql import assert_matches_duckdb

ITEMS_SCHEMA = "item_id long, text string"
TEXTS = st.lists(
    st.lists(st.sampled_from([b"a", b"a", b"b", b"c"]), max_size=30),
    min_size=1,
    max_size=5,
)
BOTH_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [BROADCAST_THRESHOLD_BYTES, -1], ids=["broadcast", "shuffle"]
)


def test_benchmark_overlap_matches_duckdb_without_shuffle(spark, corpus, corpus_sql):
    result = benchmark_overlap(spark, corpus)
    assert "Exchange" not in get_physical_plan(result)
    assert_matches_duckdb(result, corpus_sql.sql(BENCHMARK_OVERLAP))
    assert 0 < result.where("contaminated").count() < 100


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(1, 5), st.integers(0, 5))
def test_finds_all_shared_runs_in_repetitive_text(
    items, texts, gram_words, extra_words
):
    min_words = gram_words + extra_words
    expected_positions = set()
    expected_matches = set()
    for item_id, item in enumerate(items):
        size = min(min_words, len(item))
        windows = [
            item[start : start + size] for start in range(len(item) - size + 1) if item
        ]
        for row, text in enumerate(texts):
            for start in range(len(text)):
                if text[start : start + size] in windows:
                    expected_positions.update(
                        (row, pos) for pos in range(start, start + size)
                    )
                    expected_matches.add((row, item_id))

    index = build_index([b" ".join(item) for item in items], min_words, gram_words)
    lengths, spans, matches = find_runs(
        index, gram_words, [b" ".join(text) for text in texts]
    )
    assert lengths.tolist() == [len(text) for text in texts]
    assert [(row, pos) for row, *bounds in spans for pos in range(*bounds)] == sorted(
        expected_positions
    )
    assert list(map(tuple, matches)) == sorted(expected_matches)


def test_winnowing_has_expected_density_and_covers_every_window():
    positions, _ = winnow(
        np.random.default_rng(1).integers(1, 999, 70_000), run=10, gram=5
    )
    assert (
        len(positions) == pytest.approx(20_000, rel=0.03)
        and np.diff(positions).max() == 6
    )


@BOTH_JOIN_STRATEGIES
def test_handles_match_boundaries_and_short_or_edge_case_items(spark, limit):
    words = [f"w{i}" for i in range(15)]
    items = [(7, " ".join(words)), (8, "Élan vital"), (8, "Élan vital")]
    items += [(None, "anon"), (9, None), (10, "?!")]
    texts = [
        " ".join(words[:9]),
        "x " + "_\n".join(words[2:12]).upper() + " y",
        "élan vital, Élan VITAL",
        "anon",
        generate_text(1, 100_000) + " " + " ".join(words),
        None,
    ]
    docs = create_text_df(spark, texts)
    benchmark = frame(spark, items, ITEMS_SCHEMA)
    result = find_contamination(docs, benchmark, broadcast_bytes=limit)
    assert sorted(map(tuple, result.drop("text").collect())) == [
        (0, 9, [], [], 0),
        (1, 12, [(1, 11)], [7], 10),
        (2, 4, [(2, 4)], [8], 2),
        (3, 1, [(0, 1)], [], 1),
        (4, 100_015, [(100_000, 100_015)], [7], 15),
        (5, 0, [], [], 0),
    ]


@BOTH_JOIN_STRATEGIES
def test_empty_benchmark_produces_no_matches(spark, limit):
    docs = create_text_df(spark, ["two words"])
    benchmark = frame(spark, [], ITEMS_SCHEMA)
    result = find_contamination(docs, benchmark, broadcast_bytes=limit)
    assert result.select("n_words", "n_hit").collect() == [(2, 0)]


def test_benchmark_above_broadcast_threshold_gives_same_result(spark):
    words = generate_text(1, 120).split()
    rng = random.Random(2)
    items = frame(
        spark,
        [(f"q{n}", " ".join(words[n : n + 14])) for n in range(0, 100, 9)],
        "item_id string, text string",
    )
    texts = [
        " ".join(words[rng.randrange(60) :][: rng.randrange(70)])
        + " gap "
        + " ".join(words[:11])
        for _ in range(9)
    ]
    docs = create_text_df(spark, [*texts, texts[0], None, "clean"])
    broadcast_df, shuffle_df = (
        find_contamination(docs, items, broadcast_bytes=n) for n in (10**6, 1000)
    )
    assert (
        "Join" in get_physical_plan(shuffle_df)
        and max(map(len, collect_by_id(broadcast_df, "item_ids"))) > 3
    )
    assert sorted(shuffle_df.collect()) == sorted(broadcast_df.collect())


def test_join_strategies_agree_on_corpus(spark, corpus):
    docs, items = (
        read_corpus_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    broadcast_df, shuffle_df = (
        find_contamination(docs, items, broadcast_bytes=n) for n in (10**7, 0)
    )
    assert sorted(shuffle_df.collect()) == sorted(broadcast_df.collect())


def test_join_strategies_agree_on_repetitive_text_with_column_name_collisions(spark):
    rng = random.Random(3)

    def make_repetitive_text(max_words):
        return " ".join(
            rng.choices(["a", "a", "B", "é😀"], k=rng.randint(3, max_words))
        )

    items = frame(
        spark, [(i % 30, make_repetitive_text(14)) for i in range(40)], ITEMS_SCHEMA
    )
    docs = create_text_df(spark, [make_repetitive_text(25) for _ in range(200)])
    docs = docs.selectExpr(
        "*", "1 AS owner", "'x' AS n_words", "2 AS spans", "3 AS item_ids"
    )
    broadcast_df, shuffle_df = (
        find_contamination(
            docs, items, min_words=7, gram_words=4, broadcast_bytes=threshold
        )
        for threshold in (10**6, 0)
    )
    assert (
        shuffle_df.dtypes == broadcast_df.dtypes
        and len(set(collect_by_id(broadcast_df, "n_hit"))) > 10
    )
    assert sorted(shuffle_df.collect()) == sorted(broadcast_df.collect())
