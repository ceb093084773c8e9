import math

import numpy as np
import pytest

from candlemill.llm.queries import nearest_vectors
from candlemill.llm.queries_sql import NEAREST_VECTORS
from candlemill.llm.search import SortedLists, top_k_inner_products
from tests.support.spark import INF, NAN, frame, collect_sorted_tuples
from tests.support.sql import assert_matches_duckdb

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(rows, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    expected = []
    for query_id, query_vector in sorted(quantized.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query_vector, candidate_vector))
            for vec_id, candidate_vector in quantized.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return expected


def test_nearest_vectors_match_brute_force_search(spark, corpus, corpus_sql):
    assert_matches_duckdb(
        nearest_vectors(spark, corpus), corpus_sql.sql(NEAREST_VECTORS)
    )


def test_top_k_handles_multiple_blocks_ties_and_skew(spark):
    random_vectors = np.random.default_rng(1).integers(-2, 3, (240, 4)) / 256
    rows = [
        (n - 50, [0.01] * 4 if n % 3 == 0 else random_vectors[n].tolist())
        for n in range(240)
    ]
    vectors_df = frame(spark, rows, VECTORS_SCHEMA)
    result_df = top_k_inner_products(
        vectors_df, vectors_df, 4, query_block=100, candidate_block=40
    )
    assert collect_sorted_tuples(result_df) == reference_top_k(rows, 4)


def test_top_k_handles_invalid_short_large_and_duplicate_vectors(spark):
    valid_rows = [(1, [1.0, -0.001]), (2, [0.0, 0.0]), (3, [0.5]), (4, [])]
    valid_rows += [(5, [7e6, 1 / 256]), (6, [7e6, 2 / 256])]
    invalid_rows = [(7, None), (8, [None, 1.0]), (9, [NAN, 1.0]), (10, [-INF])]
    invalid_rows += [(11, [1e30]), (None, [1.0])]
    vectors_df = frame(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (3, [0.6])], VECTORS_SCHEMA
    )
    assert collect_sorted_tuples(
        top_k_inner_products(vectors_df, vectors_df, 9)
    ) == reference_top_k(valid_rows, 9)


@pytest.mark.parametrize("k", [1, 5])
def test_scan_terminates_early_once_top_k_is_determined(k):
    candidates = np.random.default_rng(1).integers(-3, 4, (500, 8)).astype(float)
    candidates[100 : 100 + k] = -90
    sorted_lists = SortedLists(candidates)
    _, top_indices = sorted_lists.winners(-np.ones((1, 8)), k)
    assert (top_indices.tolist(), sorted_lists.stretches_read) == (
        list(range(100, 100 + k)),
        1,
    )
