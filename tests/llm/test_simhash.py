import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from candlemill.llm import lookups, simhash
from candlemill.llm.components import connected_components, compute_spanning_edges
from candlemill.llm.queries import simhash_components
from candlemill.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    add_simhash_fingerprints,
)
from candlemill.sources.scratch import workspace
from tests.llm.support import collect_by_id, documents, create_text_df, generate_text
from tests.support.spark import frame, collect_sorted_tuples


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def reference_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [min(component) for component in components]


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(seed, count):
    """Generate clusters and chains of fingerprints by flipping up to five bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(
            rng.choice([range(64), range(26, 38), range(8)]), rng.randint(0, 5)
        )
        fingerprints.append(
            rng.choice(fingerprints[-12:]) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return rng.sample(fingerprints, count)


def test_simhash_components_match_all_pairs_comparison(spark, corpus, corpus_texts):
    fingerprints = [reference_fingerprint(text) for text in corpus_texts]
    components = reference_components(
        len(fingerprints), find_pairs_within_distance(fingerprints, 3)
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", components[n]) for n in range(len(fingerprints))
    ]
    assert collect_sorted_tuples(simhash_components(spark, corpus)) == expected


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "One\x0bTWO",
        "a b c d",
        "É é\xa0x\x1fy",
        "x " * 70_000 + generate_text(1),
    ]
    fingerprints = collect_by_id(
        add_simhash_fingerprints(create_text_df(spark, texts)), "fingerprint"
    )
    assert [value % 2**64 for value in fingerprints] == [
        reference_fingerprint(text) for text in texts
    ]
    assert fingerprints[:3] == [0, 0, 0]


@pytest.mark.parametrize(
    ("distance", "block_size", "broadcast_rows"),
    [(3, 4, 10**6), (4, 512, -1), (0, 512, 10**6)],
)
def test_grouping_matches_reference_with_skewed_segments_or_broadcast_disabled(
    spark, monkeypatch, distance, block_size, broadcast_rows
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    fingerprints = generate_clustered_fingerprints(distance, 400)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = frame(
        spark, enumerate(signed_fingerprints), "doc_id long, fingerprint long"
    )
    expected = reference_components(
        len(fingerprints), find_pairs_within_distance(fingerprints, distance)
    )
    assert 1 < len(set(expected)) < len(fingerprints)
    assert (
        collect_by_id(
            group_fingerprints(fingerprints_df, distance, block_size), "component_id"
        )
        == expected
    )


@pytest.mark.parametrize(("distance", "dense_size"), [(3, 0), (3, 3), (5, 1)])
def test_grouping_matches_reference_with_dense_segments(spark, distance, dense_size):
    fingerprints = generate_clustered_fingerprints(distance + dense_size, 400)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = frame(
        spark, enumerate(signed_fingerprints), "doc_id long, fingerprint long"
    )
    components_df = group_fingerprints(
        fingerprints_df, distance, block_size=4, dense_size=dense_size
    )
    expected = reference_components(
        len(fingerprints), find_pairs_within_distance(fingerprints, distance)
    )
    assert collect_by_id(components_df, "component_id") == expected


def test_dense_segment_avoids_all_pairs_comparison(spark, monkeypatch):
    num_docs = 10_000
    original_compare = simhash._compare
    comparison_counts = []

    def compare_spy(members, segments, pairs, **kwargs):
        comparison_counts.append(
            pairs.selectExpr("sum(one_size * other_size)").first()[0]
        )
        return original_compare(members, segments, pairs, **kwargs)

    monkeypatch.setattr(simhash, "_compare", compare_spy)
    fingerprints = np.random.default_rng(1).integers(0, 2**32, num_docs) + (7 << 32)
    fingerprints_df = frame(
        spark, enumerate(fingerprints.tolist()), "doc_id long, fingerprint long"
    )
    edges = [
        (src, dst)
        for src, fingerprint in enumerate(fingerprints)
        for dst in np.flatnonzero(
            np.bitwise_count(fingerprints[:src] ^ fingerprint) <= 3
        )
    ]
    assert collect_by_id(
        group_fingerprints(fingerprints_df), "component_id"
    ) == reference_components(num_docs, edges)
    assert edges and sum(comparison_counts) < num_docs**2 / 500


def test_connected_components_handles_long_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((400, leaf) for leaf in range(100, 400)),
        (401, 401),
        (None, 402),
    ]
    with workspace(spark, "test") as scratch:
        roots = dict(
            collect_sorted_tuples(
                connected_components(frame(spark, edges * 2, "a long, b long"), scratch)
            )
        )
    assert roots == {node: 0 if node < 100 else 100 for node in range(401)}


def test_spanning_edges_preserve_components_with_one_edge_per_node():
    src, dst = np.random.default_rng(1).integers(0, 300, (2, 280))
    nodes, roots = compute_spanning_edges(src, dst)
    assert len(set(nodes)) == len(nodes)
    assert reference_components(300, zip(nodes, roots)) == reference_components(
        300, zip(src, dst)
    )


def test_deduplication_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    long_text = generate_text(1, 3000)
    duplicate_text = generate_text(2)
    unique_text = generate_text(3)
    null_id_text = generate_text(4)
    retained_rows = [
        (1, long_text, "aa"),
        (2, duplicate_text, "aa"),
        (6, "", None),
        (None, null_id_text, "aa"),
        (9, unique_text, "aa"),
    ]
    dropped_rows = [
        (5, long_text + " more", "aa"),
        (2, duplicate_text, "aa"),
        (2, long_text, "aa"),
        (7, None, None),
        (None, null_id_text, "aa"),
        (None, duplicate_text.upper(), "aa"),
    ]
    result_df = drop_near_duplicates(documents(spark, dropped_rows + retained_rows))
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        documents(spark, retained_rows)
    )
