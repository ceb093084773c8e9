"""Near-duplicate detection using SimHash with deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, at least one
segment differs in at most one bit. The two values of that segment then share a variant: the value
with one bit replaced by a wildcard. An equi-join on variants therefore finds every candidate, and
segments are twice as long, and far more selective, than exact segment matching would allow.

Exact duplicates are never compared pairwise. Identical fingerprints collapse into one node, and
variants are generated from distinct segment values, so a join key has one row on each side.
Fingerprints that share a segment value are verified in blocks of bounded size, and each task emits
only a spanning set of its edges.

A very large near-duplicate cluster makes some segment values dense. To avoid an all-pairs
comparison of their fingerprints, the bits outside the segment are split into subsegments and joined
on variants in the same way. A segment value combined with a subsegment value is a cell. Only
fingerprints that are close at both levels are verified.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from candlemill.llm.arrays import (
    to_byte_strings,
    chunks,
    expand_segment_indices,
    offsets,
)
from candlemill.llm.columns import as_text, private_name, with_computed_columns
from candlemill.llm.components import connected_components, compute_spanning_edges
from candlemill.llm.lookups import broadcast_if_small, join_lookup
from candlemill.sources.scratch import ScratchWorkspace, materialize_parquet, workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 512
DENSE_SEGMENT_THRESHOLD = 8192

_BITS = 64
# A subsegment key stores its value in the low 16 bits and its index in the next 5 bits.
_PART_BITS, _PART_KEY_BITS = 16, 21
_HASH_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
_PAIRS_PER_BATCH = 1 << 20


def add_simhash_fingerprints(
    docs: DataFrame,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    output: str = "fingerprint",
) -> DataFrame:
    """Add a long column with the 64-bit SimHash of each document's full text.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, so a tie gives 0. Text shorter than ``shingle_words`` is
    treated as a single shingle. Null text and text with no words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def fingerprint_batch(texts: pa.Array) -> tuple[list[int]]:
        return (
            [
                _compute_fingerprint(text_bytes, shingle_words)
                for text_bytes in to_byte_strings(texts)
            ],
        )

    return with_computed_columns(
        docs, [as_text(text)], f"{output} long", lambda: fingerprint_batch
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``. The
    component id is the minimum id in the connected component. Texts with no words are connected to
    each other. A row with a null id forms edges like any other but never supplies the component id.
    """
    texts = docs.select(col(id).alias("doc_id"), as_text(text).alias("text"))
    fingerprints = add_simhash_fingerprints(texts, "text", shingle_words).drop("text")
    return group_fingerprints(
        materialize_parquet(fingerprints, "fingerprints"), max_distance
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
    dense_size: int = DENSE_SEGMENT_THRESHOLD,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    A segment value is dense if more than ``dense_size`` distinct fingerprints share it. Neither
    ``dense_size`` nor ``block_size`` affects the result.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be between 0 and {_BITS - 1}")
    with workspace(fingerprints.sparkSession, "simhash") as work:
        aggregations = F.min("doc_id").alias("least_id"), (count("*") > 1).alias(
            "has_copies"
        )
        nodes = work.table(fingerprints.groupBy("fingerprint").agg(*aggregations))
        edges = _build_edges(nodes, max_distance, block_size, dense_size, work)
        roots = connected_components(edges, work).toDF("fingerprint", "root")
        # Most documents are singleton components and need no entry in the lookup table.
        duplicate_nodes = work.table(
            nodes.join(roots, "fingerprint", "left")
            .where(col("has_copies") | isnotnull("root"))
            .withColumn("root", coalesce("root", "fingerprint"))
        )
        node_count = duplicate_nodes.count()
        component_ids = duplicate_nodes.groupBy("root").agg(
            F.min("least_id").alias("component_id")
        )
        labelled_nodes = join_lookup(
            duplicate_nodes, component_ids, node_count, "root", spread="fingerprint"
        )
        components = materialize_parquet(
            labelled_nodes.select("fingerprint", "component_id"), "components"
        )
    groups = join_lookup(
        fingerprints, components, node_count, "fingerprint", spread="doc_id"
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return groups.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_near_duplicate_groups`` group, unchanged.

    Ties on id are broken by text in ascending order. Rows with a null id are dropped if their group
    has a non-null id; otherwise one row per fingerprint is kept.
    """
    groups = find_near_duplicate_groups(docs, id, text, shingle_words, max_distance)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max(is_canonical).alias("leads")
    )
    duplicate_ids = materialize_parquet(
        id_stats.where((col("rows") > 1) | ~col("leads")), "copies"
    )
    duplicate_count, ambiguous_count = duplicate_ids.agg(
        count("*"), count_if("leads")
    ).first()

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        join_key = private_name("id")
        keys = broadcast_if_small(
            ids.select(col("doc_id").alias(join_key)), duplicate_count
        )
        return docs.join(keys, col(id).eqNullSafe(col(join_key)), how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    if not ambiguous_count:
        return unique_docs
    candidates = filter_by_ids(duplicate_ids.where("leads"), "left_semi")
    return unique_docs.union(
        _resolve_duplicate_ids(
            candidates, groups.where(is_canonical), id, text, shingle_words
        )
    )


def _resolve_duplicate_ids(
    candidates: DataFrame,
    canonical_keys: DataFrame,
    id: str,
    text: str,
    shingle_words: int,
) -> DataFrame:
    """Deduplicate rows that share an id, using fingerprints to identify the canonical rows."""
    row_hash_col, canonical_id_col, canonical_hash_col, rank_col = map(
        private_name, ("own", "leader", "fingerprint", "rank")
    )
    canonical_keys = (
        canonical_keys.select("doc_id", "fingerprint")
        .distinct()
        .toDF(canonical_id_col, canonical_hash_col)
    )
    canonical_docs = add_simhash_fingerprints(
        candidates, text, shingle_words, row_hash_col
    ).join(
        canonical_keys,
        col(id).eqNullSafe(col(canonical_id_col))
        & (col(row_hash_col) == col(canonical_hash_col)),
        "semi",
    )
    window = Window.partitionBy(id, when(isnull(id), col(row_hash_col)))
    ranked = canonical_docs.withColumn(rank_col, to_json(struct("*")))
    ranked = ranked.withColumn(
        rank_col, row_number().over(window.orderBy(text, rank_col))
    )
    return ranked.where(col(rank_col) == 1).drop(row_hash_col, rank_col)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while hashes := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > len(words) - shingle_size + 1)
    return int.from_bytes(majority_bits.tobytes(), "big", signed=True)


def _segment_bit_ranges(max_distance: int, width: int = _BITS) -> list[range]:
    """Return each segment's bit range, using at least two segments so values fit in 32 bits."""
    segment_count = max(max_distance // 2 + 1, 2)
    return [
        range(*bounds)
        for bounds in pairwise(
            width * i // segment_count for i in range(segment_count + 1)
        )
    ]


def _extract_bits(value: Column, bits: range) -> Column:
    return shiftrightunsigned(value, bits.start).bitwiseAND((1 << len(bits)) - 1)


def _segment_keys(fingerprint: Column, max_distance: int) -> list[Column]:
    """Return one key per segment: its index in the high 32 bits and its value in the low 32."""
    segments = enumerate(_segment_bit_ranges(max_distance))
    return [
        _extract_bits(fingerprint, bits) + (index << 32) for index, bits in segments
    ]


def _cell_keys(fingerprint: Column, segment: Column, max_distance: int) -> Column:
    """Return an array of cell keys, each combining the segment key with one subsegment key."""

    def build_subsegment_keys(bits: range) -> Column:
        high_bits = shiftrightunsigned(fingerprint, bits.stop)
        rotated = high_bits.bitwiseOR(shiftleft(fingerprint, _BITS - bits.stop))
        subsegments = enumerate(_segment_bit_ranges(max_distance, _BITS - len(bits)))
        return array(
            *[
                _extract_bits(rotated, bit_range) + (index << _PART_BITS)
                for index, bit_range in subsegments
            ]
        )

    keys = array(*map(build_subsegment_keys, _segment_bit_ranges(max_distance)))[
        shiftright(segment, 32)
    ]
    return transform(keys, lambda key: shiftleft(segment, _PART_KEY_BITS) + key)


def _explode_bit_masks(width: int) -> Column:
    return explode(array(*[lit(1 << bit).cast("long") for bit in range(width)]))


def _count_segment_members(members: DataFrame) -> DataFrame:
    return members.groupBy("segment").agg(count("*").alias("size"))


def _build_edges(
    nodes: DataFrame,
    max_distance: int,
    block_size: int,
    dense_size: int,
    work: ScratchWorkspace,
) -> DataFrame:
    """Build edges that span the connected components of the near-duplicate graph."""
    compare = partial(
        _compare, max_distance=max_distance, block_size=block_size, work=work
    )
    keys = array(*_segment_keys(col("fingerprint"), max_distance))
    members = nodes.select("fingerprint", explode(keys).alias("segment"))
    segments = work.table(_count_segment_members(members))
    pairs = _find_close_segment_pairs(segments, max_distance)
    edges = compare(
        members, segments, pairs.where(least("one_size", "other_size") <= dense_size)
    )

    dense_segments = segments.where(col("size") > dense_size)
    if not (dense_count := dense_segments.count()):
        return edges
    members = join_lookup(
        members, dense_segments, dense_count, "segment", spread="fingerprint"
    ).dropna(subset="size")
    keys = _cell_keys(col("fingerprint"), col("segment"), max_distance)
    members = work.table(members.select("fingerprint", explode(keys).alias("segment")))
    cells = work.table(_count_segment_members(members))
    pairs = _find_close_cell_pairs(
        cells, _find_close_segment_pairs(dense_segments, max_distance)
    )
    return edges.union(compare(members, cells, pairs))


def _compare(
    members: DataFrame,
    segments: DataFrame,
    pairs: DataFrame,
    max_distance: int,
    block_size: int,
    work: ScratchWorkspace,
) -> DataFrame:
    """Return spanning edges between near-duplicates in each pair of segment values or cells.

    Each value's fingerprints are collected into blocks of about ``block_size``. The block number
    salts the join key, which spreads the work for a skewed value across many tasks.
    """

    def count_blocks(size_col: str) -> Column:
        return ceil(coalesce(size_col, lit(1)) / block_size)

    def explode_block_ids(size_col: str) -> Column:
        return explode(sequence(lit(0), count_blocks(size_col) - 1))

    skewed_segments = segments.where(col("size") > block_size)
    members = join_lookup(
        members,
        skewed_segments,
        skewed_segments.count(),
        "segment",
        spread="fingerprint",
    )
    block_id = pmod(xxhash64("fingerprint"), count_blocks("size")).alias("block")
    block_members = members.groupBy("segment", block_id).agg(
        collect_list("fingerprint").alias("members")
    )
    blocks = work.table(block_members)

    keys_differ = col("one") != col("other")
    pairs = (
        pairs.where(keys_differ | (col("one_size") > 1))
        .withColumn("one_block", explode_block_ids("one_size"))
        .join(blocks.toDF("one", "one_block", "ones"), ["one", "one_block"])
        .withColumn("other_block", explode_block_ids("other_size"))
        .where(keys_differ | (col("one_block") <= col("other_block")))
        .join(blocks.toDF("other", "other_block", "others"), ["other", "other_block"])
    )
    verify = partial(_verify_candidate_pairs, max_distance)
    # A retried task may emit different spanning edges. A shuffle could mix output from two attempts
    # and lose a connection, whereas a materialized table holds the output of exactly one.
    return work.table(
        pairs.select("ones", "others").mapInArrow(verify, "one long, other long")
    )


def _find_close_segment_pairs(segments: DataFrame, max_distance: int) -> DataFrame:
    """Return the unique pairs of segment values that differ in at most one bit, with sizes."""
    width = max(map(len, _segment_bit_ranges(max_distance)))
    variants = segments.withColumn("wildcard", _explode_bit_masks(width))
    masked_bit = col("segment").bitwiseAND(col("wildcard"))
    signature = [(col("segment") - masked_bit).alias("rest"), "wildcard"]
    unset_variants = variants.where(masked_bit == 0).select(
        *signature, col("size").alias("one_size")
    )
    set_variants = variants.where(masked_bit != 0).select(
        *signature, col("size").alias("other_size")
    )
    # Force a sort-merge join: the optimizer ignores rows added by explode and may broadcast a side.
    matched = unset_variants.join(set_variants.hint("merge"), ["rest", "wildcard"])
    pair_columns = col("rest").alias("one"), (col("rest") + col("wildcard")).alias(
        "other"
    )
    self_pairs = segments.select("segment", "segment", "size", "size")
    return matched.select(*pair_columns, "one_size", "other_size").union(self_pairs)


def _find_close_cell_pairs(cells: DataFrame, close_segments: DataFrame) -> DataFrame:
    """Return unique cell pairs from close segments whose subsegments differ in at most one bit."""

    def alias_cells(side: str) -> DataFrame:
        segment = shiftright("segment", _PART_KEY_BITS)
        return cells.select(segment, "segment", "size").toDF(
            f"{side}_in", side, f"{side}_size"
        )

    def extract_subsegment(side: str) -> Column:
        return _extract_bits(col(side), range(_PART_KEY_BITS))

    def explode_variants(df: DataFrame, side: str) -> DataFrame:
        df = df.withColumn("wildcard", _explode_bit_masks(_PART_BITS))
        return df.withColumn(
            "rest", extract_subsegment(side).bitwiseOR(col("wildcard"))
        )

    segment_pairs = close_segments.select("one", "other").toDF("one_in", "other_in")
    left_variants = explode_variants(
        alias_cells("one").join(segment_pairs, "one_in"), "one"
    )
    right_variants = explode_variants(alias_cells("other"), "other").hint("merge")
    # Equal subsegments match on every variant, so keep only the first to avoid duplicate pairs.
    is_first_match = (extract_subsegment("one") != extract_subsegment("other")) | (
        col("wildcard") == 1
    )
    return (
        left_variants.join(right_variants, ["other_in", "rest", "wildcard"])
        .where(is_first_match & (col("one") <= col("other")))
        .select("one", "other", "one_size", "other_size")
    )


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the full fingerprints in each block pair and yield spanning edges for the matches."""
    for batch in batches:
        left_values, right_values = (
            column.flatten().to_numpy() for column in batch.columns
        )
        left_sizes, right_sizes = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        left_offsets = offsets(left_sizes)
        right_offsets = offsets(right_sizes)
        pair_counts = left_sizes.astype(np.int64) * right_sizes
        for chunk in chunks(pair_counts, _PAIRS_PER_BATCH):
            row_idx, pair_idx = expand_segment_indices(pair_counts[chunk])
            row_idx += chunk.start
            left_idx, right_idx = np.divmod(pair_idx, right_sizes[row_idx])
            left = left_values[left_offsets[row_idx] + left_idx]
            right = right_values[right_offsets[row_idx] + right_idx]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(compute_spanning_edges(left[is_match], right[is_match])),
                ["one", "other"],
            )
