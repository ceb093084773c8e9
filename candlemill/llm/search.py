"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Each dimension has a list of the candidates, sorted by descending component magnitude. The lists
are scanned in chunks. The scanned entries give a partial score, and the magnitude at each list's
current position bounds the remainder, so every score has a lower and an upper bound. A query stops
once no candidate outside its top k has an upper bound that reaches the k-th best lower bound. Only
then are the exact scores of the top k computed.

Queries and candidates are hashed into blocks of bounded size. Each pair of blocks is searched
independently and emits only k rows per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from candlemill.llm.arrays import expand_segment_indices
from candlemill.sources.scratch import materialize_parquet

SCALE = 256
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 8192

_MAX_BLOCK_COMPONENTS = 1 << 20
_MAX_TASKS = 1 << 16
_QUERIES_PER_BATCH = 32
# Fraction of each list that is still unread at each check of the stopping condition.
_UNREAD_SHARES = (1 / 2, 1 / 4, 1 / 8, 1 / 16, 1 / 32, 0)


def quantize(vector: Column, scale: int = SCALE) -> Column:
    """Convert each component x to the integer ``floor(scale * x)`` so that scores are exact.

    Returns null if the vector is null, if a component is null or not finite, or if the norm is so
    large (over 3e9 after scaling) that a score could overflow 64 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < 9e18, transform(scaled, lambda x: floor(x)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id: str = "vec_id",
    vector: str = "embedding",
    scale: int = SCALE,
    exclude_self: bool = True,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the inner product after ``quantize``, with ties broken by the smaller id. With
    ``exclude_self``, a query skips the candidate with the same id. Ids must be integers. Rows with
    a null id or an invalid vector are dropped, and rows are deduplicated by id, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_query_blocks = _assign_blocks(queries, id, vector, scale, query_block)
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, id, vector, scale, candidate_block
    )

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_blocks(query_table, candidate_table, k + exclude_self)

    block_keys = ["query_block", "candidate_block"]
    query_df = queries.withColumnRenamed("block", block_keys[0]).withColumn(
        block_keys[1], explode_block_ids(num_candidate_blocks)
    )
    candidate_df = candidates.withColumnRenamed("block", block_keys[1]).withColumn(
        block_keys[0], explode_block_ids(num_query_blocks)
    )
    # Block pairs are small but compute-heavy, so Spark must not coalesce partitions by size.
    num_partitions = min(num_query_blocks * num_candidate_blocks, _MAX_TASKS)
    query_df, candidate_df = (
        df.repartition(num_partitions, *block_keys) for df in (query_df, candidate_df)
    )
    matches = (
        query_df.groupBy(*block_keys)
        .cogroup(candidate_df.groupBy(*block_keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    if exclude_self:
        matches = matches.where(col("query_id") != col("vec_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _assign_blocks(
    df: DataFrame, id: str, vector: str, scale: int, rows_per_block: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a ``block`` column, and the number of blocks."""
    quantized = quantize(col(vector).cast("array<double>"), scale)
    valid_df = df.select(
        col(id).cast("long").alias("id"), quantized.alias("vector")
    ).dropna()
    vectors = materialize_parquet(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )
    count, max_dim = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    num_blocks = math.ceil(
        max(count / rows_per_block, count * (max_dim or 0) / _MAX_BLOCK_COMPONENTS, 1)
    )
    return (
        vectors.withColumn("block", pmod(F.hash("id", lit(1)), lit(num_blocks))),
        num_blocks,
    )


@dataclass(frozen=True)
class _DepthState:
    """Scanned values and bounds on unread values at one scan depth, by dimension and candidate."""

    read: np.ndarray
    limit: np.ndarray


class SortedLists:
    """Per-dimension sorted lists for one candidate block. All queries share a single scan."""

    def __init__(self, candidates: np.ndarray):
        self._components = np.ascontiguousarray(candidates.T)
        self._reader = self._read()
        self._depths: list[_DepthState] = []

    def winners(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return paired query and candidate row indices for each query's top k.

        Scores are scaled and offset by row index to make them unique, so ties go to the earlier row.
        """
        num_candidates = self._components.shape[1]
        k, matches = min(k, num_candidates), []
        active_queries = np.arange(len(queries))
        active_candidates = np.arange(num_candidates)
        for state in self._walk():
            weights = queries[active_queries] * num_candidates
            partial_scores = (
                weights @ state.read[:, active_candidates] - active_candidates
            )
            error_bound = np.abs(weights) @ state.limit[:, active_candidates]
            threshold = np.partition(partial_scores - error_bound, -k, axis=1)[
                :, -k, None
            ]
            is_viable = partial_scores + error_bound >= threshold
            is_resolved = is_viable.sum(axis=1) == k
            query_idx, candidate_idx = np.nonzero(is_viable[is_resolved])
            matches.append(
                (
                    active_queries[is_resolved][query_idx],
                    active_candidates[candidate_idx],
                )
            )
            active_queries = active_queries[~is_resolved]
            active_candidates = active_candidates[is_viable[~is_resolved].any(axis=0)]
            if not len(active_queries):
                break
        query_idx, candidate_idx = np.concatenate(matches, axis=1)
        return query_idx, candidate_idx

    @property
    def stretches_read(self) -> int:
        """Maximum number of chunks scanned for any query so far."""
        return len(self._depths)

    def _walk(self) -> Iterator[_DepthState]:
        for step in range(len(_UNREAD_SHARES)):
            if step == len(self._depths):
                self._depths.append(next(self._reader))
            yield self._depths[step]

    def _read(self) -> Iterator[_DepthState]:
        order = np.argsort(-np.abs(self._components), axis=1)
        values = np.take_along_axis(self._components, order, axis=1)
        scanned_values = np.zeros_like(values)
        is_unread = np.ones(values.shape, bool)
        start, num_candidates = 0, values.shape[1]
        for unread_fraction in _UNREAD_SHARES:
            stop = num_candidates - int(num_candidates * unread_fraction)
            np.put_along_axis(
                scanned_values, order[:, start:stop], values[:, start:stop], axis=1
            )
            np.put_along_axis(is_unread, order[:, start:stop], False, axis=1)
            yield _DepthState(
                scanned_values.copy(), is_unread * np.abs(values[:, stop - 1, None])
            )
            start = stop


def _search_blocks(
    query_table: pa.Table, candidate_table: pa.Table, k: int
) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not (len(query_table) and len(candidate_table)):
        return pa.table([np.empty(0, np.int64)] * len(column_names), column_names)
    candidate_table = candidate_table.sort_by("id")
    vectors = _to_padded_matrix(
        pa.concat_arrays(
            [*query_table["vector"].chunks, *candidate_table["vector"].chunks]
        )
    )
    queries, candidates = np.split(vectors, [len(query_table)])
    # Doubles multiply fastest, and are exact as long as every sum stays below 2 ** 53.
    sum_bound = (
        2
        * int(np.abs(vectors).max(initial=0)) ** 2
        * vectors.shape[1]
        * len(candidates)
    )
    dtype = float if sum_bound < 2**52 else object
    sorted_lists = SortedLists(candidates.astype(dtype))
    matches = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries[start : start + _QUERIES_PER_BATCH]
        query_idx, candidate_idx = sorted_lists.winners(batch.astype(dtype), k)
        matches.append(
            (
                query_idx + start,
                candidate_idx,
                (batch[query_idx] * candidates[candidate_idx]).sum(axis=1),
            )
        )
    query_idx, candidate_idx, scores = np.concatenate(matches, axis=1)
    return pa.table(
        [
            query_table["id"].take(query_idx),
            candidate_table["id"].take(candidate_idx),
            scores,
        ],
        column_names,
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[expand_segment_indices(lengths)] = vectors.flatten().to_numpy()
    return matrix
