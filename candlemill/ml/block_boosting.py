"""Executor-side code for ``boosting``: pack rows into blocks, build histograms, update residuals.

A tree is a list of levels, each holding its nodes' split features and split bins (the last bin
that goes left). Node ``n`` of a level has children ``2n`` and ``2n + 1`` in the next level.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

# Bin indices per feature, residuals, and each fitted tree's sum of squared residuals per leaf.
Block = tuple[np.ndarray, np.ndarray, list[np.ndarray]]
Level = tuple[np.ndarray, np.ndarray]

_BATCHES_PER_BLOCK = 4
_MAX_PAIRED_CELLS = 2**16
_MAX_COMPARED_NODES = 64


def pack(
    edges: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin the features and pack rows into binary blocks: one byte per feature, eight per label."""
    for chunk in batched(batches, _BATCHES_PER_BLOCK):
        values = np.concatenate(
            [batch.column(0).flatten().to_numpy() for batch in chunk]
        )
        *inputs, labels = values.reshape(-1, len(edges) + 1).T
        codes = np.stack(
            [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(edges, inputs, strict=True)
            ]
        )
        yield pa.RecordBatch.from_pydict(
            {"codes": [codes.tobytes()], "labels": [labels.tobytes()]}
        )


def unpack(row: Sequence[bytes]) -> Block:
    """Deserialize a packed row into a block, using the labels as the initial residuals."""
    labels = np.frombuffer(row[1], np.float64)
    return np.frombuffer(row[0], np.uint8).reshape(-1, len(labels)), labels, []


def histograms(
    levels: Sequence[Level],
    nodes: np.ndarray,
    width: int,
    bins: int,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield row counts and residual sums per feature and bin for ``nodes`` of the next level.

    The scatter-add dominates the cost, so each one updates four totals: a complex cell holds both
    the count and the sum, and features are paired into a joint histogram while it stays small.
    """
    groups = list(
        batched(range(width), 2 if len(nodes) * bins**2 <= _MAX_PAIRED_CELLS else 1)
    )
    group_hists = [
        np.zeros(len(nodes) * bins ** len(group), complex) for group in groups
    ]
    node_positions = np.full(2 ** len(levels), -1, np.int32)
    node_positions[nodes] = np.arange(len(nodes))
    for codes, residual, _ in blocks:
        position = np.int32(0)
        if levels:
            node = _descend(codes, levels)
            row_indices = np.flatnonzero(
                np.isin(node, nodes.astype(node.dtype), kind="sort")
            )
            codes, residual, node = (
                arr.take(row_indices, -1) for arr in (codes, residual, node)
            )
            position = node_positions.take(node)
        increments = np.ones(len(residual), complex)
        increments.imag = residual
        for group, hist in zip(groups, group_hists):
            cell_idx = position
            for feature_idx in group:
                cell_idx = cell_idx * bins + codes[feature_idx]
            np.add.at(hist, cell_idx.astype(np.intp), increments)
    marginals = [
        hist.reshape(len(nodes), bins, -1).sum(axis=axis)
        for group, hist in zip(groups, group_hists)
        for axis in (2, 1)[: len(group)]
    ]
    totals = np.stack(marginals, axis=1)
    yield np.array([totals.real, totals.imag])


def subtract_tree(levels: Sequence[Level], values: np.ndarray, block: Block) -> Block:
    """Record each leaf's sum of squared residuals, then subtract its value from those residuals."""
    codes, residual, squares = block
    leaf = _descend(codes, levels).astype(np.intp)
    squares = [*squares, np.bincount(leaf, residual**2, len(values))]
    return codes, residual - values.take(leaf), squares


def squared_residuals(block: Block) -> np.ndarray:
    """Return squared residual sums by tree and leaf, plus a row that sums to the final error."""
    _, residual, squares = block
    final_squares = np.zeros_like(squares[-1])
    final_squares[0] = np.square(residual).sum()
    return np.array([*squares, final_squares])


def _descend(codes: np.ndarray, levels: Sequence[Level]) -> np.ndarray:
    """Route each row to its node. With few nodes, column comparisons beat per-row split lookups."""
    node = np.zeros(codes.shape[1], np.min_scalar_type(2 ** len(levels) - 1))
    for split_feature, split_bin in levels:
        if len(split_feature) <= _MAX_COMPARED_NODES:
            is_right = np.zeros(len(node), bool)
            for node_idx, (feature_idx, last_bin) in enumerate(
                zip(split_feature, split_bin)
            ):
                is_right |= (node == node_idx) & (codes[feature_idx] > last_bin)
        else:
            is_right = codes[
                split_feature.take(node), np.arange(len(node))
            ] > split_bin.take(node)
        node += node
        node += is_right
    return node
