"""Gradient-boosted trees for one symbol's bars, fitted inside a Spark task.

Spark ML runs a cluster-wide pass for every tree level, which does not scale to thousands of
per-symbol models. These functions fit the same kind of model on a single group of rows. Each tree
is stored as an array-backed full binary tree: node ``n`` has children ``2n + 1`` and ``2n + 2``,
and a node that does not split has an infinite threshold, which sends every row left.
"""

import numpy as np
import pyarrow as pa


def fit_group(
    rows: pa.Table, trees: int, depth: int, bins: int, step: float
) -> pa.Table:
    """Fit a model on one symbol's rows and return it as a single-row table."""
    rows = rows.sort_by("date")
    inputs = _to_feature_matrix(rows)
    residual = rows["close"].to_numpy().astype(np.float64)
    edges = np.array([_compute_bin_edges(column, bins) for column in inputs.T])
    codes = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, inputs.T)])
    cumsum_matrix = np.triu(np.ones((bins, bins)))
    split_inputs, thresholds, leaves = [], [], []
    for tree_idx in range(trees):
        split_feature, split_bin, leaf_idx = _grow_tree(
            codes, residual, depth, cumsum_matrix
        )
        counts = np.bincount(leaf_idx, minlength=2**depth)
        means = np.bincount(leaf_idx, residual, minlength=2**depth) / np.maximum(
            counts, 1
        )
        # As in Spark ML, the first tree has full weight and later trees take a step along the
        # gradient of the squared loss, which is twice the residual.
        leaf_values = means * (2 * step if tree_idx else 1)
        residual -= leaf_values[leaf_idx]
        split_inputs.append(split_feature.astype(np.int32))
        thresholds.append(edges[split_feature, split_bin])
        leaves.append(leaf_values)
    return pa.table(
        {
            "symbol": rows["symbol"][:1],
            "train_rows": [rows.num_rows],
            "split_inputs": [split_inputs],
            "thresholds": [thresholds],
            "leaves": [leaves],
        }
    )


def score_group(model: pa.Table, rows: pa.Table) -> pa.Table:
    """Score one symbol's rows with its model; the result is empty if either is missing."""
    prediction, train_rows = np.zeros(0), 0
    if model.num_rows and rows.num_rows:
        fields = [
            model[name][0].values for name in ("split_inputs", "thresholds", "leaves")
        ]
        arrays = [
            field.flatten().to_numpy().reshape(len(field), -1) for field in fields
        ]
        prediction = _predict(_to_feature_matrix(rows), *arrays)
        train_rows = model["train_rows"][0].as_py()
    return (
        rows.slice(0, len(prediction))
        .drop_columns("features")
        .append_column("prediction", pa.array(prediction))
        .append_column("train_rows", pa.repeat(train_rows, len(prediction)))
    )


def _to_feature_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(rows.num_rows, -1)
    )


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute upper edges of quantile bins at midpoints between values, padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= bins:
        cut_indices = np.searchsorted(
            np.cumsum(counts), np.arange(1, bins) * len(values) / bins
        )
        midpoints = midpoints[np.unique(np.minimum(cut_indices, len(midpoints) - 1))]
    return np.append(midpoints, np.full(bins - len(midpoints), np.inf))


def _grow_tree(
    codes: np.ndarray, target: np.ndarray, depth: int, cumsum_matrix: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level; return each node's split feature and bin, and each row's leaf.

    ``cumsum_matrix`` is the upper triangular matrix that converts bin counts to cumulative counts.
    """
    (num_rows, width), bins = codes.shape, len(cumsum_matrix)
    cells = codes + np.arange(width) * bins
    weights = np.repeat(target, width)
    offsets = np.arange(num_rows) * width
    node = np.zeros(num_rows, dtype=np.intp)
    tree_splits = np.full(2**depth - 1, bins - 1)
    for num_nodes in (2**level for level in range(depth)):
        # Compute the left child's row count and target sum per non-empty node, feature and bin.
        active_nodes = np.bincount(node).nonzero()[0]
        idx = (
            cells + (active_nodes.searchsorted(node) * (width * bins))[:, None]
        ).ravel()
        num_cells = len(active_nodes) * width * bins
        num_left = (
            np.bincount(idx, None, num_cells).astype(float).reshape(-1, bins)
            @ cumsum_matrix
        )
        gain = np.bincount(idx, weights, num_cells).reshape(-1, bins).cumsum(1)
        count = num_left[:, -1].repeat(bins)
        expected = gain[:, -1].repeat(bins)
        num_left, gain = num_left.ravel(), gain.ravel()
        # In place: (left_sum * count - total * num_left)**2 / max(num_left * (count - num_left), 1)
        expected *= num_left
        gain *= count
        gain -= expected
        gain *= gain
        count -= num_left
        count *= num_left
        gain /= np.maximum(count, 1, out=count)
        gain = gain.reshape(len(active_nodes), -1)
        best_idx = gain.argmax(axis=1)
        level_splits = tree_splits[num_nodes - 1 : 2 * num_nodes - 1]
        level_splits[active_nodes] = np.where(
            (best_idx > 0) | (gain[:, 0] > 0), best_idx, bins - 1
        )
        split_feature, split_bin = np.divmod(level_splits, bins)
        node = 2 * node + (
            codes.take(offsets + split_feature.take(node)) > split_bin.take(node)
        )
    return *np.divmod(tree_splits, bins), node


def _predict(
    inputs: np.ndarray,
    split_inputs: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    num_trees, num_internal_nodes = split_inputs.shape
    tree = np.arange(num_trees)
    row = np.arange(len(inputs))[:, None]
    node = np.zeros((len(inputs), num_trees), dtype=np.intp)
    for _ in range(num_internal_nodes.bit_length()):
        node = (
            2 * node
            + 1
            + (inputs[row, split_inputs[tree, node]] > thresholds[tree, node])
        )
    return leaves[tree, node - num_internal_nodes].sum(axis=1)
