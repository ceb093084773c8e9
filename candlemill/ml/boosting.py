"""Gradient-boosted tree training for large datasets that produces a standard Spark ML model.

``GBTRegressor`` caches several objects per row and scans them once per tree level. Once they spill
to disk, every pass has to deserialize them. This implementation caches each row as one byte per
feature plus its residual, in blocks distributed across the executors. Splits are computed from all
rows, and only histograms and the sample for the bin edges are collected to the driver.

Bin edges, splits and step sizes follow ``GBTRegressor``, so both produce the same trees, up to
rounding and tie-breaking between equally good splits.
"""

import json
import math
import time
from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from candlemill.ml import block_boosting
from candlemill.ml.block_boosting import Level
from candlemill.ml.inputs import input_array
from candlemill.schemas import BAR_KEY
from candlemill.sources import folders
from candlemill.sources.scratch import get_shared_folder, workspace

# Pickle by value so that executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(block_boosting)

# A bin index must fit in a byte, even if a larger-than-expected sample yields a few extra bins,
# and the histograms of a full level must fit in a task result.
BIN_COUNTS = range(2, 241)
DEPTHS = range(1, 11)

_NO_SPLIT = 255
_SAMPLE_ROWS = 10_000
# Starting a Python task takes about as long as a pass over two million rows.
_ROWS_PER_TASK_RANGE = range(100_000, 10_000_000)
_TREES_PER_CHECKPOINT = 25
_MAX_FLAT_REDUCE_TASKS = 64
_GAIN_TIE_FACTOR = 1 - 1e-12
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


class BinnedRows(NamedTuple):
    """Packed training blocks and each feature's upper bin edges, excluding the last bin."""

    blocks: RDD
    edges: list[np.ndarray]


class _Tree(NamedTuple):
    """A tree's splits by level, with the row count and residual sum of each leaf."""

    levels: list[Level]
    sizes: np.ndarray
    sums: np.ndarray


def bin_rows(
    rows: DataFrame,
    columns: Sequence[str],
    layout: DataFrame,
    count: int,
    bins: int,
    seed: int,
) -> BinnedRows:
    """Bin ``count`` complete rows. ``columns`` lists the features followed by the label.

    ``layout`` holds the same rows in a deterministic order. Only its keys are read, for sampling.
    """
    fraction = min(max(min(bins, count) ** 2, _SAMPLE_ROWS) / count, 1.0)
    join_key = struct(*BAR_KEY)
    keys_df = _sample_rows(layout.select(join_key.alias("_key")), fraction, seed)
    sampled_df = rows.join(broadcast(keys_df), join_key == F.col("_key"), "left_semi")
    sample = sampled_df.select(
        *[F.col(name).cast("double") for name in columns[:-1]]
    ).toArrow()
    edges = [
        _compute_bin_edges(col.to_numpy(), fraction * count, bins)
        for col in sample.columns
    ]

    num_tasks = _get_num_tasks(count, rows.sparkSession.sparkContext.defaultParallelism)
    pack = partial(block_boosting.pack, edges)
    # A single array column transfers to Python faster than one column per feature.
    packed_df = rows.select(input_array(columns)).mapInArrow(
        pack, "codes binary, labels binary"
    )
    return BinnedRows(packed_df.repartition(num_tasks).rdd, edges)


def fit(
    spark: SparkSession, binned: BinnedRows, regressor: GBTRegressor
) -> tuple[GBTRegressionModel, tuple[float, ...]]:
    """Fit boosted trees with squared loss, using the regressor's iterations, depth and step size.

    Returns the model and its training mean squared error after each iteration.
    """
    get_shared_folder(spark)
    hist_shape = len(binned.edges), max(map(len, binned.edges)) + 1
    blocks = binned.blocks.map(block_boosting.unpack)
    cached_rdds = []
    trees = []
    try:
        for tree_idx in range(regressor.getMaxIter()):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if tree_idx and tree_idx % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            root_hists = _compute_histograms(blocks, [], np.array([0]), *hist_shape)
            if tree_idx:
                cached_rdds.pop(0).unpersist()
            trees.append(
                tree := _grow_tree(blocks, root_hists, regressor.getMaxDepth())
            )
            scale, weight = _get_residual_scale_and_tree_weight(tree_idx, regressor)
            leaf_values = tree.sums / np.maximum(tree.sizes, 1) * scale * weight
            blocks = blocks.map(
                partial(block_boosting.subtract_tree, tree.levels, leaf_values)
            )
        squares = _tree_sum(blocks.map(block_boosting.squared_residuals))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    losses = squares[1:].sum(axis=1) / trees[0].sizes.sum()
    return _to_spark_model(spark, trees, squares, binned.edges, regressor), tuple(
        losses.tolist()
    )


def _get_num_tasks(rows: int, cores: int) -> int:
    """Return the task count for the fewest full waves needed; small datasets leave cores idle."""
    waves = math.ceil(rows / (cores * _ROWS_PER_TASK_RANGE.stop))
    return min(cores * waves, math.ceil(rows / _ROWS_PER_TASK_RANGE.start))


def _get_residual_scale_and_tree_weight(
    tree_idx: int, regressor: GBTRegressor
) -> tuple[float, float]:
    """Give the first tree full weight; later trees step along the gradient (twice the residual)."""
    return (2.0, regressor.getStepSize()) if tree_idx else (1.0, 1.0)


def _sample_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as Spark ML does for this seed, which ``DataFrame.sample`` would not."""
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def _compute_bin_edges(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Compute midpoint bin edges, padding the nonzero values with zeros to ``expected_size``."""
    nonzero = sample[sample != 0]
    values, counts = np.unique(nonzero, return_counts=True)
    if (num_zeros := expected_size - len(nonzero)) > 1e-9:
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, num_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    edges, target_count = [], expected_size / bins
    for midpoint, (count_before, count_after) in zip(
        midpoints, pairwise(counts.cumsum().tolist())
    ):
        if abs(count_before - target_count) < abs(count_after - target_count):
            edges.append(midpoint)
            target_count += expected_size / bins
    return np.array(edges)


def _tree_sum(parts: RDD) -> np.ndarray:
    return parts.treeReduce(
        add, depth=1 if parts.getNumPartitions() <= _MAX_FLAT_REDUCE_TASKS else 2
    )


def _compute_histograms(
    blocks: RDD, levels: Sequence[Level], nodes: np.ndarray, width: int, bins: int
) -> np.ndarray:
    build_histograms = partial(block_boosting.histograms, levels, nodes, width, bins)
    return _tree_sum(blocks.mapPartitions(build_histograms))


def _grow_tree(blocks: RDD, totals: np.ndarray, depth: int) -> _Tree:
    """Grow a tree from its root histograms, with one pass over the data per additional level.

    Uses histogram subtraction: only the smaller sibling is aggregated, and the larger one is
    derived by subtracting it from the parent.
    """
    level, child_stats = _find_best_splits(totals)
    levels = [level]
    while len(levels) < depth:
        child_counts = child_stats[0].reshape(-1, 2)
        smaller_nodes = 2 * np.arange(len(child_counts)) + child_counts.argmin(axis=1)
        smaller_hists = _compute_histograms(
            blocks, levels, smaller_nodes, *totals.shape[2:]
        )
        totals = np.repeat(totals - smaller_hists, 2, axis=1)
        totals[:, smaller_nodes] = smaller_hists
        totals[1][totals[0] == 0] = 0
        level, child_stats = _find_best_splits(totals)
        levels = [*levels, level]
    return _Tree(levels, *child_stats)


def _find_best_splits(totals: np.ndarray) -> tuple[Level, np.ndarray]:
    """Return each node's best split (first on ties) and its children's counts and residual sums."""
    _, num_nodes, _, bins = totals.shape
    left = totals.cumsum(axis=3)
    right = left[..., -1:] - left
    gain = _compute_split_gain(left, right).reshape(num_nodes, -1)
    best_gain = gain.max(axis=1)
    best_idx = (gain >= best_gain[:, None] * _GAIN_TIE_FACTOR).argmax(axis=1)
    split_feature, split_bin = np.divmod(
        np.where(best_gain > 0, best_idx, bins - 1), bins
    )
    stats = [
        side[:, np.arange(num_nodes), split_feature, split_bin]
        for side in (left, right)
    ]
    level = split_feature, np.where(best_gain > 0, split_bin, _NO_SPLIT).astype(
        np.uint8
    )
    return level, np.stack(stats, axis=2).reshape(2, -1)


def _compute_split_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a split's variance reduction from the row count and residual sum of each side."""
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    return mean_diff**2 * left[0] * right[0] / np.maximum(left[0] + right[0], 1) ** 2


def _serialize_nodes(
    levels: Sequence[Level], leaves: np.ndarray, edges: Sequence[np.ndarray]
) -> list[list]:
    """Build Spark ML node rows in preorder. ``leaves`` holds counts, sums and sums of squares."""
    rows = []

    def visit(depth: int, node: int, leaf_stats: np.ndarray) -> int:
        count, total, squares = impurity_stats = leaf_stats.sum(axis=1).tolist()
        variance = max(squares / count - (total / count) ** 2, 0.0)
        rows.append(
            row := [len(rows), total / count, variance, impurity_stats, int(count)]
        )
        if depth == len(levels) or levels[depth][1][node] == _NO_SPLIT:
            row += [-1.0, -1, -1, (-1, [], -1)]
        else:
            split_feature, split_bin = (int(arr[node]) for arr in levels[depth])
            halves = np.hsplit(leaf_stats, 2)
            row.append(
                float(_compute_split_gain(*(half.sum(axis=1) for half in halves)))
            )
            row += [
                visit(depth + 1, 2 * node + side, half)
                for side, half in enumerate(halves)
            ]
            row.append((split_feature, [float(edges[split_feature][split_bin])], -1))
        return row[0]

    visit(0, 0, leaves)
    return rows


def _to_spark_model(
    spark: SparkSession,
    trees: Sequence[_Tree],
    squares: np.ndarray,
    edges: Sequence[np.ndarray],
    regressor: GBTRegressor,
) -> GBTRegressionModel:
    """Write the trees in Spark ML's persistence format and load them back as a model."""

    def build_metadata(name: str, uid: str, params: dict, **extra: int) -> str:
        header = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": uid,
        }
        settings = {"paramMap": params, "defaultParamMap": {}, **extra}
        return json.dumps(
            {"class": f"org.apache.spark.ml.regression.{name}", **header, **settings}
        )

    params = {param.name: value for param, value in regressor.extractParamMap().items()}
    tree_params = {name: params[name] for name in ("impurity", "maxDepth", "maxBins")}
    node_rows, tree_rows = [], []
    for i, tree in enumerate(trees):
        scale, weight = _get_residual_scale_and_tree_weight(i, regressor)
        leaf_stats = np.array([tree.sizes, tree.sums * scale, squares[i] * scale**2])
        node_rows += [
            (i, node) for node in _serialize_nodes(tree.levels, leaf_stats, edges)
        ]
        uid = f"{regressor.uid}_{i}"
        tree_rows.append(
            (i, build_metadata("DecisionTreeRegressionModel", uid, tree_params), weight)
        )
    tables = {
        "data": spark.createDataFrame(node_rows, _NODE_SCHEMA),
        "treesMetadata": spark.createDataFrame(
            tree_rows, "treeID int, metadata string, weights double"
        ),
    }
    metadata = build_metadata(
        "GBTRegressionModel",
        regressor.uid,
        params,
        numFeatures=len(edges),
        numTrees=len(trees),
    )
    with workspace(spark, "trees") as scratch:
        for name, table in tables.items():
            table.write.parquet(folders.join(scratch.path, name))
        folders.write_text(
            spark, folders.join(scratch.path, "metadata", "part-00000"), metadata
        )
        return GBTRegressionModel.load(scratch.path)
