"""Batch scoring for tree ensembles, one tree at a time.

MLlib evaluates all trees for one row before moving to the next, so in a large ensemble nearly every
node is a cache miss. Here a batch of rows traverses one tree together, which keeps the tree in the
CPU cache. Trees share most of their splits, so each distinct split is evaluated once per batch.
The probabilities match those of the MLlib model.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer

from roadflow.models.blocks import to_matrix
from roadflow.models.row_sets import TreeTop, pack_bits, encode_paths, build_tree_top

_SCORING_BATCH_SIZE = 10_000


class FlatTree(NamedTuple):
    """Per-node arrays, root first. ``children`` are (right, left); a leaf points to itself twice.

    ``splits`` holds the whole ensemble's thresholds by feature; ``question`` indexes into them.
    """

    question: np.ndarray
    children: np.ndarray
    scores: np.ndarray
    depth: int
    top: TreeTop
    splits: dict[int, np.ndarray]


def _depth(children: np.ndarray) -> int:
    depth, level_nodes = 0, np.zeros(1, np.intp)
    while len(
        level_nodes := children[
            level_nodes[children[level_nodes, 0] != level_nodes]
        ].ravel()
    ):
        depth += 1
    return depth


def _distinct_splits(
    features: np.ndarray, thresholds: np.ndarray
) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Return each feature's distinct thresholds and each node's index into their concatenation."""
    splits = {}
    split_indices = np.zeros_like(features)
    offset = 0
    for feature in np.unique(features).tolist():
        node_idx = np.flatnonzero(features == feature)
        splits[feature] = np.unique(thresholds[node_idx])
        split_indices[node_idx] = offset + np.searchsorted(
            splits[feature], thresholds[node_idx]
        )
        offset += len(splits[feature])
    return splits, split_indices


def class_probabilities(nodes: pa.Table) -> np.ndarray:
    """Return the class distribution of each node's training rows, used as the forest's scores."""
    class_counts = to_matrix(nodes["nodeData"].combine_chunks().field("impurityStats"))
    totals = class_counts.sum(axis=1, keepdims=True)
    return class_counts / np.where(totals > 0, totals, 1)


def flatten(nodes: pa.Table, scores: np.ndarray) -> list[FlatTree]:
    """Convert an MLlib node table to flat trees, or return ``[]`` if any split is categorical."""
    data = nodes["nodeData"].combine_chunks()
    split = data.field("split")
    node_ids = data.field("id").to_numpy()
    if (split.field("numCategories").to_numpy() >= 0).any():
        return []
    tree_ids = nodes["treeID"].to_numpy()
    is_split = data.field("leftChild").to_numpy() >= 0
    features = split.field("featureIndex").to_numpy().clip(min=0).astype(np.intp)
    thresholds = np.zeros(len(node_ids))
    thresholds[is_split] = split.field("leftCategoriesOrThreshold").flatten().to_numpy()
    child_ids = [
        np.where(is_split, data.field(side), node_ids)
        for side in ("rightChild", "leftChild")
    ]
    children = np.column_stack(child_ids).astype(np.intp)
    order = np.lexsort([node_ids, tree_ids])
    (splits, split_indices), trees = _distinct_splits(features, thresholds), []
    for idx in np.split(order, np.flatnonzero(node_ids[order] == 0)[1:]):
        arrays = split_indices[idx], children[idx], np.asfortranarray(scores[idx])
        depth = _depth(children[idx])
        trees.append(
            FlatTree(
                *arrays,
                depth,
                build_tree_top(split_indices[idx], children[idx], depth),
                splits,
            )
        )
    return trees


def cache_flat_trees(ensemble: Transformer, nodes: pa.Table) -> None:
    """Cache :func:`flat_trees` on a boosted ensemble, using weighted predictions as scores."""
    weights = np.array(ensemble.treeWeights)[nodes["treeID"].to_numpy()]
    predictions = nodes["nodeData"].combine_chunks().field("prediction").to_numpy()
    ensemble.flat_trees = flatten(nodes, (weights * predictions)[:, None])


def flat_trees(ensemble: Transformer) -> list[FlatTree]:
    """Return an ensemble's cached :func:`flatten` output, or an empty list for any other model."""
    return getattr(ensemble, "flat_trees", [])


def sum_leaf_scores(trees: Sequence[FlatTree], values: np.ndarray) -> np.ndarray:
    """Sum the leaf scores across all trees for each row of ``values``."""
    totals = np.empty((len(values), trees[0].scores.shape[1]))
    for start in range(0, len(values), _SCORING_BATCH_SIZE):
        batch, splits = (
            values[start : start + _SCORING_BATCH_SIZE],
            trees[0].splits.items(),
        )
        split_bitsets = np.vstack(
            [
                pack_bits(batch[:, i].copy() <= thresholds[:, None])
                for i, thresholds in splits
            ]
        )
        # Each group of eight rows takes one byte per split, and a group's bytes are contiguous.
        packed = split_bitsets.view(np.uint8).T.ravel()
        rows = np.arange(len(batch))
        offsets = rows // 8 * len(split_bitsets)
        bit_masks = (128 >> rows % 8).astype(np.uint8)
        batch_totals = np.zeros((totals.shape[1], len(batch)))
        for split_indices, children, scores, depth, top, _ in trees:
            node = top.arrivals.take(
                encode_paths(top, split_bitsets, len(batch)), mode="wrap"
            )
            for _ in range(depth - len(top.questions)):
                split_bytes = packed.take(
                    split_indices.take(node, mode="wrap") + offsets, mode="wrap"
                )
                node = children.take(
                    node + node + (split_bytes & bit_masks > 0), mode="wrap"
                )
            batch_totals += scores.T.take(node, axis=1, mode="wrap")
        totals[start : start + _SCORING_BATCH_SIZE] = batch_totals.T
    return totals


def forest_chances(trees: Sequence[FlatTree], values: np.ndarray) -> np.ndarray:
    votes = sum_leaf_scores(trees, values)
    return votes / votes.sum(axis=1, keepdims=True)
