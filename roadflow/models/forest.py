"""A random forest that trains on one byte per feature value, regardless of the number of trees.

MLlib stores four bytes per row and tree for the bootstrap samples, and another four to cache each
row's node ID. With 200 trees, that is 1.6 KB per row before any features are stored. Here, a row's
bootstrap weight in each tree is derived from its ``row_key`` and recomputed on every pass.

The algorithm otherwise matches MLlib's (Panda et al., 2009): features are binned, and all trees
grow by one level per pass over the data. Tasks count classes by node, feature and bin; the counts
are shuffled by tree, and the reducer selects the splits with the lowest Gini impurity. Counts are
integers, so the forest does not depend on row order or partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

from roadflow.functions.levels import LEVELS
from roadflow.models.blocks import ArrayBlocks, Block, round_to_full_waves, task_count
from roadflow.models.forest_tables import FOREST_MODEL_CLASS, LazyForestModel
from roadflow.models.row_sets import pack_bits, encode_paths, build_tree_top
from roadflow.models.saved_form import build_metadata
from roadflow.models.trees import (
    as_arrays,
    compute_bin_edges,
    binned,
    merged,
    build_node_table,
)

_CLASSES = len(LEVELS)
_BINS = 32

# Maximum histogram cells per tree in one pass, and per reduce task across all of its trees.
_TREE_COUNTS = 1 << 22
_TASK_COUNTS = 1 << 23

# Rows per batch, sized so that their bins fit in the CPU cache.
_ROWS_TOGETHER = 3_000

# Minimum rows per block for a node to justify the call overhead of a dedicated histogram.
_LARGE_NODE_ROWS = 8_000

_SETTINGS = {"numTrees", "maxDepth", "minInstancesPerNode", "seed"}

# Rows with a bin above ``cut`` go to the right child, ``left + 1``. Leaves have ``left == 0``.
_NODE = np.dtype(
    [
        ("left", "i4"),
        ("feature", "i4"),
        ("cut", "u1"),
        ("depth", "u1"),
        ("rows", "i8", _CLASSES),
    ]
)


class _TreeState(NamedTuple):
    """The state of a tree between passes.

    ``waiting`` is the queue of nodes that may still split. The next pass evaluates those at the
    front (the active nodes) on their candidate ``features``.
    """

    nodes: np.ndarray
    waiting: np.ndarray
    features: np.ndarray


class CompactForest(RandomForestClassifier):
    """Fits an MLlib forest model on ``features``, ``label`` and ``row_key``, a hash of the row ID.

    Supports ``numTrees``, ``maxDepth``, ``minInstancesPerNode`` and ``seed``. The feature subset
    strategy is always ``sqrt``.
    """

    def _fit(self, dataset: DataFrame) -> LazyForestModel:
        if (
            unsupported := {param.name for param in self.params if self.isSet(param)}
            - _SETTINGS
        ):
            raise ValueError(f"use RandomForestClassifier to set {sorted(unsupported)}")
        spark = dataset.sparkSession
        row_count = dataset.count()
        if row_count == 0:
            raise ValueError("there are no training rows")
        train_df = as_arrays(dataset)
        edges = compute_bin_edges(train_df, row_count, _BINS)
        grower = _TreeGrower(
            len(edges),
            self.getMaxDepth(),
            self.getMinInstancesPerNode(),
            self.getSeed() % 2**64,
        )
        num_tasks = round_to_full_waves(spark, task_count(spark, row_count, 40_000))
        trees = {tree_id: grower.root(tree_id) for tree_id in range(self.getNumTrees())}
        with ArrayBlocks(
            train_df, partial(binned, edges=edges), num_tasks, arrange=merged
        ) as blocks:
            while active_trees := {
                tree_id: t for tree_id, t in trees.items() if len(t.waiting)
            }:
                trees |= _grow(spark, blocks, grower, active_trees)
        settings = {name: self.getOrDefault(name) for name in _SETTINGS}
        node_tables = [
            _to_node_table(tree_id, _prune_tree(tree.nodes), edges)
            for tree_id, tree in trees.items()
        ]
        return _as_model(spark, self.uid, settings, node_tables, len(edges))


def _poisson_lookup_table() -> np.ndarray:
    """Build a lookup table from uniform 16-bit values to Poisson(1) bootstrap weights."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _weighted_gini_purity(rows: np.ndarray) -> np.ndarray:
    """Return ``row count * (1 - Gini impurity)`` from counts with classes on the first axis."""
    rows = rows.astype(np.float64)
    return (rows * rows).sum(axis=0) / np.maximum(rows.sum(axis=0), 1)


def _bins_by_feature(block: Block) -> np.ndarray:
    """Return the block's bins in columnar layout, cached for all trees in a pass."""
    if "columns" not in block:
        bins = block["bins"]
        block["columns"] = columns = np.empty(bins.shape[::-1], np.uint8)
        for start in range(0, len(bins), _ROWS_TOGETHER):
            columns[:, start : start + _ROWS_TOGETHER] = bins[
                start : start + _ROWS_TOGETHER
            ].T
    return block["columns"]


def _split_bitsets(block: Block) -> np.ndarray:
    """Return bitsets of the rows above each cut of each feature, cached for all trees in a pass."""
    if "above" not in block:
        num_rows, num_features = block["bins"].shape
        bitsets = np.zeros((num_features, _BINS, -(-num_rows // 64)), np.uint64)
        for feature_bitsets, column in zip(
            bitsets, _bins_by_feature(block), strict=True
        ):
            # Compare bins with all cuts at once, starting from the least significant bit.
            for bit in (1 << shift for shift in range(int(column.max()).bit_length())):
                has_bit = pack_bits(column & bit)
                np.bitwise_and(
                    feature_bitsets[:bit], has_bit, out=feature_bitsets[bit : 2 * bit]
                )
                feature_bitsets[:bit] |= has_bit
        block["above"] = bitsets.reshape(num_features * _BINS, -1)
    return block["above"]


def _gather_candidate_bins(
    bins: np.ndarray, row_offsets: np.ndarray, features: np.ndarray, place: np.ndarray
) -> np.ndarray:
    """Gather each row's bins for its node's candidate features, indexed by candidate and row.

    ``place`` holds each row's node slot. Bins are read in row-major order so that each row is loaded
    from memory once rather than once per feature.
    """
    candidate_bins = np.empty((len(place), features.shape[1]), np.uint8)
    for start in range(0, len(place), _ROWS_TOGETHER):
        batch = slice(start, start + _ROWS_TOGETHER)
        indices = features.take(place[batch], axis=0)
        indices += row_offsets[batch].repeat(features.shape[1]).reshape(indices.shape)
        bins.take(indices, out=candidate_bins[batch], mode="wrap")
    return candidate_bins.T


class _PairwiseHistogram:
    """Class counts for a large node, stored as one joint histogram per pair of features.

    One addition per row updates both features, whose counts are the marginals of that histogram.
    """

    def __init__(self, features: np.ndarray, num_classes: int, dtype: type) -> None:
        self._tried = len(features)
        self._pairs = np.resize(features, (math.ceil(len(features) / 2), 2)).tolist()
        self._tables = np.zeros((len(self._pairs), num_classes * _BINS * _BINS), dtype)

    def add(
        self,
        columns: np.ndarray,
        rows: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        class_offsets = labels * _BINS
        for table, (feature_a, feature_b) in zip(
            self._tables, self._pairs, strict=True
        ):
            cell_idx = (
                class_offsets + columns[feature_a].take(rows, mode="wrap")
            ) * np.uint16(_BINS)
            cell_idx += columns[feature_b].take(rows, mode="wrap")
            np.add.at(table, cell_idx, weights)

    def margins(self) -> np.ndarray:
        """Return the marginal counts by feature, class and bin."""
        tables = self._tables.reshape(len(self._pairs), -1, _BINS, _BINS)
        marginals = np.stack(
            [np.einsum(f"pcab->pc{axis}", tables) for axis in "ab"], axis=1
        )
        return marginals.reshape(2 * len(self._pairs), -1, _BINS)[: self._tried]


@dataclass(frozen=True)
class _TreeGrower:
    """Runs both phases of a pass for one tree: counting rows per task and splitting on the totals."""

    width: int
    max_depth: int
    min_rows: int
    seed: int

    classes = _CLASSES
    count_type = np.int32

    def _entries(
        self, block: Block, rows: np.ndarray, bootstrap_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the class label and histogram weight of each selected row."""
        weights = bootstrap_weights.take(rows, mode="wrap").astype(self.count_type)
        return block["labels"].take(rows, mode="wrap"), weights

    def _large_places(self, tree: _TreeState, block_rows: int) -> np.ndarray:
        """Return the slots of large active nodes, or none if they have too few rows to justify sorting."""
        sizes, (num_candidates, num_active) = (
            tree.nodes["rows"].sum(axis=1),
            tree.features.shape,
        )
        row_fractions = (
            sizes[tree.waiting[:num_active]] / sizes[0] if sizes[0] else np.ones(1)
        )
        large_slots = np.flatnonzero(row_fractions * block_rows >= _LARGE_NODE_ROWS)
        return (
            large_slots
            if row_fractions[large_slots].sum() * num_candidates >= 5
            else large_slots[:0]
        )

    def root(self, tree_id: int) -> _TreeState:
        return self._with_features(tree_id, np.zeros(1, _NODE), np.zeros(1, np.intp))

    def _with_features(
        self, tree_id: int, nodes: np.ndarray, node_queue: np.ndarray
    ) -> _TreeState:
        num_candidates = math.ceil(math.sqrt(self.width))
        num_active = min(
            len(node_queue), max(_TREE_COUNTS // (num_candidates * _CLASSES * _BINS), 1)
        )
        features = np.tile(
            np.arange(self.width, dtype=np.min_scalar_type(self.width)), (num_active, 1)
        )
        rng = np.random.default_rng([self.seed, tree_id, 1, *node_queue[:1]])
        return _TreeState(
            nodes,
            node_queue,
            rng.permuted(features, axis=1)[:, :num_candidates].T.copy(),
        )

    def count(
        self,
        tree_id: int,
        tree: _TreeState,
        blocks: list[Block],
        poisson_table: np.ndarray,
    ) -> np.ndarray:
        """Count the bootstrap sample's rows by candidate feature, class, node and bin.

        An extra trailing node slot collects the rows that reach no active node.
        """
        nodes, (num_candidates, num_active) = tree.nodes, tree.features.shape
        # Node IDs are scaled by _BINS so that adding a bin gives an index into ``transitions``.
        children = nodes["left"][:, None] + (np.arange(_BINS) > nodes["cut"][:, None])
        self_loops = np.arange(len(nodes))[:, None]
        transitions = (
            np.where(nodes["left"][:, None] > 0, children, self_loops) * _BINS
        ).ravel()
        split_features = nodes["feature"].astype(np.intp).repeat(_BINS)
        slot_by_node = np.full(len(transitions), num_active)
        slot_by_node[tree.waiting[:num_active] * _BINS] = np.arange(num_active)
        features = np.pad(tree.features.astype(np.intp), [(0, 0), (0, 1)]).T.copy()
        hash_factor = (
            np.random.default_rng([self.seed, tree_id]).integers(2**64, dtype=np.uint64)
            | 1
        )
        counts = np.zeros(
            (num_candidates, self.classes, num_active + 1, _BINS), self.count_type
        )
        large_slots = self._large_places(
            tree, max((len(block["keys"]) for block in blocks), default=0)
        )
        pair_histograms = [
            _PairwiseHistogram(subset, self.classes, self.count_type)
            for subset in features[large_slots]
        ]
        group_by_node = np.full(
            len(transitions), len(large_slots), np.min_scalar_type(len(large_slots))
        )
        group_by_node[tree.waiting[large_slots] * _BINS] = group_ids = np.arange(
            len(large_slots), dtype=group_by_node.dtype
        )
        depth = nodes["depth"][tree.waiting[num_active - 1]]
        child_pairs = transitions.reshape(-1, _BINS)[:, [0, -1]] // _BINS
        tree_top = build_tree_top(
            nodes["feature"] * np.intp(_BINS) + nodes["cut"], child_pairs, depth
        )
        node_by_path = tree_top.arrivals * _BINS
        for block in blocks:
            bootstrap_weights = poisson_table.take(
                (block["keys"] * hash_factor >> 48).view(np.intp), mode="wrap"
            )
            bins = block["bins"].ravel()
            rows = np.flatnonzero(bootstrap_weights > 0)
            paths = encode_paths(
                tree_top, _split_bitsets(block), len(bootstrap_weights)
            ).take(rows, mode="wrap")
            row_nodes = node_by_path.take(paths, mode="wrap")
            row_offsets = rows * self.width
            for _ in range(depth - len(tree_top.questions)):
                row_nodes += bins.take(
                    split_features.take(row_nodes, mode="wrap") + row_offsets,
                    mode="wrap",
                )
                row_nodes = transitions.take(row_nodes, mode="wrap")
            if pair_histograms:
                row_groups = group_by_node.take(row_nodes, mode="wrap")
                order = row_groups.argsort(kind="stable")
                group_ends = row_groups.searchsorted(group_ids, "right", sorter=order)
                *large_node_rows, rows = np.split(
                    rows.take(order, mode="wrap"), group_ends
                )
                for histogram, node_rows in zip(
                    pair_histograms, large_node_rows, strict=True
                ):
                    histogram.add(
                        _bins_by_feature(block),
                        node_rows,
                        *self._entries(block, node_rows, bootstrap_weights),
                    )
                row_nodes = row_nodes.take(order[group_ends[-1] :])
                row_offsets = rows * self.width
            slot, (labels, weights) = slot_by_node.take(row_nodes), self._entries(
                block, rows, bootstrap_weights
            )
            cell_offsets = (labels * np.intp(num_active + 1) + slot) * _BINS
            for histogram, feature_bins in zip(
                counts,
                _gather_candidate_bins(bins, row_offsets, features, slot),
                strict=True,
            ):
                np.add.at(histogram.ravel(), cell_offsets + feature_bins, weights)
        for slot, histogram in zip(large_slots, pair_histograms, strict=True):
            counts[:, :, slot] = histogram.margins()
        return counts.ravel()

    def split(self, tree_id: int, tree: _TreeState, counts: np.ndarray) -> _TreeState:
        """Return the tree with each active node's best split applied, if it reduces impurity."""
        nodes, (num_candidates, num_active) = tree.nodes.copy(), tree.features.shape
        class_counts = counts.reshape(num_candidates, _CLASSES, -1, _BINS)[
            :, :, :num_active
        ].transpose(1, 2, 0, 3)
        left = class_counts.cumsum(axis=3).reshape(_CLASSES, num_active, -1)
        totals = left[:, :, -1:]
        right = totals - left
        has_min_rows = np.minimum(left.sum(axis=0), right.sum(axis=0)) >= self.min_rows
        purity = np.where(
            has_min_rows & (self.max_depth > 0),
            _weighted_gini_purity(left) + _weighted_gini_purity(right),
            0,
        )
        nodes["rows"][tree.waiting[:num_active]] = totals[:, :, 0].T
        split_slots = np.flatnonzero(
            purity.max(axis=1) > _weighted_gini_purity(totals)[:, 0] * (1 + 1e-12)
        )
        parents = tree.waiting[split_slots]
        best_splits = purity.argmax(axis=1)[split_slots]
        nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
        nodes["feature"][parents] = tree.features[best_splits // _BINS, split_slots]
        nodes["cut"][parents] = best_splits % _BINS
        children = np.zeros(2 * len(parents), _NODE)
        children["depth"] = nodes["depth"][parents].repeat(2) + 1
        children["rows"][::2] = left[:, split_slots, best_splits].T
        children["rows"][1::2] = right[:, split_slots, best_splits].T
        is_impure = np.count_nonzero(children["rows"], axis=1) > 1
        splittable_ids = len(nodes) + np.flatnonzero(
            is_impure & (children["depth"] < self.max_depth)
        )
        node_queue = np.concatenate([tree.waiting[num_active:], splittable_ids])
        return self._with_features(
            tree_id, np.concatenate([nodes, children]), node_queue
        )


def _grow(
    spark: SparkSession,
    blocks: ArrayBlocks,
    growth: _TreeGrower,
    trees: dict[int, _TreeState],
) -> dict[int, _TreeState]:
    """Run one pass over the data and return the updated trees."""
    broadcast_trees = spark.sparkContext.broadcast(trees)

    def count_partition(
        partition_blocks: list[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        poisson_table = _poisson_lookup_table()
        for tree_id, tree in broadcast_trees.value.items():
            yield tree_id, growth.count(tree_id, tree, partition_blocks, poisson_table)

    def split_nodes(tree_id: int, counts: np.ndarray) -> _TreeState:
        return growth.split(tree_id, broadcast_trees.value[tree_id], counts)

    num_cells = sum(tree.features.size for tree in trees.values()) * _CLASSES * _BINS
    try:
        return blocks.count_by_key(
            count_partition, split_nodes, math.ceil(num_cells / _TASK_COUNTS)
        )
    finally:
        broadcast_trees.destroy()


def _prune_tree(nodes: np.ndarray) -> np.ndarray:
    """Collapse subtrees whose leaves all predict the same class, as MLlib does."""
    left = nodes["left"].copy()
    predictions = nodes["rows"].argmax(axis=1)
    for depth in reversed(range(nodes["depth"].max())):
        parents = np.flatnonzero((nodes["depth"] == depth) & (left > 0))
        left_ids = left[parents]
        right_ids = left[parents] + 1
        are_leaves = (left[left_ids] == 0) & (left[right_ids] == 0)
        left[
            parents[are_leaves & (predictions[left_ids] == predictions[right_ids])]
        ] = 0
    reachable_ids = np.sort(np.concatenate([[0], left[left > 0], left[left > 0] + 1]))
    nodes = nodes[reachable_ids]
    nodes["left"] = np.searchsorted(reachable_ids, left[reachable_ids])
    return nodes


def _to_node_table(tree_id: int, nodes: np.ndarray, edges: np.ndarray) -> pa.Table:
    """Convert a tree to MLlib's saved node format."""
    left, class_counts = nodes["left"], nodes["rows"]
    is_split = left > 0
    sizes = np.maximum(class_counts.sum(axis=1), 1)
    purity = _weighted_gini_purity(class_counts.T)
    gain = (purity[left] + purity[left + is_split] - purity) / sizes
    return build_node_table(
        tree_id,
        nodes,
        edges,
        prediction=class_counts.argmax(axis=1),
        impurity=1 - purity / sizes,
        statistics=class_counts,
        sizes=class_counts.sum(axis=1),
        gain=gain,
    )


def _as_model(
    spark: SparkSession,
    uid: str,
    settings: dict[str, int],
    nodes: list[pa.Table],
    width: int,
) -> LazyForestModel:
    """Wrap the trees in MLlib's persistence format so that they behave like any other model."""
    sizes = {"numFeatures": width, "numClasses": _CLASSES, "numTrees": len(nodes)}
    params = settings | {"impurity": "gini", "featureSubsetStrategy": "sqrt"}
    forest_metadata = build_metadata(FOREST_MODEL_CLASS, uid, params, **sizes)
    tree_metadata = build_metadata(
        "classification.DecisionTreeClassificationModel", uid, {"impurity": "gini"}
    )
    tree_ids = np.arange(len(nodes), dtype=np.int32)
    tree_columns = {
        "treeID": tree_ids,
        "metadata": [tree_metadata] * len(nodes),
        "weights": np.ones(len(nodes)),
    }
    tables = {"treesMetadata": pa.table(tree_columns), "data": pa.concat_tables(nodes)}
    return LazyForestModel(spark, forest_metadata, tables)
