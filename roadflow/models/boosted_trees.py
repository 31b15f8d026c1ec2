"""Train gradient-boosted trees for all binary targets jointly, using at most one byte per feature value.

The algorithm matches MLlib's (Friedman, 2002). With labels of -1 and 1, the first tree is fitted to
the labels and each later tree to the negative gradient of the log loss, by least squares. Each pass
over the data adds one level to every target's tree. Only the smaller sibling's histogram is
computed; the other is derived by subtracting it from the parent's. Sums are integers, so the trees
do not depend on row order or partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from roadflow.functions.levels import LEVELS
from roadflow.models.blocks import ArrayBlocks, Block
from roadflow.models.row_sets import pack_bits, union_mask, find_set_indices
from roadflow.models.trees import merged

_QUESTIONS = len(LEVELS) - 1

# Each 64-bit histogram cell packs a fixed-point residual sum (in multiples of _UNIT) into its high
# bits and a row count into its low bits.
_UNIT = 2.0**-22
_COUNT_BITS = 18

# Number of rounds that are reapplied to the margins in a single step to keep the lineage short.
_LINEAGE_ROUNDS = 17

# Rows with a bin above ``cut`` go to the right child, ``left + 1``. Leaves have ``left == 0``.
_NODE = np.dtype(
    [("left", "i4"), ("feature", "i4"), ("cut", "u1"), ("rows", "i8"), ("mean", "f8")]
)

# The round's tree weight and one tree per binary target.
BoostingRound = tuple[float, list[np.ndarray]]


@dataclass(frozen=True)
class BoostingSettings:
    rounds: int
    step: float
    max_depth: int
    min_rows: int
    row_share: float
    tried_features: int
    seed: int


class FeatureLayout(NamedTuple):
    """Bundles features with few bins into one byte so that they share a single histogram.

    A block's ``codes`` array has one row per bundle. A feature's bin is ``bins[feature, code]``,
    where ``code`` comes from bundle ``lines[feature]``. The feature contributes ``factors[feature]``
    times its bin to that code.
    """

    lines: np.ndarray
    factors: np.ndarray
    bins: np.ndarray


def build_layout(edges: np.ndarray) -> FeatureLayout:
    bin_counts = np.isfinite(edges).sum(axis=1) + 1
    num_codes = edges.shape[1] + 1
    bundles = np.zeros_like(bin_counts)
    strides = np.ones_like(bin_counts)
    used_codes = np.ones_like(bin_counts)
    for feature in np.argsort(-bin_counts, kind="stable"):
        bundle = bundles[feature] = np.argmax(
            used_codes * bin_counts[feature] <= num_codes
        )
        strides[feature] = used_codes[bundle]
        used_codes[bundle] *= bin_counts[feature]
    bins = np.arange(num_codes) // strides[:, None] % bin_counts[:, None]
    return FeatureLayout(bundles, strides.astype(np.uint8), bins.astype(np.uint8))


def joined(blocks: Iterator[Block], layout: FeatureLayout) -> Iterator[Block]:
    """Merge blocks, bundle their ``bins`` into ``codes`` and truncate their ``keys`` to 32 bits."""
    for block in merged(blocks):
        codes = np.zeros((layout.lines.max() + 1, len(block["labels"])), np.uint8)
        for bundle, stride, bins in zip(
            layout.lines, layout.factors, block["bins"].T, strict=True
        ):
            codes[bundle] += bins * stride
        yield {
            "codes": codes,
            "labels": block["labels"],
            "keys": block["keys"].astype(np.uint32),
        }


def _is_above(
    codes: np.ndarray, layout: FeatureLayout, feature: int, cut: int
) -> np.ndarray:
    """Return a mask of the rows with a bin above ``cut``. Byte arithmetic is faster than a lookup."""
    bundle_codes = codes[layout.lines[feature]]
    stride = int(layout.factors[feature])
    period = stride * (int(layout.bins[feature].max()) + 1)
    if 2 * period <= layout.bins.shape[1]:
        bundle_codes = bundle_codes - bundle_codes // period * period
    return bundle_codes >= stride * (cut + 1)


def _rows_at_nodes(
    nodes: np.ndarray,
    wanted: Sequence[int],
    codes: np.ndarray,
    layout: FeatureLayout,
    sample_mask: np.ndarray,
) -> np.ndarray:
    """Return a bitset of the block's sampled rows that reach each node in ``wanted``."""
    splits = [
        (node_id, *node[:3]) for node_id, node in enumerate(nodes.tolist()) if node[0]
    ]
    path_nodes = set(wanted)
    bitsets = {0: pack_bits(sample_mask)}
    for node_id, left, _, _ in reversed(splits):
        if left in path_nodes or left + 1 in path_nodes:
            path_nodes.add(node_id)
    for node_id, left, feature, cut in splits:
        if node_id in path_nodes:
            bitsets[left + 1] = bitsets[node_id] & pack_bits(
                _is_above(codes, layout, feature, cut)
            )
            bitsets[left] = bitsets.pop(node_id) ^ bitsets[left + 1]
    return np.stack([bitsets[node_id] for node_id in wanted])


def _update_margins(
    block: Block, rounds: Sequence[BoostingRound], layout: FeatureLayout
) -> Block:
    """Return the block with the weighted predictions of ``rounds`` added to its ``margins``."""
    all_rows = np.ones(len(block["labels"]), bool)
    margins = np.zeros((_QUESTIONS, len(all_rows)), np.float32) + block.get(
        "margins", 0
    )
    for weight, trees in rounds:
        for target_margins, nodes in zip(margins, trees, strict=True):
            leaves = np.flatnonzero(nodes["left"] == 0).tolist()
            bitsets = _rows_at_nodes(nodes, leaves, block["codes"], layout, all_rows)
            leaf_values = (weight * nodes["mean"][leaves]).astype(np.float32)
            target_margins += leaf_values.take(
                find_set_indices(bitsets, len(target_margins)), mode="wrap"
            )
    return block | {"margins": margins}


def _added(block: Block, target_idx: int, rows: np.ndarray | slice) -> np.ndarray:
    """Return each row's histogram increment: its fixed-point residual packed with a count of 1."""
    residuals = np.float32(2) * (block["labels"][rows] > target_idx) - 1
    if "margins" in block:
        residuals *= 4 / (
            1 + np.exp(2 * residuals * block["margins"][target_idx][rows])
        )
    return (np.rint(residuals / _UNIT).astype(np.int64) << _COUNT_BITS) + 1


def _accumulate_histogram(
    codes: np.ndarray,
    places: np.ndarray,
    increments: np.ndarray,
    num_nodes: int,
    width: int,
) -> np.ndarray:
    """Sum ``increments`` by bundle, node and code. ``places`` holds each row's node index.

    When there are more rows than code pairs across all nodes, bundles are accumulated two at a time
    in a joint histogram, whose marginals are the two per-bundle histograms.
    """
    cells = np.zeros((len(codes), num_nodes, width), np.int64)
    num_pairs = num_nodes * width * width
    paired_end = len(codes) // 2 * 2 if num_pairs < len(increments) else 0
    offsets = places.astype(np.min_scalar_type(num_pairs)) * width
    for bundle in range(0, paired_end, 2):
        joint_histogram = np.zeros((num_nodes, width, width), np.int64)
        joint_idx = (offsets + codes[bundle]) * width + codes[bundle + 1]
        np.add.at(joint_histogram.ravel(), joint_idx.astype(np.intp), increments)
        cells[bundle], cells[bundle + 1] = joint_histogram.sum(
            axis=2
        ), joint_histogram.sum(axis=1)
    for bundle_cells, bundle_codes in zip(
        cells[paired_end:], codes[paired_end:], strict=True
    ):
        np.add.at(
            bundle_cells.ravel(), (offsets + bundle_codes).astype(np.intp), increments
        )
    return cells


def _compute_histograms(
    blocks: Iterator[Block],
    asked: Sequence[tuple[np.ndarray, list[int]]],
    layout: FeatureLayout,
    row_share: float,
    factor: np.uint32,
) -> np.ndarray:
    """Return row counts and residual sums by bundle, node and code for each tree's requested nodes."""
    totals, width = 0, layout.bins.shape[1]
    for block in blocks:
        histograms = []
        codes = block["codes"]
        num_rows = len(block["labels"])
        sample_mask = block["keys"] * factor < int(row_share * 2**32)
        for target_idx, (nodes, node_ids) in enumerate(asked):
            if not node_ids:
                continue
            bitsets = _rows_at_nodes(nodes, node_ids, codes, layout, sample_mask)
            node_indices = find_set_indices(bitsets, num_rows)
            if len(nodes) == 1:
                # The root holds most rows, so adding 0 for the rest is faster than filtering.
                inputs = (
                    codes,
                    node_indices,
                    _added(block, target_idx, slice(None)) * sample_mask,
                )
            else:
                rows = np.flatnonzero(union_mask(bitsets, num_rows).view(bool))
                selected_codes = codes.take(rows, axis=1, mode="wrap")
                inputs = (
                    selected_codes,
                    node_indices.take(rows),
                    _added(block, target_idx, rows),
                )
            histograms.append(_accumulate_histogram(*inputs, len(node_ids), width))
        cells = np.concatenate(histograms, axis=1)
        totals += np.stack([cells & ((1 << _COUNT_BITS) - 1), cells >> _COUNT_BITS])
    return totals


def _iter_node_histograms(
    histograms: np.ndarray, layout: FeatureLayout
) -> Iterator[np.ndarray]:
    """Yield each node's row counts and residual sums by feature and bin."""
    num_features, width = layout.bins.shape
    cell_idx = (
        np.arange(2 * num_features).reshape(2, -1, 1) * width + layout.bins
    ).ravel()
    for node_histogram in np.moveaxis(histograms, 2, 0):
        sums = np.zeros(len(cell_idx), np.int64)
        np.add.at(sums, cell_idx, node_histogram[:, layout.lines].ravel())
        yield sums.reshape(2, num_features, width)


def _make_leaf(rows: int, residual_sum: int) -> tuple:
    return 0, 0, 0, rows, residual_sum * _UNIT / max(rows, 1)


class _GrowingTree:
    """A tree built level by level. ``wanted`` lists the nodes that need histograms in the next pass."""

    def __init__(self, settings: BoostingSettings, rng: np.random.Generator) -> None:
        self._settings = settings
        self._random = rng
        self._depth = 0
        self._nodes = [_make_leaf(0, 0)]
        self._siblings = {}
        self.wanted = [0]

    @property
    def nodes(self) -> np.ndarray:
        return np.array(self._nodes, _NODE)

    def add_level(self, histograms: Iterator[np.ndarray]) -> None:
        level = {node_id: next(histograms) for node_id in self.wanted}
        if 0 in level:
            self._nodes[0] = _make_leaf(*level[0][:, 0].sum(axis=1))
        level |= {
            sibling_id: parent - level[node_id]
            for node_id, (sibling_id, parent) in self._siblings.items()
        }
        self._siblings = {}
        if self._depth < self._settings.max_depth:
            for node_id in sorted(level):
                self._split(node_id, level[node_id])
        self._depth += 1
        self.wanted = (
            list(self._siblings) if self._depth < self._settings.max_depth else []
        )

    def _split(self, node_id: int, histogram: np.ndarray) -> None:
        """Apply the split that reduces the squared error most, if any has a positive gain."""
        shuffled_features = self._random.permutation(histogram.shape[1])
        candidates = np.sort(shuffled_features[: self._settings.tried_features])
        left = histogram[:, candidates].cumsum(axis=2)
        right = left[:, :, -1:] - left
        mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
            right[0], 1
        )
        has_min_rows = np.minimum(left[0], right[0]) >= self._settings.min_rows
        gains = mean_diff**2 * left[0] * right[0] * has_min_rows
        best_idx, cut = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_idx, cut] > 0:
            left_id = len(self._nodes)
            child_stats = (left[:, best_idx, cut], right[:, best_idx, cut])
            self._nodes[node_id] = (
                left_id,
                candidates[best_idx],
                cut,
                *self._nodes[node_id][3:],
            )
            self._nodes += [_make_leaf(*stats) for stats in child_stats]
            smaller_child = int(child_stats[1][0] < child_stats[0][0])
            self._siblings[left_id + smaller_child] = (
                left_id + 1 - smaller_child,
                histogram,
            )


def boost(
    blocks: ArrayBlocks, layout: FeatureLayout, settings: BoostingSettings
) -> list[BoostingRound]:
    """Run all boosting rounds on blocks prepared by :func:`joined` with the same ``layout``."""
    rounds = []
    for round_idx in range(max(settings.rounds, 1)):
        if rounds:
            collapse_lineage = round_idx % _LINEAGE_ROUNDS == 0
            rounds_to_apply = (
                rounds[-_LINEAGE_ROUNDS:] if collapse_lineage else rounds[-1:]
            )
            blocks.update(
                partial(_update_margins, rounds=rounds_to_apply, layout=layout),
                collapse_lineage,
            )
        rng = np.random.default_rng([settings.seed, round_idx])
        hash_factor = rng.integers(2**32, dtype=np.uint32) | 1
        histogram_fn = partial(
            _compute_histograms,
            layout=layout,
            row_share=settings.row_share,
            factor=hash_factor,
        )
        trees = [_GrowingTree(settings, rng) for _ in range(_QUESTIONS)]
        while any(tree.wanted for tree in trees):
            histograms = blocks.sum(
                partial(
                    histogram_fn, asked=[(tree.nodes, tree.wanted) for tree in trees]
                )
            )
            node_histograms = _iter_node_histograms(histograms, layout)
            for tree in trees:
                tree.add_level(node_histograms)
        rounds.append(
            (settings.step if round_idx else 1.0, [tree.nodes for tree in trees])
        )
    return rounds
