"""Tests for node assignment and histogram accumulation in boosting, against NumPy references."""

import numpy as np
import pytest

from roadflow.models import boosted_trees
from roadflow.models.row_sets import union_mask, find_set_indices


@pytest.mark.parametrize("width", [64, 256])
def test_row_sets_match_every_split_including_packed_features(width):
    rng = np.random.default_rng(0)
    sizes = np.array([width, 7, 3, 3, 2, 2, 2, 2, 2, 2, 2, 2, 2])
    layout = boosted_trees.build_layout(
        np.where(np.arange(1, width) < sizes[:, None], 0, np.inf)
    )
    bins = rng.integers(0, sizes, (1_001, len(sizes)), np.uint8)
    sample = rng.random(1_001)
    (block,) = boosted_trees.joined(
        iter([{"bins": bins, "labels": sample, "keys": sample}]), layout
    )
    nodes = np.zeros(5, boosted_trees._NODE)
    sample = sample < 0.8
    for feature, num_bins in enumerate(sizes):
        for split_bin in range(num_bins - 1):
            nodes[0], nodes[2] = (1, 1, 2, 0, 0), (3, feature, split_bin, 0, 0)
            row_sets = boosted_trees._rows_at_nodes(
                nodes, [1, 3, 4], block["codes"], layout, sample
            )
            expected = (bins[:, 1] > 2) * (1 + (bins[:, feature] > split_bin)) * sample
            assert (find_set_indices(row_sets, 1_001) == expected).all()
            assert (union_mask(row_sets, 1_001) == sample).all()


@pytest.mark.parametrize(
    "nodes, width", [(1, 4), (5, 8), (16, 64), (20, 64), (1, 256), (2, 256)]
)
def test_pairwise_histogram_accumulation_matches_reference(nodes, width):
    rng, n_rows = np.random.default_rng(0), 70_000
    codes = rng.integers(0, width, (5, n_rows), np.uint8)
    weights = rng.integers(-99, 99, n_rows)
    node_ids = rng.integers(0, nodes, n_rows, np.uint8)
    expected = np.zeros((5, nodes, width), np.int64)
    np.add.at(expected, (np.arange(5)[:, None], node_ids, codes), weights)
    assert (
        boosted_trees._accumulate_histogram(codes, node_ids, weights, nodes, width)
        == expected
    ).all()
