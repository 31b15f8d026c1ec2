"""Row bitsets for applying a tree split to many rows in one operation.

The cost grows with the number of nodes per level, so per-row traversal is faster at deeper levels.
"""

from typing import NamedTuple

import numpy as np

_TOP_LEVELS = 8


class TreeTop(NamedTuple):
    """The top levels of a tree.

    ``questions`` holds the split indices of each level, and ``arrivals`` maps each path from
    :func:`encode_paths` to the node it reaches.
    """

    questions: list[np.ndarray]
    arrivals: np.ndarray


def pack_bits(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean mask into 64-bit words."""
    packed = np.packbits(mask, axis=-1)
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def union_mask(bitsets: np.ndarray, num_rows: int) -> np.ndarray:
    """Return a 0/1 mask of the rows contained in any of the bitsets."""
    return np.unpackbits(np.bitwise_or.reduce(bitsets).view(np.uint8), count=num_rows)


def find_set_indices(bitsets: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the index of the bitset containing each row, or 0 if none. Sets must be disjoint."""
    indices = np.zeros(num_rows, np.min_scalar_type(len(bitsets)))
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        indices += indices
        indices += union_mask(
            bitsets[np.arange(len(bitsets)) >> bit & 1 == 1], num_rows
        )
    return indices


def build_tree_top(
    split_indices: np.ndarray, children: np.ndarray, depth: int
) -> TreeTop:
    """Build a tree's top levels. ``children`` are (false, true) pairs; a leaf is its own child."""
    splits_by_level = []
    level_nodes = np.zeros(1, np.intp)
    for _ in range(min(depth, _TOP_LEVELS)):
        splits_by_level.append(split_indices[level_nodes])
        level_nodes = children[level_nodes].T.ravel()
    return TreeTop(splits_by_level, level_nodes)


def encode_paths(top: TreeTop, split_bitsets: np.ndarray, num_rows: int) -> np.ndarray:
    """Encode each row's path as one bit per level, given the rows that satisfy each split."""
    node_bitsets = np.empty((len(top.arrivals), split_bitsets.shape[1]), np.uint64)
    node_bitsets[0], paths = ~np.uint64(0), np.zeros(num_rows, np.uint8)
    for splits in top.questions:
        right = node_bitsets[: len(splits)]
        left = node_bitsets[len(splits) : 2 * len(splits)]
        split_bitsets.take(splits, axis=0, out=left, mode="wrap")
        left &= right
        right ^= left
        paths += union_mask(left, num_rows) * len(splits)
    return paths
