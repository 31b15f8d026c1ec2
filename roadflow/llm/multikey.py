"""Multikey quicksort (Bentley and Sedgewick, 1997) for the suffixes of one bucket."""

import numpy as np

from roadflow.llm.arrays import lengths_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix lexicographically.

    Each group of rows with a common prefix is partitioned three ways around a pivot's eight-byte
    token at the current depth, and only the equal partition advances to the next token. Instead of
    recursing, each pass partitions all active groups at once.
    """
    tokens = (
        np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
        .view(">u8")
        .astype(np.uint64)
    )
    rng = np.random.default_rng(0)
    order, rows = np.empty(len(strings), np.int64), np.arange(len(strings))
    sizes = np.array([len(strings)])
    out_offsets = np.array([0])
    depths = np.array([0])
    while True:
        is_active = (sizes > 1) & (depths < tokens.shape[1])
        in_active_group = np.repeat(is_active, sizes)
        order[concat_ranges(out_offsets[~is_active], sizes[~is_active])] = rows[
            ~in_active_group
        ]
        rows = rows[in_active_group]
        if not len(rows):
            return order
        sizes = sizes[is_active]
        out_offsets = out_offsets[is_active]
        depths = depths[is_active]
        starts = lengths_to_offsets(sizes)[:-1]
        values = tokens[rows, np.repeat(depths, sizes)]
        pivots = np.repeat(values[starts + rng.integers(sizes)], sizes)
        masks = (values < pivots, values == pivots, values > pivots)
        n_less, n_equal, n_greater = (
            np.add.reduceat(mask, starts, dtype=np.int64) for mask in masks
        )
        rows = np.concatenate([rows[mask] for mask in masks])
        sizes = np.concatenate([n_less, n_equal, n_greater])
        out_offsets = np.concatenate(
            [out_offsets, out_offsets + n_less, out_offsets + n_less + n_equal]
        )
        depths = np.concatenate([depths, depths + 1, depths])


def common_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise longest common prefix length of ``left`` and ``right``, in bytes."""
    differs = left != right
    return np.where(differs.any(axis=1), differs.argmax(axis=1), left.shape[1])


class SortedStrings:
    """Sort ranks and the longest common prefix (LCP) array for the rows of a byte matrix."""

    def __init__(self, strings: np.ndarray) -> None:
        order = multikey_quicksort(strings)
        sorted_rows = strings[order]
        self._shared = np.pad(
            common_prefix(sorted_rows[1:], sorted_rows[:-1]), 1
        ).astype(np.int32)
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))

    def longest_matches(self) -> np.ndarray:
        """Return the length of the longest prefix that each row shares with any other row."""
        return np.maximum(self._shared[:-1], self._shared[1:])[self._places]

    def classes(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """Return equivalence class ids that group ``rows`` by their first ``depth`` bytes."""
        return np.cumsum(self._shared < depth)[self._places[rows]]
