"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008) over one block of sets.

Each query's posting lists are split by length. Short lists are merged, skipping pages that appear
in too few of them, and long lists are only probed for the resulting candidates. Every step is
vectorised across queries to avoid running Python code per list or per pair.
"""

from collections.abc import Sequence

import numpy as np

from roadflow.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_slices,
    run_offsets,
)

# The paper's probe-to-merge cost ratio, which determines how many lists are treated as long.
_MU = 0.0085

# The merge skips whole pages of set ids and counts occurrences only in the remaining pages.
_PAGE_SIZE = 64
_ENTRIES_PER_BATCH = 1 << 18

# An entry packs a set or query id in the high bits and a posting list's rank in the low bits.
_RANK_BITS = 32
_RANK_MASK = (1 << _RANK_BITS) - 1
_WORD_BITS = 6


def _to_sparse_bitset(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode sorted entries as a bitset and return its non-zero 64-bit words as (indices, words)."""
    word_indices = entries >> _WORD_BITS
    starts = run_offsets(word_indices)[:-1]
    bits = np.uint64(1) << (entries & (1 << _WORD_BITS) - 1).astype(np.uint64)
    return word_indices[starts], np.bitwise_or.reduceat(bits, starts)


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(shingles) for shingles in sets], np.int64)
        shingles = np.concatenate([np.empty(0, np.uint64), *sets])
        order = np.argsort(shingles, kind="stable")
        bounds = run_offsets(shingles[order])
        self._shingles = shingles[order[bounds[:-1]]]
        self._lengths = np.diff(bounds)
        self._holders = row_indices(lengths_to_offsets(self._sizes))[order]
        list_ids = row_indices(bounds)
        # Rank short lists first, keeping lists of the same sets close so they share bitset words.
        self._by_rank = np.lexsort((self._holders[bounds[:-1]], self._lengths))
        self._ranks = np.argsort(self._by_rank)
        entries = np.sort(self._holders << _RANK_BITS | self._ranks[list_ids])
        self._word_numbers, self._words = _to_sparse_bitset(entries)
        # A run is the segment of a posting list that falls within one page.
        self._runs = run_offsets(list_ids * len(sets) + self._holders // _PAGE_SIZE)
        self._first_runs = np.searchsorted(self._runs, bounds)

    def search(
        self, query: np.ndarray, min_overlap: np.ndarray, wanted: np.ndarray
    ) -> np.ndarray:
        """Return ids of ``wanted`` sets sharing at least ``min_overlap`` shingles with the query."""
        return self.search_all([query], min_overlap[None], wanted[None])[1]

    def search_all(
        self, queries: Sequence[np.ndarray], min_overlap: np.ndarray, wanted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query ids and set ids of the ``wanted`` pairs that meet ``min_overlap``.

        Both ``min_overlap`` and the ``wanted`` mask have one row per query and one column per set.
        """
        sizes = np.array([len(query) for query in queries], np.int64)
        wanted = wanted & (min_overlap <= np.minimum(self._sizes, sizes[:, None]))
        active_queries = np.flatnonzero(wanted.any(axis=1))
        if not len(active_queries):
            return active_queries, active_queries
        shingles = np.concatenate([queries[i] for i in active_queries])
        list_ids = np.searchsorted(self._shingles, shingles).clip(
            max=len(self._shingles) - 1
        )
        entries = (
            np.repeat(active_queries, sizes[active_queries]) << _RANK_BITS
            | self._ranks[list_ids]
        )
        entries = np.sort(entries[self._shingles[list_ids] == shingles])
        query_ids = entries >> _RANK_BITS
        list_ids = self._by_rank[entries & _RANK_MASK]
        n_lists = np.bincount(query_ids, minlength=len(queries))
        wanted &= min_overlap <= n_lists[:, None]

        thresholds = np.where(wanted, min_overlap, n_lists[:, None] + 1).min(axis=1)
        max_lengths = np.ones(len(queries), np.int64)
        np.maximum.at(max_lengths, query_ids, self._lengths[list_ids])
        n_long = np.minimum(
            thresholds / (_MU * np.log2(max_lengths) + 1), thresholds - 1
        ).astype(int)
        is_long = np.arange(len(entries)) >= (np.cumsum(n_lists) - n_long)[query_ids]
        counts = self._merge_skip(
            query_ids[~is_long], list_ids[~is_long], thresholds - n_long, wanted
        )
        missing = min_overlap - counts
        probe_queries, candidates = np.nonzero(wanted & (missing <= n_long[:, None]))
        is_match = (
            self._probe(entries[is_long], probe_queries, candidates)
            >= missing[probe_queries, candidates]
        )
        return probe_queries[is_match], candidates[is_match]

    def _merge_skip(
        self,
        query_ids: np.ndarray,
        list_ids: np.ndarray,
        min_counts: np.ndarray,
        wanted: np.ndarray,
    ) -> np.ndarray:
        """Count each set's occurrences per query, skipping pages that appear in too few lists."""
        has_candidates = np.logical_or.reduceat(
            wanted, np.arange(0, len(self._sizes), _PAGE_SIZE), axis=1
        )
        n_runs = self._first_runs[list_ids + 1] - self._first_runs[list_ids]
        runs = concat_ranges(self._first_runs[list_ids], n_runs)
        query_ids = np.repeat(query_ids, n_runs)
        pages = (
            query_ids * has_candidates.shape[1]
            + self._holders[self._runs[runs]] // _PAGE_SIZE
        )
        lists_per_page = np.bincount(pages, minlength=has_candidates.size).reshape(
            has_candidates.shape
        )
        should_scan = (
            has_candidates & (lists_per_page >= min_counts[:, None])
        ).ravel()[pages]
        runs = runs[should_scan]
        row_offsets = query_ids[should_scan] * len(self._sizes)
        starts = self._runs[runs]
        lengths = self._runs[runs + 1] - self._runs[runs]
        counts = np.zeros(wanted.size, np.int64)
        for batch in row_slices(lengths_to_offsets(lengths), _ENTRIES_PER_BATCH):
            set_ids = self._holders[concat_ranges(starts[batch], lengths[batch])]
            np.add.at(
                counts, np.repeat(row_offsets[batch], lengths[batch]) + set_ids, 1
            )
        return counts.reshape(wanted.shape)

    def _probe(
        self, entries: np.ndarray, asked: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Count the query's lists that contain each candidate; one binary search covers 64 lists."""
        word_indices, words = _to_sparse_bitset(entries)
        shift = _RANK_BITS - _WORD_BITS
        bounds = np.searchsorted(
            word_indices, np.arange(asked.max(initial=0) + 2) << shift
        )
        starts = bounds[asked]
        lengths = np.diff(bounds)[asked]
        hits = np.zeros(len(asked), np.int64)
        for batch in row_slices(lengths_to_offsets(lengths), _ENTRIES_PER_BATCH):
            query_pos = concat_ranges(starts[batch], lengths[batch])
            deltas = (candidates[batch] - asked[batch]) << shift
            probes = word_indices[query_pos] + np.repeat(deltas, lengths[batch])
            index_pos = np.searchsorted(self._word_numbers, probes).clip(
                max=len(self._words) - 1
            )
            overlap = np.bitwise_count(self._words[index_pos] & words[query_pos])
            overlap[self._word_numbers[index_pos] != probes] = 0
            hits[batch] = np.diff(
                lengths_to_offsets(overlap.astype(np.int64))[
                    lengths_to_offsets(lengths[batch])
                ]
            )
        return hits
