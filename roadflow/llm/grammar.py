"""Re-Pair grammar compression (Larsson and Moffat, 2000) for the token ids of one shard."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from roadflow.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# A rule stores two symbols and a length, so replacing a less frequent pair would save no space.
_MIN_PAIR_COUNT = 5
# Each pass lowers the frequency threshold for replacement to this fraction of the previous one.
_BAND = 1 / 8


def symbol_dtype(n_symbols: int) -> np.dtype:
    """Return uint16 if it can represent ``n_symbols`` token ids and rules, otherwise uint32."""
    return np.dtype("<u2" if n_symbols <= 1 << 16 else "<u4")


@dataclass(frozen=True)
class Grammar:
    """Symbols below ``first_rule`` are token ids; symbol ``first_rule + i`` represents the pair
    ``rules[i]`` and fully expands to ``lengths[i]`` ids. ``sequence`` expands to the whole shard.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray, vocabulary_size: int) -> Self:
        """Replace the most frequent pairs with new symbols until none reaches the minimum count.

        If a pair is infrequent, so is any later pair spanning the same boundary, since each of its
        occurrences contains the original pair. Such boundaries are pruned permanently, and each
        pass processes only the symbols adjacent to a remaining candidate boundary.
        """
        sequence, rules = ids.astype("<u4"), np.empty((0, 2), "<u4")
        lengths, min_count = np.ones(vocabulary_size, "<u4"), len(sequence)
        symbols = sequence.copy()
        positions = np.arange(len(ids))
        keep_mask = np.ones(len(ids), bool)
        is_candidate = positions < len(ids) - 1
        while len(candidates := np.flatnonzero(is_candidate)):
            table = _PairTable(symbols, candidates)
            is_candidate = np.zeros(len(symbols), bool)
            is_candidate[table.places] = True
            min_count = max(
                min(min_count, table.counts.max(initial=0)) * _BAND, _MIN_PAIR_COUNT
            )
            starts, ranks = _drop_overlapping_pairs(*table.occurrences(min_count))
            symbols[starts], new_rules = _assign_pair_symbols(
                symbols, starts, ranks, len(lengths)
            )
            sequence[positions[starts]], keep_mask[positions[starts + 1]] = (
                symbols[starts],
                False,
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=lengths.dtype)]
            )
            is_candidate[starts] = is_candidate[starts + 1]
            is_active = is_candidate | np.roll(is_candidate, 1)
            is_active[starts + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            is_candidate = is_candidate[active]
        sequence = sequence.compress(keep_mask)
        rules, sequence = (
            array.astype(symbol_dtype(len(lengths))) for array in (rules, sequence)
        )
        return cls(vocabulary_size, rules, lengths[vocabulary_size:], sequence)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        lengths = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        distinct = np.flatnonzero(np.bincount(symbols))
        positions = np.zeros(len(lengths), np.int64)
        positions[distinct] = lengths_to_offsets(lengths[distinct])[:-1]
        ids = self._spell(distinct, lengths)[
            concat_ranges(positions[symbols], lengths[symbols])
        ]
        return ids[start - offsets[first] : stop - offsets[first]]

    def _spell(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expand symbols to token ids level by level, using ``lengths`` for the output offsets."""
        offsets = lengths_to_offsets(lengths[symbols])
        ids = np.empty(offsets[-1], np.int32)
        positions = offsets[:-1]
        while len(symbols):
            is_rule = symbols >= self.first_rule
            ids[positions[~is_rule]] = symbols[~is_rule]
            left, right = self.rules[symbols[is_rule] - self.first_rule].T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[is_rule], positions[is_rule] + lengths[left]]
            )
        return ids


class _PairTable:
    """The ``counts`` and positions (``places``) of adjacent pairs that reach the minimum count."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray) -> None:
        symbol_bits = int(symbols.max()).bit_length()
        position_bits = len(symbols).bit_length()
        pairs = symbols[starts].astype(np.int64)
        pairs <<= symbol_bits
        pairs |= symbols[1:][starts]
        if 2 * symbol_bits + position_bits >= 64:
            pairs = np.unique(pairs, return_inverse=True)[1]
        # Packing the position into the low bits and sorting directly is much faster than argsort.
        pairs <<= position_bits
        pairs |= starts
        pairs.sort()
        bounds = run_offsets(pairs >> position_bits)
        counts = np.diff(bounds)
        frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
        self.counts = counts[frequent]
        self._size = len(symbols)
        self.places = (
            pairs[concat_ranges(bounds[frequent], self.counts)]
            & (1 << position_bits) - 1
        )

    def occurrences(self, min_count: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and 1-based frequency ranks of pairs that reach ``min_count``."""
        selected = np.flatnonzero(self.counts >= min_count)
        selected = selected[np.argsort(-self.counts[selected], kind="stable")]
        pair_ranks = np.zeros(len(self.counts), np.min_scalar_type(len(selected)))
        pair_ranks[selected] = np.arange(1, len(selected) + 1)
        ranks = np.zeros(self._size, pair_ranks.dtype)
        ranks[self.places] = np.repeat(pair_ranks, self.counts)
        starts = np.flatnonzero(ranks > 0)
        return starts, ranks[starts].astype(np.intp)


def _drop_overlapping_pairs(
    starts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the more frequent of overlapping pairs, or every other pair in a run of one symbol."""
    order = 2 * ranks + (starts & 1)
    is_disjoint = np.diff(starts) > 1
    keep_mask = np.ones(len(starts), bool)
    keep_mask[1:] &= is_disjoint | (order[1:] < order[:-1])
    keep_mask[:-1] &= is_disjoint | (order[:-1] < order[1:])
    return starts.compress(keep_mask), ranks.compress(keep_mask)


def _assign_pair_symbols(
    symbols: np.ndarray, starts: np.ndarray, ranks: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the replacement symbols for the pairs at ``starts`` and the rules defining them."""
    start_by_rank = np.full(ranks.max(initial=0) + 1, -1)
    start_by_rank[ranks] = starts
    is_used = start_by_rank >= 0
    return (next_symbol + np.cumsum(is_used) - 1)[ranks], symbols[
        start_by_rank[is_used, None] + [0, 1]
    ]
