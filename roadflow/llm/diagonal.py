"""Align two tokenisations of the same bytes using diagonal skipping.

While token ``i`` of one side and token ``i + shift`` of the other end at the same byte offset, the
tokens match one to one along a diagonal. A cursor skips such a run with a galloping search. It
advances token by token only within a misaligned group, then continues on a new diagonal.

Any token boundary shared by both sides is a valid start for a cursor. Many cursors therefore run at
once, each stopping where the next one starts, so that every step is one vectorised operation.
"""

from typing import NamedTuple

import numpy as np

from roadflow.llm.arrays import lengths_to_offsets, concat_ranges

# Token interval between cursors. A cursor starts only if both sides have a token boundary there.
_CURSOR_TOKENS = 32


class Alignment(NamedTuple):
    """Token indices on each side: the last token of each group, and the endpoints of each link."""

    last_a: np.ndarray
    last_b: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Group and link tokens by end offset. Both arrays must strictly increase to the same value."""
    positions, shifts, stops = _init_cursors(ends_a, ends_b)
    inner_a = [positions[:0]]
    inner_b = [positions[:0]]
    while len(positions):
        _skip_aligned_runs(ends_a, ends_b, positions, shifts, stops)
        positions, shifts, stops = _active_cursors(positions, shifts, stops)
        for idx_a, idx_b in _resolve_groups(ends_a, ends_b, positions, shifts):
            inner_a.append(idx_a)
            inner_b.append(idx_b)
        positions, shifts, stops = _active_cursors(positions, shifts, stops)
    inner_a = np.concatenate(inner_a)
    inner_b = np.concatenate(inner_b)
    # A token is the last of its group unless it is linked to a token that ends later.
    a_ends_first = ends_a[inner_a] < ends_b[inner_b]
    last_a = np.delete(np.arange(len(ends_a)), inner_a[a_ends_first])
    last_b = np.delete(np.arange(len(ends_b)), inner_b[~a_ends_first])
    return Alignment(
        last_a, last_b, np.append(last_a, inner_a), np.append(last_b, inner_b)
    )


def _init_cursors(ends_a: np.ndarray, ends_b: np.ndarray) -> list[np.ndarray]:
    """Return each cursor's start index on side A, diagonal shift and exclusive stop index."""
    candidates_a = np.arange(_CURSOR_TOKENS - 1, len(ends_a), _CURSOR_TOKENS)
    candidates_b = np.searchsorted(ends_b, ends_a[candidates_a])
    is_shared = ends_b[candidates_b] == ends_a[candidates_a]
    positions = np.append(0, candidates_a[is_shared] + 1)
    shifts = np.append(0, (candidates_b - candidates_a)[is_shared])
    return _active_cursors(positions, shifts, np.append(positions[1:], len(ends_a)))


def _active_cursors(
    positions: np.ndarray, shifts: np.ndarray, stops: np.ndarray
) -> list[np.ndarray]:
    active = np.flatnonzero(positions < stops)
    return [positions[active], shifts[active], stops[active]]


def _skip_aligned_runs(
    ends_a: np.ndarray,
    ends_b: np.ndarray,
    positions: np.ndarray,
    shifts: np.ndarray,
    stops: np.ndarray,
) -> None:
    """Advance each cursor in place to the first mismatch on its diagonal, or to its stop index.

    Each probe compares every end offset in its window: two misaligned groups can cancel out, so a
    match further ahead does not imply that the offsets in between match.
    """
    active = np.flatnonzero(ends_a[positions] == ends_b[positions + shifts])
    window_size = 2
    positions[active] += 1
    while len(active := active[positions[active] < stops[active]]):
        starts = positions[active]
        widths = np.minimum(stops[active] - starts, window_size)
        probe_idx = concat_ranges(starts, widths)
        probed_ends_b = ends_b.take(
            probe_idx + np.repeat(shifts[active], widths), mode="clip"
        )
        mismatch_idx = np.where(
            ends_a[probe_idx] == probed_ends_b, len(ends_a), probe_idx
        )
        first_mismatch = np.minimum.reduceat(
            mismatch_idx, lengths_to_offsets(widths)[:-1]
        )
        positions[active] = np.minimum(first_mismatch, starts + widths)
        active = active[first_mismatch == len(ends_a)]
        window_size = 2 * window_size


def _resolve_groups(
    ends_a: np.ndarray, ends_b: np.ndarray, positions: np.ndarray, shifts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Advance each cursor in place past its current misaligned group and onto the next diagonal.

    Returns the links within these groups, excluding the link between each group's last tokens.
    """
    active = np.arange(len(positions))
    idx_a = positions.copy()
    idx_b = positions + shifts
    links = []
    end_diff = ends_a[idx_a] - ends_b[idx_b]
    while len(active):
        links.append((idx_a, idx_b))
        idx_a = idx_a + (end_diff < 0)
        idx_b = idx_b + (end_diff > 0)
        positions[active], shifts[active] = idx_a + 1, idx_b - idx_a
        end_diff = ends_a[idx_a] - ends_b[idx_b]
        pending = np.flatnonzero(end_diff)
        active = active[pending]
        idx_a = idx_a[pending]
        idx_b = idx_b[pending]
        end_diff = end_diff[pending]
    return links
