"""Find the n-th word boundary of a text using cached chunk summaries.

A rolling hash splits texts into content-defined chunks, so a passage produces the same chunks
wherever it appears. Each distinct chunk is summarized once: the number of units ending inside it,
and its character count. Prefix sums over the summaries locate the chunk containing the target
boundary, and only that chunk is rescanned.

A unit ends where whitespace follows a word, and at the end of the text.
"""

from itertools import pairwise

import numpy as np

from roadflow.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from roadflow.llm.texts import NOT_SPACE, TextBatch

_GEAR_TABLE = splitmix64(np.arange(1, 257)).astype(np.uint16)
_MEAN_CHUNK_BYTES = 256
_MIN_CHUNK_BYTES = 32

_IS_WORD_BYTE = np.frombuffer(NOT_SPACE, bool)

# Python memory overhead per cache entry, excluding the chunk's own bytes.
_ENTRY_BYTES = 200

ChunkSummary = tuple[int, int]


def chunk_offsets(texts: TextBatch) -> np.ndarray:
    """Return the chunk start offsets in ``texts.data``, plus the final end offset.

    A chunk ends where the gear hash of the last 16 bytes is below a threshold, unless the previous
    candidate boundary is too close. Chunks never span two texts.
    """
    hashes = _GEAR_TABLE.take(texts.data)
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    hash_cuts = np.flatnonzero(hashes < (1 << 16) // _MEAN_CHUNK_BYTES) + 1
    candidates = np.union1d(hash_cuts, texts.offsets)
    return np.union1d(
        candidates[1:][np.diff(candidates) >= _MIN_CHUNK_BYTES], texts.offsets
    )


def _inner_word_ends(chunks: TextBatch) -> np.ndarray:
    """Return the offsets of whitespace bytes that directly follow a word in the same chunk."""
    in_word = chunks.mark(NOT_SPACE)
    is_end = np.zeros(len(in_word) + 1, bool)
    np.greater(in_word[:-1], in_word[1:], out=is_end[1:-1])
    is_end[chunks.offsets] = False
    return np.flatnonzero(is_end)


def _chars_before(chunks: TextBatch, byte_offsets: np.ndarray) -> np.ndarray:
    """Count the characters that start before each byte offset."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(chunks.data & 0xC0 == 0x80), byte_offsets
    )


class ChunkCache:
    """Cache of recent chunk summaries, keyed by chunk bytes so every hit is an exact match.

    Entries are held in two generations of ``generation_bytes`` each. A hit in the old generation
    copies the entry to the young one.
    """

    def __init__(self, generation_bytes: int = 16 << 20) -> None:
        self._generation_bytes = generation_bytes
        self._young_bytes = 0
        self._young: dict[bytes, ChunkSummary] = {}
        self._old: dict[bytes, ChunkSummary] = {}
        self.summarized_bytes = 0

    def summaries(self, chunks: TextBatch) -> np.ndarray:
        """Return two rows of counts: units ending inside each chunk, characters starting in it."""
        if self._young_bytes > self._generation_bytes:
            self._old, self._young, self._young_bytes = self._young, {}, 0
        data = chunks.data.tobytes()
        keys = [data[start:end] for start, end in pairwise(chunks.offsets.tolist())]
        missing = set(keys).difference(self._young)
        self._young.update((key, self._old[key]) for key in missing if key in self._old)
        self._summarize([key for key in missing if key not in self._old])
        self._young_bytes += sum(map(len, missing)) + _ENTRY_BYTES * len(missing)
        return np.array([self._young[key] for key in keys], np.int64).reshape(-1, 2).T

    def _summarize(self, keys: list[bytes]) -> None:
        chunks = TextBatch(
            np.frombuffer(b"".join(keys), np.uint8),
            lengths_to_offsets(list(map(len, keys))),
        )
        unit_counts = np.diff(np.searchsorted(_inner_word_ends(chunks), chunks.offsets))
        char_counts = np.diff(_chars_before(chunks, chunks.offsets))
        self._young.update(
            zip(
                keys,
                zip(unit_counts.tolist(), char_counts.tolist(), strict=True),
                strict=True,
            )
        )
        self.summarized_bytes += len(chunks.data)


class TextUnits:
    """Chunk-level index of the units in a text batch. ``counts`` holds the unit count per text."""

    def __init__(self, texts: TextBatch, cache: ChunkCache) -> None:
        self._data = texts.data
        self._offsets = chunk_offsets(texts)
        self._first_chunks = np.searchsorted(self._offsets, texts.offsets)
        self._inner, char_counts = cache.summaries(TextBatch(texts.data, self._offsets))
        # Whether a unit ends at a chunk boundary depends on the next chunk, so it cannot be cached.
        cuts = self._offsets[1:-1]
        is_end = np.zeros(len(self._offsets), bool)
        is_end[1:-1] = (
            _IS_WORD_BYTE[texts.data[cuts - 1]] & ~_IS_WORD_BYTE[texts.data[cuts]]
        )
        is_end[self._first_chunks] = True
        self._units_before = lengths_to_offsets(self._inner + is_end[1:])
        self._chars_before = lengths_to_offsets(char_counts)
        self.counts = np.diff(self._units_before[self._first_chunks])

    def chars_in_first(self, n_units: np.ndarray) -> np.ndarray:
        """Count the characters in the first ``n_units`` units of each text."""
        first_chunks = self._first_chunks[:-1][n_units > 0]
        last_unit = self._units_before[first_chunks] + n_units[n_units > 0] - 1
        chunk_idx = np.searchsorted(self._units_before, last_unit, "right") - 1
        unit_idx = last_unit - self._units_before[chunk_idx]
        is_inner = unit_idx < self._inner[chunk_idx]
        char_ends = self._chars_before[chunk_idx + ~is_inner]
        char_ends[is_inner] += self._chars_into(chunk_idx[is_inner], unit_idx[is_inner])
        char_counts = np.zeros(len(n_units), np.int64)
        char_counts[n_units > 0] = char_ends - self._chars_before[first_chunks]
        return char_counts

    def _chars_into(self, chunk_idx: np.ndarray, unit_idx: np.ndarray) -> np.ndarray:
        """Count the characters in each chunk up to the end of its zero-based unit ``unit_idx``."""
        starts = self._offsets[chunk_idx]
        lengths = np.diff(self._offsets)[chunk_idx]
        chunks = TextBatch(
            self._data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        word_ends = _inner_word_ends(chunks)
        chunk_starts = chunks.offsets[:-1]
        target_ends = word_ends[np.searchsorted(word_ends, chunk_starts) + unit_idx]
        return _chars_before(chunks, target_ends) - _chars_before(chunks, chunk_starts)
