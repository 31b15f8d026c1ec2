"""Text batches stored as a single UTF-8 byte array, with word splitting and n-gram hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from roadflow.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_slices,
    splitmix64,
)

# Small enough for the working set of a slice to fit in the CPU cache.
SLICE_BYTES = 1 << 19

# The odd multiplier of the rolling hash.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a byte lookup table for :meth:`TextBatch.mark`."""
    return bytes(predicate(bytes([value])) for value in range(256))


# Whitespace is the space character and ASCII codes 9 to 13.
NOT_SPACE = byte_class(lambda byte: not byte.isspace())
# ASCII letters and digits, and all non-ASCII characters.
ALPHANUMERIC = byte_class(lambda byte: byte.isalnum() or not byte.isascii())


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Wrap an Arrow string or binary array, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, size: int = SLICE_BYTES) -> Iterator[Self]:
        """Yield consecutive slices of about ``size`` bytes without splitting any text."""
        for rows in row_slices(self.offsets, size):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield type(self)(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lower(self) -> Self:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return type(self)(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def mark(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def runs(self, lookup_table: bytes) -> "Words":
        """Return the maximal runs of bytes in a :func:`byte_class` within each text."""
        in_class = np.pad(self.mark(lookup_table), 1)
        is_boundary = in_class[1:] != in_class[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & in_class[1:])
        ends = np.flatnonzero(is_boundary & in_class[:-1])
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``; ``offsets`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64(
                blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )

        hashes = (
            hash_blocks(self.starts, lengths) + lengths.astype(np.uint64) * _HASH_BASE
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        positional_hashes = splitmix64(tail_hashes + byte_offsets.astype(np.uint64))
        hashes[long_words] += np.add.reduceat(
            positional_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def ngram_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word n-gram that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hashes of each text and their offsets.

        A text with at least one but fewer than ``width`` words produces a single shingle.
        """
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        word_hashes = np.pad(self.hashes(), (0, width))
        hashes = ngram_hashes(word_hashes, starts, width)
        for n_words in range(1, width):
            shingle_idx = offsets[:-1][self.counts == n_words]
            hashes[shingle_idx] = ngram_hashes(
                word_hashes, starts[shingle_idx], n_words
            )
        return hashes, offsets


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)


def extend_ngram_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram's rolling hash by one word."""
    return hashes * _HASH_BASE + next_word_hashes


def ngram_hashes(word_hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling hash of the ``width``-word n-gram at each start index."""
    hashes = word_hashes[starts]
    for step in range(1, width):
        hashes = extend_ngram_hashes(hashes, word_hashes[step:][starts])
    return hashes
