"""Byte-level BPE within a task: split texts into independent fragments, encode, concatenate.

A merge can only join two bytes that are adjacent in some vocabulary token. Any other byte pair is
a *forced boundary*, regardless of context. Together with the word boundaries of the pre-tokenizer
regex, these split a text into short, frequently repeated fragments.
"""

import heapq
import json

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from roadflow.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from roadflow.llm.texts import TextBatch
from roadflow.llm.vocabulary import PieceCache

# Character classes distinguished by the pre-tokenizer regex:
# 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Fragments up to this length use the vectorized path: one merge per fragment per pass.
_SHORT_FRAGMENT_BYTES = 64
_NO_MERGE = (1 << 31) - 1


def check_supported(definition: str) -> None:
    """Raise ``ValueError`` unless the tokenizer is plain byte-level BPE."""
    spec = json.loads(definition)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, else a code point >= 256."""
    spare_code_points = iter(range(256, 512))
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [
        chr(byte if byte in printable else next(spare_code_points))
        for byte in range(256)
    ]


def token_bytes(definition: str) -> pa.Array:
    """Return the bytes of each token, indexed by token id."""
    spec = json.loads(definition)
    char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
    tokens = {
        idx: bytes(map(char_to_byte.get, token))
        for token, idx in spec["model"]["vocab"].items()
    }
    tokens |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return pa.array(
        [tokens.get(idx, b"") for idx in range(max(tokens) + 1)], pa.large_binary()
    )


def decode(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each id list to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    ids, offsets = from_list_array(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    pieces = TextBatch.of(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    joined = TextBatch(pieces.data, pieces.offsets[offsets]).to_arrow()
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


class Encoder:
    """BPE encoder that produces the same ids as the tokenizers library for a given definition."""

    def __init__(self, definition: str, match_special_tokens: bool = True) -> None:
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        raw_merges = spec["model"]["merges"]
        self._added = {
            token["content"].encode(): token["id"]
            for token in spec["added_tokens"]
            if match_special_tokens or not token["special"]
        }
        self._byte_ids = np.array([vocabulary[char] for char in _bytes_to_unicode()])
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in raw_merges
        ]
        pairs = [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._merged = np.array([vocabulary[left + right] for left, right in merges])
        rank_table = np.array([(-1, _NO_MERGE), *sorted(self._ranks.items())])
        self._pairs, self._pair_ranks = np.ascontiguousarray(rank_table.T)
        tokens = TextBatch.of(token_bytes(definition))
        pair_starts = concat_ranges(
            tokens.offsets[:-1], np.maximum(np.diff(tokens.offsets) - 1, 0)
        )
        self._is_forced = np.ones(1 << 16, bool)
        self._is_forced[_byte_pairs(tokens.data)[pair_starts]] = False
        self._kinds = np.full(1 << 21, _UNKNOWN, np.uint8)
        self._cache = PieceCache(self._encode_fragments)

    def encode(self, texts: TextBatch) -> pa.Array:
        """Encode each text as a list of token ids."""
        bounds = lengths_to_offsets(
            np.concatenate([np.diff(self.cuts(part)) for part in texts.slices()])
        )
        ids, offsets = self._cache.encode(TextBatch(texts.data, bounds).to_arrow())
        return to_list_array(ids, offsets[np.searchsorted(bounds, texts.offsets)])

    def cuts(self, texts: TextBatch) -> np.ndarray:
        """Return the fragment start offsets in ``texts.data``, plus the final end offset."""
        starts, ends = self._added_tokens(texts)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[np.concatenate([texts.offsets, starts, ends])] = True
        is_boundary[self._word_starts(texts.data, is_boundary)] = True
        is_boundary[1:-1] |= self._is_forced[_byte_pairs(texts.data)]
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        return np.flatnonzero(is_boundary)

    def _added_tokens(self, texts: TextBatch) -> np.ndarray:
        """Return the start and end offsets of added tokens, using leftmost-longest matching."""
        data, matches = texts.data.tobytes(), []
        for token in self._added:
            start = -1
            while (start := data.find(token, start + 1)) >= 0:
                matches.append((start, start + len(token)))
        spans = [(0, 0)]
        for start, end in sorted(matches, key=lambda span: (span[0], -span[1])):
            text_end = texts.offsets[np.searchsorted(texts.offsets, start, "right")]
            if spans[-1][1] <= start and end <= text_end:
                spans.append((start, end))
        return np.array(spans)[1:].T

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify each code point once via the tokenizers library, so Unicode versions agree."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in set(code_points[self._kinds[code_points] == _UNKNOWN].tolist()):
            samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}.items()
            matches = (
                kind for kind, sample in samples if len(split(sample + chr(code))) == 1
            )
            self._kinds[code] = next(matches, _SPACE)
        return self._kinds[code_points]

    def _word_starts(self, data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return the byte offsets where pre-tokenizer matches start; none crosses a boundary."""
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), [len(data)] * 3)
        text = data.tobytes().decode() + "\0\0\0"
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self._kinds_of(code_points)
        is_segment_start = is_boundary[char_offsets]
        is_word_start = is_segment_start.copy()
        # A word is a run of one character class. If the preceding whitespace ends in a space, the
        # word includes it; any other final whitespace character is a separate match.
        is_word_start[1:] |= (kinds[1:] != kinds[:-1]) & (code_points[:-1] != ord(" "))
        is_word_start[:-1] |= (
            (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_segment_start[1:]
        )
        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            idx = apostrophes
            for step, char in enumerate(suffix, start=1):
                idx = idx[
                    (code_points[idx + step] == ord(char))
                    & ~is_segment_start[idx + step]
                ]
            is_word_start[idx + 1], is_word_start[idx + 1 + len(suffix)] = False, True
        return char_offsets[is_word_start]

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        texts = TextBatch.of(fragments)
        ids = self._byte_ids[texts.data]
        starts = texts.offsets[:-1]
        lengths = np.diff(texts.offsets)
        for token, token_id in self._added.items():
            if (idx := fragments.index(token).as_py()) >= 0:
                ids[starts[idx] : starts[idx] + len(token)] = -1
                ids[starts[idx]], lengths[idx] = token_id, 1
        is_short = lengths <= _SHORT_FRAGMENT_BYTES
        self._merge_together(ids, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
            ids[start : start + length] = self._merge_by_heap(
                ids[start : start + length].tolist()
            )
        token_starts = np.flatnonzero(ids >= 0)
        return to_list_array(
            ids[token_starts].astype(np.int32),
            np.searchsorted(token_starts, texts.offsets),
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = np.searchsorted(self._pairs, pairs, "right") - 1
        return np.where(self._pairs[idx] == pairs, self._pair_ranks[idx], _NO_MERGE)

    def _merge_together(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place. A token's first byte holds its id; the rest become -1."""
        counts = lengths - 1
        left = concat_ranges(starts, counts)
        right = left + 1
        ranks = self._ranks_of(ids[left], ids[right])
        while len(ranks):
            counts = counts[counts > 0]
            bounds = lengths_to_offsets(counts)
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1])
            can_merge = best >> 32 != _NO_MERGE
            idx = best[can_merge] & 0xFFFFFFFF
            ids[left[idx]], ids[right[idx]] = self._merged[ranks[idx]], -1
            prev_idx = idx[idx > bounds[:-1][can_merge]] - 1
            next_idx = idx[idx + 1 < bounds[1:][can_merge]] + 1
            left[next_idx] = left[next_idx - 1]
            changed = np.concatenate([prev_idx, next_idx])
            ranks[changed] = self._ranks_of(ids[left[changed]], ids[right[changed]])
            keep = np.repeat(can_merge, counts)
            keep[idx] = False
            left = left[keep]
            right = right[keep]
            ranks = ranks[keep]
            counts = counts[can_merge] - 1

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to one long fragment using a heap, in O(n log n) time."""
        next_idx = list(range(1, len(ids) + 1))
        prev_idx = list(range(-1, len(ids)))

        def get_rank(idx: int) -> int:
            if idx < 0 or ids[idx] < 0 or next_idx[idx] == len(ids):
                return _NO_MERGE
            return self._ranks.get(ids[idx] << 32 | ids[next_idx[idx]], _NO_MERGE)

        heap = [get_rank(idx) << 32 | idx for idx in range(len(ids))]
        heapq.heapify(heap)
        while heap[0] >> 32 != _NO_MERGE:
            rank, idx = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(idx) == rank:
                ids[idx], ids[next_idx[idx]] = int(self._merged[rank]), -1
                next_idx[idx] = next_idx[next_idx[idx]]
                prev_idx[next_idx[idx]] = idx
                for changed in (prev_idx[idx], idx):
                    if (rank := get_rank(changed)) != _NO_MERGE:
                        heapq.heappush(heap, rank << 32 | changed)
        return ids


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
