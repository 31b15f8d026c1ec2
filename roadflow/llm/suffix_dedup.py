"""Exact substring deduplication with a distributed, sparse suffix array.

Each window of ``min_bytes`` selects an *anchor* (a minimizer): the position of its 8-byte token
with the smallest hash. Identical windows select the same relative position, and adjacent windows
usually share an anchor, so sorting only the anchor suffixes (about 1%) finds every repeated window.

1. Sample the suffixes to get splitters that range-partition them into equal-sized buckets. Ties are
   broken by position, so even copies of a single passage are spread over as many buckets as needed.
2. In each bucket, sort the suffixes with multikey quicksort, and do the same for the reversed bytes
   preceding them. Two windows are identical if they fall in the same run in both sort orders.
3. A window can have a duplicate in another bucket only if, from its anchor on, it matches the
   splitter between them. Each bucket emits such windows once for comparison across buckets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count
from xxhash import xxh3_128_digest

from roadflow.llm.arrays import (
    from_byte_planes,
    merge_spans,
    duplicate_masks,
    run_offsets,
    splitmix64,
    sliding_min,
    to_planes,
)
from roadflow.llm.corpus import (
    Columns,
    flat_map,
    map_buckets,
    numbered,
    shuffle_partitions,
    materialize,
)
from roadflow.llm.multikey import SortedStrings, common_prefix
from roadflow.llm.spans import remove_spans
from roadflow.llm.texts import TextBatch, sliding_uint64
from roadflow.operators.ordered import OrderedRows

_TOKEN_BYTES = 8
_TOKEN_HASH_FACTOR = np.uint64(0xD6E8FEB86659FD93)

# A suffix starts at ``start`` in the text of ``row``. The windows anchored there extend at most
# ``before`` bytes backward and ``after`` bytes forward.
_SUFFIX_DTYPE = np.dtype(
    [("row", ">i8"), ("start", ">i4"), ("before", "i4"), ("after", "i4")]
)
_POSITION_BYTES = 12

# Scan 2**16 windows at a time so that a token's position fits in the low bits of its hash.
_STEP_BITS = 16
_SUFFIXES_PER_BATCH = 50_000

_SAMPLES_PER_BUCKET = 512
# Caps the data collected and broadcast. Past this limit, bucket size grows instead of bucket count.
_MAX_SPLITTERS = 1 << 20

_PACKED_SCHEMA = "bucket int, suffixes binary, contexts binary"
_MATCH_SCHEMA = "row long, start int, end int, digest binary"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = 60_000
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Occurrences may be in the same text and may overlap. All are removed, including the first, so
    duplicate rows all lose their text regardless of their ids. A match never spans two documents.

    Adds ``n_bytes``, ``n_removed``, the removed ``spans`` and ``kept_bytes``, all in UTF-8 bytes; a
    span may end inside a character. A null or empty text gets zero counts and empty bytes. Other
    columns pass through unless an output column has the same name.

    A task needs about 1.5 kB for each of its ``bucket_suffixes``. Larger buckets produce fewer,
    better-compressed shuffle records; bucket size does not affect the result.
    """
    if min_bytes < _TOKEN_BYTES:
        raise ValueError(f"min_bytes must be at least {_TOKEN_BYTES}")
    numbered_docs = materialize(numbered(docs), "documents")
    texts = numbered_docs.select("row", "doc.text")
    splitters = docs.sparkSession.sparkContext.broadcast(
        _sample_splitters(texts, min_bytes, bucket_suffixes)
    )
    packed = flat_map(
        texts, partial(_partition, width=min_bytes, splitters=splitters), _PACKED_SCHEMA
    )
    search = partial(_search_bucket, width=min_bytes, splitters=splitters)
    matches = materialize(
        map_buckets(packed, search, _MATCH_SCHEMA), "repeated-windows"
    )
    splitters.destroy()
    cross_bucket_matches = (
        matches.where(col("digest").isNotNull())
        .withColumn("buckets", count("*").over(Window.partitionBy("digest")))
        .where(col("buckets") > 1)
        .drop("buckets")
    )
    return remove_spans(
        numbered_docs,
        matches.where(col("digest").isNull()).unionByName(cross_bucket_matches),
    )


def _select_anchors(
    texts: TextBatch, row_ids: np.ndarray, chunk_start: int, width: int
) -> np.ndarray:
    """Return the anchor suffixes for the chunk of windows at byte ``chunk_start`` of the batch."""
    data = texts.data[chunk_start : chunk_start + (1 << _STEP_BITS) + width - 1]
    positions = np.arange(len(data) - _TOKEN_BYTES + 1, dtype=np.uint64)
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    ranks = (
        sliding_uint64(data)[: len(positions)] * _TOKEN_HASH_FACTOR & ~position_mask
        | positions
    )
    minimizers = sliding_min(ranks, width - _TOKEN_BYTES + 1)
    runs = run_offsets(minimizers)
    anchors = chunk_start + (minimizers[runs[:-1]] & position_mask).astype(np.int64)
    text_idx = np.searchsorted(texts.offsets, anchors, "right") - 1
    starts = np.maximum(chunk_start + runs[:-1], texts.offsets[text_idx])
    ends = np.minimum(chunk_start + runs[1:] - 1 + width, texts.offsets[text_idx + 1])
    fields = [
        row_ids[text_idx],
        anchors - texts.offsets[text_idx],
        anchors - starts,
        ends - anchors,
    ]
    return np.rec.fromarrays(fields, _SUFFIX_DTYPE)[ends - starts >= width]


def _iter_suffixes(
    batch: pa.RecordBatch, width: int, downsample_factor: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of a batch and their contexts, a bounded number at a time.

    A context is a row of bytes centred on the anchor token and zeroed outside the anchor's windows.
    """
    texts = TextBatch.of(batch["text"])
    row_ids = batch["row"].to_numpy()
    max_lookback = width - _TOKEN_BYTES
    row_order = np.argsort(row_ids)
    context_view = sliding_window_view(
        np.pad(texts.data, (max_lookback, width)), max_lookback + width
    )
    distances = np.arange(-max_lookback, width, dtype=np.int32)
    chunk_starts = range(0, len(texts.data) - width + 1, 1 << _STEP_BITS)
    pending = []
    for chunk_start in chunk_starts:
        anchors = _select_anchors(texts, row_ids, chunk_start, width)
        sample_hashes = splitmix64(
            splitmix64(anchors["row"]) + anchors["start"].astype(np.uint64)
        )
        pending.append(anchors[sample_hashes % np.uint64(downsample_factor) == 0])
        if (
            chunk_start == chunk_starts[-1]
            or sum(map(len, pending)) >= _SUFFIXES_PER_BATCH
        ):
            suffixes = np.concatenate(pending, dtype=_SUFFIX_DTYPE)
            pending = []
            text_idx = row_order[
                np.searchsorted(row_ids, suffixes["row"], sorter=row_order)
            ]
            contexts = context_view[texts.offsets[text_idx] + suffixes["start"]]
            contexts *= distances >= -suffixes["before"][:, None]
            contexts *= distances < suffixes["after"][:, None]
            yield suffixes, contexts


def _sort_keys(suffixes: np.ndarray, contexts: np.ndarray, width: int) -> np.ndarray:
    """Build each suffix's sort key: its leading bytes, then its position as a tiebreaker."""
    positions = suffixes.view(np.uint8).reshape(-1, _SUFFIX_DTYPE.itemsize)[
        :, :_POSITION_BYTES
    ]
    return np.hstack([contexts[:, -width:], positions])


def _sample_splitters(texts: DataFrame, width: int, bucket_suffixes: int) -> np.ndarray:
    """Sample bucket boundary keys, as rows of bytes, at most about ``bucket_suffixes`` apart."""
    downsample_factor = max(bucket_suffixes // _SAMPLES_PER_BUCKET, 1)

    def sample_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
        for suffixes, contexts in _iter_suffixes(batch, width, downsample_factor):
            yield {
                "key": [key.tobytes() for key in _sort_keys(suffixes, contexts, width)]
            }

    sample = materialize(flat_map(texts, sample_keys, "key binary"), "suffix-sample")
    sample_size = sample.count()
    per_partition = sample_size // shuffle_partitions(texts.sparkSession)
    stride = (
        max(
            min(bucket_suffixes // downsample_factor, per_partition),
            sample_size // _MAX_SPLITTERS,
        )
        + 1
    )
    ranked = (
        OrderedRows.of(sample, ["key"], row_count=sample_size).numbered("rank").rows
    )
    keys = (
        ranked.where(col("rank") % stride == 0)
        .select("key")
        .toArrow()["key"]
        .to_pylist()
    )
    return np.frombuffer(b"".join(sorted(keys)), np.uint8).reshape(
        -1, width + _POSITION_BYTES
    )


def _partition(
    batch: pa.RecordBatch, width: int, splitters: Broadcast
) -> Iterator[Columns]:
    """Range-partition a batch's suffixes and yield compressed blocks for each non-empty bucket."""
    key_dtype = f"S{width + _POSITION_BYTES}"
    bounds = splitters.value.view(key_dtype).ravel()
    compress = zstandard.ZstdCompressor(level=1).compress
    for suffixes, contexts in _iter_suffixes(batch, width):
        keys = _sort_keys(suffixes, contexts, width).view(key_dtype).ravel()
        buckets = np.searchsorted(bounds, keys)
        order = np.argsort(buckets, kind="stable")
        starts = run_offsets(buckets[order])[:-1]
        groups = np.split(order, starts)[1:]
        yield {
            "bucket": buckets[order[starts]],
            "suffixes": [compress(to_planes(suffixes[group])) for group in groups],
            "contexts": pa.array(
                (compress(contexts[group]) for group in groups), pa.binary()
            ),
        }


def _search_bucket(packed: pa.Table, width: int, splitters: Broadcast) -> Columns:
    """Return the duplicate spans within a bucket, followed by its boundary windows with digests."""

    def decompress_column(name: str) -> Iterator[bytes]:
        return (zstandard.decompress(blob.as_buffer()) for blob in packed[name])

    max_lookback = width - _TOKEN_BYTES
    bucket = packed["bucket"][0].as_py()
    suffixes = np.concatenate(
        [
            from_byte_planes(planes, _SUFFIX_DTYPE)
            for planes in decompress_column("suffixes")
        ]
    )
    contexts = np.frombuffer(b"".join(decompress_column("contexts")), np.uint8).reshape(
        len(suffixes), -1
    )
    splitter_lcp = np.zeros(len(suffixes), np.int64)
    for splitter in splitters.value[max(bucket - 1, 0) : bucket + 1, :width]:
        splitter_lcp = np.maximum(
            splitter_lcp, common_prefix(contexts[:, max_lookback:], splitter)
        )

    min_offset = np.full(len(suffixes), max_lookback)
    max_offset = np.full(len(suffixes), -1)
    boundary_suffixes = []
    boundary_offsets = []
    digests = []
    for offset, repeated, at_boundary in _compare_windows(
        suffixes, contexts, splitter_lcp, width
    ):
        min_offset[repeated], max_offset[repeated] = (
            np.minimum(min_offset[repeated], offset),
            offset,
        )
        windows = contexts[
            at_boundary, max_lookback - offset : max_lookback - offset + width
        ]
        boundary_suffixes.append(suffixes[at_boundary])
        boundary_offsets.append(np.full(len(at_boundary), offset))
        digests.append(pa.array(map(xxh3_128_digest, windows), pa.binary()))

    # Every window of a suffix contains its anchor, so the repeated ones form one contiguous span.
    spans = (
        suffixes["row"],
        suffixes["start"] - max_offset,
        suffixes["start"] - min_offset + width,
    )
    row_ids, starts, ends = merge_spans(*[values[max_offset >= 0] for values in spans])
    windows = np.concatenate(boundary_suffixes)
    window_starts = windows["start"] - np.concatenate(boundary_offsets)
    return {
        "row": np.concatenate([row_ids, windows["row"]]),
        "start": np.concatenate([starts, window_starts]),
        "end": np.concatenate([ends, window_starts + width]),
        "digest": pa.concat_arrays([pa.nulls(len(row_ids), pa.binary()), *digests]),
    }


def _compare_windows(
    suffixes: np.ndarray, contexts: np.ndarray, splitter_lcp: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each ``offset``, compare the windows that start ``offset`` bytes before their anchor.

    Yields the offset, the indices of suffixes whose window is duplicated within the bucket, and one
    suffix index per distinct window that may also occur in another bucket. ``splitter_lcp`` is the
    length of each suffix's longest common prefix with either of the bucket's splitters.
    """
    max_lookback = width - _TOKEN_BYTES
    forward = SortedStrings(contexts[:, max_lookback:])
    backward = SortedStrings(contexts[:, width - 1 :: -1])
    # Offset ranges in which a suffix's window could match in both sort orders, or match a splitter.
    local_min = width - np.minimum(suffixes["after"], forward.longest_matches())
    local_max = np.minimum(
        suffixes["before"], backward.longest_matches() - _TOKEN_BYTES
    )
    boundary_min = width - np.minimum(suffixes["after"], splitter_lcp).astype(np.int32)
    boundary_max = suffixes["before"].copy()
    for offset in range(max_lookback + 1):
        is_boundary = (boundary_min <= offset) & (offset <= boundary_max)
        candidates = np.flatnonzero(
            is_boundary | (local_min <= offset) & (offset <= local_max)
        )
        forward_classes = forward.classes(candidates, width - offset)
        is_repeated, seen_before = duplicate_masks(
            forward_classes << 32 | backward.classes(candidates, offset + _TOKEN_BYTES)
        )
        yield offset, candidates[is_repeated], candidates[
            is_boundary[candidates] & ~seen_before
        ]
