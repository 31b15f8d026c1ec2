"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each line, and the line is split at the hash's local minima.
A cut point depends only on nearby bytes, so a passage produces the same chunks wherever it
appears, and an insertion changes only the chunks it touches. Chunks are then compared by 128-bit
digest.

The chunks at either end of a passage extend past it and do not match. When the remaining chunks
may cover too little of it, as with very short words or periodic text, the passage is also hashed
as a whole.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    row_number,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from roadflow.llm.arrays import merge_spans, splitmix64, sliding_min
from roadflow.llm.corpus import Columns, flat_map, numbered, materialize, write_table
from roadflow.llm.spans import remove_spans
from roadflow.llm.texts import NOT_SPACE, TextBatch
from roadflow.sources import scratch

# One random number per byte value. A byte is shifted out of the 16-bit hash after 16 bytes.
_GEAR_TABLE = splitmix64(np.arange(1, 257)).astype(np.uint16)
_GEAR_WINDOW_BYTES = 16

# Cut point ranks: line starts are preferred, then word starts, then other characters.
_ALWAYS = -1
_INSIDE_WORD = 1 << 16
_NEVER = 1 << 17

# Maximum chunk size, as a multiple of the minimum distance between two forced cuts.
_MAX_CHUNK_FACTOR = 4

# A chunk found in more batches than this is a hot key, too frequent to rank in a single task.
_COMMON_BATCHES = 1_000

_CHUNK_SCHEMA = "digest binary, doc_id long, row long, start int, end int"


def remove_repeated_chunks(
    docs: DataFrame,
    min_chunk_bytes: int = 16,
    min_run_bytes: int = 140,
    min_run_words: int = 51,
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence of each.

    A chunk is a duplicate if it occurs earlier in the same text or in a row with a smaller
    ``doc_id``. Null ids sort last, and ties are broken by read order. Chunks average about twice
    ``min_chunk_bytes`` and are at most ``max(4 * min_chunk_bytes, 64)`` bytes long. A run of
    duplicates is removed only if it reaches ``min_run_bytes`` or ``min_run_words``, which preserves
    common phrases. Every repeated passage of ``min_run_words`` words is detected regardless of word
    length, though partial chunks at its ends may remain.

    Adds ``n_bytes``, ``n_removed``, the removed ``spans`` in UTF-8 bytes, and ``kept_text``;
    multi-byte characters are never split. Null or empty text yields zero counts and an empty
    string. Other columns pass through unless a result column has the same name.
    """
    numbered_docs = materialize(numbered(docs), "documents")
    chunks = flat_map(
        numbered_docs.select("row", "doc.doc_id", "doc.text"),
        partial(
            _chunk_batch,
            radius=min_chunk_bytes,
            run_bytes=min_run_bytes,
            run_words=min_run_words,
        ),
        _CHUNK_SCHEMA,
    )
    path = scratch.new_path(docs.sparkSession, "duplicate-chunks")
    with scratch.scope(docs.sparkSession):
        spans = write_table(_find_duplicate_spans(chunks), path)
    return remove_spans(
        numbered_docs, spans, min_run_bytes, as_text=True, min_words=min_run_words
    )


def _find_duplicate_spans(chunks: DataFrame) -> DataFrame:
    """Return the spans of all chunks except the first occurrence of each digest.

    Each batch emits a digest once; duplicates within the batch have a null digest. A first pass
    finds the hot digests. Their occurrences stay partitioned by row to avoid skew, and an
    aggregation picks the first. All others are ranked in small window partitions. Both paths give
    the same spans, so the passes do not need identical batch boundaries.
    """
    is_batch_duplicate = col("digest").isNull()
    is_hot = col("count").isNotNull()
    counts = chunks.where(~is_batch_duplicate).groupBy("digest").count()
    hot_digests = materialize(
        counts.where(col("count") > _COMMON_BATCHES), "common-digests"
    )
    digest_window = Window.partitionBy(
        "digest", when(is_batch_duplicate | is_hot, col("row"))
    )
    rank = row_number().over(digest_window.orderBy(asc_nulls_last("doc_id"), "row"))
    # A separate join key avoids skew on null digests and keeps the window from reusing the join's
    # partitioning.
    join_key = coalesce("digest", col("row").cast("string").cast("binary"))
    ranked = materialize(
        chunks.join(
            hot_digests.withColumnRenamed("digest", "key"),
            join_key == col("key"),
            "left",
        )
        .withColumn("is_later", is_batch_duplicate | (rank > 1))
        .where(col("is_later") | is_hot),
        "ranked-chunks",
    )
    hot_chunks = ranked.where(~col("is_later"))
    span_cols = ["row", "start", "end"]
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first_rows = hot_chunks.groupBy("digest").agg(
        F.min(sort_key)["row"].alias("first_row")
    )
    hot_duplicates = hot_chunks.join(
        materialize(first_rows, "first-chunks"), "digest"
    ).where("row != first_row")
    return (
        ranked.where("is_later")
        .select(span_cols)
        .union(hot_duplicates.select(span_cols))
    )


def chunk_offsets(texts: TextBatch, radius: int) -> np.ndarray:
    """Return the chunk start offsets in ``texts.data``, plus the final end offset."""
    return _split_oversized_chunks(*_find_content_defined_cuts(texts, radius), radius)


def _find_content_defined_cuts(
    texts: TextBatch, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cuts (line starts and rank minima within ``radius``) and every offset's rank."""
    data, hashes = texts.data, _GEAR_TABLE[texts.data]
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << np.uint16(step)
    ranks = np.full(len(data) + 1, _ALWAYS, np.int32)
    ranks[1:] = hashes + np.int32(_INSIDE_WORD) * (data != ord(" "))
    ranks[:-1][data & 0xC0 == 0x80] = _NEVER
    after_newline = (
        np.flatnonzero((data[:-1] == ord("\n")) & (data[1:] != ord("\n"))) + 1
    )
    line_starts = np.concatenate([texts.offsets, after_newline])
    # Near the start of a line, the hash window still includes bytes from the previous line.
    ranks[
        np.minimum(line_starts[:, None] + np.arange(_GEAR_WINDOW_BYTES), len(data))
    ] = _NEVER
    ranks[line_starts] = _ALWAYS
    window_min = sliding_min(np.pad(ranks, radius, constant_values=_ALWAYS), radius)
    is_local_min = (ranks < window_min[: len(ranks)]) & (
        ranks <= window_min[radius + 1 :]
    )
    return np.flatnonzero(is_local_min | (ranks == _ALWAYS)), ranks


def _split_oversized_chunks(
    cuts: np.ndarray, ranks: np.ndarray, radius: int
) -> np.ndarray:
    """Split oversized chunks at their minimum-rank offsets, which keeps periodic text aligned."""
    min_bytes = max(radius, _GEAR_WINDOW_BYTES)
    forced_cuts = []
    max_bytes = _MAX_CHUNK_FACTOR * min_bytes
    for idx in np.flatnonzero(np.diff(cuts) > max_bytes):
        start, end = cuts[idx : idx + 2].tolist()
        while end - start > max_bytes:
            start += min_bytes + int(
                ranks[
                    start + min_bytes : min(start + max_bytes, end - min_bytes) + 1
                ].argmin()
            )
            forced_cuts.append(start)
    return np.insert(cuts, np.searchsorted(cuts, forced_cuts), forced_cuts)


def _find_uncovered_passages(
    texts: TextBatch, cuts: np.ndarray, radius: int, run_bytes: int, run_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return spans of ``run_words`` words whose matching chunks may total under ``run_bytes``.

    Only content-defined cuts determined by a span's own bytes count, so all copies of a span get
    the same result.
    """
    words = texts.runs(NOT_SPACE)
    first_word = words.ngram_starts(run_words)
    starts = words.starts[first_word]
    ends = words.ends[first_word + run_words - 1]
    first_cut = cuts.take(
        np.searchsorted(cuts, starts + _GEAR_WINDOW_BYTES + radius), mode="clip"
    )
    last_cut = cuts.take(np.searchsorted(cuts, ends - radius) - 1, mode="clip")
    is_uncovered = last_cut - first_cut < run_bytes
    return starts[is_uncovered], ends[is_uncovered]


def _chunk_batch(
    batch: pa.RecordBatch, radius: int, run_bytes: int, run_words: int
) -> Iterator[Columns]:
    """Yield the chunks of a batch, plus the passages that chunk matching could miss."""
    batch = batch.sort_by([("doc_id", "ascending"), ("row", "ascending")])
    texts = TextBatch.of(batch["text"])
    base_offset = 0
    chunks = []
    passages = []
    for part in texts.slices():
        cuts, ranks = _find_content_defined_cuts(part, radius)
        offsets = _split_oversized_chunks(cuts, ranks, radius)
        uncovered = _find_uncovered_passages(part, cuts, radius, run_bytes, run_words)
        chunks.append(base_offset + np.array([offsets[:-1], offsets[1:]]))
        passages.append(base_offset + np.array(uncovered))
        base_offset += len(part.data)
    # Separate seeds keep a passage that is exactly one chunk from matching itself.
    for seed, spans in enumerate([chunks, passages]):
        yield from _emit_occurrences(batch, texts, *np.hstack(spans), seed)


def _emit_occurrences(
    batch: pa.RecordBatch,
    texts: TextBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    seed: int,
) -> Iterator[Columns]:
    """Yield the first occurrence of each digest in the batch, then the merged duplicate spans."""
    data = texts.data.tobytes()
    spans = zip(starts.data, ends.data, strict=True)
    digests = pa.array(
        (xxh3_128_digest(data[start:end], seed) for start, end in spans), pa.binary()
    )
    codes = digests.dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    # In periodic text a passage overlaps its first occurrence, and is kept or removed with it.
    first_ends = ends[is_first]
    is_duplicate = starts >= first_ends[codes]
    overlaps = ~is_first & ~is_duplicate
    np.maximum.at(first_ends, codes[overlaps], ends[overlaps])
    text_idx = np.searchsorted(texts.offsets, ends) - 1
    row_ids = batch["row"].to_numpy()[text_idx]
    text_starts = texts.offsets[text_idx]
    starts = starts - text_starts
    ends = ends - text_starts
    yield {
        "digest": digests.filter(is_first),
        "doc_id": batch["doc_id"].take(text_idx[is_first]),
        "row": row_ids[is_first],
        "start": starts[is_first],
        "end": first_ends - text_starts[is_first],
    }
    row_ids, starts, ends = merge_spans(
        row_ids[is_duplicate], starts[is_duplicate], ends[is_duplicate]
    )
    nulls = pa.nulls(len(row_ids))
    yield {
        "digest": nulls,
        "doc_id": nulls,
        "row": row_ids,
        "start": starts,
        "end": ends,
    }
