"""Queries that run each operator on a data directory, replacing large outputs with digests."""

import hashlib
import zlib
from collections.abc import Callable
from datetime import datetime
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from roadflow.llm import (
    alignment,
    bpe,
    chunk_dedup,
    decontamination,
    infilling,
    jaccard_join,
    licenses,
    pii,
    repetition,
    suffix_dedup,
    token_shards,
    toxicity,
    warc,
)
from roadflow.llm.arrays import from_list_array, lengths_to_offsets
from roadflow.llm.tables import load, load_documents
from roadflow.llm.texts import TextBatch
from roadflow.llm.vocabulary import tokenizer_path
from roadflow.sources import scratch

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2

# Placeholder, since the pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def _digest_of_ids(digest: Callable[[np.ndarray], object], result_type: str) -> Column:
    """Hash each array in the ``ids`` column, encoded as little-endian unsigned 32-bit integers."""

    def digest_batch(id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_list_array(id_lists)
        packed = ids.to_numpy().astype("<u4")
        return pa.array([digest(packed[start:end]) for start, end in pairwise(offsets)])

    return arrow_udf(digest_batch, result_type)("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data and the revealing terms in each document, and its text without them."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    regex_spans = F.filter("spans", lambda span: span.kind != pii.TERM_KIND)
    return pii.sanitize(
        load_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        *["doc_id", "n_email", "n_ip", "n_card", "n_phone"],
        sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "n_term",
        col("sanitized_text").alias("text"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of similar documents."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return jaccard_join.with_similarity_groups(docs).drop("text", "is_first")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return repetition.with_repetition_verdicts(docs).drop("text")


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, read them back and summarise each document."""
    shard_dir = scratch.new_path(spark, "token-shards")
    docs = load(spark, data_dir, "documents")
    token_shards.write_token_shards(
        docs, shard_dir, tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    return token_shards.read_token_shards(spark, shard_dir).select(
        "doc_id",
        "start",
        size("ids").cast("long").alias("n_tokens"),
        _digest_of_ids(zlib.crc32, "long").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap metrics and a digest of the matched items."""
    docs = load_documents(spark, data_dir)
    benchmark = load(spark, data_dir, "benchmark")
    return decontamination.with_contamination(docs, benchmark).select(
        *["doc_id", "n_words", "n_hit"],
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and return per-document statistics."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return suffix_dedup.remove_repeated_substrings(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, read them back and return each record's metadata."""
    archive_dir = scratch.new_path(spark, "archives")
    warc.write_warc(load(spark, data_dir, "pages"), archive_dir, UNKNOWN_CAPTURE_TIME)
    return warc.read_warc(spark, archive_dir).drop("url", "payload", "file")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    docs = load_documents(spark, data_dir)
    labels = load(spark, data_dir, "labels")
    return toxicity.classify(
        docs.select("doc_id", "text", "lang"), labels, keep_text=False
    ).select(
        "doc_id",
        toxicity.is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks across the corpus and return each document's remaining text."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return chunk_dedup.remove_repeated_chunks(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        col("kept_text").alias("text"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.with_token_ids(load_documents(spark, data_dir), tokenizer)
    return bpe.with_decoded_text(encoded, tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _digest_of_ids(lambda ids: hashlib.sha256(ids).hexdigest(), "string").alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _groups_digest(
    ids_a: pa.Array, ids_b: pa.Array, sizes_a: pa.Array, sizes_b: pa.Array
) -> pa.Array:
    """Return the SHA-256 of each row's groups serialised as ``a1,a2|b1;a3|b2,b3``; "" if none."""
    (counts_a, row_offsets), counts_b = from_list_array(sizes_a), sizes_b.flatten()
    counts = np.column_stack([counts_a, counts_b]).ravel()
    is_a = np.repeat(np.tile([True, False], len(counts_a)), counts)
    bounds = lengths_to_offsets(counts)
    ids = np.empty(len(is_a), np.int32)
    ids[is_a], ids[~is_a] = ids_a.flatten(), ids_b.flatten()
    id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
    serialized = TextBatch.of(
        pc.binary_join_element_wise(id_strings, "", ",").take(ids)
    )
    data = serialized.data.copy()
    ends = serialized.offsets[bounds]
    data[ends[1::2] - 1], data[ends[2::2] - 1] = b"|;"
    rows = [data[start:end][:-1] for start, end in pairwise(ends[2 * row_offsets])]
    return pa.array(
        [hashlib.sha256(row).hexdigest() if len(row) else "" for row in rows]
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and report the corpus frequency of its links."""
    tokenizers = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL)
    digest = arrow_udf(_groups_digest, "string")
    size_columns = {"n_a": "ids_a", "n_b": "ids_b", "n_groups": "group_sizes_a"}
    aligned = alignment.with_alignment(
        load_documents(spark, data_dir), *tokenizers
    ).select(
        *["doc_id", "pairs", "pair_links"],
        *[
            size(column).cast("long").alias(name)
            for name, column in size_columns.items()
        ],
        digest("ids_a", "ids_b", "group_sizes_a", "group_sizes_b").alias(
            "groups_sha256"
        ),
    )
    stats = alignment.link_statistics(aligned).docs
    return stats.select(
        "doc_id", *size_columns, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions and the labels of mentions and notices."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return licenses.with_licenses(docs).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        size("notices").cast("long").alias("n_notices"),
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's fill-in-the-middle example and its restored text."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    restored = infilling.restored_text(col("output"), col("form"))
    return infilling.with_infilling(docs).select(
        *["doc_id", "n", "form", "prefix_chars", "middle_chars"],
        sha2("output", 256).alias("output_sha256"),
        sha2(restored, 256).alias("restored_sha256"),
    )
