"""Token alignment between two tokenizers, per document and across a corpus.

Alignment is the first step in vocabulary transfer and cross-tokenizer distillation. Tokenizer A is
byte-level BPE and tokenizer B is SentencePiece. Both encode the text with a leading space. Shared
token boundaries split the two sequences into *groups*, and two tokens are *linked* if their byte
ranges overlap.

Alignment is a single narrow transformation. Only ID pair counts are shuffled, and their cardinality
is bounded by the two vocabulary sizes regardless of corpus size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    try_validate_utf8,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from roadflow.llm import diagonal
from roadflow.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    row_indices,
    run_offsets,
    to_list_array,
)
from roadflow.llm.byte_bpe import Encoder, check_supported, token_bytes
from roadflow.llm.corpus import (
    BATCH_BYTES,
    Columns,
    flat_map,
    text_columns,
    unpack_with_results,
    materialize,
)
from roadflow.llm.texts import TextBatch
from roadflow.llm.vocabulary import WorkerSingleton, read_definition, read_model

# An ID pair is packed into one integer: A's ID in the high bits, B's in the low ID_BITS bits.
ID_BITS = 32

_ALIGNMENT_SCHEMA = (
    "ids_a array<int>, ids_b array<int>, group_sizes_a array<int>, group_sizes_b array<int>, "
    "pairs array<long>, pair_links array<int>"
)
_STAT_COLUMNS = ("n_links", "n_best", "count_sum")

# The marker SentencePiece uses for a space.
_SENTENCEPIECE_SPACE = "▁"


class LinkStatistics(NamedTuple):
    """Per-document statistics (``docs``) and the corpus ``lexicon`` they are computed from."""

    docs: DataFrame
    lexicon: DataFrame


def with_alignment(
    docs: DataFrame, byte_tokenizer_file: str, sp_model_file: str
) -> DataFrame:
    """Encode each full text with both tokenizers, without special tokens, and align them. Adds:

    - ``ids_a`` and ``ids_b``: token IDs, with special token strings encoded as plain text;
    - ``group_sizes_a`` and ``group_sizes_b``: the number of tokens in each group, in order;
    - ``pairs``: the distinct linked pairs, packed as ``id_a << 32 | id_b`` in ascending order;
    - ``pair_links``: the link count for each pair.

    All six are empty if the text is null, empty or invalid UTF-8, or does not round-trip through
    both tokenizers (e.g. it contains U+2581). Duplicate rows get the same result, and empty input
    produces empty output. Other columns pass through unless an output column has the same name.
    """
    spark = docs.sparkSession
    definition = read_definition(spark, byte_tokenizer_file)
    check_supported(definition)
    aligner = WorkerSingleton(
        spark, (definition, read_model(spark, sp_model_file)), _Aligner
    )
    columns = text_columns(
        spark,
        try_validate_utf8("text"),
        lambda texts: aligner.get().align(texts),
        _ALIGNMENT_SCHEMA,
        BATCH_BYTES // 4,
    )
    return docs.withColumns(columns)


def link_statistics(
    aligned_df: DataFrame, max_broadcast_pairs: int = 4_000_000
) -> LinkStatistics:
    """Compute pair document frequencies from :func:`with_alignment` output and score each row.

    The lexicon contains ``id_a``, ``id_b``, ``documents`` (document frequency) and ``is_best``,
    which flags the most frequent pair for each ``id_a``, including ties. In each row, ``pairs`` and
    ``pair_links`` are replaced by:

    - ``n_links``: the total number of links;
    - ``n_best``: the number of links whose pair is flagged ``is_best``;
    - ``count_sum``: the pair document frequency summed over all links.

    Every row counts as a document, including duplicates and rows with a null ID. Rows without
    tokens get zeros, and empty input produces two empty DataFrames. Other columns pass through
    unless an output column has the same name. They are materialized once, so drop unused ones first.

    The rows are never shuffled. The lexicon is broadcast in chunks of up to roughly
    ``max_broadcast_pairs`` pairs (17 bytes per pair), with one pass over the rows per chunk.
    """
    link_columns = ["pairs", "pair_links"]
    doc_struct = (
        struct("*").withField("n_links", lit(0)).dropFields(*link_columns).alias("doc")
    )
    df = materialize(aligned_df.select(doc_struct, *link_columns), "aligned")
    lexicon = materialize(_build_lexicon(df), "lexicon")
    num_chunks = max(math.ceil(lexicon.count() / max_broadcast_pairs), 1)
    df = df.withColumns(dict.fromkeys(_STAT_COLUMNS, lit(0)))
    for chunk in range(num_chunks):
        if chunk:
            df = materialize(df, "partly-rated")
        stats = _score_links(
            lexicon.where(pmod(xxhash64("pair"), lit(num_chunks)) == chunk)
        )
        df = df.withColumns({name: col(name) + stats[name] for name in _STAT_COLUMNS})
    scored_df = unpack_with_results(df, {name: col(name) for name in _STAT_COLUMNS})
    return LinkStatistics(scored_df, lexicon.drop("pair"))


def _build_lexicon(df: DataFrame) -> DataFrame:
    def count_pairs(batch: pa.RecordBatch) -> Iterator[Columns]:
        pair_counts = batch["pairs"].flatten().value_counts()
        yield {
            "pair": pair_counts.field("values"),
            "documents": pair_counts.field("counts"),
        }

    doc_freq = col("documents")
    return (
        flat_map(df.select("pairs"), count_pairs, "pair long, documents long")
        .groupBy("pair")
        .agg(F.sum(doc_freq).alias("documents"))
        .select(
            "pair",
            shiftright("pair", ID_BITS).cast("int").alias("id_a"),
            (col("pair") % (1 << ID_BITS)).cast("int").alias("id_b"),
            doc_freq,
        )
        .withColumn(
            "is_best", doc_freq == F.max(doc_freq).over(Window.partitionBy("id_a"))
        )
    )


def _score_links(lexicon_chunk: DataFrame) -> Column:
    """Compute per-row link statistics for the pairs in one lexicon chunk."""
    entries = (
        lexicon_chunk.select("pair", "documents", "is_best").toArrow().sort_by("pair")
    )
    broadcast = lexicon_chunk.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in entries]
    )

    def score_batch(pair_lists: pa.Array, link_lists: pa.Array) -> pa.Array:
        lexicon_pairs, doc_freq, is_best = broadcast.value
        pairs, offsets = from_list_array(pair_lists)
        encoded = pairs.dictionary_encode()
        unique_pairs = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        indices = np.searchsorted(lexicon_pairs, unique_pairs)
        in_lexicon = indices < np.searchsorted(lexicon_pairs, unique_pairs, "right")
        weights = np.zeros((len(_STAT_COLUMNS), len(unique_pairs)), np.int64)
        weights[0] = in_lexicon
        weights[1:, in_lexicon] = (
            is_best[indices[in_lexicon]],
            doc_freq[indices[in_lexicon]],
        )
        counts = link_lists.flatten().to_numpy()
        sums = [
            np.diff(lengths_to_offsets(weight[codes] * counts)[offsets])
            for weight in weights
        ]
        return pa.StructArray.from_arrays(sums, _STAT_COLUMNS)

    return arrow_udf(score_batch, ", ".join(f"{name} long" for name in _STAT_COLUMNS))(
        "pairs", "pair_links"
    )


class _Tokens(NamedTuple):
    """A batch of tokenized texts, stored as flat token ``ids`` and per-text ``offsets``."""

    ids: np.ndarray
    offsets: np.ndarray

    def spell(self, vocabulary: pa.Array) -> pa.Array:
        pieces = TextBatch.of(vocabulary.take(self.ids))
        return TextBatch(pieces.data, pieces.offsets[self.offsets]).to_arrow()

    def only_of(self, row_mask: np.ndarray) -> "_Tokens":
        counts = np.diff(self.offsets)
        return _Tokens(
            self.ids[np.repeat(row_mask, counts)], lengths_to_offsets(counts * row_mask)
        )

    def ends(self, vocabulary: pa.Array) -> np.ndarray:
        return np.cumsum(pc.binary_length(vocabulary).to_numpy()[self.ids])

    def group_sizes(self, last_indices: np.ndarray) -> pa.Array:
        sizes = np.diff(last_indices, prepend=-1).astype(np.int32)
        return to_list_array(sizes, np.searchsorted(last_indices, self.offsets))


class _Aligner:
    """Per-worker aligner holding both tokenizers and their ID-to-bytes lookup tables."""

    def __init__(self, definitions: tuple[str, bytes]) -> None:
        definition, model = definitions
        self._encoder = Encoder(definition, match_special_tokens=False)
        self._pieces = SentencePieceProcessor(model_proto=model)
        self._bytes_a = token_bytes(definition)
        piece_bytes = [
            self._piece_bytes(piece_id) for piece_id in range(len(self._pieces))
        ]
        self._bytes_b = pa.array(piece_bytes, pa.large_binary())

    def align(self, texts: TextBatch) -> Columns:
        """Align the batch as one sequence, since every text ends on a shared token boundary."""
        a, b = self._encode(texts)
        alignment = diagonal.align(a.ends(self._bytes_a), b.ends(self._bytes_b))
        shape = (len(texts), len(self._bytes_a), len(self._bytes_b))
        coords = (
            row_indices(a.offsets)[alignment.linked_a],
            a.ids[alignment.linked_a],
            b.ids[alignment.linked_b],
        )
        link_keys = np.sort(np.ravel_multi_index(coords, shape))
        runs = run_offsets(link_keys)
        text_indices, id_a, id_b = np.unravel_index(link_keys[runs[:-1]], shape)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return {
            "ids_a": to_list_array(*a),
            "ids_b": to_list_array(*b),
            "group_sizes_a": a.group_sizes(alignment.last_a),
            "group_sizes_b": b.group_sizes(alignment.last_b),
            "pairs": to_list_array(id_a << ID_BITS | id_b, offsets),
            "pair_links": to_list_array(np.diff(runs).astype(np.int32), offsets),
        }

    def _encode(self, texts: TextBatch) -> tuple[_Tokens, _Tokens]:
        """Encode with both tokenizers, keeping tokens only for texts that round-trip in both."""
        has_text = np.diff(texts.offsets) > 0
        data = np.insert(texts.data, texts.offsets[:-1][has_text], ord(" "))
        prefixed = TextBatch(data, texts.offsets + lengths_to_offsets(has_text))
        ids, offsets = from_list_array(self._encoder.encode(prefixed))
        a = _Tokens(ids.to_numpy(), offsets)
        piece_ids = self._pieces.encode_as_numpy(
            texts.to_arrow().to_pylist(), num_threads=1
        )
        b = _Tokens(
            np.concatenate(piece_ids), lengths_to_offsets(list(map(len, piece_ids)))
        )
        is_lossless = pc.and_(
            pc.equal(a.spell(self._bytes_a), prefixed.to_arrow()),
            pc.equal(b.spell(self._bytes_b), prefixed.to_arrow()),
        ).to_numpy(zero_copy_only=False)
        return a.only_of(is_lossless), b.only_of(is_lossless)

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._pieces.id_to_piece(piece_id)
        if self._pieces.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
