"""Tests for Re-Pair grammar compression and for full and range reads of token shards."""

import string
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadflow.llm import queries, vocabulary
from roadflow.llm.grammar import Grammar
from roadflow.llm.texts import TextBatch
from roadflow.llm.token_shards import (
    read_token_range,
    read_token_shards,
    write_token_shards,
)
from roadflow.llm.word_encoder import WordEncoder
from roadflow.sources import files
from tests.compare import assert_rows, collect_rows
from tests.faults import Stopped
from tests.llm.corpora import EDGE_CASE_DOCS, documents, enumerate_docs, prose

TEXTS = [
    "It's 12:30, isn't it?! 'tis 'S.'s",
    "ΟΔΟΣ. ΟΔΟΣ é ́e a;̸ ≮",
    "a<|endoftext|>, <|startoftext|>b <|ENDOFTEXT|>",
    *[prose(seed, 20 * seed) for seed in range(25)],
]


def encode_docs(tokenizer_file, docs):
    encode = Tokenizer.from_file(tokenizer_file).encode
    return [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in docs
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3), min_size=1), min_size=1),
    st.sampled_from([4, 59_999, 100_000]),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(phrases, vocabulary_size, data):
    ids = (
        vocabulary_size
        - 1
        - np.concatenate([phrase * len(phrase) for phrase in phrases])
    )
    grammar = Grammar.compress(ids, vocabulary_size)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_compression_builds_nested_rules():
    phrase = np.random.default_rng(0).integers(0, 1_000, 64)
    grammar = Grammar.compress(np.tile(phrase, 500), 1_000)
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 300
    assert grammar.lengths.max() >= 64


def highest_pair_count(grammar):
    return max(Counter(pairwise(grammar.sequence.tolist())).values(), default=0)


def test_symbol_dtype_widens_on_16_bit_overflow():
    ids = np.tile(np.random.default_rng(0).integers(0, 60_000, 30_000), 6)
    grammar = Grammar.compress(ids, 60_000)
    assert len(grammar.rules) > 2**16 - 60_000 and grammar.sequence.itemsize == 4
    assert highest_pair_count(grammar) < 5
    assert (grammar.expand(0, len(ids)) == ids).all()


def test_full_cache_adapts_to_new_vocabulary(monkeypatch):
    def fake_encode(pieces):
        miss_counts.append(len(pieces))
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    monkeypatch.setattr(vocabulary, "_CACHE_BYTES", 10_000)
    cache = vocabulary.PieceCache(fake_encode)
    miss_counts = []
    for prefix in ["old"] * 3 + ["new"] * 6:
        words = [f"{prefix}{i}".encode() for i in range(300)]
        ids, _ = cache.encode(pa.array(words, pa.large_binary()))
        assert ids.tolist() == list(map(len, words))
    assert (miss_counts[:4], miss_counts[-1]) == ([300, 0, 0, 300], 0)


def test_large_id_pairs_do_not_collide_in_long_shard():
    ids = (1 << 23) + np.random.default_rng(0).integers(0, 50, 70_000)
    grammar = Grammar.compress(ids, (1 << 23) + 50)
    assert highest_pair_count(grammar) < 5
    assert (grammar.expand(0, len(ids)) == ids).all()


def test_compression_replaces_all_frequent_pairs():
    grammar = Grammar.compress(
        np.random.default_rng(0).zipf(1.3, 200_000) % 5_000, 5_000
    )
    assert highest_pair_count(grammar) == 4 and grammar.sequence.itemsize == 2


@pytest.fixture(scope="module")
def encoders(word_tokenizer):
    return WordEncoder(Path(word_tokenizer).read_text("utf-8")), Tokenizer.from_file(
        word_tokenizer
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(st.characters(max_codepoint=0x3FF, categories=["L"])) | st.text())
)
def test_per_word_encoding_matches_full_text_encoding(encoders, words):
    (encoder, reference), text = encoders, " ".join(words)
    assert encoder.words_stand_alone
    ids, _ = encoder.encode(TextBatch.of(pa.array([text])))
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*string.punctuation, *"asé 7\u0338", "the", "<|endoftext|>"])
    )
)
def test_punctuation_splitting_matches_reference_tokenizer(encoders, parts):
    (encoder, reference), text = encoders, "".join(parts) + "s".join(parts)
    ids, _ = encoder.encode(TextBatch.of(pa.array([text])))
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("tokenizer", ["word_tokenizer", "byte_tokenizer"])
def test_documents_round_trip_in_id_order(spark, tmp_path, request, tokenizer):
    tokenizer_file = request.getfixturevalue(tokenizer)
    docs = (enumerate_docs(TEXTS) + EDGE_CASE_DOCS)[::-1]
    write_token_shards(
        documents(spark, docs), str(tmp_path), tokenizer_file, 2, shard_tokens=900
    )
    result = read_token_shards(spark, str(tmp_path)).toArrow().sort_by("start")
    doc_ids, starts, token_lists = zip(*collect_rows(result), strict=True)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(starts) == np.cumsum([0, *map(len, token_lists)])[:-1].tolist()
    assert sorted(map(repr, zip(doc_ids, token_lists, strict=True))) == sorted(
        map(repr, encode_docs(tokenizer_file, docs))
    )


def test_range_reads_match_token_stream_slices(spark, tmp_path, word_tokenizer):
    docs = enumerate_docs(TEXTS)
    shard_dir = str(tmp_path)
    write_token_shards(
        documents(spark, docs), shard_dir, word_tokenizer, 2, shard_tokens=900
    )
    stream = [token for _, ids in encode_docs(word_tokenizer, docs) for token in ids]
    for start, stop in [
        (0, 1),
        (777, 9_000),
        (len(stream) - 3, len(stream) + 9),
        (50, 50),
    ]:
        chunks = sorted(collect_rows(read_token_range(spark, shard_dir, start, stop)))
        assert [token for _, ids in chunks for token in ids] == stream[start:stop]


def test_empty_stream_is_committed_and_cannot_be_overwritten(
    spark, tmp_path, word_tokenizer
):
    with pytest.raises(FileNotFoundError):
        read_token_shards(spark, str(tmp_path))
    write_token_shards(documents(spark, []), str(tmp_path), word_tokenizer, 2)
    assert read_token_shards(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError, match="already holds"):
        write_token_shards(documents(spark, []), str(tmp_path), word_tokenizer, 2)


def test_retry_succeeds_after_failure_before_index_commit(
    spark, tmp_path, word_tokenizer
):
    docs_df = documents(spark, enumerate_docs(TEXTS)).selectExpr(
        "*", "'mine' AS tie", "'mine' AS part"
    )
    # This EOS token ID leaves no room for grammar rule IDs in 16 bits.
    args = docs_df, str(tmp_path), word_tokenizer, 2**16 - 1
    with patch.object(files, "publish_text", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        write_token_shards(*args)
    write_token_shards(*args)
    encoded_docs = encode_docs(word_tokenizer, enumerate_docs(TEXTS))
    expected = [(doc_id, [*ids[:-1], 2**16 - 1]) for doc_id, ids in encoded_docs]
    assert_rows(read_token_shards(spark, str(tmp_path)).drop("start"), expected)


def test_query_round_trips_sample_documents(
    spark, data_dir, sample_docs, word_tokenizer
):
    expected, start = [], 0
    for doc_id, ids in encode_docs(word_tokenizer, sorted(sample_docs)):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_rows(queries.token_shard_round_trip(spark, data_dir), expected)
