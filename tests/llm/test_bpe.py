"""Test BPE encoding with forced token boundaries against the `tokenizers` library."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadflow.llm import queries
from roadflow.llm.bpe import with_decoded_text, with_token_ids
from roadflow.llm.byte_bpe import Encoder
from roadflow.llm.texts import TextBatch
from roadflow.sources.tables import create_literal_df
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, enumerate_docs

EDGE_CASE_FRAGMENTS = [
    *"' s t re ve m ll d a S 1 é 语 ! <| <|endoftext|> the".split(),
    *" \n\t \x1c\0",
]


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_file(byte_tokenizer)


@pytest.fixture(scope="module")
def encoder(byte_tokenizer):
    return Encoder(Path(byte_tokenizer).read_text("utf-8"))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoding_matches_library_for_arbitrary_text(library, encoder, texts):
    token_ids = encoder.encode(TextBatch.of(pa.array(texts))).to_pylist()
    assert token_ids == [encode_token_ids(library, text) for text in texts]


def test_splits_word_at_byte_pair_absent_from_vocabulary(library, encoder):
    assert not any("qz" in token for token in library.get_vocab())
    assert encoder.cuts(TextBatch.of(pa.array(["iraqzone"]))).tolist() == [0, 4, 8]


def test_long_fragments_and_edge_cases_round_trip(spark, byte_tokenizer, library):
    texts = [
        "ACGT" * 5_000,
        "-" * 10_001,
        " " * 999 + "x",
        "internationalisation" * 40,
        "1" * 65,
    ]
    docs = enumerate_docs(texts) + EDGE_CASE_DOCS
    encoded_df = with_token_ids(documents(spark, docs), byte_tokenizer)
    assert_rows(
        with_decoded_text(encoded_df, byte_tokenizer),
        [
            (doc_id, text, encode_token_ids(library, text), text or "")
            for doc_id, text in docs
        ],
    )


def test_special_tokens_can_be_encoded_as_plain_text(spark, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    text = "a <|endoftext|> b"
    tokenizer.encode_special_tokens = True
    result_df = with_token_ids(documents(spark, [(0, text)]), byte_tokenizer, False)
    assert_rows(result_df.select("ids"), [(encode_token_ids(tokenizer, text),)])


def test_decoding_matches_library_for_invalid_ids(spark, byte_tokenizer, library):
    id_lists = np.random.default_rng(0).integers(0, 300, (300, 6)).tolist() + [
        [50256, 99_999, 64]
    ]
    ids_df = create_literal_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert_rows(
        with_decoded_text(ids_df, byte_tokenizer).select("decoded"), zip(expected)
    )


def test_rejects_non_byte_level_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_ids(documents(spark, []), word_tokenizer)


def test_query_returns_token_counts_and_hashes_for_sample_docs(
    spark, data_dir, sample_docs, library
):
    def summarize_encoding(text):
        ids = np.array(encode_token_ids(library, text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [(doc_id, *summarize_encoding(text)) for doc_id, text in sample_docs]
    assert_rows(queries.bpe_round_trip(spark, data_dir), expected)
