"""Test tokenizer alignment against the libraries' token IDs and a byte-by-byte reference."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadflow.llm import alignment, diagonal, queries
from tests.compare import assert_rows, get_executed_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    enumerate_docs,
    prose,
    write_documents,
)

EDGE_CASE_TEXTS = [
    "<|endoftext|> <s>a</s><unk> <0x41>",
    "a ▁ is no blank",
    "  two blanks, and   three \n\n\tit's  ",
    " ",
    "ab" * 700,
    "1234567890" * 30,
    "𝔘𝔫𝔦 🚦🚦 漢字かな",
]


def align_brute_force(ends_a, ends_b):
    """Return groups and links as token indices by mapping each byte to its token on both sides."""

    def map_bytes_to_tokens(ends):
        return [i for i, size in enumerate(np.diff([0, *ends])) for _ in range(size)]

    links = sorted(
        set(zip(map_bytes_to_tokens(ends_a), map_bytes_to_tokens(ends_b), strict=True))
    )
    groups = []
    for a, b in links:
        if not groups or (a not in groups[-1][0] and b not in groups[-1][1]):
            groups.append((set(), set()))
        groups[-1][0].add(a)
        groups[-1][1].add(b)
    return [(sorted(a), sorted(b)) for a, b in groups], links


@pytest.fixture(scope="module")
def align_slowly(byte_tokenizer, piece_model):
    """Return a reference aligner that computes a text's groups and links as token IDs."""
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.encode_special_tokens = True
    sp_model = SentencePieceProcessor(model_file=piece_model)

    def piece_to_bytes(piece):
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes.fromhex(piece[3:5])
        return piece.replace("▁", " ").encode()

    def align(text):
        if not text:
            return [], []
        encoded = tokenizer.encode(" " + text, add_special_tokens=False)
        ids_b = sp_model.encode(text)
        ids_a = encoded.ids
        piece_bytes = [piece_to_bytes(sp_model.id_to_piece(id_b)) for id_b in ids_b]
        if b"".join(piece_bytes) != f" {text}".encode():
            return [], []
        groups, links = align_brute_force(
            *[accumulate(map(len, s)) for s in (encoded.tokens, piece_bytes)]
        )
        return (
            [([ids_a[i] for i in a], [ids_b[i] for i in b]) for a, b in groups],
            [(ids_a[a], ids_b[b]) for a, b in links],
        )

    return align


def expected_rows(docs, align_slowly):
    aligned = [(doc_id, *align_slowly(text)) for doc_id, text in docs]
    pair_counts = Counter(p for *_, links in aligned for p in set(links))
    max_counts = defaultdict(int)
    for (id_a, _), count in pair_counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    for doc_id, groups, links in aligned:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield (
            doc_id,
            *[sum(len(group[side]) for group in groups) for side in (0, 1)],
            len(groups),
            len(links),
            sum(pair_counts[pair] == max_counts[pair[0]] for pair in links),
            sum(pair_counts[pair] for pair in links),
            hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
        )


# Run-length encoded token boundaries: a byte ends a token on both sides (=), one (a, b) or neither (-).
RUNS = st.lists(
    st.tuples(st.sampled_from(["=", "a", "b", "-", "ab", "a=b="]), st.integers(1, 150))
)


@given(RUNS)
@settings(deadline=None)
def test_diagonal_alignment_finds_all_groups_and_links(runs):
    boundaries = "".join(pattern * repeats for pattern, repeats in runs) + "="
    ends = [
        np.array([i + 1 for i, marker in enumerate(boundaries) if marker in side])
        for side in ("a=", "b=")
    ]
    result, (groups, links) = diagonal.align(*ends), align_brute_force(*ends)
    assert list(zip(result.last_a, result.last_b, strict=True)) == [
        (a[-1], b[-1]) for a, b in groups
    ]
    assert sorted(zip(result.linked_a, result.linked_b, strict=True)) == links


def test_query_matches_brute_force(spark, tmp_path, sample_docs, align_slowly):
    docs = [*sample_docs, *EDGE_CASE_DOCS, *enumerate_docs(EDGE_CASE_TEXTS)]
    result_df = queries.tokenizer_alignment(
        spark, write_documents(spark, tmp_path, docs)
    )
    bigint_columns = "doc_id n_a n_b n_groups n_links n_best count_sum".split()
    assert result_df.dtypes == [
        *[(name, "bigint") for name in bigint_columns],
        ("groups_sha256", "string"),
    ]
    assert_rows(result_df, expected_rows(docs, align_slowly))


def test_chunked_lexicon_gives_same_statistics(spark, byte_tokenizer, piece_model):
    docs_df = documents(
        spark, enumerate_docs([None, *[prose(seed, 40) for seed in range(20)]])
    )
    aligned_df = alignment.with_alignment(docs_df, byte_tokenizer, piece_model)
    baseline_stats = alignment.link_statistics(aligned_df)
    chunked_stats = alignment.link_statistics(
        aligned_df, baseline_stats.lexicon.count() // 3 + 1
    )
    assert_rows(chunked_stats.docs, collect_rows(baseline_stats.docs))
    assert "Exchange" not in get_executed_plan(aligned_df) + get_executed_plan(
        baseline_stats.docs
    )


def test_counts_pairs_once_per_row_and_marks_all_ties_as_best(spark):
    first, second, third = (7 << 32 | id_b for id_b in (1, 2, 3))
    rows = [
        ([first, second, third], [5, 1, 2]),
        ([first, second], [1, 1]),
        (None, None),
    ]
    aligned_df = spark.createDataFrame(rows, "pairs array<long>, pair_links array<int>")
    docs_df, lexicon_df = alignment.link_statistics(aligned_df)
    assert_rows(lexicon_df, [(7, 1, 2, True), (7, 2, 2, True), (7, 3, 1, False)])
    assert_rows(docs_df, [(8, 6, 14), (2, 2, 4), (0, 0, 0)])


def test_handles_column_name_collisions_and_invalid_utf8(
    spark, byte_tokenizer, piece_model
):
    extra_columns = {
        name: lit("mine")
        for name in ("doc", "pair", "a.b", "pairs", "N_BEST", "n_links")
    }
    text_col = when(col("doc_id") == 1, unhex(lit("61FF")).cast("string")).otherwise(
        "the"
    )
    docs_df = documents(spark, enumerate_docs(["", ""])).withColumns(
        {"text": text_col, **extra_columns}
    )
    aligned_df = alignment.with_alignment(docs_df, byte_tokenizer, piece_model)
    stats_df = alignment.link_statistics(aligned_df).docs
    assert_rows(
        stats_df.select(
            "doc_id", "doc", "pair", "`a.b`", "group_sizes_a", "n_links", "n_best"
        ),
        [(0, *["mine"] * 3, [1], 1, 1), (1, *["mine"] * 3, [], 0, 0)],
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_tables_without_tokens(spark, tmp_path, texts):
    result_df = queries.tokenizer_alignment(
        spark, write_documents(spark, tmp_path, enumerate_docs(texts))
    )
    assert_rows(
        result_df, [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))]
    )
