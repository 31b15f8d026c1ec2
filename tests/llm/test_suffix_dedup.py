"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm import queries
from roadflow.llm.multikey import multikey_quicksort
from roadflow.llm.suffix_dedup import remove_repeated_substrings
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    enumerate_docs,
    prose,
    utf8,
)


def dedup_brute_force(docs, width):
    def iter_windows(data):
        return (data[i : i + width] for i in range(len(data) - width + 1))

    counts = Counter(window for _, text in docs for window in iter_windows(utf8(text)))
    for doc_id, text in docs:
        data = utf8(text)
        dup_mask = np.zeros(len(data), bool)
        for i, window in enumerate(iter_windows(data)):
            if counts[window] > 1:
                dup_mask[i : i + width] = True
        boundaries = (
            np.flatnonzero(np.diff(np.pad(dup_mask, 1))).reshape(-1, 2).tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        deduped = np.frombuffer(data, np.uint8)[~dup_mask].tobytes()
        yield doc_id, len(data), int(dup_mask.sum()), spans, deduped


def assert_matches_brute_force(spark, docs, width, **options):
    result_df = remove_repeated_substrings(documents(spark, docs), width, **options)
    assert_rows(result_df.drop("text"), dedup_brute_force(docs, width))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=11, max_size=11).map(bytes)
    )
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    strings = [b"shared head " + string for string in strings * 2]
    matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(len(strings), 23)
    assert [strings[i] for i in multikey_quicksort(matrix)] == sorted(strings)


def test_min_repeat_length_is_inclusive(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=400))
    long, short = passage[:200], passage[201:]
    texts = [
        f"1{long}2",
        f"3{long}4",
        f"5{short}6",
        f"7{short}8",
        long[:120],
        long[120:],
    ]
    result_df = remove_repeated_substrings(documents(spark, enumerate_docs(texts)))
    assert_rows(
        result_df.select("doc_id", "n_removed"), enumerate([200, 200, 0, 0, 0, 0])
    )


def test_handles_near_duplicates_shared_passages_and_edge_cases(spark):
    base = prose("base", 400)
    passage = prose("passage", 60)
    texts = [
        *[replace_random_words(base, seed, edits=seed) for seed in range(6)],
        *[f"{prose(seed, 30)} {passage} {prose(-seed, 30)}" for seed in range(1, 5)],
        f"{prose('twice', 50)} between {prose('twice', 50)}",
        "ab" * 100,
        "cd" * 101,
        "\0" * 150,
        "\0" * 150,
    ]
    assert_matches_brute_force(spark, enumerate_docs(texts) + EDGE_CASE_DOCS, 200)


@pytest.mark.parametrize("width", [8, 13, 30])
def test_detects_repeats_across_bucket_boundaries(spark, width):
    rng = random.Random(width)

    def noise(length):
        return "".join(rng.choices("ab\0", k=length))

    line, passage = noise(width - 2), noise(width + 9)
    texts = [
        noise(9) + line + noise(20) + passage + noise(rng.randrange(9))
        for _ in range(30)
    ]
    assert_matches_brute_force(spark, enumerate_docs(texts), width, bucket_suffixes=5)


def test_query_matches_brute_force_on_sample_documents(spark, data_dir, sample_docs):
    assert_rows(
        queries.repeated_substrings(spark, data_dir),
        [
            (*fields, len(spans), hashlib.sha256(deduped).hexdigest())
            for *fields, spans, deduped in dedup_brute_force(sample_docs, 200)
        ],
    )
