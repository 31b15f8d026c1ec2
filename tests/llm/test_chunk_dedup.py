"""Test content-defined chunking and chunk deduplication against sequential references."""

import random
import re
import string
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm import queries
from roadflow.llm.chunk_dedup import (
    _find_content_defined_cuts,
    chunk_offsets,
    remove_repeated_chunks,
)
from roadflow.llm.texts import TextBatch
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    enumerate_docs,
    prose,
    utf8,
)


def split_chunks(*texts):
    batch = TextBatch.of(pa.array(texts, pa.string()))
    return [
        batch.data[start:end].tobytes()
        for start, end in pairwise(chunk_offsets(batch, 16))
    ]


def reference_dedup(docs):
    """Deduplicate chunks in ID order, plus 51-word windows that chunk matching could miss."""
    seen, first_ends = set(), {}

    def is_duplicate(chunk):
        return chunk in seen or bool(seen.add(chunk))

    def needs_window_fallback(passage):
        cuts, _ = _find_content_defined_cuts(TextBatch.of(pa.array([passage])), 16)
        stable_cuts = [cut for cut in cuts if 32 <= cut < len(passage) - 16]
        return not stable_cuts or stable_cuts[-1] - stable_cuts[0] < 140

    sorted_docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    for row_index, (doc_id, text) in enumerate(sorted_docs):
        data, duplicate_mask = utf8(text), []
        for chunk in split_chunks(text):
            duplicate_mask += [is_duplicate(chunk)] * len(chunk)
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        for (start, _), (_, end) in zip(word_spans, word_spans[50:], strict=False):
            passage = data[start:end]
            if first_ends.setdefault(passage, (row_index, end)) <= (
                row_index,
                start,
            ) and needs_window_fallback(passage):
                duplicate_mask[start:end] = [True] * len(passage)
        groups = groupby(zip(duplicate_mask, data, strict=True), lambda pair: pair[0])
        runs = [
            (duplicated, bytes(byte for _, byte in run)) for duplicated, run in groups
        ]
        deduplicated = b"".join(
            run
            for duplicated, run in runs
            if not duplicated or (len(run) < 140 and len(run.split()) < 51)
        )
        yield doc_id, len(data) - len(deduplicated), deduplicated.decode()


def splitmix64(value):
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


@settings(deadline=None)
@given(st.text("ab c\né语", max_size=60), st.integers(0, 120))
def test_cuts_match_local_minima_of_reference_gear_hash(prefix, num_words):
    data = utf8(prefix + prose(num_words, num_words))
    forced_rank = (-1, 0)
    excluded_rank = (2, 0)
    ranks, gear_hash, line_start = [forced_rank], 0, 0
    for i, (prev_byte, next_byte) in enumerate(pairwise(data), start=1):
        gear_hash = (2 * gear_hash + splitmix64(prev_byte + 1)) % 2**16
        if prev_byte == ord("\n") != next_byte:
            ranks, line_start = [*ranks, forced_rank], i
        elif i - line_start < 16 or next_byte & 0xC0 == 0x80:
            ranks.append(excluded_rank)
        else:
            ranks.append((prev_byte != ord(" "), gear_hash))
    padded = [forced_rank] * 16 + ranks + [forced_rank] * 17
    expected = [
        i
        for i, rank in enumerate(padded[16 : len(data) + 17])
        if rank == forced_rank
        or min(padded[i : i + 16]) > rank <= min(padded[i + 17 : i + 33])
    ]
    assert (
        _find_content_defined_cuts(TextBatch.of(pa.array([data])), 16)[0].tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.text("ab c\né语😀", max_size=150), min_size=1))
def test_chunks_respect_utf8_boundaries_and_are_batch_independent(texts):
    batch_chunks = split_chunks(*texts)
    assert batch_chunks == [chunk for text in texts for chunk in split_chunks(text)]
    assert "".join(chunk.decode() for chunk in batch_chunks) == "".join(texts)


@pytest.mark.parametrize("separator", [" ", ""])
def test_insertion_changes_only_nearby_chunks(separator):
    text = separator.join(prose("shifted", 2_000).split())
    before = split_chunks(text)
    after = split_chunks(text[:500] + "inserted" + text[500:])
    assert len(before) > 200
    assert len(set(after) - set(before)) <= 3


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = prose("passage", 55).replace("\n", " ")
    phrase = prose("phrase", 12)
    texts_with_passage = [
        f"{prose(seed, 40 + seed)} {passage} {prose(-seed, 40)}" for seed in range(1, 6)
    ]
    clean_texts = [
        f"{prose(seed, 90)}\n{phrase}\n{prose(-seed, 9)}" for seed in range(10, 13)
    ]
    docs = enumerate_docs(texts_with_passage + clean_texts)[::-1]
    for row in remove_repeated_chunks(documents(spark, docs)).collect():
        if 0 < row.doc_id < len(texts_with_passage):
            ((start, end),) = row.spans
            assert utf8(row.text)[start:end].strip() in utf8(passage)
            assert row.n_removed == end - start > 0.6 * len(utf8(passage))
        else:
            assert row.kept_text == row.text


@pytest.mark.parametrize("period", ["x", "a ", "语😀", "to and fro "])
def test_periodic_text_yields_bounded_chunks_shared_across_lengths(period):
    shorter = split_chunks(period * 300)
    longer = split_chunks(period * 431)
    assert max(map(len, longer)) <= 64
    assert "".join(chunk.decode() for chunk in longer) == period * 431
    assert len(set(longer) - set(shorter)) <= 2


def test_deduplicates_short_word_passages_of_at_least_51_words(spark):
    def generate_short_words(seed, num_words, word_length):
        rng = random.Random(seed)
        return " ".join(
            "".join(rng.choices(string.ascii_uppercase, k=word_length))
            for _ in range(num_words)
        )

    passages = [generate_short_words(seed, 51, 1 + seed % 4) for seed in range(40)]
    passages += [" ".join("A" * 51), " ".join("B" * 53)]
    phrase = generate_short_words(99, 50, 1)
    texts = [
        f"{prose(i, 20)} before{i} {passage} after{i} {prose(-1 - i, 20)}"
        for i, passage in enumerate([phrase, phrase, *passages, *passages])
    ]
    rows = (
        remove_repeated_chunks(documents(spark, enumerate_docs(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows[: -len(passages)]] == texts[: -len(passages)]
    for row, passage in zip(rows[-len(passages) :], passages, strict=True):
        assert passage not in row.kept_text
        assert min(len(passage), 140) <= row.n_removed <= len(passage) + 2


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_matches_sequential_reference(spark, partitions):
    base_text = prose("base", 300)
    texts = [
        *[replace_random_words(base_text, seed, seed) for seed in range(8)],
        (prose("own", 40) + "\n") * 3,
    ]
    docs = (enumerate_docs(texts) + EDGE_CASE_DOCS + [(None, base_text)])[::-1]
    result_df = remove_repeated_chunks(documents(spark, docs, partitions))
    assert_rows(
        result_df.select("doc_id", "n_removed", "kept_text"), reference_dedup(docs)
    )


def test_query_deduplicates_sample_docs(spark, data_dir, sample_docs):
    result_df = queries.repeated_chunks(spark, data_dir).select(
        "doc_id", "n_removed", "text"
    )
    assert_rows(result_df, reference_dedup(sample_docs))


def test_common_chunk_threshold_does_not_change_result(spark, monkeypatch):
    texts = [f"{prose(i, 30)}\n{prose(i % 2 and i % 24, 80)}" for i in range(1, 49)]
    docs_df = documents(spark, [*enumerate_docs(texts), (None, texts[1])]).repartition(
        6, "doc_id"
    )
    expected = [tuple(row) for row in run_chunk_dedup(docs_df).collect()]
    assert sum(n_removed > 0 for _, n_removed, _ in expected) > 30
    monkeypatch.setattr("roadflow.llm.chunk_dedup._COMMON_BATCHES", 2)
    assert_rows(run_chunk_dedup(docs_df), expected)


def run_chunk_dedup(docs_df):
    return remove_repeated_chunks(docs_df).select("doc_id", "n_removed", "kept_text")
