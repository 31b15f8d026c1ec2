"""Test benchmark decontamination against brute-force n-gram matching."""

import hashlib
import re

from roadflow.llm import queries
from roadflow.llm.decontamination import with_contamination
from roadflow.sources.tables import create_literal_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    enumerate_docs,
    prose,
    utf8,
)

BENCHMARK_WORDS = [f"q{i}" for i in range(30)]


def ngrams(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def decontaminate_brute_force(docs, items, is_match=tuple.__eq__):
    def tokenize_words(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", utf8(text).lower())

    tokenized_items = [
        (item_id, words) for item_id, text in items if (words := tokenize_words(text))
    ]
    windows = [
        (item_id, window)
        for item_id, words in tokenized_items
        for window in ngrams(words, min(13, len(words)))
    ]
    for doc_id, text in docs:
        words, matched_positions, matched_ids = tokenize_words(text), set(), set()
        ngrams_by_width = {
            width: ngrams(words, width)
            for width in {len(ngram) for _, ngram in windows}
        }
        vocabulary = set(words)
        for item_id, window in windows:
            if 2 * sum(word in vocabulary for word in window) < len(window):
                continue
            for i, passage in enumerate(ngrams_by_width[len(window)]):
                if is_match(window, passage):
                    matched_positions.update(range(i, i + len(window)))
                    matched_ids.add(item_id)
        sorted_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(matched_positions), sorted_ids, bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def test_handles_full_windows_short_items_and_edge_cases(spark):
    items = [
        (9, " ".join(BENCHMARK_WORDS)),
        (9, " ".join(BENCHMARK_WORDS)),
        (10, " ".join(BENCHMARK_WORDS[5:20]).upper()),
        (11, "Lone"),
        (12, "two École"),
        (13, "a short item of six words"),
        (14, "la " * 20),
        (None, "item without an id"),
        (15, None),
        (16, "?!"),
    ]
    texts = [
        " ".join(BENCHMARK_WORDS[:12]),
        ", ".join(BENCHMARK_WORDS[:13]),
        " ".join([*BENCHMARK_WORDS[:13], *["pad"] * 247]),
        " ".join([*BENCHMARK_WORDS[:13], *["pad"] * 248]),
        "\n".join([*BENCHMARK_WORDS[3:], "gap", *BENCHMARK_WORDS]).upper(),
        " ".join([*BENCHMARK_WORDS[:12], "changed", *BENCHMARK_WORDS[13:25]]),
        "lone_wolf alone, TWO École two école",
        "it is a short item of six words; an item without an id",
        "la " * 15,
    ]
    docs = (
        enumerate_docs(texts)
        + EDGE_CASE_DOCS
        + [(None, texts[1]), (904, texts[4]), (904, texts[4])]
    )
    result_df = with_contamination(documents(spark, docs), benchmark(spark, items))
    assert_rows(result_df.drop("text"), decontaminate_brute_force(docs, items))


def test_partial_containment_finds_edited_passages(spark):
    def has_six_of_ten_shingles(window, passage):
        return sum(map(tuple.__eq__, ngrams(window, 4), ngrams(passage, 4))) >= 6

    items = [(i, prose(i, 40)) for i in range(4)]
    docs = enumerate_docs(
        [
            f"{prose('x', 9)} {replace_random_words(items[i % 4][1], i, i)}"
            for i in range(14)
        ]
    )
    result_df = with_contamination(
        documents(spark, docs), benchmark(spark, items), containment_percent=60
    )
    assert_rows(
        result_df.drop("text"),
        decontaminate_brute_force(docs, items, has_six_of_ten_shingles),
    )


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = with_contamination(
        documents(spark, [(1, "some words")]), benchmark(spark, [])
    )
    assert_rows(result_df, [(1, "some words", 2, 0, [], False)])


def test_query_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    items = [
        (9, " ".join(BENCHMARK_WORDS)),
        (10, " ".join(BENCHMARK_WORDS[5:25])),
        (100, "q1 q2"),
        (7, "absent"),
    ]
    docs = enumerate_docs(
        [" ".join(BENCHMARK_WORDS), f"{prose(0, 90)} Q1, q2", prose(1, 40), "", None]
    )
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark(spark, items).write.parquet(str(tmp_path / "benchmark.parquet"))
    expected = [
        (
            *id_and_counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *id_and_counts, item_ids, is_contaminated in decontaminate_brute_force(
            docs, items
        )
    ]
    assert expected[0][4] == hashlib.sha256(b"10,100,9").hexdigest()
    assert_rows(queries.benchmark_contamination(spark, str(tmp_path)), expected)
