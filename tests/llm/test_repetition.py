"""Tests for repetition metrics against a pure-Python reference implementation."""

from collections import Counter

from roadflow.llm import queries
from roadflow.llm.repetition import RepetitionRules, with_repetition_verdicts
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, enumerate_docs, prose, utf8


def reference_metrics(text):
    def count_chars(words):
        return sum(len(word.decode()) for word in words)

    def dup_positions(n, include_first):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts, first_seen = Counter(ngrams), {}
        return {
            i + offset
            for i, ngram in enumerate(ngrams)
            if (
                counts[ngram] > 1
                if include_first
                else first_seen.setdefault(ngram, i) < i
            )
            for offset in range(n)
        }

    words, seen = utf8(text).split(), {}
    lines = [line for line in utf8(text).split(b"\n") if line.split()]
    duplicates = [line for i, line in enumerate(lines) if seen.setdefault(line, i) < i]
    return (
        len(words),
        count_chars(words),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines),
        len(duplicates),
        count_chars(b" ".join(duplicates).split()),
        len(dup_positions(3, include_first=True)),
        *[
            count_chars(words[i] for i in dup_positions(n, include_first=False))
            for n in range(5, 11)
        ],
    )


def test_metrics_match_reference(spark):
    texts = [
        "a b c a b c",
        "a a a a",
        "a b",
        "c a b",
        "same\nsame\n\n \n \nsame\r\n same\nsame",
        "<b>#1</b> & 100% | $é*",
        "one two three four five six " * 9,
        "a-very-long-word-1 a-very-long-word-2 x a-very-long-word-2 a-very-long-word-1 x",
    ]
    docs = enumerate_docs(texts) + EDGE_CASE_DOCS
    result_df = with_repetition_verdicts(documents(spark, docs)).drop(
        "text", "base_failed", "kept"
    )
    assert_rows(
        result_df, [(doc_id, *reference_metrics(text)) for doc_id, text in docs]
    )


def test_each_rule_rejects_violating_documents(spark):
    clean = prose("clean", 300)
    passage = prose("passage", 60).replace("\n", " ")
    texts = [
        clean,
        prose("short", 49),
        prose("just long enough", 50),
        "buy it now " * 40,
        f"{passage} {clean} {passage}",
        clean + "\nmenu" * 12 + "".join(f"\nitem{i}\nback" for i in range(20)),
    ]
    result_df = with_repetition_verdicts(documents(spark, enumerate_docs(texts)))
    verdicts = [
        (False, True),
        (True, False),
        (False, True),
        (True, False),
        *[(False, False)] * 2,
    ]
    assert_rows(
        result_df.select("doc_id", "base_failed", "kept"),
        [(doc_id, *verdict) for doc_id, verdict in enumerate(verdicts)],
    )


def test_ngram_sizes_and_thresholds_are_configurable(spark):
    rules = RepetitionRules(min_words=1, max_dup_ngram_char_shares={2: 0.25})
    docs_df = documents(spark, enumerate_docs(["a b c a b d e f", "a b c a b d e"]))
    result_df = with_repetition_verdicts(docs_df, rules).select(
        "doc_id", "dup_2gram_chars", "kept"
    )
    assert_rows(result_df, [(0, 2, True), (1, 2, False)])


def test_query_matches_reference_on_sample_documents(spark, data_dir, sample_docs):
    result_df = queries.repetition_quality(spark, data_dir).drop("base_failed", "kept")
    assert_rows(
        result_df, [(doc_id, *reference_metrics(text)) for doc_id, text in sample_docs]
    )
