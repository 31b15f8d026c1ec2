"""Test pattern- and disclosure-based PII redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import takewhile

from pyspark.sql import functions as F

from roadflow.llm import queries
from roadflow.llm.pii import DisclosureRules, sanitize
from tests.compare import assert_rows, get_executed_plan
from tests.llm.corpora import EDGE_CASE_DOCS, documents, enumerate_docs, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PATTERNS_ONLY = DisclosureRules(max_disclosure=float("inf"))
FILLER = [f"Ask at the harbour or write to us. Quite {prose(i, 80)}" for i in range(40)]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_regex_spans(text):
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def sanitize_texts(spark, texts, rules=None):
    rows = (
        sanitize(documents(spark, enumerate_docs(texts)), rules)
        .orderBy("doc_id")
        .collect()
    )
    return [row.sanitized_text for row in rows]


def test_spans_match_regex_reference(spark):
    fragments = [
        *"a Z_ @ @ . . - + ( ) 0 7 255 256 😀 é x@y.z 1.2.3 +1".split(),
        " ",
        " ",
        "\n",
    ]
    fragments += ["4111 1111 1111 1111", "0000000", "555-0100", "99999999999"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1_500)]
    docs = (
        enumerate_docs([*texts, "a@b.c_d@e.f", "+3 0569 3090 2590 4"]) + EDGE_CASE_DOCS
    )
    docs += [(None, "a@b.c"), (903, "1.1.1.1"), (903, "1.1.1.1")]
    result_df = sanitize(documents(spark, docs), PATTERNS_ONLY)
    expected = sorted(repr((text, find_regex_spans(text))) for _, text in docs)
    rows = result_df.select("text", "spans").toArrow().to_pylist()
    assert sorted(repr(tuple(row.values())) for row in rows) == expected


def test_replaces_entities_with_tags(spark):
    texts = [
        "😀 write to jo@example.org, or call +1 (202) 555-0100.",
        "from 192.0.2.1 paid 4111-1111-1111-1111 not 4111-1111-1111-1112 or 1.2.3.400",
        "192.0.2.1@example.org",
        None,
    ]
    assert sanitize_texts(spark, texts) == [
        "😀 write to [EMAIL], or call [PHONE].",
        "from [IP] paid [CARD] not 4111-1111-1111-1112 or 1.2.3.400",
        "[EMAIL]",
        "",
    ]


def test_generalizes_or_removes_identifying_terms(spark):
    padding = " the" * 12
    texts = [
        f"Ask Harlow Quigg at jo@example.org{padding} HARLOW",
        "Zyx, or write to harlow: JO@example.org Quigg",
        "Zyx jo@example.org Once",
        "Copied al@example.org",
        "Copied al@example.org",
    ]
    assert sanitize_texts(spark, texts + FILLER) == [
        f"Ask har* qui* at [EMAIL]{padding} har*",
        "[REMOVED], or write to har*: [EMAIL] qui*",
        "[REMOVED] [EMAIL] o*",
        "[REMOVED] [EMAIL]",
        "[REMOVED] [EMAIL]",
        *FILLER,
    ]


def test_masks_rare_term_when_entity_appears_in_only_one_document(spark):
    texts = [
        "Ask Harlow at jo@example.org",
        "Quigg at +1 (202) 555-0100",
        "Ask Harkness",
    ]
    assert sanitize_texts(spark, texts + FILLER) == [
        "Ask har* at [EMAIL]",
        "qui* at [PHONE]",
        "Ask Harkness",
        *FILLER,
    ]


def test_masks_identifying_term_at_any_distance_from_its_entity(spark):
    padding = " the" * 12
    texts = [
        "Ask Harlow at jo@example.org",
        f"Harlow,{padding} jo@example.org",
        "Quigg at 192.0.2.1",
        "Quigg al@example.org or 192.0.2.1",
        f"Quigg,{padding} jo@example.org",
    ]
    background_texts = [*FILLER, "the " * 100_000]
    assert sanitize_texts(spark, texts + background_texts) == [
        "Ask har* at [EMAIL]",
        f"har*,{padding} [EMAIL]",
        "qui* at [IP]",
        "qui* [EMAIL] or [IP]",
        f"Quigg,{padding} [EMAIL]",
        *background_texts,
    ]


def test_masks_strongly_associated_name_in_documents_without_the_entity(spark):
    texts_with_email = [f"{prose(i, 5)} Harlow Quigg jo@example.org" for i in range(30)]
    texts_without_email = ["😀 HARLOW Quigg was in hospital"] * 2 + [
        "Quigg," + " the" * 12 + " 192.0.2.1"
    ]
    clean_texts = ["Harkness was in hospital", None, *FILLER * 3, "the " * 100_000]
    docs_df = documents(
        spark, enumerate_docs(texts_with_email + texts_without_email + clean_texts)
    )
    rows = sanitize(docs_df).orderBy("doc_id").collect()
    assert [row.sanitized_text for row in rows[30:]] == [
        *["😀 har* qui* was in hospital"] * 2,
        "qui*," + " the" * 12 + " [IP]",
        *[text or "" for text in clean_texts],
    ]
    assert [tuple(span) for span in rows[30].spans] == [("term", 2, 8), ("term", 9, 14)]


def test_duplicate_passages_and_common_words_do_not_trigger_global_masking(spark):
    padding = " the" * 30
    duplicate_passages = [
        f"Harlow jo@example.org{padding} {prose(i, 5)}" for i in range(30)
    ]
    distinct_passages = [f"{prose(i, 5)} Quigg al@example.org" for i in range(6)]
    clean_texts = [
        "Harlow was in hospital",
        *["Quigg was in hospital"] * 3,
        "the " * 100_000,
    ]
    sanitized = sanitize_texts(
        spark, duplicate_passages + distinct_passages + clean_texts
    )
    assert not re.search("Harlow|Quigg", " ".join(sanitized[:36]))
    assert sanitized[36:] == clean_texts


def test_counts_word_between_two_entity_mentions_once(spark):
    context = "is where you can write, and once more it reads"
    sanitized = sanitize_texts(spark, [f"jo@example.org {context} jo@example.org"])
    assert sanitized == [f"[EMAIL] {context} [EMAIL]"]


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "x@y" + ".z" * 50_000,
        "me@a.b " * 30_000,
    ]
    result_df = sanitize(documents(spark, enumerate_docs(texts)))
    assert_rows(
        result_df.select("doc_id", "n_email", "n_card", F.length("sanitized_text")),
        [(0, 0, 0, 300_002), (1, 0, 0, 200_000), (2, 1, 0, 7), (3, 30_000, 0, 240_000)],
    )


def test_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_executed_plan(
        sanitize(documents(spark, enumerate_docs(["jo@example.org", "clean"])))
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_query_reports_pii_in_sample_docs(spark, data_dir, sample_docs):
    def summarize_spans(spans):
        serialized = ",".join(":".join(map(str, span.values())) for span in spans)
        counts = [sum(span["kind"] == kind for span in spans) for kind in PATTERNS]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    result_df = queries.personal_data(spark, data_dir).drop("spans", "n_term", "text")
    assert_rows(
        result_df,
        [
            (doc_id, *summarize_spans(find_regex_spans(text)))
            for doc_id, text in sample_docs
        ],
    )


def reference_sanitize(texts, reach, max_disclosure):
    """Sanitize whitespace-delimited texts, treating each word that contains "@" as an entity."""

    def get_term_forms(word):
        return [word, *[f"{word[:length]}*" for length in (3, 1) if len(word) > length]]

    def get_context_positions(words, positions):
        return list(takewhile(lambda i: "@" not in words[i], positions))[:reach]

    docs = [text.lower().split() for text in texts]
    context_sizes = Counter()
    cooccurrences = Counter()
    terms = re.findall(r"\w+", " ".join(texts).lower())
    corpus_counts = Counter(form for term in terms for form in get_term_forms(term))
    for words in docs:
        context_pairs = {
            (entity, position)
            for i, entity in enumerate(words)
            if "@" in entity
            for side in (range(i - 1, -1, -1), range(i + 1, len(words)))
            for position in get_context_positions(words, side)
        }
        context_sizes.update(entity for entity, _ in context_pairs)
        cooccurrences.update(
            (entity, form)
            for entity, i in context_pairs
            for form in get_term_forms(words[i])
        )

    def discloses(form, entity):
        prior = context_sizes[entity] / len(terms)
        posterior = (cooccurrences[entity, form] + prior) / (corpus_counts[form] + 1)
        return prior and math.log(posterior / prior) >= -max_disclosure * math.log(
            prior
        )

    def sanitize_word(word, entities):
        hierarchy = [*get_term_forms(word.lower()), "[REMOVED]"]
        unsafe_levels = [
            i
            for i, form in enumerate(hierarchy)
            if any(discloses(form, e) for e in entities)
        ]
        return (
            "[EMAIL]"
            if "@" in word
            else hierarchy[unsafe_levels[-1] + 1] if 0 in unsafe_levels else word
        )

    for text, words in zip(texts, docs, strict=True):
        yield " ".join(
            sanitize_word(word, [w for w in words if "@" in w]) for word in text.split()
        )


def test_disclosure_masking_matches_brute_force(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcDeFgh", k=rng.randint(1, 6))) for _ in range(400)]
    addresses = [f"user{i}@example.org" for i in range(25)]
    weights = [*[1 / rank for rank in range(1, 401)], *[0.01] * 25]
    texts = [
        " ".join(rng.choices(words + addresses, weights, k=25)) for _ in range(120)
    ]
    expected = list(reference_sanitize(texts, reach=3, max_disclosure=0.35))
    assert all(marker in " ".join(expected) for marker in ("*", "[REMOVED]", "[EMAIL]"))
    assert (
        sanitize_texts(spark, texts, DisclosureRules(3, max_disclosure=0.35))
        == expected
    )
