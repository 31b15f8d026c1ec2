"""Information-theoretic PII sanitisation (Sanchez and Batet, 2016) using only built-in functions.

Protected entities are the addresses and numbers detected by regex. Masking them is not enough,
because context words such as a surname or street name can re-identify them. This risk is estimated
from the corpus. Let P(e) be the fraction of all words that fall in the context window of entity e.
Mentioning e discloses -log P(e) bits, and a term t discloses its pointwise mutual information
log(P(e | t) / P(e)). P(e | t) is smoothed towards P(e), so sparse evidence is down-weighted but
never ignored: a surname that occurs once in a large corpus, next to an address, still reveals it.

A term that exceeds the disclosure threshold is replaced by its most specific safe generalisation,
or removed if there is none. This applies to every document associated with the entity: one that
contains either the entity or an *identifying* term, which co-occurs with the entity in many
distinct passages and rarely appears elsewhere.

The full corpus is only scanned. Writes and shuffles are limited to word counts and documents
associated with entities.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from roadflow.llm.corpus import (
    pack_with_key,
    unpack_with_results,
    materialize,
    write_table,
)
from roadflow.llm.pii_patterns import (
    ENTITY_KINDS,
    extract_entities,
    extract_gaps,
    find_matches,
)
from roadflow.sources import scratch

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_KIND_NAMES = (*[kind.name for kind in ENTITY_KINDS], TERM_KIND)
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Two mentions count as the same passage if this many characters match on each side.
_PASSAGE_CHARS = 80


@dataclass(frozen=True)
class DisclosureRules:
    """Settings that determine when a term discloses an entity.

    The context window extends ``context_words`` words on each side of an entity, stopping at the
    adjacent entity. A term is safe if it discloses less than the fraction ``max_disclosure`` of an
    entity's information content. ``prior_words`` is the smoothing pseudocount: each term is treated
    as also occurring at that many random corpus positions. Terms are generalised by truncating them
    to each of ``prefix_lengths`` in turn.

    A revealing term identifies its entity if they co-occur in at least ``min_passages`` distinct
    passages that account for at least ``min_certainty`` of the term's occurrences. These passages
    are deduplicated, so ordinary words on a heavily duplicated page do not become identifiers.
    """

    context_words: int = 10
    max_disclosure: float = 0.85
    prior_words: float = 1.0
    prefix_lengths: tuple[int, ...] = (3, 1)
    min_passages: int = 3
    min_certainty: float = 0.75


def sanitize(docs: DataFrame, rules: DisclosureRules | None = None) -> DataFrame:
    """Mask personal data, and generalise the terms that would reveal it all the same.

    A term that gives an entity away is replaced throughout every text that holds the entity, at any
    distance and in any case, and throughout every text with a term that identifies the entity. A
    text with neither an entity nor such a term is never changed. Adds:

    - ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``n_term``;
    - ``spans`` of ``kind``, ``start`` and ``end`` in code points, by start and then kind;
    - ``sanitized_text``, with tags such as ``[EMAIL]``; a span inside another leaves no tag.

    A null or empty text gives zeros, no spans and an empty text. Repeated rows are treated alike
    and each is counted. Other columns pass through unless a result has their name.
    """
    rules = rules or DisclosureRules()
    spark = docs.sparkSession
    keyed_docs = pack_with_key(docs)
    text = make_valid_utf8(coalesce("doc.text", lit("")))
    texts = keyed_docs.withColumn("text", text)
    path, keys_path = (
        scratch.new_path(spark, name) for name in ("personal-data", "exposed-keys")
    )
    unchanged = keyed_docs.where(size(extract_entities(text)) == 0)
    with scratch.scope(spark):
        pii_docs = materialize(_holders(texts), "entity-holders")
        contexts = materialize(_extract_entity_contexts(pii_docs, rules), "contexts")
        revealing_forms = materialize(
            _find_revealing_forms(texts, contexts, rules), "revealing-forms"
        )
        identifiers = materialize(
            _find_identifying_terms(contexts, revealing_forms, rules),
            "identifying-terms",
        )
        doc_entities = _explode_entities(pii_docs)
        if not identifiers.isEmpty():
            resolved = materialize(
                _find_implied_entities(texts, identifiers), "named-entities"
            )
            keys = write_table(
                resolved.select("key").subtract(pii_docs.select("key")), keys_path
            )
            indirect_docs = texts.join(keys, "key", "left_semi").withColumn(
                "entities", extract_entities(text)
            )
            pii_docs = pii_docs.unionByName(
                materialize(_with_gaps(indirect_docs), "exposed-texts")
            )
            doc_entities, unchanged = doc_entities.unionByName(
                resolved
            ), unchanged.join(keys, "key", "left_anti")
        replacements = materialize(
            _choose_replacements(pii_docs, doc_entities, revealing_forms, rules),
            "replacements",
        )
        doc_spans = pii_docs.select("doc", "key").join(
            _build_redaction_spans(pii_docs, replacements), "key"
        )
        changed = write_table(doc_spans.drop("key"), path)
    spans = coalesce("spans", array())
    counts = {
        f"n_{name}": size(spans)
        - size(array_remove(spans["kind"], kind_index)).cast("long")
        for kind_index, name in enumerate(_KIND_NAMES)
    }
    resolved = transform(
        spans,
        lambda span: struct(
            _kind_name(span["kind"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    sanitized = when(size(spans) > 0, _apply_redactions(text, spans)).otherwise(text)
    return unpack_with_results(
        changed.unionByName(unchanged.select("doc"), allowMissingColumns=True),
        {**counts, "spans": resolved, "sanitized_text": sanitized},
    )


def _kind_name(kind_index: Column) -> Column:
    return lit(list(_KIND_NAMES))[kind_index]


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _generalize_term(term: Column, rules: DisclosureRules) -> Column:
    """Return an array of the term and its generalised forms, from most to least specific."""
    prefixes = [
        when(F.length(term) > length, concat(F.left(term, lit(length)), lit("*")))
        for length in sorted(rules.prefix_lengths, reverse=True)
    ]
    return array_compact(array(term, *prefixes))


def _holders(texts: DataFrame) -> DataFrame:
    """Return the rows that contain PII, with their ``entities`` and the surrounding ``gaps``."""
    # Use explode because filtering rows on array size would make Spark search every text twice.
    non_empty = F.filter(
        array(extract_entities(col("text"))), lambda entities: size(entities) > 0
    )
    return _with_gaps(texts.select("*", explode(non_empty).alias("entities")))


def _with_gaps(texts: DataFrame) -> DataFrame:
    gaps = extract_gaps(col("text"), col("entities"))
    return texts.select("doc", "key", "entities", gaps.alias("gaps"))


def _explode_entities(pii_docs: DataFrame) -> DataFrame:
    return pii_docs.select(
        "key", explode(array_distinct("entities.entity")).alias("entity")
    )


def _find_implied_entities(texts: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Return distinct (``key``, ``entity``) pairs for documents containing an identifying term."""
    return (
        texts.select("key", explode(_extract_terms(col("text"))).alias("word"))
        .join(identifiers, lower("word") == col("term"))
        .select("key", "entity")
        .distinct()
    )


def _extract_entity_contexts(pii_docs: DataFrame, rules: DisclosureRules) -> DataFrame:
    """Return one row per ``form`` of each entity context word; ``level`` 0 is the term itself."""
    window_size = rules.context_words
    gap_index = col("at")

    def build_mention(match: Column, index: Column) -> Column:
        left, right = (col("gaps")[i]["text"] for i in (index, index + 1))
        n_chars = lit(_PASSAGE_CHARS)
        passage_hash = xxhash64(F.right(left, n_chars), F.left(right, n_chars))
        return struct(match["entity"].alias("entity"), passage_hash.alias("passage"))

    def build_context(mention: Column, words: Column, count: Column | int) -> Column:
        return struct(mention.alias("mention"), F.slice(words, 1, count).alias("near"))

    prev_mention = get("mentions", gap_index - 1)
    next_mention = get("mentions", gap_index)
    # Avoid double-counting words between two mentions of the same entity.
    is_same_entity = prev_mention["entity"] == next_mention["entity"]
    n_remaining = when(is_same_entity, greatest(size("words") - window_size, lit(0)))
    contexts = array(
        build_context(prev_mention, col("words"), window_size),
        build_context(
            next_mention, reverse("words"), least(n_remaining, lit(window_size))
        ),
    )
    return (
        pii_docs.withColumn("mentions", transform("entities", build_mention))
        .select("key", "mentions", posexplode("gaps").alias("at", "gap"))
        .withColumn("words", _extract_terms(col("gap.text")))
        .select("key", inline(contexts))
        .where(col("mention").isNotNull())
        .withColumn("word", explode("near"))
        .select("key", "mention.*", lower("word").alias("term"))
        .select(
            "*", posexplode(_generalize_term(col("term"), rules)).alias("level", "form")
        )
    )


def _find_revealing_forms(
    texts: DataFrame, contexts: DataFrame, rules: DisclosureRules
) -> DataFrame:
    """Return the (``entity``, ``form``) pairs at or above the disclosure threshold."""
    words = texts.select(explode(_extract_terms(col("text"))).alias("word"))
    vocabulary = materialize(words.groupBy("word").count(), "vocabulary")
    total_words = vocabulary.agg(F.sum("count")).first()[0] or 0
    form_counts = (
        vocabulary.select(
            explode(_generalize_term(lower("word"), rules)).alias("form"), "count"
        )
        .groupBy("form")
        .agg(F.sum("count").alias("anywhere"))
    )
    context_sizes = (
        contexts.where(col("level") == 0)
        .groupBy("entity")
        .agg(F.count("*").alias("near"))
    )
    cooccurrences = contexts.groupBy("entity", "form").agg(
        F.count("*").alias("together")
    )
    p_entity = col("near") / total_words
    prior = rules.prior_words
    p_entity_given_form = (col("together") + prior * p_entity) / (
        col("anywhere") + prior
    )
    entity_bits = -log2(p_entity)
    disclosed_bits = entity_bits + log2(p_entity_given_form)
    return (
        materialize(cooccurrences, "co-occurrences")
        .join(materialize(context_sizes, "entity-sizes"), "entity")
        .join(materialize(form_counts, "form-counts"), "form")
        .where(disclosed_bits >= rules.max_disclosure * entity_bits)
        .select(
            "entity", "form", (col("anywhere") - col("together")).alias("elsewhere")
        )
    )


def _find_identifying_terms(
    contexts: DataFrame, revealing_forms: DataFrame, rules: DisclosureRules
) -> DataFrame:
    """Return the revealing terms that identify an ``entity`` even in documents that omit it."""
    n_passages = col("passages")
    candidates = (
        contexts.where(col("level") == 0)
        .groupBy("entity", "form")
        .agg(count_distinct("passage").alias("passages"))
        .where(n_passages >= rules.min_passages)
    )
    return (
        candidates.join(revealing_forms, ["entity", "form"])
        .where(n_passages >= rules.min_certainty * (n_passages + col("elsewhere")))
        .select("entity", col("form").alias("term"))
    )


def _choose_replacements(
    pii_docs: DataFrame,
    doc_entities: DataFrame,
    revealing_forms: DataFrame,
    rules: DisclosureRules,
) -> DataFrame:
    """Choose the most specific safe replacement for each revealing ``term`` in each document."""
    words = _extract_terms(array_join("gaps.text", " "))
    terms = array_distinct(transform(words, lambda word: lower(word)))
    safe_form = get(_generalize_term(col("term"), rules), col("last_level") + 1)
    # Join on form first to limit fan-out: a form reveals few entities; an entity can have many forms.
    return (
        pii_docs.select("key", explode(terms).alias("term"))
        .select(
            "*", posexplode(_generalize_term(col("term"), rules)).alias("level", "form")
        )
        .join(revealing_forms, "form")
        .join(doc_entities, ["key", "entity"], "left_semi")
        .groupBy("key", "term")
        .agg(F.min("level").alias("first_level"), F.max("level").alias("last_level"))
        .where(col("first_level") == 0)
        .select("key", "term", coalesce(safe_form, lit(REMOVED)).alias("replacement"))
    )


def _build_redaction_spans(pii_docs: DataFrame, replacements: DataFrame) -> DataFrame:
    """Return each document's sorted entity and revealing-term ``spans``, with replacements."""
    fields = ("start", "kind", "end", "replacement")
    tag = concat(lit("["), upper(_kind_name(col("kind"))), lit("]"))
    entity_spans = pii_docs.select("key", inline("entities")).withColumn(
        "replacement", tag
    )
    term_spans = (
        pii_docs.join(replacements, "key", "left_semi")
        .select("key", inline("gaps").alias("origin", "text"))
        .select("key", "origin", inline(find_matches(col("text"), _TERM_PATTERN)))
        .withColumn("term", lower("value"))
        .join(replacements, ["key", "term"])
        .withColumns({bound: col("origin") + col(bound) for bound in ("start", "end")})
        .withColumn("kind", lit(_KIND_NAMES.index(TERM_KIND)))
    )
    return (
        entity_spans.select("key", *fields)
        .unionByName(term_spans.select("key", *fields))
        .groupBy("key")
        .agg(sort_array(collect_set(struct(*fields))).alias("spans"))
    )


def _apply_redactions(text: Column, spans: Column) -> Column:
    def render_segment(gap: Column, span: Column) -> Column:
        return concat_ws(
            "", gap["text"], when(span["end"] > gap["start"], span["replacement"])
        )

    return array_join(zip_with(extract_gaps(text, spans), spans, render_segment), "")
