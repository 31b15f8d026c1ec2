"""Licence detection using an exact set containment join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words, in any
order, so detection is robust to line wrapping, comment markers and light rewording. The join is
PPJoin (Xiao et al., 2008), adapted for containment:

1. Template words are ranked by corpus frequency, rarest first.
2. *Prefix filter.* A block missing at most k template words must contain one of the k + 1 rarest.
   Few blocks contain such a word, and only those are shuffled.
3. *Length filter.* The block must have at least as many ranked words as the required overlap.
4. *Positional filter.* Both sets must have that many words remaining from the joined word onward.
5. The remaining candidates are verified by set intersection.

The filters produce no false negatives, and only built-in functions are used. The corpus is scanned
twice, plus once per block size that the templates require; the default templates require one.
"""

import re
import string
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_union,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from roadflow.llm.corpus import (
    join_results,
    pack_with_key,
    unpack_with_results,
    materialize,
)
from roadflow.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from roadflow.sources.tables import create_literal_df

# Bounds the broadcast size, since every broadcast table is derived from the templates.
MAX_TEMPLATE_CHARS = 4 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    text = coalesce(text, lit(""))
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    lowered = when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = 90,
    stride_words: int = 48,
) -> DataFrame:
    """Scan each full text for blocks containing at least ``min_percent`` of a template's words.

    Blocks are sliding windows that start every ``stride_words`` words and span two strides, so any
    passage of up to one stride fits entirely in a block. For a longer template, such as a full
    licence text, the stride is doubled until the template fits, so every copy is found regardless
    of position. ``phrases`` maps lowercase licence names, matched word for word, to labels.
    Positions are zero-based word offsets. Adds:

    - ``n_words``, and ``mentions``: the starting ``word`` and ``label`` of each phrase match;
    - ``notices``: each matching block's ``first_word`` and ``end_word``, the ``template`` index,
      its ``label`` and ``containment``, and ``is_specific``, which is false if another template
      matches a strict superset of those words in the block, as CC BY-NC does for CC BY;
    - ``labels``: the distinct, sorted labels of the mentions and specific notices. Tied templates
      both count as specific;
    - ``score``: the maximum containment across notices, or 0 if there are none.

    Null or empty text has no words, and a template with no words matches nothing. Duplicate rows
    and rows with a null id are processed normally, and empty input gives empty output. Other
    columns pass through unless an output column has the same name.
    """
    if not 0 < min_percent <= 100 or stride_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and stride_words at least 1"
        )
    tokenized = pack_with_key(docs).withColumn("words", tokenize_words(col("doc.text")))
    strides = [_stride_for(template, stride_words) for template in templates]
    template_words = _template_words(docs.sparkSession, templates, strides)
    ranks = materialize(_ranks(tokenized, template_words), "word-ranks")
    prefixes = materialize(
        _build_prefix_index(template_words, ranks, min_percent), "template-prefixes"
    )

    def match_at_stride(stride: int) -> DataFrame:
        stride_prefixes = prefixes.where(col("stride") == stride)
        return _match_templates(
            _ranked_blocks(tokenized, ranks, stride_prefixes, stride), stride_prefixes
        )

    matches = map(match_at_stride, sorted(set(strides)) or [stride_words])
    doc_notices = materialize(
        _collect_notices(reduce(DataFrame.union, matches)), "notices"
    )

    doc_mentions = tokenized.select(
        "doc",
        "key",
        F.size("words").cast("long").alias("n_words"),
        _find_mentions(col("words"), phrases).alias("mentions"),
    )
    notices = coalesce("notices", array())
    specific_notices = F.filter(notices, lambda notice: notice["is_specific"])
    return unpack_with_results(
        join_results(doc_mentions, doc_notices, "key", "left"),
        {
            "n_words": col("n_words"),
            "mentions": col("mentions"),
            "notices": notices,
            "labels": sort_array(
                array_union("mentions.label", specific_notices["label"])
            ),
            "score": coalesce(array_max("notices.containment"), lit(0.0)),
        },
    )


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    def match_phrase(tokens: list[str], label: str, _: Column, index: Column) -> Column:
        mention = struct(index.cast("long").alias("word"), lit(label).alias("label"))
        return when(F.slice(words, index + 1, len(tokens)) == lit(tokens), mention)

    empty_mentions = array().cast("array<struct<word: long, label: string>>")
    mentions_per_phrase = [
        when(
            array_contains(words, tokens[-1]),
            array_compact(transform(words, partial(match_phrase, tokens, label))),
        ).otherwise(empty_mentions)
        for phrase, label in phrases.items()
        if (tokens := phrase.split())
    ]
    return sort_array(concat(empty_mentions, *mentions_per_phrase))


def _stride_for(template: LicenseTemplate, stride: int) -> int:
    _, text = template
    word_count = len(re.findall(_WORD_PATTERN, text.lower()))
    while stride < word_count:
        stride *= 2
    return stride


def _template_words(
    spark: SparkSession, templates: Sequence[LicenseTemplate], strides: Sequence[int]
) -> DataFrame:
    if sum(len(label) + len(text) for label, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    rows = [
        (index, strides[index], *template) for index, template in enumerate(templates)
    ]
    templates_df = create_literal_df(
        spark, rows, "template int, stride int, label string, text string"
    )
    word = explode(array_distinct(tokenize_words(col("text"))))
    return templates_df.coalesce(1).select(
        "template", "stride", "label", word.alias("word")
    )


def _ranks(tokenized: DataFrame, template_words: DataFrame) -> DataFrame:
    """Rank each template ``word`` by ascending corpus frequency, breaking ties by word."""
    vocabulary = template_words.select("word").distinct()
    word_counts = (
        tokenized.select(explode_outer("words").alias("word"))
        .join(broadcast(vocabulary), "word", "left_semi")
        .groupBy("word")
        .count()
    )
    rank = row_number().over(Window.orderBy(asc_nulls_first("count"), "word"))
    return vocabulary.join(word_counts, "word", "left").select(
        "word", rank.alias("rank")
    )


def _build_prefix_index(
    template_words: DataFrame, ranks: DataFrame, min_percent: int
) -> DataFrame:
    """Return one row per prefix ``rank``, with the template's ranks and required overlap."""
    size = F.size("wanted")
    min_overlap = col("needed")
    return (
        template_words.join(broadcast(ranks), "word")
        .groupBy("template", "stride", "label")
        .agg(sort_array(collect_list("rank")).alias("wanted"))
        .withColumn("needed", ceil(size * min_percent / 100).cast("int"))
        .select(
            "*",
            posexplode(F.slice("wanted", 1, size - min_overlap + 1)).alias(
                "place", "rank"
            ),
        )
    )


def _ranked_blocks(
    tokenized: DataFrame, ranks: DataFrame, prefixes: DataFrame, stride: int
) -> DataFrame:
    """Return the blocks that pass the prefix filter, with their sorted word ranks in ``held``."""
    starts = sequence(
        lit(0), greatest(F.size("words") - stride - 1, lit(0)), lit(stride)
    )
    blocks = transform(starts, lambda start: F.slice("words", start + 1, 2 * stride))
    prefix_words = ranks.join(prefixes, "rank", "left_semi")
    first_word = col("number").cast("long") * stride
    return (
        tokenized.select("key", posexplode(blocks).alias("number", "block"))
        .withColumn("word", explode_outer("block"))
        .join(broadcast(prefix_words), "word", "left_semi")
        .select(
            "key",
            first_word.alias("first_word"),
            (first_word + F.size("block")).alias("end_word"),
            explode("block").alias("word"),
        )
        .join(broadcast(ranks), "word")
        .groupBy("key", "first_word", "end_word")
        .agg(sort_array(collect_set("rank")).alias("held"))
    )


def _match_templates(blocks: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one row per (block, template) pair whose ``common`` ranks meet the minimum overlap."""
    min_overlap = col("needed")
    common = col("common")
    remaining = least(
        F.size("held") - col("own_place"), F.size("wanted") - col("place")
    )
    return (
        blocks.select("*", posexplode("held").alias("own_place", "rank"))
        .join(broadcast(prefixes), "rank")
        .where(F.size("held") >= min_overlap)
        .where(remaining >= min_overlap)
        .withColumn("common", array_intersect("wanted", "held"))
        # A pair can join on several prefix words; deduplicate by keeping the lowest shared rank.
        .where((F.size(common) >= min_overlap) & (array_min(common) == col("rank")))
    )


def _collect_notices(matches: DataFrame) -> DataFrame:
    """Collect the matches for each ``key`` into an array sorted by text position."""
    common = col("common")

    def is_strict_superset(other: Column) -> Column:
        return (F.size(other) > F.size(common)) & (
            F.size(array_except(common, other)) == 0
        )

    notice = struct(
        *["first_word", "end_word", "template", "label"],
        (F.size(common) / F.size("wanted")).alias("containment"),
        (~exists("rivals", is_strict_superset)).alias("is_specific"),
    )
    block_overlaps = collect_list(common).over(
        Window.partitionBy("key", "stride", "first_word")
    )
    sorted_notices = sort_array(collect_list(notice)).alias("notices")
    return (
        matches.withColumn("rivals", block_overlaps).groupBy("key").agg(sorted_notices)
    )
