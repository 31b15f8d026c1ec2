"""Benchmark decontamination as a prefix-filtered set join.

Each window of a benchmark item is a set of positional word shingles. A passage that contains
enough of the set must contain one of its rarest shingles, its *prefix*. The corpus is therefore
scanned once to count the benchmark's shingles, and again to find only the prefixes. Those
occurrences are joined with the windows, filtered by length and position, and verified word by word.

The benchmark stays distributed and can be any size. Only a bounded-size bitmap is broadcast, to
discard corpus shingles that cannot match before they become rows.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_first,
    bit_or,
    ceil,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    translate,
    when,
    zip_with,
)

from roadflow.llm.arrays import to_list_array
from roadflow.llm.corpus import (
    Columns,
    flat_map,
    join_results,
    pack_with_key,
    text_columns,
    unpack_with_results,
    materialize,
    write_table,
)
from roadflow.llm.texts import ALPHANUMERIC, TextBatch, Words, ngram_hashes
from roadflow.sources import scratch

# Matches a word. Assumes ASCII letters are already lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_BITS_PER_SHINGLE = 4096
_MAX_BITMAP_BITS = 1 << 28

_PROBE_SCHEMA = (
    "key binary, n_words long, shingle long, place int, first int, context binary"
)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shingle_words: int = 4,
    containment_percent: int = 100,
) -> DataFrame:
    """Find passages from ``benchmark`` (item_id, text) in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document passage of the same length that has at least ``containment_percent`` of
    its shingles at the same positions, so the default requires an exact match. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``items``: the distinct ids of the matched items, as sorted strings;
    - ``contaminated``: whether matches exist and cover at least ``min_hit_percent`` of the words.

    Texts and items that are null or have no words produce no windows. An item with a null id counts
    toward hits but is not listed. Duplicate rows get the same result. Other columns pass through
    unless a result column has the same name.
    """
    if not 0 < shingle_words <= window_words or not 0 < containment_percent <= 100:
        raise ValueError(
            "a shingle must fit into a window, and containment be from 1 to 100"
        )
    spark = docs.sparkSession
    keyed_docs = pack_with_key(docs)
    texts = keyed_docs.select("key", make_valid_utf8("doc.text").alias("text"))
    path = scratch.new_path(spark, "contamination")
    with scratch.scope(spark):
        windows = _build_benchmark_windows(
            benchmark, window_words, shingle_words, containment_percent
        )
        windows = materialize(windows, "windows")
        prefixes = materialize(_build_prefix_index(windows, texts), "prefixes")
        slack = {shingle_words: window_words - shingle_words}
        probe = partial(_probe, wanted=_ShingleFilter(prefixes), slack=slack)
        probes = materialize(flat_map(texts, probe, _PROBE_SCHEMA), "probes")
        match_stats = write_table(
            _aggregate_matches(probes, _find_window_matches(probes, prefixes)), path
        )
    n_words, n_hit = col("n_words"), col("n_hit")
    return unpack_with_results(
        join_results(keyed_docs, match_stats, "key"),
        {
            "n_words": n_words,
            "n_hit": n_hit,
            "items": col("items"),
            "contaminated": (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
        },
    )


def _words(lowercase_text: Column) -> Column:
    return regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0)


def _build_benchmark_windows(
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment_percent: int,
) -> DataFrame:
    """Return the distinct windows with their item ids, shingles and required match counts."""

    def hash_shingles(texts: TextBatch) -> Columns:
        hashes, offsets = texts.runs(ALPHANUMERIC).shingles(shingle_words)
        return {"shingles": to_list_array(hashes.view(np.int64), offsets)}

    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window_text = array_join("words", " ")
    return (
        benchmark.select(
            col("item_id").cast("string"), _words(lowercase_text).alias("words")
        )
        .where(size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", "start", window_words).alias("words"))
        .agg(collect_set("item_id").alias("items"))
        .withColumns(
            text_columns(
                benchmark.sparkSession,
                window_text,
                hash_shingles,
                "shingles array<long>",
            )
        )
        .withColumn("width", least(size("words"), lit(shingle_words)))
        .withColumn("required", ceil(size("shingles") * containment_percent / 100))
    )


class _ShingleFilter:
    """Broadcast bitmap filter that finds a table's shingles in text, with a few false positives."""

    def __init__(self, shingles: DataFrame) -> None:
        count, self._widths = shingles.agg(F.count("*"), collect_set("width")).first()
        self._mask = min(_BITS_PER_SHINGLE << count.bit_length(), _MAX_BITMAP_BITS) - 1
        bitmap_words = (
            shingles.select(
                col("shingle").bitwiseAND(self._mask).cast("int").alias("bit")
            )
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(bit_or(expr("shiftleft(1L, bit % 64)")).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros((self._mask + 1) // 64, np.int64)
        bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        self._bitmap = shingles.sparkSession.sparkContext.broadcast(bitmap)

    def find(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with the start word indices and hashes of its candidate shingles."""
        word_hashes = words.hashes()
        for width in self._widths:
            starts = words.ngram_starts(width)
            shingles = ngram_hashes(word_hashes, starts, width).view(np.int64)
            bits = shingles & self._mask
            is_set = (self._bitmap.value[bits >> 6] >> (bits & 63) & 1).astype(bool)
            yield width, starts[is_set], shingles[is_set]


def _build_prefix_index(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per window and prefix shingle, omitting shingles absent from the corpus."""
    shingles = windows.select(
        *["words", "items", "width", "required"],
        (size("shingles") - col("required") + 1).alias("prefix_length"),
        posexplode("shingles").alias("offset", "shingle"),
    )
    shingle_filter = _ShingleFilter(shingles)

    def count_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        for part in TextBatch.of(batch["text"]).slices():
            for _, _, hashes in shingle_filter.find(part.lower().runs(ALPHANUMERIC)):
                distinct, counts = np.unique(hashes, return_counts=True)
                yield {"shingle": distinct, "frequency": counts}

    partial_counts = flat_map(
        texts.select("text"), count_shingles, "shingle long, frequency long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("frequency").alias("frequency")
    )
    rarest_first = Window.partitionBy("words").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        shingles.join(materialize(frequencies, "frequencies"), "shingle", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .where((col("rank") <= col("prefix_length")) & col("frequency").isNotNull())
        .select("shingle", "offset", "words", "items", "width", "required")
    )


def _probe(
    batch: pa.RecordBatch, wanted: _ShingleFilter, slack: dict[int, int]
) -> Iterator[Columns]:
    """Yield one null-shingle row per text, plus one row per shingle that passes ``wanted``.

    An occurrence at word index ``place`` includes the ``context`` that an enclosing window could
    cover, starting at word index ``first``. ``slack`` maps each shingle width to the number of
    context words on either side.
    """
    keys = batch["key"]
    for part in TextBatch.of(batch["text"]).slices():
        words, part_keys, keys = (
            part.lower().runs(ALPHANUMERIC),
            keys[: len(part)],
            keys[len(part) :],
        )
        null_cols = dict.fromkeys(
            ["shingle", "place", "first", "context"], pa.nulls(len(part))
        )
        yield {"key": part_keys, "n_words": words.counts, **null_cols}
        for width, starts, shingles in wanted.find(words):
            text_idx = np.searchsorted(words.offsets, starts, "right") - 1
            first_word = np.maximum(
                starts - slack.get(width, 0), words.offsets[text_idx]
            )
            last_word = (
                np.minimum(
                    starts + width + slack.get(width, 0), words.offsets[text_idx + 1]
                )
                - 1
            )
            context_spans = zip(
                words.starts[first_word], words.ends[last_word], strict=True
            )
            yield {
                "key": part_keys.take(text_idx),
                "n_words": words.counts[text_idx],
                "shingle": shingles,
                "place": starts - words.offsets[text_idx],
                "first": first_word - words.offsets[text_idx],
                "context": [
                    words.data[start:end].tobytes() for start, end in context_spans
                ],
            }


def _find_window_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the covered word positions and benchmark item ids for each verified window match."""
    start = col("place") - col("offset")
    length = size("words")
    is_long_enough = length <= col("n_words")
    is_in_bounds = (start >= col("first")) & (start + length <= col("n_words"))
    passage = F.slice(
        _words(col("context").cast("string")), start - col("first") + 1, length
    )
    word_matches = zip_with(
        passage, "words", lambda actual, expected: (actual == expected).cast("int")
    )
    # A shingle matches wherever `width` consecutive words match.
    run_pattern = concat(lit("(?=1{"), col("width").cast("string"), lit("})"))
    n_matched_shingles = regexp_count(
        array_join(word_matches.cast("array<string>"), ""), run_pattern
    )
    return (
        probes.join(prefixes, "shingle")
        .where(
            when(is_long_enough & is_in_bounds, n_matched_shingles >= col("required"))
        )
        .select("key", sequence(start, start + length - 1).alias("covered"), "items")
    )


def _aggregate_matches(probes: DataFrame, matches: DataFrame) -> DataFrame:
    def union_arrays(col_name: str) -> Column:
        return array_distinct(flatten(collect_set(col_name)))

    return (
        probes.where(col("shingle").isNull())
        .select("key", "n_words")
        .unionByName(matches, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("n_words").alias("n_words"),
            size(union_arrays("covered")).cast("long").alias("n_hit"),
            sort_array(union_arrays("items")).alias("items"),
        )
    )
