"""Repetition-based quality filters: the fraction of a text in duplicate n-grams and lines.

Each text is evaluated independently, so this is a single narrow transformation with no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from roadflow.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    duplicate_masks,
    splitmix64,
)
from roadflow.llm.corpus import Columns, text_columns
from roadflow.llm.texts import (
    NOT_SPACE,
    TextBatch,
    Words,
    byte_class,
    extend_ngram_hashes,
)

_SYMBOLS = byte_class(lambda byte: byte in b"#*$%&|<>")
_NOT_NEWLINE = byte_class(lambda byte: byte != b"\n")
_UTF8_CONTINUATION = byte_class(lambda byte: byte[0] & 0xC0 == 0x80)

_REPEAT_WINDOW = 3
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet to be kept. The share limits are from Rae et al. (2021)."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_dup_line_share: float = 0.30
    max_dup_line_char_share: float = 0.20
    max_dup_ngram_char_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def with_repetition_verdicts(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Compute repetition metrics for each text and flag whether it passes ``rules``.

    Words are split on ASCII whitespace, and character counts are code points within words. Adds:

    - ``n_words``, ``word_chars``, and ``n_symbols`` (the characters ``#*$%&|<>``);
    - ``n_lines`` (non-blank lines), ``n_dup_lines`` (those that duplicate an earlier line), and
      ``dup_line_chars`` (characters in the duplicate lines);
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence;
    - ``dup_<n>gram_chars``: characters in n-grams that repeat an earlier one, each counted once;
    - ``base_failed`` if the text is too short or has too many repeated words, and ``kept`` if it
      passes that check and all share thresholds.

    A null or empty text gets all-zero counts and fails. Duplicate rows get identical results. Other
    columns pass through unless an output column has the same name.
    """
    rules = rules or RepetitionRules()
    widths = sorted(rules.max_dup_ngram_char_shares)
    schema = ", ".join(
        f"{name} long" for name in (*_COUNT_COLUMNS, *map(_ngram_column, widths))
    )
    counts = text_columns(
        docs.sparkSession,
        col("text"),
        partial(_compute_repetition_counts, widths=widths),
        schema,
    )
    base_failed = (counts["n_words"] < rules.min_words) | (
        100 * counts["n_repeat_words"]
        > rules.max_repeat_word_percent * counts["n_words"]
    )
    within_limits = [
        # A single duplicate line, such as a title, is only subject to the character limits.
        counts["n_dup_lines"]
        <= greatest(rules.max_dup_line_share * counts["n_lines"], lit(1)),
        counts["dup_line_chars"]
        <= rules.max_dup_line_char_share * counts["word_chars"],
        *[
            counts[_ngram_column(width)] <= max_share * counts["word_chars"]
            for width, max_share in rules.max_dup_ngram_char_shares.items()
        ],
    ]
    passes_rules = reduce(and_, within_limits, ~base_failed)
    return docs.withColumns(
        {**counts, "base_failed": base_failed, "kept": passes_rules}
    )


def _ngram_column(width: int) -> str:
    return f"dup_{width}gram_chars"


def _repeated_ngrams(
    words: Words, max_width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start indices of n-grams repeated within a text, for n = 1 to ``max_width``.

    Each item is a pair: all occurrences, and occurrences after the first. Only a repeated n-gram
    can extend to a longer repeated one, so each iteration prunes the candidates left to hash.
    """
    hashes = words.hashes()
    text_idx = row_indices(words.offsets)
    text_ends = words.offsets[1:][text_idx]
    starts = np.arange(len(hashes))
    ngrams = splitmix64(text_idx)
    for step in range(max_width):
        in_bounds = starts + step < text_ends[starts]
        starts = starts[in_bounds]
        ngrams = extend_ngram_hashes(ngrams[in_bounds], hashes[starts + step])
        is_repeated, seen_before = duplicate_masks(ngrams)
        yield starts[is_repeated], starts[seen_before]
        starts = starts[is_repeated]
        ngrams = ngrams[is_repeated]


def _compute_repetition_counts(texts: TextBatch, widths: list[int]) -> Columns:
    words = texts.runs(NOT_SPACE)
    lines = texts.runs(_NOT_NEWLINE)
    word_idx = np.searchsorted(
        words.ends, np.flatnonzero(texts.mark(_UTF8_CONTINUATION)), "right"
    )
    continuation_counts = np.bincount(word_idx, minlength=len(words.ends))
    char_offsets = lengths_to_offsets(words.ends - words.starts - continuation_counts)

    def sum_over_ngrams(
        starts: np.ndarray, width: int, prefix_sums: np.ndarray
    ) -> np.ndarray:
        """For each text, sum a per-word value over the n-grams, counting overlaps once."""
        ends = starts + width
        clipped_starts = np.maximum(starts, np.concatenate([[0], ends])[:-1])
        running_totals = lengths_to_offsets(
            prefix_sums[ends] - prefix_sums[clipped_starts]
        )
        return np.diff(running_totals[np.searchsorted(starts, words.offsets)])

    def sum_over_lines(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[lines.offsets])

    line_chars = np.diff(
        char_offsets[np.searchsorted(words.starts, lines.ends)], prepend=0
    )
    _, seen_before = duplicate_masks(
        extend_ngram_hashes(splitmix64(row_indices(lines.offsets)), lines.hashes())
    )
    is_dup_line = seen_before & (line_chars > 0)
    ngrams = dict(
        enumerate(_repeated_ngrams(words, max([_REPEAT_WINDOW, *widths])), start=1)
    )
    word_offsets = np.arange(len(char_offsets))
    return {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(texts.mark(_SYMBOLS)), texts.offsets)
        ),
        "n_lines": sum_over_lines(line_chars > 0),
        "n_dup_lines": sum_over_lines(is_dup_line),
        "dup_line_chars": sum_over_lines(line_chars * is_dup_line),
        "n_repeat_words": sum_over_ngrams(
            ngrams[_REPEAT_WINDOW][0], _REPEAT_WINDOW, word_offsets
        ),
        **{
            _ngram_column(n): sum_over_ngrams(ngrams[n][1], n, char_offsets)
            for n in widths
        },
    }
