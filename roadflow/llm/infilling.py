"""Build fill-in-the-middle examples (Bavarian et al., 2022) by moving a text's middle to its end.

Texts are split at *unit* boundaries. A unit is a word with its leading whitespace, or the text's
trailing whitespace. Cut points and format are derived from a hash of ``doc_id``, so task retries
produce the same examples. The whole step is a single narrow transformation.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    left,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from roadflow.llm.chunk_memo import ChunkCache, TextUnits
from roadflow.llm.corpus import limit_arrow_batch_size, unpack_with_results
from roadflow.llm.texts import TextBatch

_CUT_COLUMNS = ("n", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the three segments. None may overlap another or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        suffixes = [token[start:] for token in tokens for start in range(len(token))]
        overlaps = sum(
            s.startswith(token) or token.startswith(s)
            for s in suffixes
            for token in tokens
        )
        if not all(tokens) or overlaps > len(tokens):
            raise ValueError(
                f"with the sentinels {tokens}, an example could be read in two ways"
            )


def with_infilling(
    docs: DataFrame,
    seed: int = 42,
    infill_percent: int = 50,
    suffix_first_percent: int = 80,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Transform ``infill_percent`` of the texts, ``suffix_first_percent`` of them as ``spm``. Adds:

    - ``n``: the number of units in the text;
    - ``form`` and ``output``: ``plain`` (the original text), ``psm`` (prefix, suffix, middle) or
      ``spm`` (suffix, prefix, middle), with each segment preceded by its sentinel;
    - ``prefix_chars`` and ``middle_chars``: lengths in code points, null if the form is plain.

    The first four 32-bit words of the SHA-256 of ``<seed>:<doc_id>`` select two of the ``n + 1``
    cut points, whether to transform the text, and the form. Equal cut points give an empty middle.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Invalid
    UTF-8 is replaced with U+FFFD. A null id is hashed as an empty string, duplicate rows produce
    identical output, and empty input gives empty output. Other columns pass through unless a result
    column has the same name.
    """
    limit_arrow_batch_size(docs.sparkSession)
    hash_key = concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string"))
    rows = docs.select(
        struct("*").alias("doc"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
        sha2(hash_key, 256).alias("digest"),
    )
    text, form = col("text"), col("form")
    draws = [
        conv(substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]
    has_sentinel = greatest(*[text.contains(token) for token in astuple(sentinels)])
    selected_form = (
        when((text == "") | (draws[2] % 100 >= infill_percent) | has_sentinel, "plain")
        .when(draws[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cuts_udf = arrow_udf(
        _locate_cuts, ", ".join(f"{name} long" for name in _CUT_COLUMNS)
    )
    rows = rows.withColumns({"form": selected_form, "cuts": cuts_udf(text, *draws[:2])})

    prefix_chars = col("cuts.prefix_chars")
    middle_chars = col("cuts.middle_chars")
    prefix = concat(lit(sentinels.prefix), left(text, prefix_chars))
    middle = concat(lit(sentinels.middle), substr(text, prefix_chars + 1, middle_chars))
    suffix = concat(
        lit(sentinels.suffix), substr(text, prefix_chars + middle_chars + 1)
    )
    output = (
        when(form == "psm", concat(prefix, suffix, middle))
        .when(form == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )
    return unpack_with_results(
        rows,
        {
            "n": col("cuts.n"),
            "form": form,
            "prefix_chars": when(form != "plain", prefix_chars),
            "middle_chars": when(form != "plain", middle_chars),
            "output": output,
        },
    )


def restored_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from an example produced by :func:`with_infilling`."""

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = substring_index(output, middle, -1)
    return (
        when(
            form == "psm",
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


def _locate_cuts(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Compute ``_CUT_COLUMNS`` from each text and its two random draws, with one cache per task."""
    cache = ChunkCache()
    for texts, *draws in batches:
        results, offset = [], 0
        for sub_batch in TextBatch.of(texts).slices():
            units, row_slice = TextUnits(sub_batch, cache), slice(
                offset, offset + len(sub_batch)
            )
            cut_points = [
                draw.to_numpy()[row_slice] % (units.counts + 1) for draw in draws
            ]
            cut_a, cut_b = map(units.chars_in_first, cut_points)
            columns = [units.counts, cut_a.clip(max=cut_b), abs(cut_a - cut_b)]
            results.append(pa.StructArray.from_arrays(columns, _CUT_COLUMNS))
            offset += len(sub_batch)
        yield pa.concat_arrays(results)
