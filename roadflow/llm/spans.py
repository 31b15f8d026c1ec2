"""Remove byte spans from documents: the final step of both substring deduplication methods."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, struct

from roadflow.llm.arrays import (
    from_list_array,
    merge_spans,
    lengths_to_offsets,
    row_indices,
    to_list_array,
)
from roadflow.llm.corpus import (
    Columns,
    arrow_schema,
    join_results,
    limit_arrow_batch_size,
    to_batch,
    unpack_with_results,
)
from roadflow.llm.texts import TextBatch

_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start int, end int>>, kept_bytes binary"


def remove_spans(
    numbered_docs: DataFrame,
    spans: DataFrame,
    min_bytes: int = 1,
    as_text: bool = False,
    min_words: int | None = None,
) -> DataFrame:
    """Remove ``spans`` (row, start, end) from the texts in ``numbered_docs``.

    Overlapping and adjacent spans are merged first. A merged span shorter than ``min_bytes`` is
    removed only if it has at least ``min_words`` words. The remainder is returned as
    ``kept_bytes``, or as ``kept_text`` with ``as_text``, which assumes no span splits a character.
    """
    limit_arrow_batch_size(numbered_docs.sparkSession)
    schema = arrow_schema(_RESULT_SCHEMA)

    def process_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        columns = _remove_batch_spans(
            TextBatch.of(texts), span_lists, min_bytes, min_words
        )
        return to_batch(columns, schema).to_struct_array()

    spans_by_row = spans.groupBy("row").agg(
        collect_list(struct("start", "end")).alias("found")
    )
    result = arrow_udf(process_batch, _RESULT_SCHEMA)("doc.text", "found")
    result_cols = {name: result[name] for name in schema.names}
    if as_text:
        result_cols["kept_text"] = result_cols.pop("kept_bytes").cast("string")
    return unpack_with_results(
        join_results(numbered_docs, spans_by_row, "row", "left"), result_cols
    )


def _remove_batch_spans(
    texts: TextBatch, span_lists: pa.Array, min_bytes: int, min_words: int | None
) -> Columns:
    flat_spans, offsets = from_list_array(span_lists)
    merged = merge_spans(
        row_indices(offsets), *[field.to_numpy() for field in flat_spans.flatten()]
    )
    text_idx, starts, ends = merged
    should_remove = ends - starts >= min_bytes
    if min_words is not None:
        for i in np.flatnonzero(~should_remove & (ends - starts >= 2 * min_words - 1)):
            span = texts.data[texts.offsets[text_idx[i]] :][starts[i] : ends[i]]
            should_remove[i] = len(span.tobytes().split()) >= min_words
    text_idx, starts, ends = np.array(merged)[:, should_remove]
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    boundaries = (
        np.column_stack([starts, ends]) + texts.offsets[text_idx, None]
    ).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_removed": np.diff(cumulative_removed),
        "spans": to_list_array(spans, span_offsets),
        "kept_bytes": TextBatch(
            texts.data[keep_mask], texts.offsets - cumulative_removed
        ).to_arrow(),
    }
