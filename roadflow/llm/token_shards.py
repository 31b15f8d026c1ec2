"""Read and write a corpus as a single stream of token ids in grammar-compressed shards.

``<folder>/shards`` is Parquet with one row per shard of consecutive documents. A row holds the
shard's Re-Pair rules, their expansion lengths and the remaining sequence, all as little-endian
unsigned integers, and the id and length of each document. Each ``doc_id`` range partition (*part*)
is written by one task, with token offsets starting at 0. ``<folder>/index.json`` records the global
start offset of each part and is published last as the commit marker. Without it the output is
considered incomplete, and the next run moves any leftover shards to a hidden path.
"""

import json
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from roadflow.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    row_slices,
    to_list_array,
)
from roadflow.llm.corpus import (
    BATCH_BYTES,
    Columns,
    arrow_schema,
    flat_map,
    limit_arrow_batch_size,
    shuffle_partitions,
    to_batch,
)
from roadflow.llm.grammar import Grammar, symbol_dtype
from roadflow.llm.texts import TextBatch
from roadflow.llm.vocabulary import WorkerSingleton, read_definition
from roadflow.llm.word_encoder import WordEncoder
from roadflow.sources import files

_SHARD_SCHEMA = (
    "part int, first long, end long, doc_ids array<long>, doc_tokens array<int>, "
    "first_rule int, rules binary, lengths binary, sequence binary"
)
# Small row groups let reads of a short token range skip most of a file.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 19,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Null document ids sort last, and ties are broken by a hash of the text. Rows are not
    deduplicated. A null or empty text produces only ``end_id``, and a text longer than
    ``shard_tokens`` gets its own shard. Other columns are ignored. An empty table produces an empty
    stream. Raises ``FileExistsError`` if the folder already has an index; a job that failed before
    writing the index can be rerun.
    """
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    spark = docs.sparkSession
    shards_path = f"{folder}/shards"
    if files.exists(spark, f"{folder}/index.json"):
        raise FileExistsError(f"{folder} already holds token shards")
    if files.exists(spark, shards_path):
        files.publish(spark, shards_path, files.make_staging_path(shards_path))
    limit_arrow_batch_size(spark)
    encoder = WorkerSingleton(
        spark, read_definition(spark, tokenizer_file), WordEncoder
    )
    num_partitions = shuffle_partitions(spark)
    schema = arrow_schema(_SHARD_SCHEMA)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_rule = max(encoder.get().vocabulary_size, end_id + 1)
        token_offset = 0
        encoded = (_tokenize_batch(batch, encoder.get(), end_id) for batch in batches)
        for documents in _rebatch_by_shard(encoded, shard_tokens):
            shard = _build_shard(documents, token_offset, first_rule)
            (token_offset,) = shard["end"]
            yield to_batch(shard, schema)

    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    (
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(compress_partition, _SHARD_SCHEMA)
        .write.options(**_PARQUET_OPTIONS)
        .parquet(shards_path, compression="zstd")
    )
    part_sizes = dict(_scan(spark, folder).groupBy("part").max("end").collect())
    part_starts = list(
        accumulate(
            (part_sizes.get(part, 0) for part in range(num_partitions)), initial=0
        )
    )
    index = {"end_id": end_id, "part_starts": part_starts}
    files.publish_text(spark, f"{folder}/index.json", json.dumps(index))


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start`` and ``ids`` (end id included)."""
    part_starts = _read_part_starts(spark, folder)

    def decompress_documents(batch: pa.RecordBatch) -> Iterator[Columns]:
        for shard in batch.to_pylist():
            offsets = lengths_to_offsets(shard["doc_tokens"])
            yield {
                "doc_id": shard["doc_ids"],
                "start": part_starts[shard["part"]] + shard["first"] + offsets[:-1],
                "ids": to_list_array(
                    _deserialize_grammar(shard).expand(0, offsets[-1]), offsets
                ),
            }

    return flat_map(
        _scan(spark, folder),
        decompress_documents,
        "doc_id long, start long, ids array<int>",
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at stream offsets ``[start, stop)`` as rows of ``start`` and ``ids``.

    Reads only the overlapping shards, one output row each, and expands only the symbols in range.
    """
    part_starts = _read_part_starts(spark, folder)
    parts = [
        part
        for part, (part_start, part_end) in enumerate(pairwise(part_starts))
        if max(part_start, start) < min(part_end, stop)
    ]
    shard_filter = lit(False)
    if parts:
        part = col("part")
        first = col("first")
        end = col("end")
        shard_filter = (
            part.between(parts[0], parts[-1])
            & ((part > parts[0]) | (end > start - part_starts[parts[0]]))
            & ((part < parts[-1]) | (first < stop - part_starts[parts[-1]]))
        )

    def decompress_range(batch: pa.RecordBatch) -> Iterator[Columns]:
        for shard in batch.to_pylist():
            shard_start = part_starts[shard["part"]] + shard["first"]
            low = max(start - shard_start, 0)
            high = min(stop - shard_start, shard["end"] - shard["first"])
            yield {
                "start": [shard_start + low],
                "ids": [_deserialize_grammar(shard).expand(low, high)],
            }

    return flat_map(
        _scan(spark, folder).where(shard_filter),
        decompress_range,
        "start long, ids array<int>",
    )


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def _read_part_starts(spark: SparkSession, folder: str) -> list[int]:
    files.require_exists(spark, f"{folder}/index.json", "index of token shards")
    return json.loads(files.read_text(spark, f"{folder}/index.json"))["part_starts"]


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: WordEncoder, end_id: int
) -> pa.RecordBatch:
    """Replace the ``text`` column with token ``ids``, appending ``end_id`` to each document."""
    id_lists = [
        to_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        for ids, offsets in map(
            encoder.encode, TextBatch.of(batch["text"]).slices(BATCH_BYTES)
        )
    ]
    return batch.drop_columns("text").append_column("ids", pa.concat_arrays(id_lists))


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into one batch per shard, preserving their order."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        shards = [
            batch[rows]
            for rows in row_slices(from_list_array(batch["ids"])[1], shard_tokens)
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _build_shard(
    documents: pa.RecordBatch, token_offset: int, first_rule: int
) -> Columns:
    ids, offsets = from_list_array(documents["ids"])
    grammar = Grammar.compress(ids.to_numpy(), first_rule)
    return {
        "part": documents["part"][:1],
        "first": [token_offset],
        "end": [token_offset + len(ids)],
        "doc_ids": [documents["doc_id"].to_pylist()],
        "doc_tokens": [np.diff(offsets)],
        "first_rule": [first_rule],
        "rules": [grammar.rules.tobytes()],
        "lengths": [grammar.lengths.tobytes()],
        "sequence": [grammar.sequence.tobytes()],
    }


def _deserialize_grammar(shard: dict) -> Grammar:
    lengths = np.frombuffer(shard["lengths"], "<u4")
    dtype = symbol_dtype(shard["first_rule"] + len(lengths))
    return Grammar(
        shard["first_rule"],
        np.frombuffer(shard["rules"], dtype).reshape(-1, 2),
        lengths,
        np.frombuffer(shard["sequence"], dtype),
    )
