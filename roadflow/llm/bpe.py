"""BPE encoding and decoding as narrow transformations (no shuffle)."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from roadflow.llm.byte_bpe import Encoder, check_supported, decode, token_bytes
from roadflow.llm.corpus import BATCH_BYTES, limit_arrow_batch_size, text_columns
from roadflow.llm.vocabulary import WorkerSingleton, read_definition


def with_token_ids(
    docs: DataFrame, tokenizer_file: str, match_special_tokens: bool = True
) -> DataFrame:
    """Add ``ids``, the byte-level BPE encoding of each text, without truncation or extra tokens.

    Special token strings map to their token IDs unless ``match_special_tokens`` is false. Null or
    empty text produces no IDs, and invalid UTF-8 is encoded as U+FFFD. Duplicate rows get the same
    result. An existing ``ids`` column is overwritten; other columns pass through.
    """
    spark = docs.sparkSession
    definition = read_definition(spark, tokenizer_file)
    check_supported(definition)
    encoder_factory = partial(Encoder, match_special_tokens=match_special_tokens)
    encoder = WorkerSingleton(spark, definition, encoder_factory)
    columns = text_columns(
        spark,
        make_valid_utf8("text"),
        lambda texts: {"ids": encoder.get().encode(texts)},
        "ids array<int>",
        BATCH_BYTES // 2,
    )
    return docs.withColumns(columns)


def with_decoded_text(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    A null array decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8
    becomes U+FFFD. An existing ``decoded`` column is overwritten; other columns pass through.
    """
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    definition = read_definition(spark, tokenizer_file)
    check_supported(definition)
    vocabulary = WorkerSingleton(spark, definition, token_bytes)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return decode(vocabulary.get(), ids)

    return df.withColumn("decoded", arrow_udf(decode_batch, "string")("ids"))
