"""Shared Spark helpers for corpus operators: row keys, intermediate tables and Arrow batches.

Operators that join results back to their input pack the input columns into a single ``doc``
struct to avoid name collisions with internal columns.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

import roadflow
from roadflow.llm.texts import SLICE_BYTES, TextBatch
from roadflow.sources import scratch

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(roadflow)

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Spark's 64 MB default is too large for workers that hold several arrays per byte of text.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for Python workers, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet, clean up its shuffle files, and return a scan of the result."""
    with _shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and write it to shared scratch storage, where it survives executor loss.

    Materializing one side of a join also lets Spark see its true size and split skewed partitions,
    which it cannot do when that side comes directly from an aggregation.
    """
    return write_table(df, scratch.new_path(df.sparkSession, label))


def join_results(
    docs: DataFrame, results: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join per-document results back to the documents with a sort-merge join.

    The results grow with the corpus, so they are never broadcast and the plan is the same at any
    scale.
    """
    return docs.join(results.hint("merge"), key, how)


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``doc`` struct and add a ``key`` hashed from its id and text.

    Including the id prevents duplicate texts from creating a hot key.
    """
    id_and_text = concat(
        coalesce(col("doc_id").cast("string"), lit("")),
        lit(":"),
        coalesce("text", lit("")),
    )
    return docs.select(struct("*").alias("doc"), unhex(md5(id_and_text)).alias("key"))


def numbered(docs: DataFrame) -> DataFrame:
    """Pack each row into ``doc`` and add a unique ``row`` id, stable only once materialized."""
    return docs.select(
        struct("*").alias("doc"), monotonically_increasing_id().alias("row")
    )


def unpack_with_results(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack ``doc`` and append the results, replacing any input columns with the same name."""
    input_cols = [
        name for name in df.schema["doc"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *[col("doc")[name].alias(name) for name in input_cols],
        *[result.alias(name) for name, result in results.items()],
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def convert(values: np.ndarray | pa.Array | list, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [convert(columns[field.name], field.type) for field in schema], schema
    )


def text_columns(
    spark: SparkSession,
    text: Column,
    func: Callable[[TextBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> dict[str, Column]:
    """Apply ``func`` to text batches in an Arrow UDF and return the columns of ``schema``."""
    limit_arrow_batch_size(spark)
    output_schema = arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            to_batch(func(part), output_schema)
            for part in TextBatch.of(texts).slices(slice_bytes)
        ]
        return pa.concat_batches(parts).to_struct_array()

    result = arrow_udf(apply, schema)(text)
    return {name: result[name] for name in output_schema.names}


def flat_map(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return all the rows it yields."""
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield to_batch(columns, output_schema)

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: Iterable[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_batch(func(group), output_schema)])

    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run :func:`map_groups` on ``bucket``, assigning equal-sized buckets to tasks round-robin."""
    partitioned = df.repartitionById(shuffle_partitions(df.sparkSession), "bucket")
    return map_groups(partitioned, ["bucket"], func, schema)
