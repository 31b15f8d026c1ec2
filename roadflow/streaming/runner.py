"""File stream sources and output management for streaming queries.

By default, a job processes all available files and stops. If ``every`` is a trigger interval such
as "1 minute", it keeps polling for new files. Checkpoints are stored in ``<output>/_checkpoints``.
"""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadflow.schemas import TABLE_SCHEMAS
from roadflow.sources import files, scratch
from roadflow.sources.stream_tables import AppendOnlyTable, UpsertTable

# If set, a backlog is processed and committed in batches of this size, oldest files first.
MAX_BATCH_BYTES_SETTING = "spark.roadflow.maxBatchBytes"

# By default, Spark ignores files a week older than the latest one, which could skip files that
# are moved into the input folder with an old modification time.
_NEVER_EXPIRE = {"maxFileAge": "100000d"}


def source_options(
    spark: SparkSession, input_dir: str, ordered: bool = False
) -> dict[str, str]:
    """Return the source options for a file stream.

    If ``ordered`` is set, a backlog is never split into multiple batches, because the rows of one
    delivery may be spread across its files in any order.
    """
    files.require_exists(spark, input_dir, "inbox")
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_SETTING, None)
    return _NEVER_EXPIRE | (
        {"maxBytesPerTrigger": max_bytes} if max_bytes and not ordered else {}
    )


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_or_schema: str | StructType,
    ordered: bool = False,
) -> DataFrame:
    """Stream Parquet files from a folder, using a named table's schema or an explicit one."""
    reader = spark.readStream.options(**source_options(spark, input_dir, ordered))
    return reader.schema(
        TABLE_SCHEMAS[table_or_schema]
        if isinstance(table_or_schema, str)
        else table_or_schema
    ).parquet(input_dir)


class StreamOutput:
    """Context manager for a streaming job's queries and output tables.

    Without ``every``, queries run to completion sequentially. With it, they run concurrently, and
    exiting the ``with`` block waits until one of them fails or is stopped.
    """

    def __init__(
        self, spark: SparkSession, root: str, every: str | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._every = every
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._polling: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        try:
            while self._polling and exc_type is None:
                if any(query.awaitTermination(1) for query in self._polling):
                    break
        finally:
            for query in self._polling:
                query.stop()

    def names(self) -> list[str]:
        return sorted(self._readers)

    def folders(self, name: str) -> list[str]:
        return [f"{self.root}/{name}"]

    def read(self, name: str) -> DataFrame:
        return self._readers[name]()

    def growing_table(self, name: str, dated_by: str | None = None) -> AppendOnlyTable:
        table = AppendOnlyTable(self.spark, f"{self.root}/{name}", dated_by)
        self._readers[name] = table.read
        return table

    def live_table(
        self, name: str, key: Sequence[str], dated_by: str | None = None
    ) -> UpsertTable:
        table = UpsertTable(self.spark, f"{self.root}/{name}", key, dated_by)
        self._readers[name] = table.read
        return table

    def append(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Write a stream to Spark's exactly-once file sink and return a stream of the output."""
        folder = f"{self.root}/{name}"
        schema = stream_df.schema
        self._start(
            name, stream_df.writeStream.format("parquet").option("path", folder)
        )
        self._readers[name] = lambda: self.spark.read.schema(schema).parquet(folder)
        return read_file_stream(self.spark, folder, schema)

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``batch_handler`` with each batch and its ID. A restart may replay the last one."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.scope(self.spark):
                batch_handler(batch_df, batch_id)

        self._start(
            name,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
        if self._every:
            self._polling.append(writer.trigger(processingTime=self._every).start())
        else:
            writer.trigger(availableNow=True).start().awaitTermination()
