"""Idempotent ``foreachBatch`` sinks that write one ``batch=<n>`` Parquet partition per micro-batch.

Each partition is written to a hidden staging folder and then renamed. On restart, Spark replays the
unfinished batch from its checkpoint with the same rows and batch ID, and an existing partition is
not rewritten. This gives exactly-once output without any commit log other than Spark's own.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from roadflow.operators.browsing import prefilter_by_keys
from roadflow.schemas import DAY_COLUMN
from roadflow.sources import files

_BATCH = "batch"

# Batches between full snapshots of an upsert table. This caps the partitions that a read scans.
SNAPSHOT_BATCHES = 32


class AppendOnlyTable:
    """A table that each micro-batch appends to. External tools can read its folder directly.

    If ``dated_by`` names a timestamp column, files include a derived ``day`` column and are sorted
    by it. This enables Parquet data skipping, which does not work on timezone-naive timestamps.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dated_by: str | None = None
    ) -> None:
        self.spark, self.folder = spark, folder
        self._day = col(dated_by).cast("date").alias(DAY_COLUMN) if dated_by else None

    def batches(self) -> list[int]:
        """Return the IDs of all written batches in ascending order."""
        name_parts = [
            name.partition("=") for name in files.list_names(self.spark, self.folder)
        ]
        return sorted(
            int(batch_id) for column, _, batch_id in name_parts if column == _BATCH
        )

    def read(self) -> DataFrame:
        """Read the table as of its latest batch."""
        batch_ids = self.batches()
        if not batch_ids:
            raise FileNotFoundError(f"no batch has been written to {self.folder} yet")
        return self._current(self._scan(batch_ids[-1]))

    def around(self, df: DataFrame, batch_id: int) -> DataFrame | None:
        """Read the table as it was before ``batch_id``, covering at least the days in ``df``.

        A replayed batch therefore never sees its own output. Return None for the first batch.
        """
        if batch_id == 0:
            return None
        return self._current(
            prefilter_by_keys(self._scan(batch_id - 1), df.select(self._day))
        )

    def added_by(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self._partition(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> files.UniqueFolder | None:
        """Write a batch unless its partition exists. Either way, evaluate ``df`` exactly once."""
        if files.exists(self.spark, self._partition(batch_id)):
            # A replayed batch must be fully consumed for Spark to finish updating its state.
            df.write.format("noop").mode("append").save()
            return None
        if self._day is not None:
            df = df.select("*", self._day).sortWithinPartitions(DAY_COLUMN)
        staging_folder = files.UniqueFolder(self.spark, self.folder, ".draft")
        df.write.parquet(staging_folder.path)
        staging_folder.rename(self._partition(batch_id))
        return staging_folder

    def _partition(self, batch_id: int) -> str:
        return f"{self.folder}/{_BATCH}={batch_id}"

    def _scan(self, last_batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.folder).where(col(_BATCH) <= last_batch_id)

    def _current(self, df: DataFrame) -> DataFrame:
        return df.drop(_BATCH, DAY_COLUMN)


class UpsertTable(AppendOnlyTable):
    """A merge-on-read table with one row per ``key``, where each batch writes only changed rows.

    The row with the highest batch ID is current for its key; external readers must apply the same
    rule. A key's day must never change. Partitions older than the latest snapshot can be deleted,
    and a running stream cleans up the ones it wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        dated_by: str | None = None,
    ) -> None:
        super().__init__(spark, folder, dated_by)
        self._key = key
        self._own: dict[int, files.UniqueFolder] = {}

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed rows, replacing existing rows with the same key."""
        if batch_id and batch_id % SNAPSHOT_BATCHES == 0:
            existing_df = self._scan(batch_id - 1).drop(DAY_COLUMN)
            updates_df = self._current(
                updates_df.withColumn(_BATCH, lit(batch_id)).unionByName(existing_df)
            )
            # In-flight queries may still be reading the previous snapshot, but nothing older.
            for expired_id in [
                owned_id
                for owned_id in self._own
                if owned_id < batch_id - SNAPSHOT_BATCHES
            ]:
                self._own.pop(expired_id).remove()
        if partition_folder := self.write(updates_df, batch_id):
            self._own[batch_id] = partition_folder

    def _scan(self, last_batch_id: int) -> DataFrame:
        batch_ids = range(
            last_batch_id - last_batch_id % SNAPSHOT_BATCHES, last_batch_id + 1
        )
        return self.spark.read.options(basePath=self.folder).parquet(
            *map(self._partition, batch_ids)
        )

    def _current(self, df: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc(_BATCH))
        )
        return super()._current(
            df.withColumn("_age", recency_rank).where("_age = 1").drop("_age")
        )
