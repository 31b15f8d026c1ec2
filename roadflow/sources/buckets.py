"""Bucketed Parquet datasets that avoid a shuffle for windows and joins on the bucket columns.

Spark keeps bucketing metadata only in its catalog. These datasets are temporarily registered as
external tables, so any later session can read them, with or without a metastore.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadflow.functions.names import quoted


class BucketSpec(NamedTuple):
    """Layout of ``count`` buckets, hashed by ``columns`` and sorted by ``columns``, ``order``."""

    count: int
    columns: Sequence[str]
    order: Sequence[str]

    def write(self, df: DataFrame, path: str) -> None:
        # Repartitioning and bucketing use the same hash, so each bucket is written as one file.
        writer = df.repartition(self.count, *self.columns).write
        bucketed_writer = writer.bucketBy(self.count, *self.columns).sortBy(
            *self.columns, *self.order
        )
        with _temp_external_table(df.sparkSession) as table:
            bucketed_writer.saveAsTable(table, "parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        bucket_keys, sort_keys = (
            ", ".join(map(quoted, names)) for names in (self.columns, self.order)
        )
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_external_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet CLUSTERED BY ({bucket_keys}) "
                f"SORTED BY ({bucket_keys}, {sort_keys}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External table files are preserved."""
    table = f"roadflow_buckets_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
