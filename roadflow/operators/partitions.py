"""Repartitioning helpers that keep task size constant as a table grows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.roadflow.taskRows"
_DEFAULT_ROWS_PER_TASK = 600_000


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort or group ``row_count`` readings in memory.

    Counts above one are rounded up to a multiple of the default parallelism.
    """
    num_tasks = -(
        -row_count
        // int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )
    return (
        num_tasks + -num_tasks % spark.sparkContext.defaultParallelism
        if num_tasks > 1
        else 1
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` to bound the task size of an aggregation, window or join on them.

    This replaces the shuffle that Spark would add. Input that fits in one task is returned as is.
    """
    num_partitions = task_count(df.sparkSession, row_count)
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df
