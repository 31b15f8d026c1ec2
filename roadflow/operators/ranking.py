"""Select the latest rows of a table or of each group without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last

from roadflow.operators.ordered import OrderedRows

# Stored readings are ordered by timestamp, with ties broken by insertion order.
RECORD_ORDER = ("ts", "id")


def _descending(order_by: Sequence[str]) -> list[Column]:
    return [desc_nulls_last(name) for name in order_by]


def latest_n(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the latest ``limit`` rows by ``order_by``, ranked newest first in ``row_no``."""
    latest = df.orderBy(_descending(order_by)).limit(limit)
    row_number = F.row_number().over(Window.orderBy(_descending(order_by)))
    return latest.withColumn("row_no", row_number.cast("long"))


def latest_n_per_group(
    df: DataFrame, key: str, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest ``limit`` rows of each group, ranked newest first in ``row_no``.

    Spark applies a small limit before the shuffle, so a hot key shuffles at most ``limit`` rows per
    input task. For limits too large for that optimisation, skewed groups are ranked block by block.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy(key).orderBy(_descending(order_by))
        )
        ranked = df.withColumn("row_no", row_number)
    else:
        group_sizes = df.groupBy(key).agg(count("*").alias("_size"))
        numbered = (
            OrderedRows.of(df, order_by, key)
            .numbered("_place")
            .rows.join(group_sizes, key)
        )
        ranked = numbered.withColumn("row_no", col("_size") - col("_place") + 1)
    return ranked.where(col("row_no") <= limit).select(
        *df.columns, col("row_no").cast("long").alias("row_no")
    )


def latest_records(records: DataFrame, keys: Sequence[str] = ("road_id",)) -> DataFrame:
    """Return the latest record per group. Each input task shuffles only one row per group."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(_descending(RECORD_ORDER))
    )
    return (
        records.withColumn("_place", row_number)
        .where(col("_place") == 1)
        .drop("_place")
    )


def with_new_ids(df: DataFrame, order_by: str, last_id: int) -> DataFrame:
    """Assign sequential ids after ``last_id``, ordered by the unique column ``order_by``."""
    numbered = OrderedRows.of(df, [order_by]).numbered("id").rows
    return numbered.withColumn("id", col("id") + last_id)
