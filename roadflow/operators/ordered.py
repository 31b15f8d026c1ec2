"""Exact window functions over groups that are too large for one task.

``Window.partitionBy("road_id")`` sends a whole road to one task, and a trunk road can hold a third
of all readings. Fixed time buckets only postpone the skew, because such a road grows in density
rather than time span. Instead, a large group is range-partitioned into consecutive *blocks* of
similar size using sampled bounds, and windows run per block. The small amount of state that a block
needs from earlier ones is supplied separately: a running aggregate or a few lookback rows.

Sampling affects only the distribution of work, never the results. The range bounds are fixed before
the query starts, so block assignment is deterministic across task retries. Small groups are not
split, and if no group is split, the plan is a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from roadflow.operators.partitions import repartition_by_keys

# Below this many rows, splitting a group costs more than it saves.
MIN_BLOCK_ROWS_SETTING = "spark.roadflow.minBlockRows"
_MIN_BLOCK_ROWS = 25_000

# These cap the sample, the range bounds and every broadcast here, regardless of input size.
_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 100_000
_SAMPLES_PER_BLOCK = 32

_BLOCK_COLUMN = "_block"


def _sample_range_bounds(
    keys: DataFrame, group_by: Sequence[str], order_by: Sequence[str], total_rows: int
) -> pa.Table:
    """Sample the sort keys at which new blocks start."""
    conf = keys.sparkSession.conf
    num_blocks = min(
        _BLOCKS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        _MAX_BLOCKS,
    )
    block_size = max(
        int(conf.get(MIN_BLOCK_ROWS_SETTING, str(_MIN_BLOCK_ROWS))),
        total_rows // num_blocks,
    )
    if total_rows <= block_size:
        return to_arrow_schema(keys.schema).empty_table()
    stride = min(_SAMPLES_PER_BLOCK, block_size)
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    ranked = keys.sample(stride / block_size, seed=0).withColumn("_rank", rank)
    bounds = ranked.where(col("_rank") % stride == 0).toArrow()
    return bounds.sort_by(
        [(name, "ascending") for name in (*group_by, "_rank")]
    ).drop_columns("_rank")


def with_range_index(
    df: DataFrame, name: str, sort_key: Column, bounds: pa.Table
) -> DataFrame:
    """Add the number of range bounds at or before each row's sort key; 0 if the key is null.

    Uses a binary search with one projection per step, which keeps it in generated code. The bounds
    are passed as a scalar subquery, because a literal would be copied into the plan at every step.
    """
    df = df.withColumns({"_sort_key": sort_key, name: lit(0)})
    schema = StructType().add("cuts", ArrayType(df.schema["_sort_key"].dataType))
    bounds_array = pa.ListArray.from_arrays(
        [0, len(bounds)], bounds.to_struct_array().combine_chunks()
    )
    subquery = df.sparkSession.createDataFrame(
        pa.table({"cuts": bounds_array}), schema
    ).scalar()
    for power in reversed(range(max(len(bounds), 1).bit_length())):
        step = 2**power
        at_or_above_bound = get(subquery, col(name) + (step - 1)) <= col("_sort_key")
        df = df.withColumn(name, col(name) + when(at_or_above_bound, step).otherwise(0))
    return df.drop("_sort_key")


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


@dataclass(frozen=True)
class OrderedRows:
    """Rows in a total order within each group. Chained operations share one shuffle and sort.

    >>> OrderedRows.of(records, ["ts", "id"], key="road_id").numbered("seq").rows
    """

    _rows: DataFrame
    _group: tuple[str, ...]
    _order: tuple[str, ...]
    _in_cut_group: Column | None
    _cuts: pa.Table

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        key: str | None = None,
        row_count: int | None = None,
    ) -> Self:
        """Order ``df`` ascending within each ``key`` group, or globally if no key is given.

        The key must not be null and the ordering must have no ties. The key and sort columns are
        scanned more than once, so materialize expensive inputs. Also materialize after a join on
        the key, or Spark would keep all blocks of a group in that join's partition.
        Passing ``row_count`` saves one scan; it is only used to size the blocks.
        """
        group_by = (key,) if key else ()
        total_rows = df.count() if row_count is None else row_count
        bounds = _sample_range_bounds(
            df.select(*group_by, *order_by), group_by, order_by, total_rows
        )
        in_split_group = (
            col(key).isin(bounds[key].unique().to_pylist()) if key else lit(True)
        )
        sort_key = when(in_split_group, struct(*group_by, *order_by))
        with_blocks = with_range_index(df, _BLOCK_COLUMN, sort_key, bounds)
        return cls(
            with_blocks,
            group_by,
            tuple(order_by),
            in_split_group if len(bounds) else None,
            bounds,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_BLOCK_COLUMN)

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        return replace(self, _rows=self._rows.withColumns(dict(columns)))

    def where(self, condition: Column) -> Self:
        return replace(self, _rows=self._rows.where(condition))

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        row_number = F.row_number().over(self._window).cast("long")
        return self._carry(name, row_number, lit(1), F.sum, _null_safe_add)

    def sum_before(self, name: str, value: Column) -> Self:
        """Add the sum of ``value`` over all preceding rows in the group; 0 for the first row."""
        within_block = coalesce(F.sum(value).over(self._earlier), lit(0))
        return self._carry(name, within_block, value, F.sum, _null_safe_add)

    def max_before(self, name: str, value: Column) -> Self:
        """Add the maximum ``value`` of all preceding rows in the group; null for the first row."""
        return self._carry(
            name, F.max(value).over(self._earlier), value, F.max, greatest
        )

    def look_back(
        self,
        depth: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        is_counted: Column | None = None,
        row_count: int = 0,
    ) -> Self:
        """Add window expressions that look back at most ``depth`` rows.

        If the expressions skip rows, as ``lag ... ignore nulls`` does, ``is_counted`` must identify
        the rows that are not skipped. Passing ``row_count`` keeps the sort tasks small.
        """
        columns = dict(build_columns(self._window))
        block_key = [*self._group, _BLOCK_COLUMN]
        if self._in_cut_group is None:
            return replace(
                self,
                _rows=repartition_by_keys(self._rows, block_key, row_count).withColumns(
                    columns
                ),
            )
        lookback = self._lead_in(depth, lit(True) if is_counted is None else is_counted)
        padded = self._rows.withColumn("_own", lit(True)).unionByName(
            lookback.withColumn("_own", lit(False))
        )
        padded = repartition_by_keys(padded, block_key, row_count)
        return replace(
            self, _rows=padded.withColumns(columns).where("_own").drop("_own")
        )

    def per_block(
        self, per_group: DataFrame, block_column: str = _BLOCK_COLUMN
    ) -> DataFrame:
        """Replicate each group's single row in ``per_group`` for every block of that group.

        Joining on group and block avoids hot keys and shares its shuffle with the windows.
        """
        (key,), spark = self._group, per_group.sparkSession
        if self._in_cut_group is None:
            # Spark would optimise a plain literal out of the join keys, causing another shuffle.
            return per_group.withColumn(block_column, explode(lit([0]))).hint(
                "shuffle_hash"
            )
        indices = pa.array(range(len(self._cuts)), pa.int32())
        bounds = spark.createDataFrame(
            pa.table({key: self._cuts[key], block_column: indices})
        )
        ranges = bounds.groupBy(key).agg(
            sequence(F.min(block_column), F.max(block_column) + 1).alias(block_column)
        )
        with_ranges = per_group.join(broadcast(ranges), key, "left")
        block_ids = explode(coalesce(block_column, lit([0])))
        return with_ranges.withColumn(block_column, block_ids).hint("shuffle_hash")

    def joined(self, per_group: DataFrame) -> Self:
        """Left-join a table with one row per group; unmatched groups get nulls."""
        df = self._rows.join(
            self.per_block(per_group), [*self._group, _BLOCK_COLUMN], "left"
        )
        return replace(self, _rows=df)

    def self_contained(self, depth: int) -> DataFrame:
        """Return blocks padded so that each supports a window looking back up to ``depth`` rows.

        Adds ``block`` and ``rows_before``, the group's row count in earlier blocks. The lookback
        rows copied into each block are flagged with ``is_lead_in``.
        """
        original = self._rows.withColumn("_carried", lit(None).cast("long"))
        lookback = self._rows.limit(0)
        if self._in_cut_group is not None:
            original = self._with_block_totals(lit(1), F.sum)
            lookback = self._lead_in(depth, lit(True))
        padded = original.withColumn("is_lead_in", lit(False)).unionByName(
            lookback.withColumn("is_lead_in", lit(True)), allowMissingColumns=True
        )
        block_columns = col(_BLOCK_COLUMN).alias("block"), zeroifnull("_carried").alias(
            "rows_before"
        )
        return padded.select(*self.rows.columns, *block_columns, "is_lead_in")

    def at(self, position: int) -> DataFrame:
        """Return each group's row at a 1-based position, sorting only one block per split group."""
        df, offset = self._rows, lit(0)
        if self._in_cut_group is not None:
            offset = coalesce(col("_carried"), lit(0))
            in_target_block = (offset < position) & (offset + col("_total") >= position)
            df = self._with_block_totals(lit(1), F.sum).where(
                ~self._in_cut_group | in_target_block
            )
        numbered = df.withColumn("_place", offset + F.row_number().over(self._window))
        return numbered.where(col("_place") == position).select(self.rows.columns)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._group, _BLOCK_COLUMN).orderBy(*self._order)

    @property
    def _earlier(self) -> WindowSpec:
        return self._window.rowsBetween(Window.unboundedPreceding, -1)

    def _with_block_totals(
        self, value: Column, aggregate: Callable[[Column], Column]
    ) -> DataFrame:
        """For split groups, add the aggregates of each row's block and of all preceding blocks."""
        block_key = [*self._group, _BLOCK_COLUMN]
        window = Window.partitionBy(*self._group).orderBy(_BLOCK_COLUMN)
        preceding_blocks = window.rowsBetween(Window.unboundedPreceding, -1)
        totals = (
            self._rows.where(self._in_cut_group)
            .groupBy(block_key)
            .agg(aggregate(value).alias("_total"))
            .withColumn("_carried", aggregate(col("_total")).over(preceding_blocks))
        )
        return self._rows.join(broadcast(totals), block_key, "left")

    def _carry(
        self,
        name: str,
        within_block: Column,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Combine each block's running aggregate with the aggregate of all preceding blocks."""
        if self._in_cut_group is None:
            return self.with_columns({name: within_block})
        cumulative = combine(col("_carried"), within_block).alias(name)
        df = self._with_block_totals(value, aggregate).select(
            *self._rows.columns, cumulative
        )
        return replace(self, _rows=df)

    def _lead_in(self, depth: int, is_counted: Column) -> DataFrame:
        """Return each block's lookback: copies of the last ``depth`` counted rows before it."""
        descending_window = Window.partitionBy(
            *self._group, _BLOCK_COLUMN, "_counted"
        ).orderBy(*[desc(name) for name in self._order])
        block_tails = (
            self._rows.where(self._in_cut_group)
            .withColumn("_counted", is_counted)
            .withColumn("_from_end", F.row_number().over(descending_window))
            .where(col("_from_end") <= depth)
        )
        # Copy a row into each later block until ``depth`` newer counted rows evict it.
        group_window = Window.partitionBy(*self._group)
        eviction_block = lead(_BLOCK_COLUMN, depth).over(
            group_window.orderBy(*self._order)
        )
        return (
            block_tails.withColumn(
                "_last_block", F.max(_BLOCK_COLUMN).over(group_window)
            )
            .where("_counted")
            .withColumn("_reach", coalesce(eviction_block, col("_last_block")))
            .where(col("_reach") > col(_BLOCK_COLUMN))
            .withColumn(
                _BLOCK_COLUMN, explode(sequence(col(_BLOCK_COLUMN) + 1, col("_reach")))
            )
            .select(self._rows.columns)
        )
