"""NumPy utilities for iterative model training inside Spark tasks.

Training rows stay on the executors, packed into blocks of arrays. Each pass returns only a
fixed-size aggregate, such as a set of weights, regardless of the row count.
"""

import math
import operator
import pickle
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import roadflow
from roadflow.sources.scratch import enable_checkpoints

# Pickle task code by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(roadflow)

Block = dict[str, np.ndarray]
Result = TypeVar("Result")

# Maximum number of partial sums that a single process reduces.
_FAN_IN = 32

_MAX_TASK_ROWS = 1_000_000
_MAX_BLOCK_ROWS = 16_000


def task_count(spark: SparkSession, rows: int, min_task_rows: int = 4_000) -> int:
    """Return the task count for a training pass, balancing scheduling overhead and task size."""
    preferred_tasks = max(
        min(rows // min_task_rows, spark.sparkContext.defaultParallelism), 1
    )
    return max(preferred_tasks, math.ceil(rows / _MAX_TASK_ROWS))


def round_to_full_waves(spark: SparkSession, tasks: int) -> int:
    """Round ``tasks`` up to a multiple of the core count if there are more tasks than cores.

    A small final wave of tasks would leave most cores idle in every pass.
    """
    cores = spark.sparkContext.defaultParallelism
    return tasks + -tasks % cores if tasks > cores else tasks


def to_matrix(list_array: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a 2D NumPy array."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float64, copy=False).ravel()
    )


def matrix_udf(
    matrix_fn: Callable[[np.ndarray], np.ndarray],
) -> Callable[[Column], Column]:
    """Wrap a matrix-to-matrix function as a vectorized Arrow UDF over an array column."""

    def apply_to_batch(list_array: pa.Array) -> pa.Array:
        if list_array.flatten().null_count:
            raise ValueError("features must not be null")
        return to_list_array(matrix_fn(to_matrix(list_array)))

    return arrow_udf(apply_to_batch, "array<double>")


class ArrayBlocks:
    """Array blocks cached on the executors and recovered from a checkpoint after executor loss.

    An RDD is used because training makes many passes, and a DataFrame would repeat query planning
    and array conversion in each. Blocks keep the input partitioning unless ``tasks`` gives a number
    of partitions to repartition to. ``arrange`` may then regroup the blocks within each partition.

    Blocks are compressed for the shuffle and the checkpoint. For wide rows, set ``compressed`` to
    keep them compressed in the cache too: blocks are then decompressed one at a time in each pass
    and recovered by recomputing ``rows``, since a checkpoint would double their disk usage.
    """

    def __init__(
        self,
        rows: DataFrame,
        to_block: Callable[[pa.RecordBatch], Block],
        tasks: int | None = None,
        compressed: bool = False,
        arrange: Callable[[Iterator[Block]], Iterator[Block]] = iter,
    ) -> None:
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _MAX_BLOCK_ROWS):
                    pickled_block = pickle.dumps(
                        to_block(batch.slice(start, _MAX_BLOCK_ROWS))
                    )
                    compressed_block = pa.compress(pickled_block, "zstd", asbytes=True)
                    yield pa.record_batch(
                        {"block": [compressed_block], "size": [len(pickled_block)]}
                    )

        def deserialize_block(serialized: tuple[bytes, int]) -> Block:
            return pickle.loads(pa.decompress(*serialized, "zstd"))

        serialized_df = rows.mapInArrow(serialize_blocks, "block binary, size long")
        serialized_rdd = partitioned_rdd = (
            serialized_df.repartition(tasks) if tasks else serialized_df
        ).rdd
        if not compressed:
            enable_checkpoints(rows.sparkSession)
            # Checkpoint a copy, so ``partitioned_rdd`` keeps the lineage needed for shuffle cleanup.
            serialized_rdd = partitioned_rdd.map(tuple)
            serialized_rdd.checkpoint()
        self._blocks = self._base = serialized_rdd.map(deserialize_block).mapPartitions(
            arrange
        )
        cached_rdd = (serialized_rdd if compressed else self._blocks).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._cached = [cached_rdd]
        if cached_rdd.count() == 0:
            raise ValueError("there are no training rows")
        if tasks and not compressed:
            partitioned_rdd.cleanShuffleDependencies(blocking=True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for cached_rdd in self._cached:
            cached_rdd.unpersist()

    def update(
        self, update_fn: Callable[[Block], Block], from_base: bool = False
    ) -> None:
        """Lazily apply ``update_fn`` to every block; it runs during the next pass.

        With ``from_base``, start from the result of the last ``from_base`` update, or the initial
        blocks if there was none. This drops the intermediate updates from the lineage.
        """
        source_rdd = self._base if from_base else self._blocks
        self._blocks = source_rdd.map(update_fn).persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(self._blocks)
        if from_base:
            self._base = self._blocks

    def sum(self, partition_fn: Callable[[Iterator[Block]], np.ndarray]) -> np.ndarray:
        """Apply ``partition_fn`` to the blocks of each non-empty partition and sum the results."""

        def aggregate_partition(blocks: Iterator[Block]) -> list[np.ndarray]:
            first = next(blocks, None)
            return [] if first is None else [partition_fn(chain([first], blocks))]

        partial_sums_rdd = self._blocks.mapPartitions(aggregate_partition)
        tree_depth = math.ceil(math.log(partial_sums_rdd.getNumPartitions(), _FAN_IN))
        total = partial_sums_rdd.treeReduce(operator.add, depth=max(tree_depth, 1))
        for cached_rdd in self._cached[:-1]:
            if cached_rdd is not self._base:
                self._cached.remove(cached_rdd.unpersist())
        return total

    def count_by_key(
        self,
        count_fn: Callable[[list[Block]], Iterator[tuple[int, np.ndarray]]],
        finalize_fn: Callable[[int, np.ndarray], Result],
        tasks: int,
    ) -> dict[int, Result]:
        """Sum the partitions' 32-bit counts by key and apply ``finalize_fn`` to each total.

        Counts are compressed and shuffled into ``tasks`` partitions, and never reach the driver.
        """

        def count_partition(
            blocks: Iterator[Block],
        ) -> Iterator[tuple[int, tuple[bytes, int]]]:
            for key, counts in count_fn(list(blocks)):
                yield key, (pa.compress(counts, "zstd", asbytes=True), counts.nbytes)

        def merge_counts(
            partials: Iterator[tuple[int, tuple[bytes, int]]],
        ) -> list[tuple[int, Result]]:
            totals = {}
            for key, (compressed_counts, size) in partials:
                counts = np.frombuffer(
                    pa.decompress(compressed_counts, size, "zstd"), np.int32
                )
                if key in totals:
                    totals[key] += counts
                else:
                    totals[key] = counts.astype(np.int64)
            return [(key, finalize_fn(key, total)) for key, total in totals.items()]

        shuffled_rdd = self._blocks.mapPartitions(count_partition).partitionBy(
            tasks, int
        )
        results = shuffled_rdd.mapPartitions(merge_counts).collectAsMap()
        # Otherwise shuffle files from every pass accumulate until the driver runs garbage collection.
        shuffled_rdd.cleanShuffleDependencies(blocking=True)
        return results
