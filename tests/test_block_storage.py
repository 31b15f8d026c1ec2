"""Tests for ArrayBlocks checkpointing and shuffle file cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from roadflow.models.blocks import ArrayBlocks
from tests.disk import list_shuffle_files, find_leftover_shuffle_files


def test_repartitioned_blocks_leave_only_compressed_checkpoint_and_recover_from_it(
    spark,
):
    def to_block(batch):
        return {
            "bins": (batch["id"].to_numpy()[:, None] % 4)
            .astype(np.uint8)
            .repeat(40, axis=1)
        }

    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    parts_before = set(checkpoint_dir.rglob("part-*"))
    shuffles_before = list_shuffle_files(spark)
    with ArrayBlocks(spark.range(0, 40_000, 1, 2), to_block, tasks=2) as blocks:
        bytes_written = sum(
            path.stat().st_size
            for path in set(checkpoint_dir.rglob("part-*")) - parts_before
        )
        assert 0 < bytes_written < 40_000
        assert not find_leftover_shuffle_files(spark, shuffles_before)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        assert (
            blocks.sum(
                lambda partition: sum(block["bins"].sum() for block in partition)
            )
            == 60_000 * 40
        )


def test_count_by_key_cleans_up_shuffle_files(spark):
    def count_rows(partition):
        return [
            (key, np.full(4, len(block["id"]), np.int32))
            for block in partition
            for key in range(3)
        ]

    with ArrayBlocks(
        spark.range(0, 90, 1, 2), lambda b: {"id": b["id"].to_numpy()}
    ) as blocks:
        shuffles_before = list_shuffle_files(spark)
        for _ in range(2):
            totals = blocks.count_by_key(
                count_rows, lambda key, counts: counts.sum(), tasks=2
            )
            assert totals == dict.fromkeys(range(3), 4 * 90)
        assert not find_leftover_shuffle_files(spark, shuffles_before)
