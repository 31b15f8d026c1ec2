"""Helpers for inspecting the shuffle files of a local Spark session."""

import time
from pathlib import Path


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def find_leftover_shuffle_files(spark, baseline_files, min_bytes=0):
    """Return shuffle files not in ``baseline_files``, after briefly waiting for Spark's cleanup."""
    time.sleep(1)
    return [
        path
        for path in list_shuffle_files(spark) - baseline_files
        if path.stat().st_size >= min_bytes
    ]
