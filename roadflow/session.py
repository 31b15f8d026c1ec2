"""Spark session configuration for the jobs, and a helper to run actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# A trunk road may account for a third of all rows, so splitting the skewed partition is worth
# an extra shuffle.
FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOIN_SETTING: "true",
    # Streaming state never expires, so keep it on disk and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile larger methods, and a feature matrix can be arbitrarily wide.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression slows down building wide feature plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master and cluster sizing come from ``spark-submit``."""
    builder = SparkSession.builder.appName("roadflow")
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return local-mode settings tuned to use every core, even on small inputs."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(256 * 1024),
    }


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
