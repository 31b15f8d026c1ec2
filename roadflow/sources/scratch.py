"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, tells the optimizer its true size and can be scanned a few
columns at a time, so it is how this library cuts lineage and avoids computing something twice.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from roadflow.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)

# Per-session stack of config values overridden by active ``short_lived_shuffles`` contexts.
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    cache = _run_folders.setdefault(spark.sparkContext, {})
    if shared_folder not in cache:
        cache[shared_folder] = TemporaryFolder(spark, shared_folder, "roadflow").path
    return cache[shared_folder]


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the enclosing :func:`scope` or the application ends."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit, as long-running streams require."""
    folder = TemporaryFolder(spark, _get_run_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for code that only writes tables.

    Otherwise, shuffle files occupy executor disks until the driver runs garbage collection.
    When contexts overlap, the last one to exit restores the session's original setting.
    """
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _saved_settings[spark].pop())


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to temporary Parquet files and return a DataFrame that reads them.

    Pass ``spark`` to read the result in another session, for example because a stateful stream's
    session has adaptive query execution disabled.
    """
    spark = spark or df.sparkSession
    path = new_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if none is set, so long model fits can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{_get_run_folder(spark)}/checkpoints")
