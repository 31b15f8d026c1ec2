"""Fault injection helpers that simulate job crashes around commit points."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from roadflow.sources.files import UniqueFolder
from roadflow.sources.store import Store


class Stopped(Exception):
    """Raised to simulate a job crash."""


def stop_before_commit() -> AbstractContextManager:
    """Crash after all files are written but before any are committed."""
    return patch.object(Store, "commit", side_effect=Stopped)


def stop_after_commit() -> AbstractContextManager:
    """Crash after the output is committed but before the job sees the commit succeed."""
    original_commit = Store.commit

    def commit_and_stop(store: Store) -> None:
        original_commit(store)
        raise Stopped

    return patch.object(Store, "commit", commit_and_stop)


def stop_before_batch() -> AbstractContextManager:
    """Crash after a stream updates its state and writes a micro-batch, but before publishing it."""
    return patch.object(UniqueFolder, "rename", side_effect=Stopped)


def stop_after_batch() -> AbstractContextManager:
    """Crash after publishing a micro-batch to one table, before other tables or the checkpoint."""
    original_rename = UniqueFolder.rename

    def rename_and_stop(folder: UniqueFolder, path: str) -> None:
        original_rename(folder, path)
        raise Stopped

    return patch.object(UniqueFolder, "rename", rename_and_stop)
