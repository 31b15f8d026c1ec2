"""Tokenizer file loading, and a per-worker cache that avoids re-encoding repeated text pieces."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from roadflow.llm.arrays import from_list_array
from roadflow.sources import files

FOLDER_VARIABLE = "TOKENIZER_DIR"

_CACHE_BYTES = 48 << 20
_USE_DECAY = 0.75

Definition = TypeVar("Definition")
Built = TypeVar("Built")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(FOLDER_VARIABLE)
    if not folder:
        raise ValueError(f"set {FOLDER_VARIABLE} to the folder that holds {name}")
    return f"{folder}/{name}"


def read_definition(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file as text from a local path or any URI that Spark supports."""
    return (
        files.read_text(spark, path) if ":/" in path else Path(path).read_text("utf-8")
    )


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read a binary file, such as a SentencePiece model, from a local path or URI."""
    return files.read_bytes(spark, path) if ":/" in path else Path(path).read_bytes()


class WorkerSingleton(Generic[Built]):
    """An object built lazily from a tokenizer definition, once per Python worker.

    The definition is broadcast, and is a few megabytes regardless of corpus size. Workers retain
    broadcasts across tasks, so the built instance and its cache are reused too.
    """

    def __init__(
        self,
        spark: SparkSession,
        definition: Definition,
        build: Callable[[Definition], Built],
    ) -> None:
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._build = build

    def get(self) -> Built:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["definition"])
        return state["built"]


class PieceCache:
    """A size-bounded LFU cache of token ids per text piece, with decaying usage counts.

    Eviction and decay let the cache adapt when the language or topic of the corpus changes.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.float32)

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and each piece's offset into them."""
        dict_encoded = pieces.dictionary_encode()
        matches = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        distinct_piece_ids = self._ids.take(cache_indices)
        while self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._make_room()
        ids, offsets = from_list_array(distinct_piece_ids.take(dict_encoded.indices))
        # Otherwise Arrow retains its hash table memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return ids.to_numpy(), offsets

    def _make_room(self) -> None:
        """Evict the least frequently used quarter of the entries and decay the usage counts."""
        cutoff = len(self._uses) // 4
        retained_indices = np.sort(np.argpartition(self._uses, cutoff)[cutoff + 1 :])
        self._pieces = self._pieces.take(retained_indices)
        self._ids = self._ids.take(retained_indices)
        self._uses = self._uses[retained_indices] * _USE_DECAY
