"""A table store with atomic multi-table commits.

Each new table and each append is written with Spark's standard writer to a new folder under
``<root>/_versions``. A commit is a single small manifest file listing the current folders. Staged
changes are invisible until the manifest exists, and need no further work once it does. Readers
never modify the store.

A job deletes only the obsolete folders that it wrote itself. Folders from earlier runs must be
removed manually; :meth:`Store.superseded` lists them.
"""

import json
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import Any, Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadflow.functions.names import quoted
from roadflow.session import run_concurrently
from roadflow.sources import files
from roadflow.sources.csv_files import read_csv, write_csv
from roadflow.sources.scratch import materialize

FileFormat = Literal["parquet", "csv", "csv.gz"]
Writer = Callable[[DataFrame, str], None]

_WRITERS: dict[str, Writer] = {
    "parquet": lambda df, path: df.write.parquet(path),
    "csv": write_csv,
    "csv.gz": partial(write_csv, gzip=True),
}


class Store:
    """The tables under a root folder as of the latest commit, plus any staged changes.

    ``marks`` holds job progress metadata, which is committed with the tables. A store supports one
    writer at a time: :meth:`commit` fails if another job has committed concurrently.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._own: list[files.UniqueFolder] = []
        latest_commit = files.find_last_match(spark, f"{self.root}/_commits/*.json")
        self.version = int(latest_commit.removesuffix(".json")) if latest_commit else 0
        self.refresh()

    def refresh(self) -> Self:
        """Load the latest commit, discarding any staged changes."""
        while files.exists(self.spark, self._commit_path(self.version + 1)):
            self.version += 1
        manifest = {"marks": {}, "entries": {}}
        if self.version:
            manifest = json.loads(
                files.read_text(self.spark, self._commit_path(self.version))
            )
        self.marks: dict[str, Any] = manifest["marks"]
        self._entries: dict[str, dict[str, Any]] = manifest["entries"]
        self._committed = self._named_folders()
        return self

    def commit(self) -> Self:
        """Atomically commit all staged changes and ``marks`` without moving any data files."""
        manifest_json = json.dumps(
            {"marks": self.marks, "entries": self._entries}, indent=1
        )
        files.publish_text(
            self.spark, self._commit_path(self.version + 1), manifest_json
        )
        self.version += 1
        # Retain the previous commit's folders, as in-flight queries may still be reading them.
        in_use, self._committed = (
            self._committed | self._named_folders(),
            self._named_folders(),
        )
        for folder in [folder for folder in self._own if folder.path not in in_use]:
            folder.remove()
            self._own.remove(folder)
        return self

    def publish(self) -> Self:
        """Commit, then move each replaced table to ``<root>/<name>`` for external tools to read."""
        staged_folders = {folder.path for folder in self._own} - self._committed
        self.commit()
        for name in self.names():
            folders = self.folders(name)
            target_path = f"{self.root}/{name}"
            if len(folders) == 1 and folders[0] in staged_folders:
                if files.exists(self.spark, target_path):
                    files.publish(
                        self.spark, target_path, self._unused_folder(name).path
                    )
                files.publish(self.spark, folders[0], target_path)
        return self

    def superseded(self) -> dict[str, int]:
        """Return unreferenced folders left by other runs, mapped to their sizes in bytes."""
        in_use = self._named_folders() | {folder.path for folder in self._own}
        versions_dir = f"{self.root}/_versions"
        folders = [
            f"{versions_dir}/{name}"
            for name in files.list_names(self.spark, versions_dir)
        ]
        return {
            folder: files.size(self.spark, folder)
            for folder in folders
            if folder not in in_use
        }

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def names(self) -> list[str]:
        return sorted(self._entries)

    def folders(self, name: str) -> list[str]:
        """Return a table's base folder from its last overwrite, then one folder per append."""
        if name not in self:
            raise FileNotFoundError(
                f"{name} not found in {self.root}: run the job that writes it"
            )
        base, *appended = self._listed(name)
        return [
            base if files.exists(self.spark, base) else f"{self.root}/{name}",
            *appended,
        ]

    def path(self, name: str) -> str:
        """Return the single folder of an entry that is never appended to."""
        (folder,) = self.folders(name)
        return folder

    def read(self, name: str) -> DataFrame:
        dfs = [self._scan(name, folder) for folder in self.folders(name)]
        return reduce(DataFrame.union, dfs)

    def read_columnar(self, name: str) -> DataFrame:
        """Read a table for repeated scans, materializing CSV as Parquet to parse it only once."""
        df = self.read(name)
        return (
            materialize(df, name) if self._entries[name]["format"] != "parquet" else df
        )

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register external Parquet files as a table without copying or modifying them."""
        files.require_exists(self.spark, path, f"table {name}")
        self._declare(name, schema, "parquet")
        self._entries[name]["folders"].append(files.qualify_path(self.spark, path))

    def new_folder(self, name: str) -> str:
        """Replace an entry with a new folder for the caller to populate, e.g. with a model."""
        self._entries[name] = {"folders": []}
        return self._add_folder(name)

    def replace(
        self, name: str, df: DataFrame, writer: Writer | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return a scan of the written rows."""
        self._declare(name, df.schema, "parquet")
        return self.append(name, df, writer)

    def replace_as(self, name: str, df: DataFrame, file_format: FileFormat) -> None:
        """Overwrite a table with ``df`` in the given file format."""
        self._declare(name, df.schema, file_format)
        _WRITERS[file_format](df, self._add_folder(name))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(
            self.spark, *[partial(self.replace, *table) for table in tables.items()]
        )

    def append(
        self, name: str, df: DataFrame, writer: Writer | None = None
    ) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return a scan of the new rows."""
        if name not in self:
            self._declare(name, df.schema, "parquet")
        folder = self._add_folder(name)
        writer = writer or _WRITERS[self._entries[name]["format"]]
        writer(df.to(self._schema(name)), folder)
        return self._scan(name, folder)

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _unused_folder(self, name: str) -> files.UniqueFolder:
        return files.UniqueFolder(
            self.spark, f"{self.root}/_versions", name.replace("/", "-")
        )

    def _add_folder(self, name: str) -> str:
        folder = self._unused_folder(name)
        self._own.append(folder)
        self._entries[name]["folders"].append(folder.path.removeprefix(f"{self.root}/"))
        return folder.path

    def _listed(self, name: str) -> list[str]:
        return [
            path if ":/" in path else f"{self.root}/{path}"
            for path in self._entries[name]["folders"]
        ]

    def _named_folders(self) -> set[str]:
        return {folder for name in self._entries for folder in self._listed(name)}

    def _declare(self, name: str, schema: StructType, file_format: str) -> None:
        schema_json = schema.toNullable().json()
        self._entries[name] = {
            "format": file_format,
            "schema": schema_json,
            "folders": [],
        }

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(json.loads(self._entries[name]["schema"]))

    def _scan(self, name: str, folder: str) -> DataFrame:
        schema = self._schema(name)
        if self._entries[name]["format"] != "parquet":
            return read_csv(self.spark, folder, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(folder)
            .select(*map(quoted, schema.names))
        )
