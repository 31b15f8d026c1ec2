"""A random forest classifier backed by the tables of MLlib's persistence format.

To load or save a forest, MLlib instantiates every node on the driver while the executors sit idle.
Scoring and saving need only the tables, so a frequently restarted stream avoids that overhead.
"""

import json
from collections.abc import Mapping
from functools import partial
from typing import Any, Self

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.util import MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from roadflow.models.saved_form import build_metadata, read_metadata, write_metadata
from roadflow.models.tree_scoring import class_probabilities, flatten
from roadflow.session import run_concurrently
from roadflow.sources import scratch

FOREST_MODEL_CLASS = "classification.RandomForestClassificationModel"

_TABLES = ("treesMetadata", "data")


class LazyForestModel(Model, MLWritable):
    """Proxy that builds the MLlib model the first time one of its methods is used."""

    def __init__(
        self, spark: SparkSession, header: str, tables: Mapping[str, pa.Table]
    ) -> None:
        super().__init__()
        self.uid = json.loads(header)["uid"]
        self.flat_trees = flatten(tables["data"], class_probabilities(tables["data"]))
        self._spark = spark
        self._header = header
        self._tables = tables
        self._built = None

    @classmethod
    def of_pipeline(cls, spark: SparkSession, folder: str) -> Self | None:
        """Load the forest from a saved pipeline. Return None unless a forest is its only stage."""
        uids = json.loads(read_metadata(spark, folder))["paramMap"]["stageUids"]
        if len(uids) != 1:
            return None
        stage_path = f"{folder}/stages/0_{uids[0]}"
        header = read_metadata(spark, stage_path)
        if not json.loads(header)["class"].endswith(FOREST_MODEL_CLASS):
            return None

        def read_table(name: str) -> tuple[str, pa.Table]:
            return name, spark.read.parquet(f"{stage_path}/{name}").toArrow()

        return cls(
            spark,
            header,
            dict(run_concurrently(spark, *[partial(read_table, n) for n in _TABLES])),
        )

    def save_pipeline(self, folder: str, uid: str) -> None:
        """Save this forest as a single-stage pipeline readable by ``PipelineModel.load``."""
        header = build_metadata("PipelineModel", uid, {"stageUids": [self.uid]})
        write_metadata(self._spark, folder, header)
        self._write_tables(f"{folder}/stages/0_{self.uid}")

    def as_mllib(self) -> RandomForestClassificationModel:
        if self._built is None:
            with scratch.scope(self._spark):
                folder = scratch.new_path(self._spark, "model")
                self._write_tables(folder)
                self._built = RandomForestClassificationModel.load(folder)
        return self._built

    def write(self) -> MLWriter:
        return self.as_mllib().write()

    @property
    def getNumTrees(self) -> int:
        return len(self._tables["treesMetadata"])

    def _write_tables(self, folder: str) -> None:
        write_metadata(self._spark, folder, self._header)
        parallelism = self._spark.sparkContext.defaultParallelism
        for name, table in self._tables.items():
            df = self._spark.createDataFrame(table.combine_chunks())
            df.coalesce(parallelism if name == "data" else 1).write.parquet(
                f"{folder}/{name}"
            )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.as_mllib().transform(dataset)

    def __getattr__(self, name: str) -> Any:
        if name.startswith("_") or not hasattr(RandomForestClassificationModel, name):
            raise AttributeError(name)
        return getattr(self.as_mllib(), name)
