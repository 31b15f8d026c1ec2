"""Helpers for MLlib's persistence format, so MLlib can load, apply and save models fitted here."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from roadflow.sources import files, scratch


def build_metadata(
    kind: str, uid: str, params: Mapping[str, object], **sizes: int
) -> str:
    header = {"class": f"org.apache.spark.ml.{kind}", "uid": uid}
    param_maps = {"paramMap": params, "defaultParamMap": {}}
    return json.dumps(
        {**header, "timestamp": 0, "sparkVersion": "4.1.0", **param_maps, **sizes}
    )


def write_metadata(spark: SparkSession, folder: str, header: str) -> None:
    files.publish_text(spark, f"{folder}/metadata/part-00000", header)


def read_metadata(spark: SparkSession, folder: str) -> str:
    return spark.read.text(f"{folder}/metadata").first().value


@contextmanager
def model_folder(spark: SparkSession, header: str) -> Iterator[str]:
    """Yield a scratch folder containing the model metadata from :func:`build_metadata`.

    The caller adds the model's tables and then loads the model from the folder.
    """
    with scratch.scope(spark):
        folder = scratch.new_path(spark, "model")
        write_metadata(spark, folder, header)
        yield folder
