"""Load corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from roadflow.sources import files
from roadflow.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<table>.parquet``."""
    path = table_path(data_dir, table)
    files.require_exists(spark, path, f"table {table}")
    return spark.read.parquet(path)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents. A single file may not be splittable, so repartition it over all cores."""
    docs = load(spark, data_dir, "documents")
    if len(docs.inputFiles()) > 1:
        return docs
    return docs.repartition(
        spark.sparkContext.defaultParallelism, xxhash64("doc_id", "text")
    )
