"""Readers for job inputs that can be either an upstream job's output or plain files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from roadflow.schemas import RAW_READINGS, TIMESTAMP_NTZ
from roadflow.sources import files
from roadflow.sources.csv_files import FEED_HEADERS, CsvFiles
from roadflow.sources.scratch import materialize
from roadflow.sources.store import Store
from roadflow.sources.stream_tables import AppendOnlyTable

# congestion_level can be a label or a code, so its type is inferred as for unknown columns.
_KNOWN_TYPES = {
    **{
        field.name: field.dataType
        for field in RAW_READINGS
        if field.name != "congestion_level"
    },
    **dict.fromkeys(["ts", FEED_HEADERS["ts"]], TIMESTAMP_NTZ),
}


def read_plain_csv(
    spark: SparkSession, path: str, type_overrides: Mapping[str, DataType]
) -> DataFrame:
    """Read CSV files with a header row.

    Schema inference runs only if a column is in neither the feed schema nor ``type_overrides``.
    """
    source, column_types = CsvFiles(spark, path), {**_KNOWN_TYPES, **type_overrides}
    headers = source.headings()
    if not column_types.keys() >= set(headers):
        column_types = (
            dict(zip(headers, source.inferred_types(), strict=True)) | column_types
        )
    return source.read(
        StructType([StructField(name, column_types[name]) for name in headers])
    )


def read_dataset(
    spark: SparkSession, path: str, name: str, once: bool = False
) -> DataFrame:
    """Read table ``name`` from batch or streaming output, or from plain CSV or Parquet files.

    CSV files must have a header. They are materialized to avoid repeated parsing, unless ``once``
    indicates that they will be scanned only once.
    """
    store = Store(spark, path)
    if store.version or not files.exists(spark, path):
        return store.read(name) if once else store.read_columnar(name)
    if (stream_table := AppendOnlyTable(spark, f"{path}/{name}")).batches():
        return stream_table.read()
    if path.endswith((".csv", ".csv.gz")) or files.find_last_match(
        spark, path + "/*.{csv,csv.gz}"
    ):
        df = read_plain_csv(spark, path, {})
        df = df if once else materialize(df, name)
    else:
        df = spark.read.parquet(path)
    return df.withColumnRenamed(FEED_HEADERS["ts"], "ts")
