"""Jobs that transform raw traffic counter files into processed readings and features."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from roadflow.functions.times import time_literal
from roadflow.operators import cleaning, features, partitions, splits, timelines
from roadflow.operators.categories import Vocabulary, learn_encodings
from roadflow.schemas import DOUBLE, INT, RECORDS
from roadflow.sources import files
from roadflow.sources.buckets import BucketSpec
from roadflow.sources.counter_files import read_counter_files
from roadflow.sources.csv_files import read_feed
from roadflow.sources.datasets import read_dataset, read_plain_csv
from roadflow.sources.scratch import materialize, short_lived_shuffles
from roadflow.sources.store import FileFormat, Store
from roadflow.sources.tables import create_literal_df

log = logging.getLogger(__name__)

# Low estimate of a feed line's size, used to derive the task count without reading the files.
_FEED_LINE_BYTES = 50


def import_counter_files(spark: SparkSession, files_dir: str, output_dir: str) -> Store:
    """Ingest portable counter CSV files with varying headers into one typed table.

    Publishes ``readings`` and ``rejected_lines`` (lines with more fields than their header).
    """
    imported = read_counter_files(spark, files_dir)
    output = Store(spark, output_dir)
    output.replace_all(
        {"readings": imported.readings, "rejected_lines": imported.rejected}
    )
    return output.publish()


def prepare_readings(
    spark: SparkSession,
    feed_dir: str,
    processed_dir: str,
    multiline: bool = False,
    file_format: FileFormat = "csv",
    time_formats: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> Store:
    """Clean the counter CSV feed and encode its congestion levels.

    Publishes ``readings`` and ``audit`` (the number of rows dropped by each step). Audit metrics
    are observed during the write, so the feed is read only once. ``time_formats`` are Spark
    datetime patterns to try after the ISO formats. ``extra_columns`` are additional numeric feed
    columns to keep as features.
    """
    raw_df = read_feed(spark, feed_dir, multiline, extra_columns=extra_columns)
    output = Store(spark, processed_dir)
    _stage_processed(output, raw_df, feed_dir, time_formats, file_format)
    return output.publish()


def _stage_processed(
    output: Store,
    raw_df: DataFrame,
    source_dir: str,
    time_formats: Sequence[str],
    file_format: FileFormat,
) -> None:
    estimated_rows = files.size(output.spark, source_dir) // _FEED_LINE_BYTES
    deduped_df = cleaning.deduplicate_with_counts(raw_df, time_formats, estimated_rows)
    audit = Observation()
    readings = cleaning.filter_processed(
        deduped_df.observe(audit, *cleaning.audit_metrics(deduped_df))
    )
    with short_lived_shuffles(output.spark):
        output.replace_as("readings", readings, file_format)
    metrics = audit.get
    log.info("cleaning audit: %s", metrics)
    output.replace("audit", build_audit_table(output.spark, metrics))


def build_audit_table(spark: SparkSession, metrics: dict[str, int]) -> DataFrame:
    return create_literal_df(
        spark, [metrics.values()], ", ".join(f"{name} long" for name in metrics)
    )


def _stage_encodings(
    output: Store, vocabulary: Vocabulary, road_codes: DataFrame
) -> DataFrame:
    """Stage ``categories`` and ``road_codes``, and return the staged road codes."""
    output.replace_all(
        {"categories": vocabulary.to_table(output.spark), "road_codes": road_codes}
    )
    return output.read("road_codes")


def save_feature_matrix(
    readings: DataFrame, features_dir: str, file_format: FileFormat
) -> Store:
    """Publish the ``matrix`` of processed readings with its ``categories`` and ``road_codes``."""
    vocabulary, road_codes, row_count = learn_encodings(readings)
    output = Store(readings.sparkSession, features_dir)
    road_codes = _stage_encodings(output, vocabulary, road_codes)
    matrix = features.feature_matrix(readings, vocabulary, road_codes, row_count)
    with short_lived_shuffles(output.spark):
        output.replace_as("matrix", matrix, file_format)
    return output.publish()


def bucket_readings(
    spark: SparkSession, processed_dir: str, bucketed_dir: str
) -> Store:
    """Bucket the processed readings so that features can be built without a shuffle.

    Publishes ``reading_blocks``, ``categories`` and ``road_codes``. Readings are bucketed by road
    and block and sorted by time, with each bucket small enough for a task to sort in memory. Pass
    ``bucketed_dir`` to :func:`build_feature_matrix` as its input whenever features change.
    """
    readings = read_dataset(spark, processed_dir, "readings")
    vocabulary, road_codes, row_count = learn_encodings(readings)
    output = Store(spark, bucketed_dir)
    road_codes = _stage_encodings(output, vocabulary, road_codes)
    # Use one bucket per block-building task to avoid a second shuffle.
    num_tasks = partitions.task_count(spark, row_count)
    num_buckets = (
        num_tasks
        if num_tasks > 1
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    bucket_spec = BucketSpec(
        num_buckets, features.BLOCK_KEY, features.reading_order(readings)
    )
    blocks = features.history_blocks(readings, road_codes, row_count)
    output.replace("reading_blocks", blocks, bucket_spec.write)
    output.marks["buckets"] = bucket_spec
    return output.publish()


def bucketed_matrix(store: Store, vocabulary: Vocabulary) -> DataFrame:
    """Build the feature matrix from the output of :func:`bucket_readings`."""
    path = store.path("reading_blocks")
    schema = store.read("reading_blocks").schema
    blocks = BucketSpec(*store.marks["buckets"]).read(store.spark, path, schema)
    return features.feature_matrix_from_blocks(blocks, vocabulary)


def build_feature_matrix(
    spark: SparkSession,
    processed_dir: str,
    features_dir: str,
    file_format: FileFormat = "csv.gz",
) -> Store:
    """Build features for every processed reading that has a full history.

    Publishes ``matrix`` and the ``categories`` and ``road_codes`` used to encode it. The input may
    also be plain CSV or Parquet files, or the output of :func:`bucket_readings`. As text, the
    matrix is several times the size of the feed, so its CSV files are gzipped by default.
    """
    source = Store(spark, processed_dir)
    if "reading_blocks" not in source or "readings" in source:
        readings = read_dataset(spark, processed_dir, "readings")
        return save_feature_matrix(readings, features_dir, file_format)
    output = Store(spark, features_dir)
    vocabulary = Vocabulary.of(source.read("categories"))
    _stage_encodings(output, vocabulary, source.read("road_codes"))
    output.replace_as("matrix", bucketed_matrix(source, vocabulary), file_format)
    return output.publish()


def counter_files_to_features(
    spark: SparkSession,
    files_dir: str,
    processed_dir: str,
    features_dir: str,
    time_formats: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> Store:
    """Ingest and clean portable counter CSV files with varying headers, then build features.

    Writes ``readings`` (as CSV), ``audit`` and ``rejected_lines`` to ``processed_dir``. The
    ``matrix`` in ``features_dir`` is built only from those CSV files. ``time_formats`` are Spark
    datetime patterns to try after the ISO formats. ``extra_columns`` are additional numeric columns
    to keep as features; they default to 0 when missing from a file.
    """
    imported = read_counter_files(spark, files_dir, extra_columns=extra_columns)
    processed = Store(spark, processed_dir)
    _stage_processed(
        processed, imported.readings.drop("file_name"), files_dir, time_formats, "csv"
    )
    processed.replace("rejected_lines", imported.rejected)
    column_types = {features.LABEL: INT} | dict.fromkeys(extra_columns, DOUBLE)
    readings = read_plain_csv(spark, processed.publish().path("readings"), column_types)
    return save_feature_matrix(materialize(readings, "readings"), features_dir, "csv")


def resample_readings(
    spark: SparkSession, processed_dir: str, output_dir: str, max_gap_slots: int = 3
) -> Store:
    """Resample the processed readings to half-hour intervals and publish them as ``slots``.

    Readings in the same slot are aggregated, and gaps of up to ``max_gap_slots`` are filled.
    """
    readings = cleaning.encode_level(
        read_dataset(spark, processed_dir, "readings", once=True)
    )
    output = Store(spark, output_dir)
    output.replace("slots", timelines.resample_readings(readings, max_gap_slots))
    return output.publish()


def ordered_split(
    spark: SparkSession,
    features_dir: str,
    output_dir: str,
    test_share: float = splits.TEST_SHARE,
) -> Store:
    """Split the feature matrix in road and time order, for use by external tools.

    Publishes ``train_features``, ``train_labels``, ``test_features`` and ``test_labels``, each of
    which includes the key columns and ``row_no``.
    """
    matrix = read_dataset(spark, features_dir, "matrix")
    output = Store(spark, output_dir)
    for split_name, split_df in splits.numbered_train_test(matrix, test_share).items():
        labels_df = split_df.select(*features.MATRIX_KEYS, features.LABEL, "row_no")
        features_df = split_df.drop(features.LABEL)
        output.replace_all(
            {f"{split_name}_features": features_df, f"{split_name}_labels": labels_df}
        )
    return output.publish()


def refresh_features(
    spark: SparkSession, store_dir: str, features_dir: str, as_of: datetime
) -> Store:
    """Incrementally refresh the lag and rolling features of the stored readings up to ``as_of``.

    The first run builds ``features`` from the records inserted before ``as_of``. Later runs compute
    only the rows affected by newly inserted records, upsert them and publish them as ``changes``.
    If the source table was rewritten since the last run, updates and deletes are also propagated.
    """
    store = Store(spark, store_dir)
    created_at = col("created_at")
    records = store.read(RECORDS.name)
    last_rewrite = store.folders(RECORDS.name)[0]
    snapshot_df = records.where(
        created_at.isNull() | (created_at < time_literal(as_of))
    )
    output = Store(spark, features_dir)
    if "features" not in output:
        output.replace("features", features.lag_rolling_features(snapshot_df))
    else:
        last_refresh = datetime.fromisoformat(output.marks["refreshed_at"])
        is_rewritten = output.marks["last_rewrite"] != last_rewrite
        if as_of < last_refresh or (as_of == last_refresh and not is_rewritten):
            return output
        is_new = created_at.isNotNull() & (created_at >= time_literal(last_refresh))
        changes_df = output.replace(
            "changes", features.affected_features(snapshot_df, is_new)
        )
        existing_df = output.read("features")
        if is_rewritten:
            existing_df = features.apply_corrections(existing_df, snapshot_df)
        unchanged_df = existing_df.join(changes_df, "id", "left_anti")
        output.replace(
            "features", unchanged_df.unionByName(changes_df.drop("change_type"))
        )
    output.marks.update(refreshed_at=as_of.isoformat(), last_rewrite=last_rewrite)
    return output.publish()
