"""Queries that ingest and clean the traffic counter feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import url_decode

from roadflow.operators import cleaning, timelines
from roadflow.plans import preparation
from roadflow.queries.inputs import create_counter_files_dir, create_feed_dir, processed
from roadflow.sources.scratch import new_path
from roadflow.sources.tables import load


def _load_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_readings")


def prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the CSV feed and read the result back from the output CSV files."""
    feed_dir = create_feed_dir(spark, data_dir)
    output_dir = new_path(spark, "processed")
    return preparation.prepare_readings(
        spark, feed_dir, output_dir, multiline=True
    ).read("readings")


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed readings from the portable counter files, with their source file names."""
    input_dir = create_counter_files_dir(spark, data_dir)
    imported = preparation.import_counter_files(
        spark, input_dir, new_path(spark, "imported")
    )
    return imported.read("readings").withColumn("file_name", url_decode("file_name"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamps of raw readings, dropping rows that fail to parse."""
    return cleaning.parse_timestamps(_load_raw_readings(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw readings with a missing value in any column."""
    return cleaning.drop_incomplete(_load_raw_readings(spark, data_dir))


def drop_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw readings whose vehicle count and speed are non-negative numbers."""
    return cleaning.drop_negative(_load_raw_readings(spark, data_dir))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored readings, keeping the lowest ID in each set of duplicates."""
    return cleaning.deduplicate_readings(load(spark, data_dir, "traffic_records"))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed without label encoding, so levels stay strings and unknown ones remain."""
    return cleaning.clean_readings(_load_raw_readings(spark, data_dir))


def encode_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the levels of stored readings, dropping rows without a valid level."""
    return cleaning.encode_level(load(spark, data_dir, "traffic_records"))


def decode_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the level codes of processed readings back to level names."""
    return cleaning.decode_level(processed(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw readings dropped by each cleaning step and the rows remaining."""
    return cleaning.cleaning_audit(_load_raw_readings(spark, data_dir))


def label_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw readings, deriving missing or invalid levels from counts where possible."""
    labelled = cleaning.label_by_rule(_load_raw_readings(spark, data_dir))
    return labelled.select(
        "ts", "road_id", "vehicle_count", "congestion_level", "label_source"
    )


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample processed readings to 30-minute slots, interpolating gaps of up to three slots."""
    return timelines.resample_readings(processed(spark, data_dir))
