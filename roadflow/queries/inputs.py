"""Helpers that prepare query inputs: source tables and the outputs of upstream jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators.cleaning import process_readings
from roadflow.operators.splits import Split
from roadflow.plans.preparation import build_feature_matrix
from roadflow.plans.training import fit_and_save, read_split
from roadflow.plans.upkeep import reorganize_records
from roadflow.schemas import RECORDS, TableSpec
from roadflow.sources import layout
from roadflow.sources.csv_files import write_feed
from roadflow.sources.replay import unpack_files
from roadflow.sources.scratch import materialize, new_path, scope, short_lived_shuffles
from roadflow.sources.store import Store
from roadflow.sources.tables import load, table_path

# Queries use this fixed timestamp instead of the system clock so that results are reproducible.
RUN_TIME = datetime(2025, 3, 18)


def processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed readings for queries that scan them only once."""
    raw_readings = load(spark, data_dir, "raw_readings")
    return process_readings(raw_readings, row_count=raw_readings.count())


def materialize_processed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the processed readings for queries that scan them multiple times."""
    return materialize(processed(spark, data_dir), "processed")


def create_feed_dir(spark: SparkSession, data_dir: str) -> str:
    """Recreate the source CSV feed from the raw readings and return its directory."""
    folder = new_path(spark, "feed")
    write_feed(load(spark, data_dir, "raw_readings"), folder)
    return folder


def create_counter_files_dir(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived portable counter files into a landing directory and return its path."""
    folder = new_path(spark, "counter-files")
    unpack_files(load(spark, data_dir, "feed_files"), folder)
    return folder


def create_processed_dir(spark: SparkSession, data_dir: str) -> str:
    store = Store(spark, new_path(spark, "processed"))
    with short_lived_shuffles(spark):
        store.replace("readings", processed(spark, data_dir))
    return store.publish().root


def create_features_dir(spark: SparkSession, data_dir: str) -> str:
    """Save the feature matrix, delete the intermediate readings and return the output path."""
    folder = new_path(spark, "features")
    with scope(spark):
        processed_dir = create_processed_dir(spark, data_dir)
        return build_feature_matrix(spark, processed_dir, folder, "parquet").root


def create_models_dir(
    spark: SparkSession,
    features_dir: str,
    model_names: Sequence[str] = ("random_forest",),
    split: Split | None = None,
    folder: str | None = None,
) -> str:
    """Fit and save models. Fitting only the random forest is the fastest way to get a default."""
    store = Store(spark, folder or new_path(spark, "models"))
    road_codes = Store(spark, features_dir).read("road_codes")
    fit_and_save(
        store, split or read_split(spark, features_dir), road_codes, model_names
    )
    return store.publish().root


def create_default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Fit and save a default model, delete its feature matrix and return the output path."""
    folder = new_path(spark, "models")
    with scope(spark):
        return create_models_dir(
            spark, create_features_dir(spark, data_dir), folder=folder
        )


def shallow_clone_store(spark: SparkSession, data_dir: str, *tables: TableSpec) -> str:
    """Clone tables into a new store that shares their data files until a job modifies them."""
    store = Store(spark, new_path(spark, "store"))
    for spec in tables:
        store.attach(spec.name, table_path(data_dir, spec.name), spec.schema)
    return store.commit().root


def deep_clone_store(spark: SparkSession, data_dir: str, *tables: TableSpec) -> str:
    """Copy the tables' rows as is into a new store with its own data files."""
    store = Store(spark, new_path(spark, "store"))
    store.replace_all({spec.name: load(spark, data_dir, spec.name) for spec in tables})
    return store.commit().root


def create_partitioned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings partitioned by day, sorted by road, with Bloom filters on id."""
    return layout.scan(
        reorganize_records(spark, shallow_clone_store(spark, data_dir, RECORDS)),
        RECORDS,
    )
