"""Maintenance queries that preview the effect of pending changes on the stored tables."""

from datetime import datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadflow.operators import conformance, record_edits, road_edits
from roadflow.operators.browsing import filter_records
from roadflow.operators.ordered import OrderedRows
from roadflow.plans import maintenance, reports, upkeep
from roadflow.queries.inputs import RUN_TIME, shallow_clone_store, deep_clone_store
from roadflow.schemas import PREDICTIONS, RECORDS, ROADS, STORED_TABLES
from roadflow.sources import layout
from roadflow.sources.scratch import materialize, new_path
from roadflow.sources.tables import load, table_path


def initialize_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store and return its roads, flagging newly seeded roads with ``is_new``."""
    seed_path = table_path(data_dir, "road_edits")
    store = maintenance.initialize_store(
        spark, new_path(spark, "store"), data_dir, seed_path
    )
    added_roads = store.read("added_roads").withColumn("is_new", lit(True))
    return (
        store.read(ROADS.name)
        .join(added_roads, "road_id", "left")
        .fillna({"is_new": False})
    )


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all uploaded readings in the table schema, with a rejection reason if invalid."""
    uploads_path = table_path(data_dir, "record_uploads")
    store_dir = shallow_clone_store(spark, data_dir, ROADS)
    results = maintenance.validate_uploads(
        spark, uploads_path, store_dir, new_path(spark, "validated")
    )
    rejected_df = conformance.conform_to_schema(results.read("quarantine"), RECORDS)
    return results.read("storable").unionByName(rejected_df, allowMissingColumns=True)


def bulk_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid upload batches and return the appended records with their upload ids."""
    uploads_path = table_path(data_dir, "record_uploads")
    store_dir = shallow_clone_store(spark, data_dir, ROADS, RECORDS)
    store = maintenance.bulk_load_records(spark, uploads_path, store_dir, RUN_TIME)
    return store.read(RECORDS.name).join(
        store.read("loaded_uploads").drop("batch_id"), "id"
    )


def apply_record_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings after applying all pending updates and deletes."""
    edits_path = table_path(data_dir, "record_edits")
    store_dir = shallow_clone_store(spark, data_dir, RECORDS)
    return maintenance.apply_record_edits(spark, edits_path, store_dir).read(
        RECORDS.name
    )


def record_edit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each record update or delete is applied, or why it is rejected."""
    edits = load(spark, data_dir, "record_edits")
    changes = record_edits.net_changes(edits, load(spark, data_dir, RECORDS.name))
    targets = materialize(changes.select("id", "deleted_by"), "edit-targets")
    return record_edits.with_outcomes(edits, targets).select(
        "edit_id", "record_id", "outcome"
    )


def apply_road_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads table after applying all pending inserts, updates and deletes."""
    edits_path = table_path(data_dir, "road_edits")
    store_dir = shallow_clone_store(spark, data_dir, *STORED_TABLES)
    return maintenance.apply_road_edits(spark, edits_path, store_dir).read(ROADS.name)


def road_edit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each road insert, update or delete is applied, or why it is rejected."""
    tables = [load(spark, data_dir, spec.name) for spec in STORED_TABLES]
    outcomes = road_edits.with_outcomes(load(spark, data_dir, "road_edits"), *tables)
    return outcomes.select("edit_id", "road_id", "outcome")


def retire_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each road deletion and the number of referencing rows blocking it."""
    edits_path = table_path(data_dir, "road_edits")
    store_dir = shallow_clone_store(spark, data_dir, *STORED_TABLES)
    return maintenance.retire_roads(spark, edits_path, store_dir).read("retirements")


def delete_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction log after deleting the requested ids."""
    deletes_path = table_path(data_dir, "prediction_deletes")
    store_dir = shallow_clone_store(spark, data_dir, PREDICTIONS)
    return maintenance.delete_predictions(spark, deletes_path, store_dir).read(
        PREDICTIONS.name
    )


def purge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction log after purging entries older than 30 days."""
    store_dir = shallow_clone_store(spark, data_dir, PREDICTIONS)
    return maintenance.purge_predictions(spark, store_dir, RUN_TIME).read(
        PREDICTIONS.name
    )


def maintain_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending changes and 30-day retention in one run and return a per-road report."""
    store_dir = deep_clone_store(spark, data_dir, *STORED_TABLES)
    return upkeep.maintain_store(spark, store_dir, data_dir, RUN_TIME).read(
        "upkeep_report"
    )


def reorganize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorganize the readings and scan them in full and by the median-id row's road, day and id.

    The amount of data scanned by each read is saved in the store as ``read_costs``.
    """
    store = upkeep.reorganize_records(spark, deep_clone_store(spark, data_dir, RECORDS))
    records = layout.scan(store, RECORDS)
    row_count, scans = records.count(), {"all": filter_records(records)}
    by_id = OrderedRows.of(
        records.select("id", "road_id", "day"), ["id"], row_count=row_count
    )
    for median_row in by_id.at((row_count + 1) // 2).take(1):
        end_of_day = datetime.combine(median_row.day, time.max)
        scans |= {
            "road": filter_records(records.where(col("road_id") == median_row.road_id)),
            "day": filter_records(records, start=median_row.day, end=end_of_day),
            "id": filter_records(records, ids=[median_row.id]),
        }
    store.replace("read_costs", reports.measure_read_costs(records, scans))
    store.commit()
    tagged_scans = [
        df.select(lit(kind).alias("read_kind"), "*") for kind, df in scans.items()
    ]
    return reduce(DataFrame.union, tagged_scans)
