"""Store-wide maintenance jobs that apply all pending changes and optimize the records layout."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from roadflow.functions.levels import HIGH
from roadflow.plans import maintenance
from roadflow.schemas import PREDICTIONS, RECORDS
from roadflow.sources import layout
from roadflow.sources.store import Store
from roadflow.sources.tables import load

_PENDING_INPUTS = ("road_edits", "record_uploads", "record_edits", "prediction_deletes")


def maintain_store(
    spark: SparkSession,
    store_dir: str,
    changes_dir: str,
    run_time: datetime,
    days: int = 30,
) -> Store:
    """Apply all pending changes to the store and enforce retention in a single commit.

    ``changes_dir`` contains the tables road_edits, record_uploads, record_edits and
    prediction_deletes. They are applied in that order, each to the result of the previous step.
    Predictions logged more than ``days`` days before ``run_time`` are then purged. As in the
    standalone jobs, rejected edits and batches are published with their reasons. ``upkeep_report``
    has one row per road. The ``superseded`` mark lists the obsolete directories and their sizes in
    bytes; removing them physically erases all deleted and purged rows.
    """
    road_edits, uploads, record_edits, deletes = (
        load(spark, changes_dir, t) for t in _PENDING_INPUTS
    )
    store = Store(spark, store_dir)
    old_roads, old_records, _ = maintenance.stored_tables(store).values()

    maintenance.stage_road_edits(store, road_edits)
    loaded_df = maintenance.stage_uploads(store, uploads, run_time)
    maintenance.stage_record_edits(store, record_edits)

    # Apply deletes and retention in a single rewrite of the prediction log.
    matched_ids = maintenance.stage_deletion_report(store, deletes)
    delete_markers = matched_ids.withColumn("fate", lit("deleted"))
    removal_reason = coalesce(
        "fate", when(maintenance.is_expired(run_time, days), "purged")
    )
    flagged_df = (
        layout.scan(store, PREDICTIONS)
        .join(delete_markers, "id", "left")
        .withColumn("fate", removal_reason)
    )
    removed_df = flagged_df.where(col("fate").isNotNull())
    if not removed_df.isEmpty():
        maintenance.stage_remaining(
            store, PREDICTIONS, flagged_df.where(col("fate").isNull())
        )

    roads, records, predictions = maintenance.stored_tables(store).values()
    row_count = count("*")
    road_metrics = [
        _aggregate_by_road(old_roads, was_listed=row_count),
        _aggregate_by_road(roads, is_listed=row_count),
        _aggregate_by_road(old_records, records_before=row_count),
        _aggregate_by_road(loaded_df, records_loaded=row_count),
        _aggregate_by_road(
            records,
            records_left=row_count,
            high_records=count_if(col("congestion_level") == HIGH),
            avg_vehicles=avg("vehicle_count"),
        ),
        _aggregate_by_road(
            removed_df,
            predictions_deleted=count_if(col("fate") == "deleted"),
            predictions_purged=count_if(col("fate") == "purged"),
        ),
        _aggregate_by_road(predictions, predictions_left=row_count),
    ]
    store.replace("upkeep_report", _build_road_report(road_metrics))
    return maintenance.commit_and_report(store)


def _aggregate_by_road(df: DataFrame, **agg_exprs: Column) -> DataFrame:
    return df.groupBy("road_id").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def _build_road_report(road_metrics: list[DataFrame]) -> DataFrame:
    """Combine the metrics into one row per road that appears in any input."""

    def count_or_zero(name: str) -> Column:
        return zeroifnull(F.max(name)).alias(name)

    deleted_count = (
        count_or_zero("records_before")
        + count_or_zero("records_loaded")
        - count_or_zero("records_left")
    )
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), road_metrics
    )
    return unioned_df.groupBy("road_id").agg(
        *[
            (count_or_zero(name) > 0).alias(name)
            for name in ("was_listed", "is_listed")
        ],
        count_or_zero("records_loaded"),
        deleted_count.alias("records_deleted"),
        count_or_zero("records_left"),
        count_or_zero("high_records"),
        F.max("avg_vehicles").alias("avg_vehicles"),
        *[
            count_or_zero(f"predictions_{status}")
            for status in ("deleted", "purged", "left")
        ],
    )


def reorganize_records(spark: SparkSession, store_dir: str) -> Store:
    """Rewrite the stored readings to enable data skipping on road, time range and id filters.

    Record contents are unchanged. Use it on readings stored in arrival order, or to compact the
    directories added by repeated loads. The ``superseded`` mark lists directories safe to remove.
    """
    store = Store(spark, store_dir)
    layout.save(store, RECORDS, store.read(RECORDS.name))
    return maintenance.commit_and_report(store)
