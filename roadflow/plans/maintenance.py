"""Jobs that modify the stored roads, readings and predictions.

A change either appends rows or rewrites the whole table. Each job makes one commit, so its changes,
rejected rows and progress become visible atomically. Jobs are idempotent, whether rerun after an
interruption or after success. The ``stage_`` functions do a job's work without committing.
"""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadflow.functions.times import time_literal
from roadflow.operators import conformance, record_edits, road_edits
from roadflow.operators.browsing import (
    lookup_by_key,
    table_counts,
    exclude_existing_keys,
)
from roadflow.operators.ranking import with_new_ids
from roadflow.schemas import (
    DAY_COLUMN,
    PREDICTIONS,
    RECORDS,
    ROADS,
    STORED_TABLES,
    TableSpec,
)
from roadflow.session import run_concurrently
from roadflow.sources import layout
from roadflow.sources.scratch import materialize
from roadflow.sources.store import Store
from roadflow.sources.tables import read_parquet, create_literal_df, table_path

log = logging.getLogger(__name__)

_MAX_LEDGER_FOLDERS = 32


def stored_tables(store: Store) -> dict[str, DataFrame]:
    """Return the roads, records and predictions tables by name, in that order."""
    return {rules.name: store.read(rules.name) for rules in STORED_TABLES}


def get_id_high_water_mark(store: Store, rules: TableSpec) -> int:
    """Return the highest id a table has ever held, kept as a mark so deleted ids are not reused."""
    mark_key = f"last_id/{rules.name}"
    if mark_key not in store.marks:
        store.marks[mark_key] = store.read(rules.name).agg(F.max("id")).first()[0] or 0
    return store.marks[mark_key]


def assign_ids(
    store: Store, rules: TableSpec, rows: DataFrame, order_column: str
) -> DataFrame:
    """Assign a table's next ids to ``rows``, ordered by a unique column."""
    numbered = materialize(
        with_new_ids(rows, order_column, get_id_high_water_mark(store, rules)),
        "new-rows",
    )
    store.marks[f"last_id/{rules.name}"] += numbered.count()
    return numbered


def commit_and_report(store: Store) -> Store:
    """Commit, recording removable folders and their sizes in bytes in the ``superseded`` mark."""
    removable = store.marks["superseded"] = store.superseded()
    store.commit()
    for folder, size in removable.items():
        log.info("removing %s would free %d bytes", folder, size)
    return store


def stage_remaining(store: Store, rules: TableSpec, remaining: DataFrame) -> None:
    """Stage a table's next version, saving its id high-water mark in case that row was deleted."""
    get_id_high_water_mark(store, rules)
    layout.save(store, rules, remaining)


def add_to_ledger(store: Store, name: str, rows: DataFrame) -> DataFrame:
    """Append to an audit table and return the rows as written.

    Streams make a small append in every micro-batch, so the folders are compacted periodically.
    """
    if name in store and len(store.folders(name)) >= _MAX_LEDGER_FOLDERS:
        store.replace(name, store.read(name).hint("rebalance"))
    return store.append(name, rows)


def _create_table(store: Store, rules: TableSpec, seed_dir: str | None) -> None:
    rows = create_literal_df(store.spark, [], rules.schema)
    if seed_dir is not None:
        rows = read_parquet(store.spark, table_path(seed_dir, rules.name), rules.name)
        conformance.validate_table(rows, rules)
    layout.save(store, rules, rows)


def initialize_store(
    spark: SparkSession,
    store_dir: str,
    seed_dir: str | None = None,
    starters_path: str | None = None,
) -> Store:
    """Create any missing tables and insert any missing starter roads.

    A new table is seeded from the table of the same name in ``seed_dir``, if given, or starts
    empty. Starter roads are the inserts in a table of road edits. Also publishes ``added_roads``
    and ``row_counts``.
    """
    store = Store(spark, store_dir)
    missing_tables = [rules for rules in STORED_TABLES if rules.name not in store]
    run_concurrently(
        spark,
        *[partial(_create_table, store, rules, seed_dir) for rules in missing_tables],
    )
    if starters_path is not None:
        starter_edits = read_parquet(spark, starters_path, "road_edits")
        new_roads = materialize(
            road_edits.get_roads_to_insert(store.read(ROADS.name), starter_edits),
            "missing",
        )
        add_to_ledger(store, "added_roads", new_roads.select("road_id"))
        if not new_roads.isEmpty():
            layout.extend(store, ROADS, new_roads)
    counts = store.replace("row_counts", table_counts(stored_tables(store)))
    log.info("stored rows: %s", dict(counts.collect()))
    return store.commit()


def validate_uploads(
    spark: SparkSession, uploads_path: str, store_dir: str, output_dir: str
) -> Store:
    """Validate each uploaded reading without modifying the store.

    Publishes valid rows as ``storable``, cast to the schema and with defaults filled in. Invalid
    rows go to ``quarantine`` unchanged, with a rejection reason.
    """
    uploads = read_parquet(spark, uploads_path, "record_uploads")
    checked = conformance.with_rejection_reason(
        uploads, RECORDS, Store(spark, store_dir).read(ROADS.name)
    )
    is_valid = col("reason").isNull()
    output = Store(spark, output_dir)
    output.replace_all(
        {
            "storable": conformance.conform_to_schema(
                checked.where(is_valid).drop("reason"), RECORDS
            ),
            "quarantine": checked.where(~is_valid),
        }
    )
    return output.publish()


def stage_uploads(store: Store, uploads: DataFrame, run_time: datetime) -> DataFrame:
    """Stage the valid batches that have not been loaded yet and return their records."""
    if "loaded_uploads" in store:
        loaded_batches = store.read("loaded_uploads").select("batch_id").distinct()
        uploads = uploads.join(
            materialize(loaded_batches, "loaded-batches"), "batch_id", "left_anti"
        )
    checked = conformance.with_rejection_reason(
        uploads, RECORDS, store.read(ROADS.name)
    )
    invalid_batches = (
        checked.where(col("reason").isNotNull()).select("batch_id").distinct()
    )
    invalid_batches = materialize(invalid_batches, "spoilt-batches")

    accepted = conformance.cast_to_schema(
        uploads.join(invalid_batches, "batch_id", "left_anti"), RECORDS
    )
    timestamped = accepted.withColumn("created_at", time_literal(run_time))
    records = assign_ids(store, RECORDS, timestamped, "upload_id")
    id_mapping = records.select("id", "upload_id", "batch_id")
    store.marks["rows_loaded"], *_ = run_concurrently(
        store.spark,
        records.count,
        partial(layout.extend, store, RECORDS, records),
        partial(add_to_ledger, store, "loaded_uploads", id_mapping),
        partial(
            store.replace,
            "rejected_uploads",
            checked.join(invalid_batches, "batch_id", "left_semi"),
        ),
    )
    log.info("loaded %d rows", store.marks["rows_loaded"])
    return records


def bulk_load_records(
    spark: SparkSession, uploads_path: str, store_dir: str, run_time: datetime
) -> Store:
    """Append uploaded batches to the stored readings with new ids; one bad row rejects its batch.

    ``loaded_uploads`` maps each new id to its upload and prevents a batch from loading twice.
    ``rejected_uploads`` holds this run's rejected batches, with a reason on each invalid row.
    """
    store = Store(spark, store_dir)
    stage_uploads(store, read_parquet(spark, uploads_path, "record_uploads"), run_time)
    return commit_and_report(store)


def _register_new_edits(
    store: Store, edits: DataFrame, kind: str, target: Column
) -> DataFrame | None:
    """Record new edits in ``seen_<kind>`` and return those to apply, or None if none are new.

    Previously seen edits are skipped. A new edit that arrives after a later edit of the same
    ``target`` can no longer be applied, and is added to ``refused_<kind>`` as out of order.
    """
    seen_table = f"seen_{kind}"
    mark_key = f"last_edit/{kind}"
    min_id, max_id = edits.agg(F.min("edit_id"), F.max("edit_id")).first()
    if max_id is None:
        return None
    pending = edits
    if mark_key in store.marks and min_id <= store.marks[mark_key]:
        seen_edits = store.read(seen_table).where(col("edit_id") >= min_id)
        edits = materialize(
            exclude_existing_keys(edits, seen_edits, "edit_id"), "unseen-edits"
        )
        if edits.isEmpty():
            return None
        latest_seen = seen_edits.groupBy("target").agg(F.max("edit_id").alias("latest"))
        is_out_of_order = (target == col("target")) & (col("edit_id") < col("latest"))
        late_edits = edits.join(latest_seen, is_out_of_order, "left_semi")
        with_reason = late_edits.withColumn("reason", lit("out_of_order"))
        rejected = add_to_ledger(store, f"refused_{kind}", with_reason)
        pending = edits.join(rejected, "edit_id", "left_anti")
    add_to_ledger(store, seen_table, edits.select("edit_id", target.alias("target")))
    store.marks[mark_key] = max(max_id, store.marks.get(mark_key, max_id))
    return pending


def _stage_outcomes(
    store: Store,
    kind: str,
    outcomes: DataFrame,
    applied_outcomes: tuple[str, ...],
    apply_edits: Callable[[], None],
) -> None:
    """Stage the rejected edits, and call ``apply_edits`` if any edits were accepted."""
    is_applied = col("outcome").isin(*applied_outcomes)
    rejected = outcomes.where(~is_applied).withColumnRenamed("outcome", "reason")
    steps = [] if outcomes.where(is_applied).isEmpty() else [apply_edits]
    run_concurrently(
        store.spark, partial(add_to_ledger, store, f"refused_{kind}", rejected), *steps
    )


def stage_record_edits(store: Store, edits: DataFrame) -> None:
    """Stage updates and deletes of the stored readings."""
    pending = _register_new_edits(store, edits, "record_edits", col("record_id"))
    if pending is None:
        return
    records = store.read(RECORDS.name)
    changes = materialize(record_edits.net_changes(pending, records), "record-changes")
    outcomes = record_edits.with_outcomes(pending, changes)
    apply_edits = partial(
        stage_remaining, store, RECORDS, record_edits.apply_changes(records, changes)
    )
    _stage_outcomes(store, "record_edits", outcomes, record_edits.APPLIED, apply_edits)


def apply_record_edits(spark: SparkSession, edits_path: str, store_dir: str) -> Store:
    """Merge a log of updates and deletes into the stored readings.

    Rejected edits are added to ``refused_record_edits`` with a reason.
    """
    store = Store(spark, store_dir)
    stage_record_edits(store, read_parquet(spark, edits_path, "record_edits"))
    return commit_and_report(store)


def stage_road_edits(store: Store, edits: DataFrame) -> None:
    """Stage inserts, updates and deletes of roads."""
    pending = _register_new_edits(store, edits, "road_edits", road_edits.target_road())
    if pending is None:
        return
    roads, records, predictions = stored_tables(store).values()
    outcomes = road_edits.with_outcomes(pending, roads, records, predictions)
    outcomes = materialize(outcomes, "road-outcomes")
    apply_edits = partial(
        layout.save, store, ROADS, road_edits.apply_outcomes(roads, outcomes)
    )
    _stage_outcomes(store, "road_edits", outcomes, road_edits.APPLIED, apply_edits)


def apply_road_edits(spark: SparkSession, edits_path: str, store_dir: str) -> Store:
    """Merge a log of inserts, updates and deletes into the roads table.

    Referenced roads are never deleted. Rejected edits are added to ``refused_road_edits`` with a
    reason.
    """
    store = Store(spark, store_dir)
    stage_road_edits(store, read_parquet(spark, edits_path, "road_edits"))
    return commit_and_report(store)


def retire_roads(spark: SparkSession, edits_path: str, store_dir: str) -> Store:
    """Delete the roads marked for deletion, unless a reading or prediction references them.

    Publishes the outcome for each marked road as ``retirements``.
    """
    store = Store(spark, store_dir)
    edits = read_parquet(spark, edits_path, "road_edits")
    outcomes = road_edits.check_road_deletions(edits, *stored_tables(store).values())
    deleted = store.replace("retirements", outcomes).where(col("outcome") == "deleted")
    layout.save(
        store, ROADS, store.read(ROADS.name).join(deleted, "road_id", "left_anti")
    )
    return commit_and_report(store)


def stage_deletion_report(store: Store, deletes: DataFrame) -> DataFrame:
    """Stage ``prediction_deletions`` and return the ``id`` of each prediction to delete."""
    requested_ids = deletes.select(col("prediction_id").alias("id"))
    matched_ids = materialize(
        lookup_by_key(store.read(PREDICTIONS.name).select("id"), requested_ids), "found"
    )
    report = requested_ids.distinct().join(
        matched_ids.withColumn("outcome", lit("deleted")), "id", "left"
    )
    report = report.toDF("prediction_id", "outcome").fillna({"outcome": "not_found"})
    store.replace("prediction_deletions", report)
    return matched_ids


def delete_predictions(spark: SparkSession, deletes_path: str, store_dir: str) -> Store:
    """Delete the requested ids from the prediction log.

    Publishes ``prediction_deletions``, which reports each id as ``deleted`` or ``not_found``. The
    log is rewritten only if an id was found.
    """
    store = Store(spark, store_dir)
    matched_ids = stage_deletion_report(
        store, read_parquet(spark, deletes_path, "prediction_deletes")
    )
    if not matched_ids.isEmpty():
        remaining = store.read(PREDICTIONS.name).join(matched_ids, "id", "left_anti")
        stage_remaining(store, PREDICTIONS, remaining)
    return commit_and_report(store)


def is_expired(run_time: datetime, days: int) -> Column:
    """Check whether a scanned prediction is older than ``days``; false if ``created_at`` is null."""
    cutoff = run_time - timedelta(days=days)
    created_at = col("created_at")
    return (
        created_at.isNotNull()
        & (col(DAY_COLUMN) <= cutoff.date())
        & (created_at < time_literal(cutoff))
    )


def purge_predictions(
    spark: SparkSession, store_dir: str, run_time: datetime, days: int = 30
) -> Store:
    """Delete the predictions logged more than ``days`` before the run time.

    Rows with a null ``created_at`` are kept. The ``rows_purged`` mark holds the number of deleted
    rows. They remain on disk until the folders in the ``superseded`` mark are removed.
    """
    store = Store(spark, store_dir)
    predictions = layout.scan(store, PREDICTIONS)
    expired = is_expired(run_time, days)
    purged_count = store.marks["rows_purged"] = predictions.where(expired).count()
    if purged_count:
        stage_remaining(store, PREDICTIONS, predictions.where(~expired))
    log.info("purged %d predictions", purged_count)
    return commit_and_report(store)
