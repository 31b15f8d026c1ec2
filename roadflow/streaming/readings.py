"""Streaming jobs for readings and their corrections. Late-arriving rows are never dropped."""

import logging

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import cleaning
from roadflow.operators.profiles import hourly_totals
from roadflow.plans.maintenance import stage_record_edits
from roadflow.plans.preparation import build_audit_table
from roadflow.sources import csv_files
from roadflow.sources.scratch import materialize
from roadflow.sources.store import Store
from roadflow.streaming import road_state
from roadflow.streaming.runner import StreamOutput, read_file_stream, source_options

log = logging.getLogger(__name__)


def stream_prepare_readings(
    spark: SparkSession,
    feed_dir: str,
    processed_dir: str,
    multiline: bool = False,
    every: str | None = None,
) -> StreamOutput:
    """Clean incoming feed files and append only new rows to ``readings``.

    Each batch is deduplicated against the stored readings for the same days. One row per batch is
    appended to ``audit`` with the number of rows dropped at each step.
    """
    options = csv_files.reader_options(multiline) | source_options(spark, feed_dir)
    schema = csv_files.feed_schema(list(csv_files.FEED_HEADERS.values()))
    feed_df = csv_files.cast_feed_columns(
        spark.readStream.options(**options).csv(feed_dir, schema)
    )

    def append_new_readings(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(
            cleaning.deduplicate_with_counts(batch_df), "counted-readings"
        )
        metrics = deduped_df.agg(*cleaning.audit_metrics(deduped_df)).first().asDict()
        new_df = cleaning.filter_processed(deduped_df)
        if (existing_df := readings_table.around(new_df, batch_id)) is not None:
            new_df = new_df.join(existing_df, new_df.columns, "left_anti")
        readings_table.write(new_df, batch_id)
        added_count = readings_table.added_by(batch_id).count()
        metrics |= {
            "repeated": metrics["repeated"] + metrics["rows_out"] - added_count,
            "rows_out": added_count,
        }
        log.info("cleaning audit: %s", metrics)
        audit_table.write(build_audit_table(spark, metrics), batch_id)

    with StreamOutput(spark, processed_dir, every) as output:
        readings_table = output.growing_table("readings", "ts")
        audit_table = output.growing_table("audit")
        output.for_each_batch("readings", feed_df, append_new_readings)
    return output


def stream_hourly_profile(
    spark: SparkSession, records_dir: str, output_dir: str, every: str | None = None
) -> StreamOutput:
    """Maintain counts and means per road and hour of day in ``hourly_profile``.

    This streaming aggregation has 24 groups per road; each batch upserts the groups it changed.
    """
    totals_df = hourly_totals(read_file_stream(spark, records_dir, "traffic_records"))
    with StreamOutput(spark, output_dir, every) as output:
        profile_table = output.live_table("hourly_profile", ["road_id", "hour_of_day"])
        output.for_each_batch(
            "hourly_profile", totals_df, profile_table.upsert, "update"
        )
    return output


def stream_road_state(
    spark: SparkSession, records_dir: str, output_dir: str, every: str | None = None
) -> StreamOutput:
    """Maintain each road's latest reading and last 12 counts, by event time, in ``road_state``."""
    states_df = road_state.live_states(
        read_file_stream(spark, records_dir, "traffic_records")
    )
    with StreamOutput(spark, output_dir, every) as output:
        state_table = output.live_table("road_state", ["road_id"])
        output.for_each_batch("road_state", states_df, state_table.upsert, "update")
    return output


def stream_history(
    spark: SparkSession, records_dir: str, output_dir: str, every: str | None = None
) -> StreamOutput:
    """Append each incoming record to ``histories`` with its road's last 12 counts.

    Deliveries for each road must arrive in ``id`` order, or the job fails. Records that are out of
    event-time order are flagged as late.
    """
    records_df = read_file_stream(spark, records_dir, "traffic_records", ordered=True)
    stream_df = road_state.with_carried_counts(
        records_df.select("id", "road_id", "ts", "vehicle_count")
    )

    def append_histories(batch_df: DataFrame, batch_id: int) -> None:
        history_table.write(
            road_state.batch_histories(materialize(batch_df, "batch", spark)), batch_id
        )

    with StreamOutput(spark, output_dir, every) as output:
        history_table = output.growing_table("histories")
        output.for_each_batch("histories", stream_df, append_histories)
    return output


def stream_record_edits(
    spark: SparkSession, edits_dir: str, store_dir: str, every: str | None = None
) -> Store:
    """Merge incoming corrections and deletions into the stored readings.

    Deliveries should arrive in ``edit_id`` order. No-op edits, and edits that arrive after a newer
    edit to the same record, are appended to ``refused_record_edits`` with a reason. Any batch that
    changes a record rewrites the entire table, so set ``every`` long enough to batch many edits.
    """
    store = Store(spark, store_dir)

    def merge_edits(batch_df: DataFrame, _: int) -> None:
        # The store tracks every processed edit, so replaying a batch is idempotent.
        stage_record_edits(store.refresh(), batch_df)
        store.commit()

    with StreamOutput(spark, store_dir, every) as output:
        edits_df = read_file_stream(spark, edits_dir, "record_edits", ordered=True)
        output.for_each_batch("record_edits", edits_df, merge_edits)
    return store.refresh()
