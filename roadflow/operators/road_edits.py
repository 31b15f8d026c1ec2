"""Road inserts, updates and deletes, equivalent to applying them sequentially by ``edit_id``.

The edit log is never replayed. Regardless of its previous state, a road exists after any valid
insert and is absent after any delete that no reading or prediction blocks. Each edit's outcome can
therefore be derived from the latest preceding such edit, and the accepted edits are then merged
into the roads table by aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from roadflow.operators.browsing import road_usage
from roadflow.operators.ordered import OrderedRows
from roadflow.schemas import ROAD_DETAIL_FIELDS, ROADS
from roadflow.sources.scratch import materialize

# Outcomes of an applied edit. Any other outcome is a rejection reason.
APPLIED = ("inserted", "updated", "deleted")


def _is_op(op: str) -> Column:
    return col("op") == op


def _trimmed(name: str) -> Column:
    return nullif(trim(name), lit(""))


def target_road() -> Column:
    """Return the road id that an edit targets. The id is trimmed only for inserts."""
    return when(_is_op("insert"), _trimmed("road_id")).otherwise(col("road_id"))


def _new_road() -> Column:
    """Build the struct for an inserted road. ``edit_id`` comes first so that structs sort by it."""
    return struct(
        "edit_id",
        _trimmed("road_name").alias("road_name"),
        *[
            coalesce(name, lit(default)).alias(name)
            for name, default in ROADS.defaults.items()
        ],
        col("edited_at").alias("created_at"),
    )


def _count_road_references(records: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count the ``record_rows`` and ``prediction_rows`` of each referenced road."""
    tables = {"record_rows": records, "prediction_rows": predictions}
    usage = road_usage(tables).groupBy("road_id")
    return usage.pivot("source_table", list(tables)).sum("row_count")


def get_roads_to_insert(roads: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the new roads in ``edits``, skipping existing ids and keeping the first insert per id."""
    inserts = (
        edits.where(_is_op("insert"))
        .select(target_road(), _new_road())
        .toDF("road_id", "row")
    )
    valid_inserts = inserts.where(
        col("road_id").isNotNull() & col("row.road_name").isNotNull()
    )
    first_inserts = valid_inserts.groupBy("road_id").agg(F.min("row").alias("row"))
    return (
        first_inserts.join(roads, "road_id", "left_anti")
        .select("road_id", "row.*")
        .drop("edit_id")
    )


def with_outcomes(
    edits: DataFrame, roads: DataFrame, records: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Add each edit's ``outcome``."""
    all_fields_null = coalesce(
        *[col(name).cast("string") for name in ROAD_DETAIL_FIELDS]
    ).isNull()
    validation_error = (
        when(~col("op").isin("insert", "update", "delete"), "bad_op")
        .when(col("target").isNull(), "missing_road")
        .when(_is_op("insert") & _trimmed("road_name").isNull(), "missing_name")
        .when(_is_op("update") & all_fields_null, "no_fields")
    )
    checked = edits.withColumn("target", target_road()).withColumn(
        "outcome", validation_error
    )

    existing_roads = roads.select(
        col("road_id").alias("target"), lit(True).alias("listed")
    )
    referenced_ids = (
        records.select("road_id").union(predictions.select("road_id")).distinct()
    )
    in_use = referenced_ids.select(
        col("road_id").alias("target"), lit(True).alias("in_use")
    )
    road_status = materialize(
        existing_roads.join(in_use, "target", "full"), "road-facts"
    )
    enriched = checked.where(col("outcome").isNull()).join(
        road_status, "target", "left"
    )
    valid_edits = materialize(
        enriched.fillna(False, ["listed", "in_use"]), "road-edits"
    )

    determines_existence = _is_op("insert") | (_is_op("delete") & ~col("in_use"))
    state_after = when(
        determines_existence, struct("edit_id", _is_op("insert").alias("exists"))
    )
    exists = coalesce("settled.exists", "listed")
    outcome = (
        when(_is_op("insert"), when(exists, "already_exists").otherwise("inserted"))
        .when(~exists, "not_found")
        .when(_is_op("update"), "updated")
        .when(col("in_use"), "in_use")
        .otherwise("deleted")
    )
    by_road = OrderedRows.of(valid_edits, ["edit_id"], key="target").max_before(
        "settled", state_after
    )
    outcomes = by_road.rows.select(*edits.columns, outcome.alias("outcome"))
    return outcomes.unionByName(
        checked.where(col("outcome").isNotNull()).drop("target")
    )


def apply_outcomes(roads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Merge the edits accepted by :func:`with_outcomes` into the roads table."""

    def get_latest(outcome: str, value: Column) -> Column:
        return F.max(when(col("outcome") == outcome, value))

    def get_field_update(name: str) -> Column:
        return when(col(name).isNotNull(), struct("edit_id", col(name).alias("value")))

    changes = (
        outcomes.where(col("outcome").isin(*APPLIED))
        .groupBy(target_road().alias("road_id"))
        .agg(
            get_latest("inserted", _new_road()).alias("inserted"),
            get_latest("deleted", col("edit_id")).alias("deleted_by"),
            *[
                get_latest("updated", get_field_update(name)).alias(f"new_{name}")
                for name in ROAD_DETAIL_FIELDS
            ],
        )
    )

    def is_after_insert(edit_id: Column) -> Column:
        return edit_id.isNotNull() & coalesce(
            edit_id > col("inserted.edit_id"), lit(True)
        )

    def get_base_value(name: str) -> Column:
        return when(col("inserted").isNull(), col(name)).otherwise(
            col(f"inserted.{name}")
        )

    def get_final_value(name: str) -> Column:
        update = col(f"new_{name}")
        return when(is_after_insert(update["edit_id"]), update["value"]).otherwise(
            get_base_value(name)
        )

    remaining = roads.join(changes, "road_id", "full").where(
        ~is_after_insert(col("deleted_by"))
    )
    return remaining.select(
        "road_id",
        *[get_final_value(name).alias(name) for name in ROAD_DETAIL_FIELDS],
        get_base_value("created_at").alias("created_at"),
    )


def check_road_deletions(
    edits: DataFrame, roads: DataFrame, records: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the outcome and referencing row counts for each road marked for deletion."""
    requested_ids = edits.where(_is_op("delete")).select("road_id").dropna().distinct()
    existing_roads = roads.select("road_id", lit(True).alias("listed"))
    count_cols = ["record_rows", "prediction_rows"]
    outcome = (
        when(col("listed").isNull(), "not_found")
        .when(greatest(*count_cols) > 0, "in_use")
        .otherwise("deleted")
    )
    return (
        requested_ids.join(existing_roads, "road_id", "left")
        .join(_count_road_references(records, predictions), "road_id", "left")
        .fillna(0, count_cols)
        .select("road_id", outcome.alias("outcome"), *count_cols)
    )
