"""Match logged predictions to their actual outcomes.

A prediction is matched to the latest record for its road in the same clock half-hour, its *slot*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode, struct

from roadflow.functions.levels import LEVELS, level_code
from roadflow.functions.times import half_hour
from roadflow.operators.evaluation import confusion_cells
from roadflow.operators.ranking import RECORD_ORDER, latest_records

SLOT_KEY = ["road_id", "slot"]


def _slot_key_columns() -> list[Column]:
    return [col("road_id"), half_hour(col("ts")).alias("slot")]


def count_matched_predictions(
    predictions: DataFrame, records: DataFrame, by_day: bool = False
) -> DataFrame:
    """Compute confusion counts for matched predictions, skipping pairs with an unrecognised level.

    The tables are unioned and aggregated once per slot, which avoids a skewed join.
    """
    record = struct(*RECORD_ORDER, level_code(col("congestion_level")).alias("code"))
    combined = records.select(*_slot_key_columns(), record.alias("record")).unionByName(
        predictions.select(
            *_slot_key_columns(), level_code(col("predicted_level")).alias("predicted")
        ),
        allowMissingColumns=True,
    )
    prediction_counts = [
        count_if(col("predicted") == code) for code in range(len(LEVELS))
    ]
    pairs = (
        combined.groupBy(SLOT_KEY)
        .agg(
            F.max("record")["code"].alias("actual"),
            array(prediction_counts).alias("counts"),
        )
        .select("slot", "actual", posexplode("counts").alias("predicted", "times"))
    )
    group_by = [col("slot").cast("date").alias("traffic_date")] if by_day else []
    matched = pairs.where(col("actual").isNotNull() & (col("times") > 0))
    cells = confusion_cells(col("actual"), col("predicted"), col("times"))
    return matched.groupBy(group_by).agg(cells)


def find_latest_matches(
    predictions: DataFrame, records: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Return the latest record for each slot that has new predictions or new records.

    ``existing`` holds the previous matches. ``is_new`` flags slots whose latest record is new.
    """
    candidates = records.select(*_slot_key_columns(), *RECORD_ORDER, "congestion_level")
    candidates = candidates.withColumn("is_new", lit(True))
    if existing is not None:
        affected_slots = (
            predictions.select(_slot_key_columns())
            .union(records.select(_slot_key_columns()))
            .distinct()
        )
        previous = existing.join(affected_slots, SLOT_KEY, "left_semi").withColumn(
            "is_new", lit(False)
        )
        candidates = candidates.unionByName(previous)
    return latest_records(candidates, SLOT_KEY)


def changed_outcomes(
    predictions: DataFrame, matches: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Return outcomes for new predictions and for ``existing`` ones whose slot has a new match."""
    columns = ["prediction_id", "road_id", "ts", "predicted_level"]
    slot = half_hour(col("ts")).alias("slot")
    pending = predictions.withColumnRenamed("id", "prediction_id").select(
        *columns, slot
    )
    if existing is not None:
        stale = existing.select(*columns, slot).join(
            matches.where("is_new"), SLOT_KEY, "left_semi"
        )
        pending = pending.unionByName(stale)
    return pending.join(matches.drop("ts"), SLOT_KEY, "left").select(
        *columns,
        col("id").alias("record_id"),
        col("congestion_level").alias("actual_level"),
        (col("predicted_level") == col("congestion_level")).alias("is_right"),
    )
