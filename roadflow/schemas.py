"""Input table schemas and constraints for the three stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Default road capacity, in vehicles per half hour.
STANDARD_CAPACITY = 700

# Partition column for date-partitioned tables.
DAY_COLUMN = "day"


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_READINGS = _schema(
    ts=STRING,
    road_id=STRING,
    vehicle_count=LONG,
    average_speed=DOUBLE,
    congestion_level=STRING,
    weather_condition=STRING,
    day_of_week=INT,
    holiday_flag=INT,
    special_events=STRING,
)

# Traffic measurements in a stored reading; these are the fields that an edit may update.
MEASUREMENT_FIELDS = {
    "vehicle_count": LONG,
    "average_speed": DOUBLE,
    "congestion_level": STRING,
    "weather_condition": STRING,
    "holiday_flag": INT,
    "special_events": STRING,
}

ROAD_DETAIL_FIELDS = {"road_name": STRING, "road_type": STRING, "capacity": LONG}

TABLE_SCHEMAS = {
    "raw_readings": RAW_READINGS,
    "feed_files": _schema(file_name=STRING, csv_text=STRING),
    "roads": _schema(road_id=STRING, **ROAD_DETAIL_FIELDS, created_at=TIMESTAMP_NTZ),
    "traffic_records": _schema(
        id=LONG,
        road_id=STRING,
        ts=TIMESTAMP_NTZ,
        **MEASUREMENT_FIELDS,
        created_at=TIMESTAMP_NTZ,
    ),
    "predictions": _schema(
        id=LONG,
        road_id=STRING,
        ts=TIMESTAMP_NTZ,
        vehicle_count=LONG,
        average_speed=DOUBLE,
        predicted_level=STRING,
        prob_low=DOUBLE,
        prob_medium=DOUBLE,
        prob_high=DOUBLE,
        suggested_action=STRING,
        created_at=TIMESTAMP_NTZ,
    ),
    "scoring_requests": _schema(
        request_id=LONG,
        road_id=STRING,
        ts=TIMESTAMP_NTZ,
        vehicle_count=LONG,
        average_speed=DOUBLE,
        weather=STRING,
        holiday_flag=INT,
        special_event=STRING,
        recent_counts=ArrayType(LONG),
        received_at=TIMESTAMP_NTZ,
    ),
    "record_uploads": _schema(
        upload_id=LONG, batch_id=LONG, road_id=STRING, ts=STRING, **MEASUREMENT_FIELDS
    ),
    "record_edits": _schema(
        edit_id=LONG,
        record_id=LONG,
        op=STRING,
        set_fields=ArrayType(STRING),
        **MEASUREMENT_FIELDS,
        edited_at=TIMESTAMP_NTZ,
    ),
    "road_edits": _schema(
        edit_id=LONG,
        road_id=STRING,
        op=STRING,
        **ROAD_DETAIL_FIELDS,
        edited_at=TIMESTAMP_NTZ,
    ),
    "prediction_deletes": _schema(prediction_id=LONG, requested_at=TIMESTAMP_NTZ),
    "alternate_routes": _schema(road_id=STRING, alt_road_id=STRING, via_name=STRING),
    "holidays": _schema(holiday_date=DATE, holiday_name=STRING),
}


@dataclass(frozen=True)
class TableSpec:
    """A stored table's unique key, required columns and defaults for optional columns.

    If ``dated_by`` names a timestamp column, the table is partitioned by that column's date.
    """

    name: str
    key: str
    required: tuple[str, ...]
    defaults: Mapping[str, object]
    dated_by: str | None = None

    @property
    def schema(self) -> StructType:
        return TABLE_SCHEMAS[self.name]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


ROADS = TableSpec(
    name="roads",
    key="road_id",
    required=("road_id", "road_name"),
    defaults={"road_type": "Urban", "capacity": STANDARD_CAPACITY},
)
RECORDS = TableSpec(
    name="traffic_records",
    key="id",
    required=("road_id", "ts", "vehicle_count", "average_speed", "congestion_level"),
    defaults={
        "weather_condition": "Clear",
        "holiday_flag": 0,
        "special_events": "None",
    },
    dated_by="ts",
)
PREDICTIONS = TableSpec(
    name="predictions",
    key="id",
    required=("road_id", "ts", "predicted_level"),
    defaults={},
    dated_by="created_at",
)
STORED_TABLES = (ROADS, RECORDS, PREDICTIONS)
