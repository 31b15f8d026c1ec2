"""Builders for small test tables. Rows only need to specify the columns relevant to a test."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from roadflow.schemas import STORED_TABLES, TABLE_SCHEMAS
from roadflow.sources.store import Store

START = datetime(2025, 1, 6)

Rows = Iterable[Mapping[str, object]]


def at(half_hours: float) -> datetime:
    return START + timedelta(minutes=30 * half_hours)


def record(number: int, **columns: object) -> dict[str, object]:
    defaults = {
        "road_id": "A",
        "vehicle_count": 100,
        "average_speed": 50.0,
        "congestion_level": "Low",
    }
    return {"id": number, "ts": at(number), **defaults, **columns}


def make_prediction(number: int, **columns: object) -> dict[str, object]:
    return {
        "id": number,
        "road_id": "A",
        "ts": at(number),
        "predicted_level": "Low",
        **columns,
    }


def road(road_id: str, **columns: object) -> dict[str, object]:
    return {"road_id": road_id, "road_name": f"Road {road_id}", **columns}


def raw_reading(number: int, **columns: object) -> dict[str, object]:
    defaults = {"weather_condition": "Clear", "day_of_week": 0, "holiday_flag": 0}
    return {
        **record(number),
        "ts": str(at(number)),
        "special_events": "None",
        **defaults,
        **columns,
    }


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_table(
    folder: Path, name: str, rows: Rows, file_name: str | None = None
) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{file_name or name}.parquet"
    pq.write_table(make_arrow_table(name, rows), path)
    return str(path)


def make_store(spark: SparkSession, folder: Path, **tables: Rows) -> str:
    """Create a store seeded with the given rows and return its root. Omitted tables are empty."""
    store = Store(spark, str(folder / "store"))
    for table_spec in STORED_TABLES:
        path = write_table(
            folder / "seed", table_spec.name, tables.get(table_spec.name, [])
        )
        store.attach(table_spec.name, path, table_spec.schema)
    return store.commit().root
