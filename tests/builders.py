"""Builders for test rows and small test tables."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motionlake.functions.clock import SECOND
from motionlake.schemas import AXES, TABLE_SCHEMAS

# Use midnight as the base time because it aligns with all window, block and partition boundaries.
MIDNIGHT = datetime(2025, 3, 6, tzinfo=UTC)
T0 = int(MIDNIGHT.timestamp()) * SECOND


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def to_epoch_nanos(seconds: float) -> int:
    """Convert an offset in seconds from ``MIDNIGHT`` to epoch nanoseconds."""
    return T0 + round(seconds * SECOND)


def reading(
    seconds: float, xyz=(0.0, 0.0, 0.0), sensor="accelerometer", **columns
) -> dict:
    """Build a ``sensor_readings`` row without assigning a ``reading_id``."""
    row = {"session_id": "s", "device_id": "d", "sensor_name": sensor}
    return (
        row
        | {"sensor_time": to_epoch_nanos(seconds)}
        | dict(zip(AXES, map(float, xyz)))
        | columns
    )


def assign_sequential_ids(
    rows: Iterable[dict], id_column: str = "reading_id", start: int = 0
) -> list[dict]:
    """Return the rows with sequential IDs in ``id_column``, preserving any existing values."""
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, start)]


def make_payload_reading(seconds: float, name: str = "gravity", **values) -> dict:
    """Build a sensor reading in the device payload format."""
    return {"name": name, "time": to_epoch_nanos(seconds), "values": values}


def make_record(appended_seconds: float, *sensors: dict, **header) -> dict:
    """Build a ``topic_records`` row without assigning a ``record_offset``."""
    envelope = {
        "messageId": 0,
        "sessionId": "s",
        "deviceId": "d",
        "sensors": sensors,
    } | header
    return {
        "appended_at": at(appended_seconds),
        "record_value": json.dumps(envelope).encode(),
    }


def make_upload(received_seconds: float, *payload: dict, **header) -> dict:
    """Build a ``device_uploads`` row without assigning an ``upload_id``."""
    message = {
        "messageId": 0,
        "sessionId": "s",
        "deviceId": "d",
        "payload": payload,
    } | header
    return {"received_at": at(received_seconds), "body": json.dumps(message)}


def revision(
    batch_id: int, seconds: float, sensor: str | None = "gravity", **metrics
) -> dict:
    """Build a ``sensor_metrics`` row."""
    window = {
        "startdate": at(seconds),
        "enddate": at(seconds + 10),
        "sensor_name": sensor,
    }
    return {"batch_id": batch_id} | window | metrics


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table under ``folder`` as three Parquet part files and return the folder path."""
    for table_name, rows in tables.items():
        (folder / f"{table_name}.parquet").mkdir(parents=True)
        for part in range(3):
            path = folder / f"{table_name}.parquet" / f"part-{part}.parquet"
            pq.write_table(make_arrow_table(table_name, rows[part::3]), path)
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
