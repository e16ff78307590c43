"""Plain Python reference implementations for validating the Spark jobs, written for clarity."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import UTC, datetime

import numpy as np

from motionlake.functions.clock import SECOND
from motionlake.schemas import AXES, CHANNELS, CHART_SERIES

NOT_JSON = object()


def loads(text: str | bytes | None):
    """Parse ``text`` as JSON, returning ``NOT_JSON`` on failure."""
    try:
        return json.loads(text.decode() if isinstance(text, bytes) else text)
    except (TypeError, ValueError):
        return NOT_JSON


def is_list_of_objects(value) -> bool:
    return isinstance(value, list) and all(
        isinstance(element, dict) for element in value
    )


def is_long(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def verdict(body: str | None) -> str:
    value = loads(body)
    if value is NOT_JSON:
        return "malformed"
    if not value:
        return "empty"
    if not isinstance(value, dict):
        return "not_object"
    payload = value.get("payload", [])
    if payload in ({}, "") or is_list_of_objects(payload):
        return "accepted"
    return "bad_reading" if isinstance(payload, list) else "bad_payload"


def envelope(body: str, received_at: datetime) -> dict:
    def select_non_null(source: dict, *fields: str) -> dict:
        return {
            field: source[field] for field in fields if source.get(field) is not None
        }

    message = json.loads(body)
    sensors = [
        select_non_null(r, "name", "time", "values", "accuracy")
        for r in message.get("payload", [])
    ]
    timestamp = received_at.strftime("%Y-%m-%dT%H:%M:%S.%f")
    header = select_non_null(message, "messageId", "sessionId", "deviceId")
    return header | {"timestamp": timestamp, "sensors": sensors}


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def all_finite(row: dict, columns: Iterable[str]) -> bool:
    return all(
        row[column] is not None and math.isfinite(row[column]) for column in columns
    )


def distinct_readings(readings: list[dict], sensor: str) -> list[dict]:
    """Return a sensor's readings, deduplicated by ``reading_id``."""
    return list(
        {r["reading_id"]: r for r in readings if r["sensor_name"] == sensor}.values()
    )


def in_session(row: dict) -> bool:
    return row["session_id"] is not None and row["sensor_time"] is not None


def accelerometer_samples(readings: list[dict]) -> list[dict]:
    """Return valid accelerometer samples, deduplicated and sorted by session and sensor time."""
    valid_rows = [
        r
        for r in distinct_readings(readings, "accelerometer")
        if in_session(r) and all_finite(r, AXES)
    ]
    rows_by_key = group_rows(
        valid_rows, lambda row: (row["session_id"], row["sensor_time"])
    )
    return [
        min(rows_by_key[key], key=lambda row: row["reading_id"])
        for key in sorted(rows_by_key)
    ]


def to_matrix(rows: list[dict], columns: Iterable[str] = AXES) -> np.ndarray:
    return np.array([[row[column] for column in columns] for row in rows])


def window_of(row: dict) -> tuple[str, datetime]:
    start = datetime.fromtimestamp(row["sensor_time"] // (10 * SECOND) * 10, UTC)
    return row["session_id"], start.replace(tzinfo=None)


def motion_windows(readings: list[dict]) -> dict[tuple[str, datetime], np.ndarray]:
    windows = group_rows(accelerometer_samples(readings), window_of)
    return {key: to_matrix(rows) for key, rows in windows.items() if len(rows) >= 20}


def profile(values: np.ndarray) -> np.ndarray:
    magnitudes = np.sort(np.linalg.norm(values, axis=1))
    return magnitudes[[(k * len(values) + 9) // 10 - 1 for k in range(1, 10)]]


def normalize_sign(direction: np.ndarray) -> list[float]:
    return (direction * np.sign(direction[np.abs(direction) > 1e-3][0])).tolist()


def chart_points(changelog: list[dict]) -> dict[tuple[str, str], dict[datetime, float]]:
    """Return each series' finite points in time order, using the latest revision per window."""
    revisions = sorted(changelog, key=lambda row: (row["startdate"], row["batch_id"]))
    latest_revisions = {
        (row["sensor_name"], row["startdate"]): row for row in revisions
    }
    points = defaultdict(dict)
    for (sensor, start), row in latest_revisions.items():
        for series in CHART_SERIES.get(sensor, ()):
            column = f"avg_{CHANNELS[series.lower()]}"
            if all_finite(row, [column]):
                points[sensor, series][start] = row[column]
    return points
