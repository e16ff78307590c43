"""Compare exact queries that SQL cannot express with Python and NumPy reference implementations."""

import json
import math

import numpy as np
import pytest

from motionlake.operators.uploads import validate
from motionlake.plans.dashboard import queries as dashboard
from motionlake.plans.ingest import queries as ingest
from motionlake.plans.learning import queries as learning
from motionlake.plans.signals import queries as signals
from motionlake.plans.stages import queries as stages
from motionlake.plans.statistics import queries as statistics
from motionlake.schemas import AXES, IDENTIFIERS, QUATERNION
from tests import brute_force as plain
from tests.builders import read_rows
from tests.compare import as_dicts, assert_same_rows


@pytest.fixture(scope="module")
def readings(any_dir):
    return read_rows(any_dir, "sensor_readings")


@pytest.fixture(scope="module")
def envelopes(any_dir):
    uploads = read_rows(any_dir, "device_uploads")
    accepted = [row for row in uploads if plain.verdict(row["body"]) == "accepted"]
    return {
        row["upload_id"]: plain.envelope(row["body"], row["received_at"])
        for row in accepted
    }


@pytest.fixture(scope="module")
def logged_readings(any_dir):
    readings_by_key = {}
    for row in read_rows(any_dir, "topic_records"):
        value = plain.loads(row["record_value"])
        if isinstance(value, dict) and plain.is_list_of_objects(value.get("sensors")):
            readings_by_key |= {
                (row["record_offset"], i): r for i, r in enumerate(value["sensors"])
            }
    return readings_by_key


def filter_within_limit(rows, limit):
    finite_rows = [row for row in rows if plain.all_finite(row, AXES)]
    return [row for row in finite_rows if all(abs(row[axis]) <= limit for axis in AXES)]


def group_by_device(rows):
    groups = plain.group_rows(rows, lambda row: row["device_id"])
    return {
        device: plain.to_matrix(group)
        for device, group in groups.items()
        if device is not None
    }


def parse_exported_file(row):
    """Parse an exported file and return its messages and corrupt record count."""
    is_jsonl = row["file_name"].endswith(".jsonl")
    items = row["file_text"].split("\n") if is_jsonl else [row["file_text"]]
    messages, n_corrupt = [], 0
    for value in [plain.loads(item) for item in items if item.strip()]:
        if isinstance(value, dict):
            messages.append(value)
        elif plain.is_list_of_objects(value) and not is_jsonl:
            messages += value
        else:
            n_corrupt += 1
    return messages, n_corrupt


def test_recover_rejected_uploads(spark, any_dir):
    expected = {}
    for row in read_rows(any_dir, "device_uploads"):
        value = plain.loads(row["body"])
        for position, message in enumerate(
            value if isinstance(value, list) else [value]
        ):
            payload = message.get("payload") if isinstance(message, dict) else None
            valid_readings = (
                [r for r in payload if isinstance(r, dict)]
                if isinstance(payload, list)
                else []
            )
            if valid_readings and plain.verdict(row["body"]) != "accepted":
                header = {
                    k: message[k] for k in IDENTIFIERS if message.get(k) is not None
                }
                counts = (len(valid_readings), len(payload) - len(valid_readings))
                expected[row["upload_id"], position] = (
                    header | {"payload": valid_readings},
                    *counts,
                )
    recovered_df = ingest.recover_rejected_uploads(spark, any_dir)
    assert recovered_df.count() == len(expected) > 0
    assert expected == {
        (row.upload_id, row.position): (
            json.loads(row.body),
            row.n_readings,
            row.n_discarded,
        )
        for row in recovered_df.collect()
    }
    assert {row.verdict for row in validate(recovered_df.select("body")).collect()} == {
        "accepted"
    }


def test_message_readings(spark, any_dir, envelopes):
    rows = as_dicts(stages.message_readings(spark, any_dir))
    assert len(rows) == sum(len(envelope["sensors"]) for envelope in envelopes.values())
    for row in rows:
        raw = envelopes[row["upload_id"]]["sensors"][row["position"]]
        assert row["sensor_name"] == raw.get("name")
        assert row["sensor_time"] == (
            raw["time"] if plain.is_long(raw.get("time")) else None
        )
        if isinstance(raw.get("values"), dict):
            numeric_values = {
                k: v for k, v in raw["values"].items() if type(v) in (int, float)
            }
            assert json.loads(row["sensor_values"]) == numeric_values


def test_exploded_and_projected_readings(spark, any_dir, logged_readings):
    def normalize(name, time, values, accuracy):
        numbers = [accuracy, *(values or {}).values()]
        with np.errstate(over="ignore"):
            float32_strings = [x if x is None else str(np.float32(x)) for x in numbers]
        return name, time, None if values is None else list(values), float32_strings

    def normalize_expected(raw):
        time, values, accuracy = (
            raw.get(field) for field in ("time", "values", "accuracy")
        )
        value_types = (
            set(map(type, values.values())) if isinstance(values, dict) else {str}
        )
        return normalize(
            raw.get("name"),
            time if plain.is_long(time) else None,
            (
                dict(sorted(values.items()))
                if value_types <= {int, float, type(None)}
                else None
            ),
            accuracy if type(accuracy) in (int, float) else None,
        )

    def normalize_actual(name, time, values, accuracy):
        return normalize(name, time, values and dict(sorted(values.items())), accuracy)

    expected = {key: normalize_expected(raw) for key, raw in logged_readings.items()}
    exploded = stages.exploded_readings(spark, any_dir).collect()
    projected = stages.projected_readings(spark, any_dir).collect()
    assert len(exploded) == len(projected) == len(expected)
    for row in exploded:
        fields = map(
            json.loads(row.reading).get, ("name", "time", "values", "accuracy")
        )
        assert normalize_actual(*fields) == expected[row.record_offset, row.position]
    for row in projected:
        values = json.loads(row.sensor_values or "null")
        actual = normalize_actual(
            row.sensor_name, row.sensor_time, values, row.sensor_accuracy
        )
        assert actual == expected[row.record_offset, row.position]


def test_exported_messages(spark, any_dir):
    expected = []
    for row in read_rows(any_dir, "upload_files"):
        suffix = ".jsonl" if row["file_name"].endswith(".jsonl") else ".json"
        for message in parse_exported_file(row)[0]:
            ids = {column: message.get(field) for field, column in IDENTIFIERS.items()}
            payload = message.get("payload")
            expected.append(
                {
                    column: None if value is None else str(value)
                    for column, value in ids.items()
                }
                | {"source_file": f"export-{row['file_id']}{suffix}"}
                | {
                    "n_readings": (
                        len(payload) if plain.is_list_of_objects(payload) else None
                    )
                }
            )
    assert_same_rows(stages.exported_messages(spark, any_dir), expected)


def test_load_upload_files(spark, any_dir):
    expected = []
    for row in read_rows(any_dir, "upload_files"):
        messages, n_corrupt = parse_exported_file(row)
        payloads = [message.get("payload") for message in messages]
        raw_readings = [
            r
            for payload in payloads
            if plain.is_list_of_objects(payload)
            for r in payload
        ]
        times = [r["time"] for r in raw_readings if plain.is_long(r.get("time"))]
        expected.append(
            {
                "file_id": row["file_id"],
                "n_messages": len(messages),
                "n_corrupt": n_corrupt,
            }
            | {"n_readings": len(raw_readings), "n_timed": len(times)}
            | {
                "first_time": min(times, default=None),
                "last_time": max(times, default=None),
            }
        )
    assert_same_rows(ingest.load_upload_files(spark, any_dir), expected)


def test_smooth_acceleration(spark, any_dir, readings):
    expected, previous, smoothed = [], {}, None
    for row in plain.accelerometer_samples(readings):
        value = plain.to_matrix([row])[0]
        if previous.get("session_id") == row["session_id"]:
            weight = math.exp(-(row["sensor_time"] - previous["sensor_time"]) / 0.5e9)
            value = weight * smoothed + (1 - weight) * value
        previous, smoothed = row, value
        key = {"session_id": row["session_id"], "sensor_time": row["sensor_time"]}
        expected.append(
            key | dict(zip(["smooth_x", "smooth_y", "smooth_z"], smoothed.tolist()))
        )
    assert_same_rows(signals.smooth_acceleration(spark, any_dir), expected)


def test_mean_rotation(spark, any_dir, readings):
    orientations = [
        row
        for row in plain.distinct_readings(readings, "orientation")
        if plain.in_session(row)
        and plain.all_finite(row, QUATERNION)
        and np.linalg.norm(plain.to_matrix([row], QUATERNION)) >= 0.5
    ]
    expected = []
    for (session, start), rows in plain.group_rows(
        orientations, plain.window_of
    ).items():
        quaternions = plain.to_matrix(rows, QUATERNION)
        quaternions /= np.linalg.norm(quaternions, axis=1, keepdims=True)
        _, singular_values, singular_vectors = np.linalg.svd(quaternions)
        agreement = float(singular_values[0] ** 2 / len(rows))
        mean = (
            plain.normalize_sign(singular_vectors[0])
            if agreement >= 0.55
            else [None] * 4
        )
        expected.append(
            {"session_id": session, "startdate": start, "n_readings": len(rows)}
            | {f"mean_{name}": value for name, value in zip(QUATERNION, mean)}
            | {"agreement": agreement}
        )
    assert_same_rows(statistics.mean_rotation(spark, any_dir), expected, tolerance=1e-6)


def test_principal_motion_axis(spark, any_dir, readings):
    sessions = plain.group_rows(
        filter_within_limit(plain.accelerometer_samples(readings), 50),
        lambda r: r["session_id"],
    )
    expected = []
    for session, rows in sessions.items():
        if len(rows) >= 20:
            eigenvalues, eigenvectors = np.linalg.eigh(
                np.cov(plain.to_matrix(rows).T, bias=True)
            )
            total = float(eigenvalues.sum())
            has_dominant_axis = (
                total >= 1e-12 and eigenvalues[2] - eigenvalues[1] >= 0.01 * total
            )
            axis = (
                plain.normalize_sign(eigenvectors[:, 2])
                if has_dominant_axis
                else [None] * 3
            )
            expected.append(
                {"session_id": session, "n_samples": len(rows), "total_variance": total}
                | {
                    "explained_share": (
                        float(eigenvalues[2] / total) if total >= 1e-12 else None
                    )
                }
                | dict(zip(["axis_x", "axis_y", "axis_z"], axis))
            )
    assert_same_rows(
        statistics.principal_motion_axis(spark, any_dir), expected, tolerance=1e-6
    )


def test_calibrate_magnetometer(spark, any_dir, readings):
    columns = ["offset_x", "offset_y", "offset_z", "field_strength", "rms_residual"]
    expected = []
    for device, points in group_by_device(
        filter_within_limit(plain.distinct_readings(readings, "magnetometer"), 1000)
    ).items():
        fit = [None] * 5
        if (
            len(points) >= 20
            and np.linalg.eigvalsh(np.cov(points.T, bias=True))[0] >= 1
        ):
            design = np.column_stack([2 * points, np.ones(len(points))])
            *centre, intercept = np.linalg.lstsq(design, (points**2).sum(axis=1))[
                0
            ].tolist()
            radius = math.sqrt(intercept + np.dot(centre, centre))
            residuals = np.linalg.norm(points - centre, axis=1) - radius
            fit = [*centre, radius, math.sqrt((residuals**2).mean())]
        expected.append(
            {"device_id": device, "n_points": len(points)} | dict(zip(columns, fit))
        )
    assert_same_rows(
        learning.calibrate_magnetometer(spark, any_dir), expected, tolerance=1e-6
    )


def test_gyroscope_bias(spark, any_dir, readings):
    expected = []
    for device, points in group_by_device(
        filter_within_limit(plain.distinct_readings(readings, "gyroscope"), 0.125)
    ).items():
        for axis, inliers in zip("xyz", points.T):
            n_rounds = 0
            while n_rounds < 10:
                is_inlier = np.abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9
                if is_inlier.all():
                    break
                inliers = inliers[is_inlier]
                n_rounds = n_rounds + 1
            expected.append(
                {
                    "device_id": device,
                    "axis": axis,
                    "n_values": len(points),
                    "n_kept": len(inliers),
                }
                | {
                    "n_rounds": n_rounds,
                    "bias": float(inliers.mean()),
                    "spread": float(inliers.std()),
                }
            )
    assert_same_rows(learning.gyroscope_bias(spark, any_dir), expected)


def test_anomalous_motion_windows(spark, any_dir, readings):
    windows = plain.motion_windows(readings)
    features = np.log1p([values.std(axis=0) for values in windows.values()])
    centred = features - features.mean(axis=0)
    scores = (centred @ np.linalg.inv(np.cov(features.T, bias=True)) * centred).sum(
        axis=1
    )
    expected = [
        {"session_id": session, "startdate": start, "n_samples": len(values)}
        | {"score": score, "anomalous": score > 16.27}
        for ((session, start), values), score in zip(windows.items(), scores.tolist())
    ]
    assert_same_rows(learning.anomalous_motion_windows(spark, any_dir), expected)


def test_similar_motion_windows(spark, any_dir, readings):
    windows = plain.motion_windows(readings)
    profiles = {key: plain.profile(values) for key, values in windows.items()}
    actual = as_dicts(learning.similar_motion_windows(spark, any_dir))
    rows_by_window = plain.group_rows(
        actual, lambda row: (row["session_id"], row["startdate"])
    )
    assert rows_by_window.keys() == profiles.keys()
    for window, rows in rows_by_window.items():
        candidates = {
            key: other for key, other in profiles.items() if key[0] != window[0]
        }
        distances = {
            key: math.dist(profiles[window], other) for key, other in candidates.items()
        }
        rows.sort(key=lambda row: row["position"])
        neighbour_keys = dict.fromkeys(
            (r["neighbour_session_id"], r["neighbour_startdate"]) for r in rows
        )
        expected_distances = pytest.approx(sorted(distances.values())[:3], abs=1e-9)
        assert [row["distance"] for row in rows] == expected_distances
        assert [distances[key] for key in neighbour_keys] == expected_distances


def test_series_change_points(spark, any_dir):
    def compute_cost(points):
        values = np.array([value for _, value in points])
        return values.var() * len(values)

    def segment_series(points, depth):
        splits = range(10, len(points) - 9) if depth else ()
        costs = {i: compute_cost(points[:i]) + compute_cost(points[i:]) for i in splits}
        if (
            not costs
            or compute_cost(points) - min(costs.values())
            <= 0.01 * compute_cost(points) + 1e-9
        ):
            return [points]
        best_split = next(
            i for i in splits if costs[i] <= min(costs.values()) * (1 + 1e-13)
        )
        return segment_series(points[:best_split], depth - 1) + segment_series(
            points[best_split:], depth - 1
        )

    changelog = read_rows(any_dir, "sensor_metrics")
    expected = [
        {"sensor_name": sensor, "series": series, "n_points": len(segment)}
        | {"first_startdate": segment[0][0], "last_startdate": segment[-1][0]}
        | {"mean_value": math.fsum(value for _, value in segment) / len(segment)}
        for (sensor, series), series_points in plain.chart_points(changelog).items()
        for segment in segment_series(list(series_points.items()), 6)
    ]
    assert_same_rows(dashboard.series_change_points(spark, any_dir), expected)
