"""Small tables of edge-case rows for testing queries.

All data is synthetic, including the deliberately malformed JSON. Timestamps lie on a coarse grid
around time block boundaries, so values often fall exactly on each threshold.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from motionlake.functions.clock import MILLISECOND, SECOND
from motionlake.schemas import (
    ANGLES,
    AXES,
    CHART_SERIES,
    MEANS,
    PLOTTED_SENSORS,
    QUATERNION,
)
from tests.builders import (
    T0,
    at,
    assign_sequential_ids,
    make_record,
    revision,
    make_payload_reading,
    make_upload,
)

DAY = 86_400
EDGE_CASE_NAMES = ("Accelerometer", "gyroscope ", "température", "", "n" * 300, None)
EDGE_CASE_MESSAGE_IDS = ("m-1", "1\n", "9" * 19)
EDGE_CASE_NUMBERS = (math.nan, math.inf, -math.inf, -9999.0, -0.0, 0.0, None)

EDGE_CASE_READINGS = (
    {},
    {"name": None, "time": None, "values": None, "accuracy": None},
    {"name": "gravity", "time": str(T0), "values": {"x": 1}},
    {"name": "gravity", "time": float(T0), "values": {"x": 1}},
    {"name": "gravity", "time": 2**63, "values": {"x": 1}},
    {"name": "gravity", "time": True, "values": {"x": 1}},
    {"name": "gravity", "time": {"ns": T0}, "values": {"x": 1}},
    {"name": "gravity", "time": -1, "values": {"x": 1}},
    {
        "name": "gravity",
        "time": T0 - 1,
        "values": {"x": 2, "y": None, "X": 5, "heat": 1e-7},
    },
    {"name": "gravity", "time": T0, "values": {"x": 1, "state": "on"}},
    {"name": "gravity", "time": T0, "values": {"y": "0.25", "x": 1}},
    {"name": "gravity", "time": T0, "values": {"x": "NaN", "y": 1}, "accuracy": "NaN"},
    {"name": "gravity", "time": T0, "values": {"x": "", "y": 1}, "accuracy": True},
    {
        "name": "gravity",
        "time": T0,
        "values": {"raw": [1, {"x": 2}], "x": 1},
        "accuracy": 2,
    },
    {"values": {"inner": {"x": 2}, "x": 1}, "name": "gravity", "time": T0},
    {"values": [1, 2, 3], "name": "gravity", "time": T0},
    {"values": '{"x": 1}', "name": "gravity", "time": T0},
    {"values": {}, "Name": "gravity", "time": T0, "extra": {"time": 5}},
    {
        "name": 'a "quoted" \\ name\\',
        "time": T0,
        "values": {'k" ': 1.5, "": 2, " x": 3},
    },
    {"name": "NaN", "time": T0, "values": {"x": 1e39}},
)

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " \n",
        "not json",
        '{"cut": [1, ',
        "{'single': 1}",
        '{"a": 1} trailing',
    ),
    *(
        '{"a": 1}{"b": 2}',
        '{"a": 1},{"end":true}]',
        '1,"end"]',
        '{"a": 01}',
        '{"a": "\\x"}',
    ),
    *(
        "{}",
        " { } ",
        "[]",
        "null",
        "false",
        "true",
        "0",
        "0.0",
        "42",
        '""',
        '" "',
        '"{}"',
        "[{}]",
    ),
    *(
        '{"ping": true}',
        "+INF",
        "-INF",
        "+Infinity",
        '{"a": +INF}',
        '{"a": "+INF -INF \\\\+I"}',
    ),
)
# Each fragment replaces a message's readings array; LIST is a placeholder for that array's key.
DUPLICATE_KEY_FRAGMENTS = (
    '[{"name": "a"}], "LIST": 5',
    '5, "LIST": [{"name": "gravity", "time": 7, "values": {"x": 1}}]',
    '[{"name": "gravity", "time": 7, "values": {"x": 1, "x": 2}}]',
    '[{"name": "gravity", "time": 7, "values": {"x": 1, "x": 2}}, {"time": "7"}]',
    '[{"name": "gravity", "time": 7, "values": {"x": "off", "y": 1, "x": 2, "y": null}}]',
    '[{"name": "light", "name": "gravity", "time": 7, "time": "7", "values": {"x": 1}}]',
    '[{"name": "gravity", "time": true, "time": 7, "values": {"x": 1}, "values": 3}]',
)
EDGE_CASE_LISTS = (
    None,
    [],
    {},
    "",
    "[]",
    "[{}]",
    "{}",
    0,
    True,
    {"name": "light"},
    [1, {}],
    [{}, None],
)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = _make_readings(rng)
    return {
        "device_uploads": _make_uploads(rng),
        "upload_files": _make_files(rng),
        "topic_records": _make_records(rng),
        "sensor_readings": readings,
        "gesture_readings": readings,
        "sensor_metrics": _make_metrics(rng),
        "sensor_channels": channels(),
        "session_labels": _make_labels(rng, readings),
        "request_log": _requests(rng),
    }


def channels() -> list[dict]:
    return [
        {
            "sensor_name": sensor,
            "channel": series.lower(),
            "min_value": -2.0,
            "max_value": 2.0,
        }
        for sensor, series_names in CHART_SERIES.items()
        for series in series_names
    ]


def _make_payload(rng: random.Random, seconds: float) -> list[dict]:
    readings = []
    for _ in range(rng.randrange(6)):
        name = rng.choice(PLOTTED_SENSORS + EDGE_CASE_NAMES[:2] + (None,))
        keys = [series.lower() for series in CHART_SERIES.get(name, "XYZ")]
        values = {key: rng.uniform(-3, 3) for key in keys}
        readings.append(
            make_payload_reading(seconds + rng.choice([0, 0, 5, 10]), name, **values)
        )
    return readings


def _make_edge_case_messages(list_key: str) -> list[str | None]:
    header = {
        "messageId": "7",
        "sessionId": 'sü"d\\',
        "deviceId": None,
        "app": {list_key: [1]},
    }
    messages = [header | {list_key: payload} for payload in EDGE_CASE_LISTS]
    messages += [
        {list_key: [reading, make_payload_reading(1, x=4)]} | header
        for reading in EDGE_CASE_READINGS
    ]
    duplicate_key_messages = [
        f'{{"LIST": {fragment}}}'.replace("LIST", list_key)
        for fragment in DUPLICATE_KEY_FRAGMENTS
    ]
    indented = f"\r\n{json.dumps(messages[-1], indent=2)}\n"
    return [
        *EDGE_CASE_TEXTS,
        *duplicate_key_messages,
        *map(json.dumps, messages),
        indented,
    ]


def _make_uploads(rng: random.Random) -> list[dict]:
    rows = [
        {"received_at": at(1.5), "body": text}
        for text in _make_edge_case_messages("payload")
    ]
    for _ in range(120):
        seconds = rng.randrange(-200, 200, 5) + rng.choice([0, 3 * DAY + 9_000])
        rows.append(
            make_upload(
                seconds, *_make_payload(rng, seconds), deviceId=rng.choice("abc")
            )
        )
    return assign_sequential_ids(rows + rows[-5:], "upload_id")


def _make_files(rng: random.Random) -> list[dict]:
    valid_bodies = [
        make_upload(0, *_make_payload(rng, second))["body"] for second in range(8)
    ]
    edge_case_bodies = [
        text for text in _make_edge_case_messages("payload") if text is not None
    ]
    files = [(f"odd {n}.json", text) for n, text in enumerate(edge_case_bodies)]
    files += [
        ("odd.jsonl", "\n".join(edge_case_bodies)),
        ("crlf.jsonl", "\r\n".join(valid_bodies + valid_bodies[:2]) + "\r\n\r\n"),
        ("lone-return.jsonl", '{"messageId":\r1}\n'),
        ("array.jsonl", f"[{valid_bodies[0]}]"),
        ("empty.jsonl", ""),
        ("same.json", f"[{', '.join(valid_bodies)}]"),
        ("same.json", f"[{valid_bodies[0]}, 1]"),
        ("../escape.JSONL", "\n".join(valid_bodies)),
        ("_hidden.gz", f"[{valid_bodies[1]}, null]"),
        ("mixed.json", f"[{', '.join(edge_case_bodies[len(EDGE_CASE_TEXTS) :])}]"),
    ]
    rows = [
        {"file_name": name, "landed_at": at(0), "file_text": text}
        for name, text in files
    ]
    return assign_sequential_ids(rows, "file_id", start=-2)


def _make_records(rng: random.Random) -> list[dict]:
    texts = _make_edge_case_messages("sensors") + [
        make_upload(0, make_payload_reading(1, x=1))["body"]
    ]
    values = [text and text.encode() for text in texts] + [
        b"\x1f\x8b\xff",
        b'{"deviceId": "\xff"}',
    ]
    rows = [{"appended_at": at(2), "record_value": value} for value in values]
    rows += [
        make_record(
            20,
            make_payload_reading(20, x=math.nan, y=math.inf, z=math.inf),
            make_payload_reading(21, y=1, z=-math.inf),
        ),
        make_record(30, make_payload_reading(400 * DAY, x=1)),
    ]
    for _ in range(200):
        seconds = rng.randrange(-60, 60, 5) + rng.choice([-DAY, 0])
        delay = rng.choice([-70, -65, -60, 1, 1, 1, 65, 70, 70.000001, 75, DAY])
        numeric_id = rng.randrange(25)
        message_id = rng.choice([numeric_id, str(numeric_id)])
        device_id = rng.choice(["a", None])
        header = {"messageId": message_id, "deviceId": device_id}
        rows.append(
            make_record(seconds + delay, *_make_payload(rng, seconds), **header)
        )
    rng.shuffle(rows)
    return assign_sequential_ids(rows, "record_offset")


def _make_session(
    rng: random.Random, session_id: str, device_id: str, start_time: int, n_ticks: int
) -> list[dict]:
    clock_skew = rng.choice([0, 0, 3_600, -7_200]) * SECOND
    rows = []
    sensor_time = start_time
    amplitude = 2.0
    last_values = {}
    for tick in range(n_ticks):
        long_gaps_ms = [1_000, 1_500, 2_000, 3_000, 3_050, 30_000, 30_050, 500_000]
        sensor_time += MILLISECOND * rng.choice(
            long_gaps_ms if rng.random() < 0.01 else [50, 50, 100]
        )
        is_impact = rng.random() < 0.01
        if is_impact or rng.random() < 0.01:
            amplitude = rng.choice([0.02, 0.02, 0.3, 2.0])
        message_id = tick // 15
        if message_id % 11 in (0, 5, 6):
            continue
        arrival_time = datetime.fromtimestamp(
            (sensor_time + clock_skew) // SECOND + 1, UTC
        )
        arrival_time += timedelta(
            microseconds=message_id % 3 * 250_000, seconds=90 * (message_id % 13 == 0)
        )
        common_fields = {
            "message_id": rng.choice(
                [str(message_id)] * 30 + [f"00{message_id}", *EDGE_CASE_MESSAGE_IDS]
            ),
            "session_id": session_id,
            "device_id": device_id,
            "recording_timestamp": arrival_time.replace(tzinfo=None).isoformat(),
            "sensor_time": sensor_time,
        }
        gyro_scale = 0.1 * rng.random() ** 6
        scales = {
            "accelerometer": 40 if is_impact else amplitude,
            "gyroscope": gyro_scale,
        }
        for sensor in (
            "accelerometer",
            *rng.sample(PLOTTED_SENSORS[1:] + EDGE_CASE_NAMES[:2], 3),
        ):
            if sensor == "orientation":
                values = _make_orientation(rng)
            elif sensor in last_values and tick % 400 > 330:
                values = last_values[sensor]
            else:
                values = {axis: rng.gauss(0, scales.get(sensor, 6)) for axis in AXES}
                last_values[sensor] = values
            accuracy = tick // 170 % 2 if sensor == "magnetometer" else None
            rows.append(
                common_fields
                | values
                | {"sensor_name": sensor, "sensor_accuracy": accuracy}
            )
    return rows


def _make_orientation(rng: random.Random) -> dict:
    yaw = rng.uniform(-4, 4)
    scale = rng.choice([1, 1, 1, -1, 1.2, 0.4, 0])
    quaternion = [scale * math.cos(yaw / 2), 0, 0, scale * math.sin(yaw / 2)]
    return dict(
        zip(ANGLES + QUATERNION, [yaw, rng.uniform(0, 0.08), 0.01, *quaternion])
    )


def _make_readings(rng: random.Random) -> list[dict]:
    rows = _make_session(rng, "long-a", "clone", T0 - 700 * SECOND, 2_000)
    for n in range(12):
        start_time = (
            rng.choice([T0, T0, T0 + 240 * SECOND, 0]) - rng.randrange(1, 9) * SECOND
        )
        rows += _make_session(
            rng, f"short-{n}", rng.choice(["clone", "Clone", "é", ""]), start_time, 250
        )
    for row in rng.sample(rows, 600):
        column = rng.choice(list(row))
        edge_case_values = {
            "sensor_name": EDGE_CASE_NAMES,
            "sensor_time": (None, 0, -1, T0 - 1, T0 // 10**6, 2**31 * SECOND),
            "recording_timestamp": (
                None,
                "",
                "2025-02-30T00:00:00",
                "2025-03-06 00:00:00",
                "now",
            ),
        }.get(
            column,
            EDGE_CASE_NUMBERS if column in AXES + ANGLES + QUATERNION else (None,),
        )
        row[column] = rng.choice(edge_case_values)
    duplicate_rows = rng.sample(rows, 300)
    conflicting_rows = [
        row | {"x_value": rng.choice([1.0, 30.0])} for row in rng.sample(rows, 150)
    ]
    rows += duplicate_rows + conflicting_rows
    rng.shuffle(rows)
    rows = assign_sequential_ids(rows)
    return rows + rng.sample(rows, 300) + [rows[0]] * 500


def _make_metrics(rng: random.Random) -> list[dict]:
    rows = []
    for sensor in PLOTTED_SENSORS + EDGE_CASE_NAMES:
        for start in (-3 * DAY - 300, -300, 2 * DAY - 600):
            for step in range(90 if sensor in PLOTTED_SENSORS else 4):
                for batch_id in rng.sample(
                    range(50), rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])
                ):
                    level = (
                        step // 30
                        if sensor == "gravity"
                        else step // 25 + rng.gauss(0, 0.3)
                    )
                    means = {
                        column: float(level * (n % 3)) for n, column in enumerate(MEANS)
                    }
                    if rng.random() < 0.1:
                        means[rng.choice(MEANS)] = rng.choice(EDGE_CASE_NUMBERS)
                    rows.append(revision(batch_id, start + 10 * step, sensor, **means))
    rows.append(revision(99, -3 * DAY - 200, "gyroscope", avg_y_value=3e38))
    return rows + rng.sample(rows, 100)


def _make_labels(rng: random.Random, readings: list[dict]) -> list[dict]:
    session_ids = sorted({row["session_id"] for row in readings} - {None}) + ["unknown"]
    activities = ("still", "walking", "running", None)
    labels = [
        {
            "session_id": session_id,
            "activity": rng.choice(activities),
            "labelled_at": at(0),
        }
        for session_id in rng.choices(session_ids, k=25)
    ]
    return assign_sequential_ids(labels, "label_id")


def _requests(rng: random.Random) -> list[dict]:
    rows = [
        {
            "application_id": rng.choice(["api", "api", "API", None]),
            "requested_at": rng.choice([at(rng.randrange(-40, 40)), at(-1e-6), None]),
            "http_method": rng.choice(
                ["GET", "POST", "PUT", "DELETE", "get", "GET ", None]
            ),
            "status_code": rng.choice([200, 399, 400, 503, None]),
            "latency_ms": rng.choice([rng.randrange(900), 0, -1, None]),
        }
        for _ in range(600)
    ]
    rows.append(
        {"application_id": "hung", "requested_at": at(0), "latency_ms": 2**31 - 1}
    )
    rounding_tie_latencies = [0] * 7 + [1]
    rows += [
        {"application_id": "tie", "requested_at": at(0), "latency_ms": latency}
        for latency in rounding_tie_latencies
    ]
    rows = assign_sequential_ids(rows, "request_id")
    return rows + rows[:40]
