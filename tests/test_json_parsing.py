"""JSON operators match Python's parser on fuzzed documents, both well-formed and malformed."""

import json
import math
import random

import numpy as np
import pytest

from motionlake.operators import envelopes, uploads
from motionlake.schemas import CHANNELS
from tests import brute_force as plain
from tests.builders import at, make_dataframe, assign_sequential_ids
from tests.compare import as_dicts, assert_same_rows

STRINGS = (
    "",
    " ",
    "x",
    "8",
    "NaN",
    "null",
    "{}",
    "[{}]",
    '"',
    '" ',
    "\\",
    '\\"',
    "é🚲",
    "\n",
    "]",
)
NUMBERS = (
    0,
    -0.0,
    1,
    -7,
    3.0,
    0.1,
    1e-7,
    1e22,
    2**63 - 1,
    -(2**63),
    2**63,
    math.nan,
    -math.inf,
)


def random_json_value(rng, depth=2):
    """Return a random JSON value, biased toward characters that tagging must handle correctly."""
    kind = rng.randrange(6 if depth else 4)
    if kind == 4:
        return [random_json_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    if kind == 5:
        return {
            rng.choice(STRINGS): random_json_value(rng, depth - 1)
            for _ in range(rng.randrange(3))
        }
    return rng.choice([STRINGS, NUMBERS, NUMBERS, (None, True, False)][kind])


def random_message(rng, list_key):
    def fuzz_value(value):
        return value if rng.random() < 0.85 else random_json_value(rng)

    def fuzz_fields(fields):
        items = [
            (key, fuzz_value(value))
            for key, value in fields.items()
            if rng.random() < 0.9
        ]
        return dict(rng.sample(items, len(items)))

    def make_reading():
        values = fuzz_fields(
            {key: rng.choice(NUMBERS) for key in ("x", "yaw", rng.choice(STRINGS))}
        )
        fields = {
            "name": "gravity",
            "time": 5,
            "values": values,
            "accuracy": 2,
            "other": 1,
        }
        return fuzz_value(fuzz_fields(fields))

    readings = [make_reading() for _ in range(rng.randrange(4))]
    return fuzz_value(
        fuzz_fields({"messageId": 1, "deviceId": "d", list_key: readings, "other": 1})
    )


def make_fuzzed_messages(list_key):
    """Yield random JSON messages, about a third of them corrupted at one position."""
    rng = random.Random(list_key)
    for _ in range(6_000):
        dump_options = {
            "ensure_ascii": rng.random() < 0.5,
            "indent": rng.choice([None, None, 1]),
        }
        text = json.dumps(random_message(rng, list_key), **dump_options)
        if rng.random() < 1 / 3:
            position = rng.randrange(len(text) + 1)
            suffix = text[position + rng.choice([0, 1, 1, len(text)]) :]
            text = text[:position] + rng.choice(["", *'"\\{}[],: 0']) + suffix
        yield text


@pytest.fixture(scope="module")
def bodies():
    return list(make_fuzzed_messages("payload"))


@pytest.fixture(scope="module")
def uploaded(spark, bodies):
    rows = [{"received_at": at(0.25), "body": body} for body in bodies]
    return make_dataframe(
        spark, "device_uploads", assign_sequential_ids(rows, "upload_id")
    )


def test_verdicts_and_envelopes_match_reference(uploaded, bodies):
    rows = uploads.make_envelopes(uploaded).orderBy("upload_id").collect()
    assert [(r.body, r.verdict) for r in rows] == [
        (body, plain.verdict(body)) for body in bodies
    ]
    assert {row.verdict for row in rows} == set(uploads.STATUS_CODES)
    for row in rows:
        if row.envelope:
            expected = plain.envelope(row.body, at(0.25))
            assert json.dumps(json.loads(row.envelope)) == json.dumps(expected)


def test_verdicts_match_reference_with_partial_parsing(uploaded, bodies):
    verdicts = uploads.validate(uploaded).orderBy("upload_id").collect()
    assert [row.verdict for row in verdicts] == list(map(plain.verdict, bodies))


def test_unpack_channels_matches_reference(uploaded, bodies):
    def to_float(value):
        return float(value) if type(value) in (int, float) else None

    expected = [
        {
            "upload_id": upload_id,
            "position": position,
            "channel": channel,
            "value": to_float(value),
        }
        | {
            "sensor_name": (
                reading["name"] if isinstance(reading.get("name"), str) else None
            )
        }
        | {
            "sensor_time": (
                reading["time"] if plain.is_long(reading.get("time")) else None
            )
        }
        | {"sensor_accuracy": to_float(reading.get("accuracy"))}
        for upload_id, body in enumerate(bodies)
        if plain.verdict(body) == "accepted"
        for position, reading in enumerate(json.loads(body).get("payload", []))
        if isinstance(reading.get("values"), dict)
        for channel, value in reading["values"].items()
        if to_float(value) is not None
    ]
    assert_same_rows(uploads.unpack_channels(uploaded), expected, tolerance=0)


def test_flattened_readings_and_headers_match_reference(spark):
    def to_float32(value):
        return float(np.float32(value)) if type(value) in (int, float) else None

    def parse_channels(values):
        is_valid = isinstance(values, dict) and all(
            value is None or to_float32(value) is not None for value in values.values()
        )
        return {
            c: to_float32(values.get(key)) if is_valid else None
            for key, c in CHANNELS.items()
        }

    documents = list(make_fuzzed_messages("sensors"))
    rows = [{"appended_at": at(0), "record_value": text.encode()} for text in documents]
    records_df = make_dataframe(
        spark, "topic_records", assign_sequential_ids(rows, "record_offset")
    )
    expected = [
        {"record_offset": offset, "position": position}
        | {
            "sensor_time": (
                reading["time"] if plain.is_long(reading.get("time")) else None
            )
        }
        | {"sensor_accuracy": to_float32(reading.get("accuracy"))}
        | parse_channels(reading.get("values"))
        for offset, value in enumerate(map(plain.loads, documents))
        if isinstance(value, dict) and plain.is_list_of_objects(value.get("sensors"))
        for position, reading in enumerate(value["sensors"])
    ]
    assert_same_rows(
        envelopes.flatten_readings(records_df).select(*expected[0]),
        expected,
        tolerance=0,
    )

    headers = as_dicts(envelopes.parse_headers(records_df).orderBy("record_offset"))
    for row, value in zip(headers, map(plain.loads, documents), strict=True):
        assert row["readable"] == isinstance(value, dict)
        if row["readable"] and isinstance(value.get("deviceId"), str | None):
            assert row["device_id"] == value.get("deviceId"), value


def test_duplicate_json_key_keeps_last_value(spark):
    body = (
        '{"payload": 5, "payload": [{"values": {"x": 1, "y": 2, "x": 3, "y": "off"}}]}'
    )
    df = make_dataframe(
        spark, "device_uploads", [{"upload_id": 0, "received_at": at(0), "body": body}]
    )
    assert uploads.unpack_channels(df).select("channel", "value").collect() == [
        ("x", 3)
    ]
