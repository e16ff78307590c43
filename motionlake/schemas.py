"""Sensor names, channels and table schemas shared by all jobs."""

ACCELEROMETER = "accelerometer"
GYROSCOPE = "gyroscope"
GRAVITY = "gravity"
ORIENTATION = "orientation"
MAGNETOMETER = "magnetometer"

PLOTTED_SENSORS = (ACCELEROMETER, GYROSCOPE, GRAVITY, ORIENTATION, MAGNETOMETER)
THREE_AXIS_SENSORS = (ACCELEROMETER, GYROSCOPE, GRAVITY, MAGNETOMETER)

# Message identifiers: JSON field -> column name.
IDENTIFIERS = {
    "messageId": "message_id",
    "sessionId": "session_id",
    "deviceId": "device_id",
}

AXES = ("x_value", "y_value", "z_value")
ANGLES = ("yaw", "pitch", "roll")
QUATERNION = ("qw", "qx", "qy", "qz")

# The ten channels that are averaged: JSON key -> column name in the flattened readings.
AXIS_CHANNELS = dict(zip("xyz", AXES))
CHANNELS = AXIS_CHANNELS | {name: name for name in ANGLES + QUATERNION}
MEANS = tuple(f"avg_{column}" for column in CHANNELS.values())

# The dashboard's 19 series. Lowercasing a series name gives the channel it plots.
CHART_SERIES = {sensor: ("X", "Y", "Z") for sensor in THREE_AXIS_SENSORS} | {
    ORIENTATION: ("Yaw", "Pitch", "Roll", "QW", "QX", "QY", "QZ")
}

WINDOW_SECONDS = 10
WINDOW_KEY = ("startdate", "sensor_name")
CHANNEL_WINDOW_KEY = (*WINDOW_KEY, "channel")
WINDOW_COLUMNS = ("startdate", "enddate", "sensor_name")
# Stored readings are partitioned by the UTC date of ``sensor_time``.
EVENT_DATE = "event_date"

TABLE_SCHEMAS = {
    "device_uploads": "upload_id BIGINT, received_at TIMESTAMP, body STRING",
    "upload_files": "file_id BIGINT, file_name STRING, landed_at TIMESTAMP, file_text STRING",
    "topic_records": "record_offset BIGINT, appended_at TIMESTAMP, record_value BINARY",
    "sensor_readings": (
        "reading_id BIGINT, message_id STRING, session_id STRING, device_id STRING, "
        "recording_timestamp STRING, sensor_name STRING, sensor_time BIGINT, "
        + "".join(f"{column} FLOAT, " for column in CHANNELS.values())
        + "sensor_accuracy FLOAT"
    ),
    "gesture_readings": (
        "reading_id BIGINT, session_id STRING, device_id STRING, sensor_name STRING, "
        "sensor_time BIGINT, x_value FLOAT, y_value FLOAT, z_value FLOAT"
    ),
    "sensor_metrics": (
        "batch_id BIGINT, startdate TIMESTAMP, enddate TIMESTAMP, sensor_name STRING, "
        + ", ".join(f"{column} DOUBLE" for column in MEANS)
    ),
    "sensor_channels": (
        "sensor_name STRING, channel STRING, unit STRING, min_value DOUBLE, max_value DOUBLE"
    ),
    "session_labels": "label_id BIGINT, session_id STRING, activity STRING, labelled_at TIMESTAMP",
    "request_log": (
        "request_id BIGINT, application_id STRING, requested_at TIMESTAMP, "
        "http_method STRING, status_code INT, latency_ms INT"
    ),
    "application_metrics": (
        "application_id STRING, startdate TIMESTAMP, enddate TIMESTAMP, "
        "error_rate DECIMAL(5, 2), average_latency DECIMAL(10, 2), "
        "get_requests INT, post_requests INT, put_requests INT, delete_requests INT"
    ),
}
