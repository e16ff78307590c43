"""Integer time arithmetic in UTC, independent of the session time zone.

A double cannot represent epoch nanoseconds exactly: dividing by 1e9 would move a reading taken
100 ns before a window boundary into the next window.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    date_from_unix_date,
    lit,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_json,
    unix_micros,
    when,
)

from motionlake.functions.columns import ColumnOrName, as_column, floor_div

# Durations in nanoseconds, the unit of ``sensor_time``.
MICROSECOND = 1_000
MILLISECOND = 1_000_000
SECOND = 1_000_000_000

MICROS_PER_SECOND = 1_000_000
SECONDS_PER = {"minute": 60, "hour": 3_600, "day": 86_400}

ARRIVAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ARRIVAL_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def event_micros(nanos: ColumnOrName = "sensor_time") -> Column:
    """Convert epoch nanoseconds to epoch microseconds, rounding down."""
    return floor_div(nanos, MICROSECOND)


def event_time(nanos: ColumnOrName = "sensor_time") -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to microseconds."""
    return timestamp_micros(event_micros(nanos))


def event_period(seconds: int, nanos: ColumnOrName = "sensor_time") -> Column:
    """Return the start timestamp of the epoch-aligned period containing ``nanos``."""
    return timestamp_seconds(floor_div(nanos, seconds * SECOND) * seconds)


def floor_time(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    periods = floor_div(unix_micros(timestamp), seconds * MICROS_PER_SECOND)
    return timestamp_seconds(periods * seconds)


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    days = floor_div(unix_micros(timestamp), SECONDS_PER["day"] * MICROS_PER_SECOND)
    return date_from_unix_date(days.cast("int"))


def format_arrival(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a UTC string with no zone suffix, as used in message envelopes."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    # Avoid date_format: it converts through the session time zone, which may have DST gaps.
    json_array = to_json(array(utc_ntz), {"timestampNTZFormat": ARRIVAL_FORMAT})
    return btrim(json_array, lit('["]'))


def parse_arrival(text: ColumnOrName = "recording_timestamp") -> Column:
    """Parse an arrival time string as a UTC timestamp, returning null if it is invalid."""
    text = as_column(text)
    return when(
        text.rlike(ARRIVAL_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )
