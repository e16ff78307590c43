"""Filter and deduplicate the archive of flattened readings.

The archive contains two kinds of duplicates. A retried load duplicates entire rows, including
``reading_id``. A re-sent message duplicates its readings under new ids. Both are removed by
aggregation, so any number of duplicates is combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    min_by,
    shiftright,
    when,
)

from motionlake.functions.columns import ColumnOrName, all_of, floor_div, is_finite
from motionlake.functions.geometry import norm, vector
from motionlake.schemas import ACCELEROMETER, AXES, ORIENTATION, QUATERNION

# A quaternion with a smaller norm is a sensor fault, not just an unnormalised rotation.
MIN_QUATERNION_LENGTH = 0.5
# Acceleration magnitude, in m/s2, above which a reading counts as an impact.
IMPACT_MAGNITUDE = 20.0
IDS_PER_RANGE = 2**16


def all_not_null(*columns: str) -> Column:
    """True where none of the columns is null."""
    return all_of(col(column).isNotNull() for column in columns)


def is_sensor(*names: str) -> Column:
    """True where ``sensor_name`` is one of ``names`` (case- and whitespace-sensitive)."""
    return col("sensor_name").isin(*names)


def is_valid_orientation() -> Column:
    """True for orientation readings with a finite quaternion of at least the minimum norm."""
    has_min_norm = norm(vector(QUATERNION)) >= MIN_QUATERNION_LENGTH
    return is_sensor(ORIENTATION) & is_finite(*QUATERNION) & has_min_norm


def is_impact() -> Column:
    """True for finite accelerometer readings whose magnitude exceeds ``IMPACT_MAGNITUDE``."""
    return (
        is_sensor(ACCELEROMETER) & is_finite(*AXES) & (magnitude() > IMPACT_MAGNITUDE)
    )


def magnitude() -> Column:
    """Return the Euclidean norm of a three-axis reading."""
    return norm(vector(AXES))


def id_range() -> Column:
    """Bucket ``reading_id`` to split groups into bounded chunks; small groups span few buckets."""
    return floor_div("reading_id", IDS_PER_RANGE)


def id_word() -> Column:
    """Return the index of the 64-bit word that holds a reading's bit in a bitmap of ids."""
    return shiftright("reading_id", 6)


def id_bit() -> Column:
    """Return the bit mask of a reading within its ``id_word``."""
    return expr("shiftleft(1L, int(reading_id & 63))")


def each_reading_once(readings: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``reading_id`` and the given columns, dropping duplicates from retried loads."""
    return readings.select("reading_id", *columns).distinct()


def filter_device_readings(readings: DataFrame, sensor: str, limit: float) -> DataFrame:
    """Return a sensor's distinct readings with a device id and all axes within +/- ``limit``."""
    in_range = all_of(col(axis).between(-limit, limit) for axis in AXES)
    valid_readings = readings.filter(
        is_sensor(sensor) & all_not_null("device_id") & in_range
    )
    return each_reading_once(valid_readings, "device_id", *AXES)


def count_readings(
    readings: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return ``n_rows`` and an exact distinct count of readings for each condition, per key.

    Ids are counted with a bitmap of 64-bit words, so duplicate rows set the same bit. Because a
    load assigns consecutive ids, far fewer words are shuffled than there are readings.
    """
    counts = [
        bit_count(bit_or(when(condition, id_bit()).otherwise(0))).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        readings.groupBy(*keys, id_word())
        .agg(count("*").alias("n_rows"), *counts)
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in ("n_rows", *conditions)])
    )


def deduplicate_by_sensor_time(
    readings: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on non-null ``keys`` and ``sensor_time``, preferring the lowest ``reading_id``."""
    return (
        readings.filter(all_not_null(*keys, "sensor_time"))
        .groupBy(*keys, "sensor_time")
        .agg(*[min_by(column, "reading_id").alias(column) for column in value_columns])
    )


def three_axis_samples(readings: DataFrame) -> DataFrame:
    """Return one finite x, y, z sample per session, sensor and timestamp."""
    return deduplicate_by_sensor_time(
        readings.filter(is_finite(*AXES)), ["session_id", "sensor_name"], AXES
    )


def sensor_samples(
    readings: DataFrame, sensor: str, extras: Sequence[str] = ()
) -> DataFrame:
    """Return one finite x, y, z sample of ``sensor`` per session and timestamp, plus ``extras``."""
    valid_readings = readings.filter(is_sensor(sensor) & is_finite(*AXES))
    return deduplicate_by_sensor_time(valid_readings, ["session_id"], [*AXES, *extras])


def acceleration_samples(readings: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated accelerometer samples with a ``magnitude`` column."""
    return sensor_samples(readings, ACCELEROMETER, extras).withColumn(
        "magnitude", magnitude()
    )
