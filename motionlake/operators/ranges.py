"""Check readings against the expected range of each channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, struct, when

from motionlake.common.frames import to_long_form
from motionlake.common.joins import broadcast_if_small
from motionlake.operators.readings import all_not_null
from motionlake.schemas import CHANNELS


def with_ranges(readings: DataFrame, channels: DataFrame) -> DataFrame:
    """Join each reading to its sensor's channel ranges. ``is_listed`` is null if there are none."""
    bounds = [
        F.max(when(col("channel") == channel, col(f"{bound}_value"))).alias(
            f"{bound}_{channel}"
        )
        for channel in CHANNELS
        for bound in ("min", "max")
    ]
    ranges = channels.groupBy("sensor_name").agg(lit(True).alias("is_listed"), *bounds)
    return readings.join(broadcast_if_small(ranges), "sensor_name", "left")


def is_out_of_range() -> Column:
    """Return true for ``with_ranges`` rows in which any channel is NaN or out of range."""
    return coalesce(*map(_violation_type, CHANNELS)).isNotNull()


def find_range_violations(readings: DataFrame, channels: DataFrame) -> DataFrame:
    """Return one row per value that is NaN or outside the range defined in ``channels``.

    Nearly all readings are valid, so they are filtered first and only invalid ones are unpivoted.
    """
    channel_checks = {
        channel: struct(
            _value(channel).alias("value"), _violation_type(channel).alias("violation")
        )
        for channel in CHANNELS
    }
    metadata_columns = ("device_id", "sensor_name", "sensor_time")
    return (
        with_ranges(readings, channels)
        .filter(is_out_of_range())
        .transform(
            to_long_form, ["reading_id", *metadata_columns], "channel", channel_checks
        )
        .select("reading_id", "channel", *metadata_columns, "value.*")
        .filter(all_not_null("violation"))
    )


def _value(channel: str) -> Column:
    return col(CHANNELS[channel]).cast("double")


def _violation_type(channel: str) -> Column:
    value = _value(channel)
    return (
        when(isnan(value) & all_not_null(f"min_{channel}"), "not_a_number")
        .when(value < col(f"min_{channel}"), "low")
        .when(value > col(f"max_{channel}"), "high")
    )
