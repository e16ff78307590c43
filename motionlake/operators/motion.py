"""Detect spikes, activity bouts, falls and the dominant frequency in acceleration data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sin,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    var_pop,
    when,
)

from motionlake.common.joins import KeyedAggregate
from motionlake.functions.clock import SECOND, SECONDS_PER, event_period
from motionlake.functions.columns import sum_columns, ceil_div, floor_div
from motionlake.functions.geometry import dot, vector
from motionlake.operators.readings import (
    IMPACT_MAGNITUDE,
    acceleration_samples,
    all_not_null,
    id_range,
    is_impact,
    is_sensor,
)
from motionlake.operators.runs import RunSpec, as_spans
from motionlake.schemas import ACCELEROMETER, AXES, WINDOW_SECONDS

MOTION_WINDOW_KEY = ("session_id", "startdate")
MIN_WINDOW_SAMPLES = 20
# Frequency bins are multiples of one cycle per window (0.1 Hz), up to 4.9 Hz.
HARMONICS = range(1, 50)
HARMONICS_PER_BAND = 7
# Minimum power for a spectral peak, and the relative tolerance within which powers are tied.
MIN_SIGNAL_POWER = 1e-12
POWER_TIE_TOLERANCE = 1e-9


def assign_motion_windows(samples: DataFrame) -> DataFrame:
    """Add each sample's window and its ``n_samples``, and drop windows with too few samples."""
    return (
        samples.withColumn("startdate", event_period(WINDOW_SECONDS))
        .withColumn(
            "n_samples", count("*").over(Window.partitionBy(*MOTION_WINDOW_KEY))
        )
        .filter(col("n_samples") >= MIN_WINDOW_SAMPLES)
    )


def compute_magnitude_profiles(
    samples: DataFrame, deciles: Sequence[int] = range(1, 10)
) -> DataFrame:
    """Compute a rotation-invariant ``profile`` per window: its magnitudes at the given deciles."""
    rank = row_number().over(
        Window.partitionBy(*MOTION_WINDOW_KEY).orderBy("magnitude")
    )
    decile_values = [
        F.max(when(col("rank") == ceil_div(col("n_samples") * k, 10), col("magnitude")))
        for k in deciles
    ]
    ranked = assign_motion_windows(samples).withColumn("rank", rank)
    return ranked.groupBy(*MOTION_WINDOW_KEY).agg(
        array(*decile_values).alias("profile")
    )


def dominant_frequency(samples: DataFrame) -> DataFrame:
    """Find each window's peak frequency using a Fourier transform at the actual sample times."""
    by_window = Window.partitionBy(*MOTION_WINDOW_KEY)
    window_length = WINDOW_SECONDS * SECOND
    centred = assign_motion_windows(samples).select(
        *MOTION_WINDOW_KEY,
        "n_samples",
        (pmod("sensor_time", lit(window_length)) * (2 * math.pi / window_length)).alias(
            "phase"
        ),
        *[(col(axis) - avg(axis).over(by_window)).alias(axis) for axis in AXES],
    )
    # Explode by band rather than by harmonic, which avoids most of the hash lookups.
    angles = [col("phase") * (col("band") + n) for n in range(HARMONICS_PER_BAND)]
    basis = {f"cos_{n}": cos(angle) for n, angle in enumerate(angles)}
    basis |= {f"sin_{n}": sin(angle) for n, angle in enumerate(angles)}

    def power(n: int) -> Column:
        coefficients = [
            expr(f"sum({axis} * {wave}_{n})")
            for axis in AXES
            for wave in ("cos", "sin")
        ]
        return dot(coefficients, coefficients) / col("n_samples") ** 2

    spectra = (
        centred.withColumn("band", explode(lit(list(HARMONICS[::HARMONICS_PER_BAND]))))
        .withColumns(basis)
        .groupBy(*MOTION_WINDOW_KEY, "n_samples", "band")
        .agg(array(*map(power, range(HARMONICS_PER_BAND))).alias("powers"))
        .select("*", posexplode("powers").alias("place", "power"))
        .withColumn("harmonic", col("band") + col("place"))
        .withColumn("peak", F.max("power").over(by_window))
    )
    peak = col("peak")
    return (
        spectra.filter(col("power") >= peak * (1 - POWER_TIE_TOLERANCE))
        .groupBy(*MOTION_WINDOW_KEY, "n_samples", "peak")
        .agg(
            when(peak >= MIN_SIGNAL_POWER, F.min("harmonic") / WINDOW_SECONDS).alias(
                "frequency_hz"
            ),
            when(peak >= MIN_SIGNAL_POWER, peak).otherwise(0.0).alias("peak_power"),
        )
        .drop("peak")
    )


def with_rolling_baseline(samples: DataFrame, span: int) -> DataFrame:
    """Add the count, mean and standard deviation of magnitudes in the ``span`` before each sample.

    Spark would recompute a sliding frame for every row. Instead, time is split into tiles of one
    span, so a baseline is a prefix of the current tile plus a suffix of the previous one. Both are
    expanding frames, and their moments are pooled without catastrophic cancellation.
    """
    tiled = samples.select(
        "session_id",
        "sensor_time",
        "magnitude",
        pmod("sensor_time", lit(span)).alias("phase"),
        explode(lit([0, 1])).alias("shift"),
    ).withColumn("tile", floor_div("sensor_time", span) + col("shift"))
    by_tile = Window.partitionBy("session_id", "tile")

    def moments(shift: int, frame: WindowSpec) -> Column:
        value = when(col("shift") == shift, col("magnitude"))
        return struct(
            count(value).over(frame).alias("n"),
            coalesce(avg(value).over(frame), lit(0.0)).alias("mean"),
            coalesce(var_pop(value).over(frame), lit(0.0)).alias("variance"),
        )

    partial_moments = {
        "head": moments(
            0, by_tile.orderBy("phase").rangeBetween(Window.unboundedPreceding, -1)
        ),
        "tail": moments(1, by_tile.orderBy(desc("phase"))),
    }
    head, tail = col("head"), col("tail")
    n = head["n"] + tail["n"]
    p = try_divide(head["n"], n)
    q = try_divide(tail["n"], n)
    between_variance = p * q * (head["mean"] - tail["mean"]) ** 2
    return (
        tiled.withColumns(partial_moments)
        .filter(col("shift") == 0)
        .select(
            "session_id",
            "sensor_time",
            "magnitude",
            n.alias("n_baseline"),
            (p * head["mean"] + q * tail["mean"]).alias("baseline_mean"),
            sqrt(p * head["variance"] + q * tail["variance"] + between_variance).alias(
                "baseline_stddev"
            ),
        )
    )


def rolling_spikes(
    samples: DataFrame,
    span: int = 5 * SECOND,
    min_baseline: int = 20,
    min_stddev: float = 0.05,
    min_score: float = 5.0,
) -> DataFrame:
    """Return samples more than ``min_score`` standard deviations from their rolling baseline.

    ``min_stddev`` keeps the noise of a phone at rest from counting as spikes.
    """
    stddev = greatest("baseline_stddev", lit(min_stddev))
    return (
        with_rolling_baseline(samples, span)
        .withColumn("score", (col("magnitude") - col("baseline_mean")) / stddev)
        .filter((col("n_baseline") >= min_baseline) & (F.abs("score") > min_score))
    )


def motion_bouts(samples: DataFrame, energy_threshold: float = 0.1) -> DataFrame:
    """Find runs of consecutive seconds in which a session is 'moving' or 'resting'."""
    values = vector(AXES)
    energy = col("energy") / col("n_samples")
    per_second = (
        samples.groupBy("session_id", floor_div("sensor_time", SECOND).alias("second"))
        .agg(count("*").alias("n_samples"), F.sum(dot(values, values)).alias("energy"))
        .withColumn(
            "state", when(energy > energy_threshold, "moving").otherwise("resting")
        )
    )
    bout_spec = RunSpec(
        ["session_id"], SECONDS_PER["hour"], 1, ["state"], ["n_samples", "energy"]
    )
    return bout_spec.find(as_spans(per_second, "second")).select(
        "session_id",
        timestamp_seconds("first").alias("bout_start"),
        timestamp_seconds(col("last") + 1).alias("bout_end"),
        "state",
        "n_samples",
        sqrt(energy).alias("rms_acceleration"),
    )


def detect_falls(
    readings: DataFrame,
    settling_time: int = SECOND,
    lookahead: int = 3 * SECOND,
    min_samples: int = 10,
    still_below: float = 0.5,
) -> DataFrame:
    """Detect hard impacts after which the phone is stationary.

    Impacts are rare, so readings are first filtered to the time buckets around them.
    """
    bucket = floor_div("sensor_time", lookahead)
    timestamped = readings.filter(
        is_sensor(ACCELEROMETER) & all_not_null("session_id", "sensor_time")
    )
    impact_buckets = timestamped.filter(is_impact()).select(
        "session_id", explode(array(bucket, bucket + 1)).alias("cell")
    )
    nearby = KeyedAggregate(impact_buckets.distinct(), impact_buckets.columns).join_to(
        timestamped.withColumn("cell", bucket), id_range(), "semi"
    )
    samples = acceleration_samples(nearby, extras=["device_id"])
    impacts = _compute_post_impact_stats(
        samples, settling_time, lookahead - settling_time
    )
    return impacts.filter(
        (col("n_after") >= min_samples) & (col("max_after") < still_below)
    )


def _compute_post_impact_stats(samples: DataFrame, delay: int, span: int) -> DataFrame:
    """Compute sample count and peak magnitude in the ``span`` starting ``delay`` after each impact.

    As in ``with_rolling_baseline``, the interval is a suffix of one tile plus a prefix of the next.
    This avoids quadratic cost in the number of samples, even if a faulty sensor sends only impacts.
    """
    role = col("role")
    magnitude = col("magnitude")
    roles = array(
        lit("tail"), lit("head"), when(magnitude > IMPACT_MAGNITUDE, "impact")
    )
    shift = when(role == "impact", delay).when(role == "head", -span).otherwise(0)
    offset = pmod("sensor_time", lit(span)) + shift
    tile_columns = {
        "tile": floor_div("sensor_time", span) + floor_div(offset, span),
        "phase": pmod(offset, lit(span)),
    }
    by_tile = Window.partitionBy("session_id", "tile")
    frames = {
        "tail": by_tile.orderBy(desc("phase")).rangeBetween(
            Window.unboundedPreceding, -1
        ),
        "head": by_tile.orderBy("phase"),
    }
    counts = [count_if(role == name).over(frame) for name, frame in frames.items()]
    maxima = [
        F.max(when(role == name, magnitude)).over(frame)
        for name, frame in frames.items()
    ]
    return (
        samples.withColumn("role", explode(array_compact(roles)))
        .withColumns(tile_columns)
        .withColumns({"n_after": sum_columns(counts), "max_after": greatest(*maxima)})
        .filter(role == "impact")
        .select(
            "session_id",
            col("sensor_time").alias("impact_time"),
            "device_id",
            magnitude.alias("impact_magnitude"),
            "n_after",
            "max_after",
        )
    )
