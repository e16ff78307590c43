"""Calibrate each device's magnetometer. All devices are fitted at once from aggregated moments."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    when,
)

from motionlake.common.joins import KeyedAggregate
from motionlake.functions.columns import sum_columns, all_of
from motionlake.functions.geometry import (
    Vector,
    determinant,
    dot,
    norm,
    subtract,
    symmetric_matrix,
    truncated_solution,
    vector,
)
from motionlake.operators.readings import filter_device_readings, id_range, is_sensor
from motionlake.schemas import AXES, AXIS_CHANNELS, MAGNETOMETER

OFFSETS = tuple(f"offset_{axis}" for axis in AXIS_CHANNELS)
# A field stronger than this on any axis, in microtesla, is treated as a sensor fault.
MAX_FIELD = 1000.0
# Minimum number of points for a fit, and minimum variance in each fitted direction.
MIN_POINTS = 20
MIN_VARIANCE = 1.0


def calibrate_magnetometer(readings: DataFrame) -> DataFrame:
    """Return each device's ``fit_magnetic_spheres`` result with the RMS residual of the fit."""
    spheres = KeyedAggregate(fit_magnetic_spheres(readings), ["device_id"])
    residual = norm(subtract(vector(AXES), vector(OFFSETS))) - col("field_strength")
    return (
        spheres.join_to(
            filter_device_readings(readings, MAGNETOMETER, MAX_FIELD), id_range()
        )
        .groupBy(*spheres.rows.columns)
        .agg(sqrt(avg(residual * residual)).alias("rms_residual"))
    )


def fit_magnetic_spheres(readings: DataFrame) -> DataFrame:
    """Fit a sphere to each device's magnetometer readings.

    The centre is the hard-iron offset and the radius is the field strength. The fit is null for a
    device with fewer than ``MIN_POINTS`` points, or with variance below ``MIN_VARIANCE`` in any
    direction, which means it has not been rotated enough to determine a sphere.
    """
    mean, target = ([col(name)[i] for i in range(3)] for name in ("mean", "target"))
    covariance = [[col("covariance")[3 * i + j] for j in range(3)] for i in range(3)]
    can_fit = (col("n_points") >= MIN_POINTS) & _eigenvalues_at_least(
        covariance, MIN_VARIANCE
    )
    # Solve covariance * centre = target by Cramer's rule to get the least-squares centre.
    centre = [
        determinant([*covariance[:i], target, *covariance[i + 1 :]])
        / determinant(covariance)
        for i in range(3)
    ]
    centred_mean = subtract(mean, vector(OFFSETS))
    radius = sqrt(
        sum_columns(covariance[i][i] for i in range(3))
        + dot(centred_mean, centred_mean)
    )
    offsets = {name: when(can_fit, value) for name, value in zip(OFFSETS, centre)}
    spheres = _compute_moments(readings).withColumns(offsets)
    return spheres.select(
        "device_id", "n_points", *OFFSETS, radius.alias("field_strength")
    )


def remove_magnetic_offsets(readings: DataFrame) -> DataFrame:
    """Subtract the observable part of each device's offset from its magnetometer readings.

    If a phone only rotates about the vertical axis, its readings form a circle, not a sphere. The
    centre still gives the horizontal offset, which is the component that causes heading errors.
    ``n_calibrated`` is the number of directions, from 0 to 3, in which the offset is known.
    """
    fits = (
        _compute_moments(readings)
        .filter(col("n_points") >= MIN_POINTS)
        .select(
            "device_id",
            truncated_solution("covariance", "target", MIN_VARIANCE).alias("fit"),
        )
    )
    magnetometer_readings = readings.filter(is_sensor(MAGNETOMETER))
    corrected_axes = {
        axis: (col(axis) - coalesce(col("fit.solution")[i], lit(0.0))).cast("float")
        for i, axis in enumerate(AXES)
    }
    return (
        KeyedAggregate(fits, ["device_id"])
        .join_to(magnetometer_readings, id_range(), "left")
        .withColumns(corrected_axes | {"n_calibrated": coalesce("fit.rank", lit(0))})
        .drop("fit")
    )


def _compute_moments(readings: DataFrame) -> DataFrame:
    """Compute the per-device moments needed for the sphere fit."""
    point = vector(AXES)
    return (
        filter_device_readings(readings, MAGNETOMETER, MAX_FIELD)
        .groupBy("device_id")
        .agg(
            count("*").alias("n_points"),
            array(*map(avg, point)).alias("mean"),
            symmetric_matrix(point, covar_pop).alias("covariance"),
            array(*[covar_pop(axis, dot(point, point)) / 2 for axis in point]).alias(
                "target"
            ),
        )
    )


def _eigenvalues_at_least(matrix: list[Vector], threshold: float) -> Column:
    """Check that a symmetric matrix has no eigenvalue below ``threshold`` (Sylvester's criterion)."""
    m = [
        [entry - threshold * (i == j) for j, entry in enumerate(row)]
        for i, row in enumerate(matrix)
    ]
    minors = [m[i][i] for i in range(3)]
    minors += [
        m[i][i] * m[j][j] - m[i][j] * m[j][i] for i, j in combinations(range(3), 2)
    ]
    return all_of(minor >= 0 for minor in [*minors, determinant(m)])
