"""Queries on the stored changelog of window means.

A window has one row for every micro-batch that updated it, and the highest ``batch_id`` is the
latest. The 19 series are X, Y and Z for the four three-axis sensors, plus seven for orientation.
"""

from pyspark.sql import DataFrame, SparkSession

from motionlake.common.workspace import new_scratch_path
from motionlake.jobs.dashboard import DashboardFeed
from motionlake.operators import metrics, series
from motionlake.operators.change_points import find_steady_segments
from motionlake.operators.readings import is_sensor
from motionlake.schemas import ACCELEROMETER, ORIENTATION, THREE_AXIS_SENSORS
from motionlake.sources.tables import read_table


def stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw changelog, including revisions and duplicate rows."""
    return read_table(spark, data_dir, "sensor_metrics")


def rows_for_sensor(
    spark: SparkSession, data_dir: str, sensor: str = ACCELEROMETER
) -> DataFrame:
    """Return the stored rows whose sensor name exactly matches ``sensor``."""
    return stored_metrics(spark, data_dir).filter(is_sensor(sensor))


def latest_rows_for_sensor(
    spark: SparkSession,
    data_dir: str,
    sensor: str = ACCELEROMETER,
    n: int = series.PANEL_ROWS,
) -> DataFrame:
    """Return the latest ``n`` stored rows for one sensor's panel.

    ``position`` 1 has the latest ``enddate``. Revisions and duplicates each get their own position.
    """
    return series.latest_rows(stored_metrics(spark, data_dir), [sensor], n)


def latest_rows_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored rows for all five panels in a single scan."""
    return series.latest_rows(stored_metrics(spark, data_dir))


def latest_windows_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plotted sensor's latest windows, deduplicated to their latest revision."""
    return series.latest_windows(stored_metrics(spark, data_dir))


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard feed once and return the points of its 19 series.

    Each sensor shows its ten latest stored rows, so a revised window can appear more than once.
    """
    feed = DashboardFeed(spark, new_scratch_path(spark, "feed"))
    feed.refresh(stored_metrics(spark, data_dir))
    return feed.table.read()


def chart_series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of the 19 series in long format.

    One row per series and window, using the latest revision. Null and NaN points are kept.
    """
    return series.get_series_history(stored_metrics(spark, data_dir))


def three_axis_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the X, Y and Z series for the four three-axis panels."""
    latest_df = series.latest_rows(stored_metrics(spark, data_dir), THREE_AXIS_SENSORS)
    return series.to_series(latest_df, keep=["position"])


def orientation_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven series for the orientation panel."""
    latest_df = series.latest_rows(stored_metrics(spark, data_dir), [ORIENTATION])
    return series.to_series(latest_df, keep=["position"])


def downsample_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series into ten-minute buckets for plotting long time ranges.

    Each bucket keeps up to four finite points unchanged: first, last, minimum and maximum.
    ``n_points`` is its point count before downsampling.
    """
    return series.downsample(series.get_finite_history(stored_metrics(spark, data_dir)))


def series_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the series.

    Only windows where both series are finite are used. The coefficient is null for fewer than three
    windows or a constant series.
    """
    return series.compute_correlations(stored_metrics(spark, data_dir))


def series_revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revision frequency and size per series, to show how reliable initial values are."""
    return series.profile_revisions(stored_metrics(spark, data_dir))


def series_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points by splitting each series into segments with a stable mean.

    Binary segmentation runs up to six levels deep, choosing the split that most reduces the squared
    error. A split must reduce it by more than 1% and leave at least ten points on each side.
    """
    return find_steady_segments(
        series.get_finite_history(stored_metrics(spark, data_dir))
    )


def metrics_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges with no stored window, to diagnose outages and plan backfills.

    One row per gap between two windows of a sensor. If ``others_reported`` is false, no sensor has
    a window in the gap, which suggests a platform outage rather than a sensor failure.
    """
    return metrics.find_coverage_gaps(stored_metrics(spark, data_dir))
