"""Build and maintain tables of current metrics, partitioned by the date of their windows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from motionlake.functions.clock import SECOND, SECONDS_PER
from motionlake.operators import metrics
from motionlake.operators.metrics import METRIC_DATE, with_metric_date
from motionlake.schemas import MEANS, WINDOW_COLUMNS, WINDOW_KEY
from motionlake.sources.versioned_table import VersionedTable


class DuplicateKeyError(ValueError):
    """A table that should hold each window and sensor once holds some twice."""


def metrics_table(rows: DataFrame, path: str) -> VersionedTable:
    """The table at ``path``, in the session of ``rows``."""
    return VersionedTable(rows.sparkSession, path, METRIC_DATE)


def backfill(
    readings: DataFrame,
    path: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> VersionedTable:
    """Compute the window means of archived readings, by default for all dates.

    The dates that get metrics are replaced and the others stay. Given both ends, a date between
    them that has no readings any more is emptied. The range is pushed down to the scan.
    """
    if first_date:
        readings = readings.filter(col("sensor_time") >= _midnight_nanos(first_date))
    if last_date:
        readings = readings.filter(
            col("sensor_time") < _midnight_nanos(last_date + timedelta(1))
        )
    n_days = (last_date - first_date).days + 1 if first_date and last_date else 0
    covered = [first_date + timedelta(day) for day in range(n_days)]
    table = metrics_table(readings, path)
    table.replace(
        with_metric_date(metrics.compute_archive_means(readings)), partitions=covered
    )
    return table


def compact(changelog: DataFrame, path: str) -> VersionedTable:
    """Publish the changelog's newest revisions, after checking the written files for repeats."""
    table = metrics_table(changelog, path)
    table.replace(
        with_metric_date(metrics.compact(changelog)), check=require_unique_windows
    )
    return table


def require_unique_windows(rows: DataFrame) -> None:
    """Raise unless every window and sensor is there once."""
    repeated = rows.groupBy(*WINDOW_KEY).count().filter(col("count") > 1).first()
    if repeated:
        raise DuplicateKeyError(f"a window is stored more than once: {repeated}")


def create_merge_target(changelog: DataFrame, path: str) -> VersionedTable:
    """Publish the changelog's newest revisions as a table for ``merge_windows``, all 'kept'."""
    table = metrics_table(changelog, path)
    table.replace(_with_action(metrics.newest_revisions(changelog), "kept"))
    return table


def merge_windows(windows: DataFrame, path: str) -> VersionedTable:
    """Let each of ``windows`` replace the stored row of its key, whole, or be inserted.

    ``action`` tells what last happened to a row. Only the dates of ``windows`` are rewritten.
    """

    def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        both = stored.withColumn("age", lit(1)).unionByName(
            changes.withColumn("age", lit(0))
        )
        of_key = Window.partitionBy(*WINDOW_KEY)
        action = when(count("*").over(of_key) > 1, "updated").otherwise(col("action"))
        return (
            both.withColumns({"action": action, "least_age": F.min("age").over(of_key)})
            .filter(col("age") == col("least_age"))
            .select(*changes.columns)
        )

    table = metrics_table(windows, path)
    table.merge(_with_action(windows, "inserted"), merge)
    return table


def _with_action(windows: DataFrame, action: str) -> DataFrame:
    return with_metric_date(
        windows.select(*WINDOW_COLUMNS, lit(action).alias("action"), *MEANS)
    )


def _midnight_nanos(day: date) -> int:
    return (day - date(1970, 1, 1)).days * SECONDS_PER["day"] * SECOND
