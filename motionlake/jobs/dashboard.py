"""Publish the data points plotted on the dashboard."""

import time
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from motionlake.operators import series
from motionlake.schemas import MEANS, PLOTTED_SENSORS, TABLE_SCHEMAS, WINDOW_COLUMNS
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.database import MetricsDatabase
from motionlake.sources.versioned_table import IdempotencyKey, VersionedTable

REFRESH_SECONDS = 10


class DashboardFeed:
    """A table of the latest points for the 19 series, replaced atomically on each refresh."""

    def __init__(self, spark: SparkSession, path: str, distinct_windows: bool = False):
        self.table = VersionedTable(spark, path)
        self.distinct_windows = distinct_windows
        self._shown = VersionedTable(spark, f"{path}/rows-shown")

    def refresh(self, changelog: DataFrame) -> None:
        """Publish the latest points from the given changelog rows."""
        self.table.replace(series.feed(changelog, self.distinct_windows))

    def catch_up(self, changelog: BatchLog | MetricsDatabase) -> None:
        """Refresh from a changelog without scanning its full history.

        For a database, selecting the latest rows is pushed down. For a directory, only batches added
        since the last refresh are read: the changelog is append-only, so a row evicted from a panel
        is never needed again.
        """
        if isinstance(changelog, MetricsDatabase):
            df = changelog.newest_rows(
                PLOTTED_SENSORS, series.PANEL_ROWS, self.distinct_windows
            )
        elif batch_ids := changelog.batch_ids():
            df = self._advance(changelog, batch_ids)
        else:
            df = changelog.read(TABLE_SCHEMAS["sensor_metrics"])
        self.refresh(df)

    def follow(
        self,
        changelog: BatchLog | MetricsDatabase,
        seconds: float = REFRESH_SECONDS,
        times: int | None = None,
    ) -> None:
        """Poll and refresh every ``seconds``, for ``times`` iterations or indefinitely if None."""
        next_refresh = time.monotonic()
        for _ in count() if times is None else range(times):
            time.sleep(max(0.0, next_refresh - time.monotonic()))
            next_refresh = time.monotonic() + seconds
            self.catch_up(changelog)

    def _advance(self, changelog: BatchLog, batch_ids: list[int]) -> DataFrame:
        """Merge new batches into the stored panel rows and return the result."""
        last_applied_id = self._shown.applied().get(changelog.path)
        if new_ids := [
            batch_id
            for batch_id in batch_ids
            if last_applied_id is None or batch_id > last_applied_id
        ]:
            df = changelog.read_batches(new_ids, TABLE_SCHEMAS["sensor_metrics"])
            if last_applied_id is not None:
                df = df.unionByName(self._shown.read())
            select_latest = (
                series.latest_windows if self.distinct_windows else series.latest_rows
            )
            panel_rows = select_latest(df).select("batch_id", *WINDOW_COLUMNS, *MEANS)
            self._shown.replace(
                panel_rows, increment=IdempotencyKey(changelog.path, new_ids[-1])
            )
        return self._shown.read()
