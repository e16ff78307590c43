"""Maintain the fleet lookup tables used by other jobs and reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, when

from motionlake.common.workspace import freeing_scratch
from motionlake.functions.clock import utc_date
from motionlake.models.magnetometer import calibrate_magnetometer
from motionlake.operators import sketches
from motionlake.operators.readings import all_not_null
from motionlake.sources.versioned_table import IdempotencyKey, VersionedTable

ACTIVITY_DATE = "activity_date"


def add_activity(readings: DataFrame, path: str, increment_id: str) -> VersionedTable:
    """Merge readings into the stored hourly sketches, unless ``increment_id`` was already applied.

    ``sketches.active_devices`` needs only this table, so the source readings can be deleted.
    """

    def with_activity_date(hourly: DataFrame) -> DataFrame:
        return hourly.withColumn(ACTIVITY_DATE, utc_date("hour_start"))

    def merge_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return with_activity_date(
            sketches.merge_hourly_activity(existing.unionByName(incoming))
        )

    table = VersionedTable(readings.sparkSession, path, ACTIVITY_DATE)
    table.merge(
        with_activity_date(sketches.hourly_activity(readings)),
        merge_sketches,
        IdempotencyKey(increment_id),
    )
    return table


@freeing_scratch()
def update_calibrations(readings: DataFrame, path: str) -> VersionedTable:
    """Fit a magnetometer calibration for each device in ``readings`` and upsert it by device ID.

    A successful fit replaces the existing row. If the fit fails, the existing row is kept.
    """

    def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        candidates = existing.withColumn("rank", lit(1)).unionByName(
            incoming.withColumn(
                "rank", when(all_not_null("field_strength"), 2).otherwise(0)
            )
        )
        agg_exprs = [
            max_by(name, "rank").alias(name)
            for name in incoming.drop("device_id").columns
        ]
        return candidates.groupBy("device_id").agg(*agg_exprs)

    table = VersionedTable(readings.sparkSession, path)
    table.merge(calibrate_magnetometer(readings), upsert)
    return table
