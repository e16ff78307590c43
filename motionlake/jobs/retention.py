"""Retention for stored metrics: roll up old 10-second windows into hourly rows, by date partition.

Every stored row lists its source windows in ``revisions`` and counts its finite means in
``n_finite``. A window that arrives after its date was rolled up is thus merged exactly once.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from motionlake.common.joins import join_null_safe
from motionlake.common.workspace import freeing_scratch, materialize
from motionlake.functions.clock import SECONDS_PER, add_seconds, floor_time
from motionlake.functions.columns import finite_or_null
from motionlake.jobs.metrics_table import metrics_table
from motionlake.operators.metrics import METRIC_DATE, newest_revisions, with_metric_date
from motionlake.operators.readings import all_not_null
from motionlake.schemas import MEANS, WINDOW_COLUMNS, WINDOW_KEY
from motionlake.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

TIERED_COLUMNS = (*WINDOW_COLUMNS, "tier", "n_windows", *MEANS)
RETENTION_DAYS = 2
_STORED_COLUMNS = (*TIERED_COLUMNS, "batch_id", "revisions", "n_finite", METRIC_DATE)


@freeing_scratch()
def add_windows(changelog: DataFrame, path: str) -> VersionedTable:
    """Upsert the changelog's new and revised windows into the table at ``path``, regardless of age.

    Only date partitions with changes are rewritten. An hourly row is recomputed if the changelog
    contains all of its windows; otherwise only its missing windows are merged in.
    """
    table = metrics_table(changelog, path)
    incoming = _to_recent_tier(newest_revisions(changelog))
    if not table.exists():
        table.replace(incoming)
        return table

    existing = table.read(_collect_dates(incoming)).select(
        "sensor_name", inline("revisions")
    )
    existing = existing.withColumnRenamed("batch_id", "held_batch_id")
    incoming = materialize(
        join_null_safe(incoming, existing, WINDOW_KEY, "left"), "offered-windows"
    )
    is_changed = ~all_not_null("held_batch_id") | (
        col("batch_id") > col("held_batch_id")
    )
    if changed_dates := _collect_dates(incoming.filter(is_changed)):
        stored = table.read(changed_dates)
        incoming = incoming.filter(col(METRIC_DATE).isin(changed_dates))
        rows = stored.unionByName(incoming, allowMissingColumns=True)
        is_rolled_up = col(METRIC_DATE).isin(
            _collect_dates(stored.filter(_is_hourly()))
        )
        recent = newest_revisions(rows.filter(~is_rolled_up).select(*_STORED_COLUMNS))
        hourly = roll_up_hourly(_deduplicate_windows(rows.filter(is_rolled_up)))
        table.replace(recent.unionByName(hourly), changed_dates)
    return table


def expire(table: VersionedTable, keep_days: int = RETENTION_DAYS) -> None:
    """Roll up dates more than ``keep_days`` before the latest date into the 'hourly' tier.

    The hourly rows are written first and then atomically replace their source windows.
    """
    dates = _collect_dates(table.read().filter(~_is_hourly()))
    expired = [day for day in dates if day < dates[-1] - timedelta(keep_days)]
    if expired:
        table.replace(roll_up_hourly(table.read(expired)), partitions=expired)


def roll_up_hourly(rows: DataFrame) -> DataFrame:
    """Aggregate rows of either tier by hour and sensor, weighting finite window means equally."""
    counts = [col("n_finite")[i] for i in range(len(MEANS))]
    means = [
        try_divide(F.sum(finite_or_null(mean) * count), F.sum(count)).alias(mean)
        for mean, count in zip(MEANS, counts)
    ]
    hourly_columns = {
        "enddate": add_seconds("startdate", SECONDS_PER["hour"]),
        "tier": lit("hourly"),
    }
    return (
        rows.groupBy(_hour_start().alias("startdate"), "sensor_name", METRIC_DATE)
        .agg(
            F.sum("n_windows").alias("n_windows"),
            F.max("batch_id").alias("batch_id"),
            sort_array(flatten(collect_list("revisions"))).alias("revisions"),
            array(*map(F.sum, counts)).alias("n_finite"),
            *means,
        )
        .withColumns(hourly_columns)
        .select(*_STORED_COLUMNS)
    )


def _to_recent_tier(windows: DataFrame) -> DataFrame:
    recent_columns = {
        "tier": lit("recent"),
        "n_windows": lit(1).cast("long"),
        "revisions": array(struct("startdate", "batch_id")),
        "n_finite": array(
            *[finite_or_null(mean).isNotNull().cast("long") for mean in MEANS]
        ),
    }
    return with_metric_date(windows.withColumns(recent_columns)).select(
        *_STORED_COLUMNS
    )


def _deduplicate_windows(rows: DataFrame) -> DataFrame:
    """Deduplicate stored hourly rows and incoming windows so that each window is counted once."""
    hour_window = Window.partitionBy(_hour_start(), "sensor_name")
    n_stored = F.sum(when(_is_hourly(), col("n_windows")).otherwise(0)).over(
        hour_window
    )
    n_reloaded = count_if(col("batch_id") >= col("held_batch_id")).over(hour_window)
    rows = rows.withColumn("is_whole", n_reloaded == n_stored)
    skipped_revisions = rows.filter(
        ~col("is_whole") & (col("batch_id") > col("held_batch_id"))
    )
    if n_skipped := skipped_revisions.count():
        log.warning(
            "%d folded windows were revised: load the whole changelog for them",
            n_skipped,
        )
    return rows.filter(
        when(col("is_whole"), ~_is_hourly()).otherwise(~all_not_null("held_batch_id"))
    )


def _is_hourly() -> Column:
    return col("tier") == "hourly"


def _hour_start() -> Column:
    return floor_time("startdate", SECONDS_PER["hour"])


def _collect_dates(rows: DataFrame) -> list[date]:
    return sorted(
        row[METRIC_DATE] for row in rows.select(METRIC_DATE).distinct().collect()
    )
