"""Erase device data from the stored readings and labels, and recompute the affected window means."""

import hashlib
import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when

from motionlake.common.joins import KeyedAggregate, join_null_safe
from motionlake.common.workspace import freeing_scratch
from motionlake.functions.clock import event_period, event_time, utc_date
from motionlake.operators.metrics import (
    METRIC_DATE,
    compute_archive_means,
    with_metric_date,
)
from motionlake.operators.readings import count_readings, all_not_null, id_range
from motionlake.schemas import EVENT_DATE, WINDOW_KEY, WINDOW_SECONDS
from motionlake.sources.versioned_table import IdempotencyKey, VersionedTable

# Default partition for readings without a timestamp.
NO_DATE = date(1970, 1, 1)


class Archive:
    """The tables of raw and derived device data under a directory, plus an erasure audit log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.readings = VersionedTable(spark, f"{folder}/readings", EVENT_DATE)
        self.labels = VersionedTable(spark, f"{folder}/labels")
        self.means = VersionedTable(spark, f"{folder}/means", METRIC_DATE)
        self.erasures = VersionedTable(spark, f"{folder}/erasures")

    def fill(self, readings: DataFrame, labels: DataFrame) -> None:
        """Populate the archive with the readings, their window means and the labels."""
        means = compute_archive_means(readings).withColumn(
            "n_erased", lit(0).cast("long")
        )
        self.means.replace(with_metric_date(means))
        self.labels.replace(labels)
        event_date = coalesce(utc_date(event_time()), lit(NO_DATE))
        self.readings.replace(readings.withColumn(EVENT_DATE, event_date))

    @freeing_scratch()
    def erase(self, device_ids: Collection[str]) -> list[str]:
        """Delete the devices' readings, plus their sessions' labels and readings with no device ID.

        Only affected date partitions are rewritten. Readings are deleted last because everything
        else is derived from them, so rerunning completes an interrupted erasure. Superseded versions
        written by this instance are deleted. Paths of versions from earlier runs are returned for
        their owner to delete.
        """
        is_target_device = col("device_id").isin(list(device_ids))
        readings = self.readings.read()
        target_sessions = (
            readings.filter(is_target_device & all_not_null("session_id"))
            .select("session_id")
            .distinct()
        )
        sessions = KeyedAggregate(
            target_sessions.withColumn("in_session", lit(True)), ["session_id"]
        )
        is_erased = when(all_not_null("device_id"), is_target_device).otherwise(
            all_not_null("in_session")
        )
        flagged = sessions.join_to(readings, id_range(), "left").withColumn(
            "is_erased", is_erased
        )

        if counts_by_date := dict(
            flagged.filter("is_erased").groupBy(EVENT_DATE).count().collect()
        ):
            dates = list(counts_by_date)
            flagged = flagged.filter(col(EVENT_DATE).isin(dates))
            retained = flagged.filter("NOT is_erased").select(*readings.columns)
            # Identify the request by its hash so the audit log does not retain device IDs.
            request_hash = hashlib.sha256(
                json.dumps(sorted(set(device_ids))).encode()
            ).hexdigest()
            idempotency_key = IdempotencyKey(request_hash, self.readings.version())
            labels = self.labels.read()
            n_labels = sessions.join_to(labels, col("label_id"), "semi").count()
            self._record(
                idempotency_key, readings=sum(counts_by_date.values()), labels=n_labels
            )
            self._correct_means(
                flagged.filter("is_erased"), retained, dates, idempotency_key
            )
            self.labels.replace(sessions.join_to(labels, col("label_id"), "anti"))
            self.readings.replace(retained, dates)

        tables = self.readings, self.labels, self.means
        for table in tables:
            table.remove_own_superseded()
        return [folder for table in tables for folder in table.superseded_folders()]

    def _record(self, idempotency_key: IdempotencyKey, **row_counts: int) -> None:
        rows = [
            (idempotency_key.source, table, count)
            for table, count in row_counts.items()
        ]
        schema = "request string, table_name string, n_rows long"
        audit_records = self.erasures.spark.createDataFrame(rows, schema).coalesce(1)
        self.erasures.merge(
            audit_records,
            lambda existing, incoming: existing.unionByName(incoming),
            idempotency_key,
        )

    def _correct_means(
        self,
        erased: DataFrame,
        retained: DataFrame,
        dates: list[date],
        idempotency_key: IdempotencyKey,
    ) -> None:
        """Recompute the affected windows, since NaN or very large values cannot be subtracted out."""
        if self.means.holds(idempotency_key):
            return
        erased, retained = (
            df.filter(all_not_null("sensor_time")).withColumn(
                "startdate", event_period(WINDOW_SECONDS)
            )
            for df in (erased, retained)
        )
        erased_counts = count_readings(erased, WINDOW_KEY, n_more=lit(True)).drop(
            "n_rows"
        )
        affected = KeyedAggregate(erased_counts, WINDOW_KEY)
        existing = join_null_safe(
            self.means.read(dates), affected.rows, WINDOW_KEY, "left"
        )
        totals = existing.select(
            *WINDOW_KEY, (col("n_erased") + col("n_more")).alias("n_erased")
        )
        recomputed = with_metric_date(
            compute_archive_means(affected.join_to(retained, id_range(), "semi"))
        )
        corrected = join_null_safe(recomputed, totals, WINDOW_KEY)
        unaffected = existing.filter(~all_not_null("n_more")).drop("n_more")
        self.means.replace(unaffected.unionByName(corrected), dates, idempotency_key)


def top_devices_by_readings(readings: DataFrame, n: int = 1) -> list[str]:
    """Return the top ``n`` device IDs by reading count, breaking ties by lowest ID."""
    counts = count_readings(
        readings.filter(all_not_null("device_id")), ["device_id"], n_readings=lit(True)
    )
    return [
        row.device_id for row in counts.orderBy(desc("n_readings"), "device_id").take(n)
    ]
