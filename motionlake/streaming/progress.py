"""Log per-micro-batch progress metrics for a streaming query."""

import logging

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

log = logging.getLogger(__name__)


class ProgressLogger:
    """Logs each completed micro-batch of a streaming query once."""

    def __init__(self, query: StreamingQuery):
        self.query = query
        self._last_batch = -1

    def catch_up(self) -> None:
        """Log the micro-batches that have finished since the last call."""
        latest = self.query.lastProgress
        if latest is None or latest.batchId <= self._last_batch:
            return
        is_next_batch = latest.batchId == self._last_batch + 1
        for progress in [latest] if is_next_batch else self.query.recentProgress:
            # Skip idle progress events, which carry the next batch ID but no addBatch duration.
            if (
                progress.batchId > self._last_batch
                and "addBatch" in progress.durationMs
            ):
                _log_progress(progress)
                self._last_batch = progress.batchId
        self._last_batch = max(self._last_batch, latest.batchId - 1)


def _log_progress(progress: StreamingQueryProgress) -> None:
    batch_label = f"stream {progress.id} batch {progress.batchId}"
    n_state_rows = sum(operator.numRowsTotal for operator in progress.stateOperators)
    duration_seconds = progress.durationMs["triggerExecution"] / 1_000
    log.info(
        "%s scanned %d rows in %.1f s and holds %d in its state",
        batch_label,
        progress.numInputRows,
        duration_seconds,
        n_state_rows,
    )
    if any(operator.numRowsDroppedByWatermark for operator in progress.stateOperators):
        log.warning(
            "%s lost readings of expired windows: its source runs back in time",
            batch_label,
        )
