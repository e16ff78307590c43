"""Join impacts to gyroscope readings within a time tolerance.

Either side can arrive arbitrarily late, so a stream-stream join would keep every gyroscope reading
in the state store indefinitely. Instead, both sides are stored as Parquet next to the checkpoint,
partitioned by hour. The join keys are the session and a half-second time bucket (``cell``), which
distributes long sessions across tasks. Each micro-batch joins only the buckets around new impacts
and those with a new rotation near an earlier impact. If there are none, no stored rotations are
read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from motionlake.common.files import Location
from motionlake.common.frames import cached, rebalance_by
from motionlake.common.joins import KeyedAggregate
from motionlake.common.workspace import materialize
from motionlake.functions.clock import MILLISECOND, SECOND, SECONDS_PER
from motionlake.functions.columns import floor_div, is_finite
from motionlake.operators.readings import (
    all_not_null,
    id_range,
    is_impact,
    is_sensor,
    magnitude,
)
from motionlake.schemas import AXES, GYROSCOPE
from motionlake.sources.batch_log import BatchLog
from motionlake.streaming.runner import start_foreach_batch

# Maximum time difference, in either direction, between an impact and a matching gyroscope reading.
JOIN_TOLERANCE = 500 * MILLISECOND
BUCKETS_PER_HOUR = SECONDS_PER["hour"] * SECOND // JOIN_TOLERANCE
_JOIN_KEYS = ["session_id", "cell"]


def start_impact_rotations(
    readings: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each matching pair of impact and gyroscope reading as soon as both have arrived."""
    pair_log = BatchLog(readings.sparkSession, path)
    state_dir = Location(readings.sparkSession, f"{checkpoint}/seen")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        ) as new_events:
            pair_log.append(_find_new_pairs(new_events, state_dir, batch_id), batch_id)
            # A retry appends the events again, which is safe because reads deduplicate them by ID.
            partitioned_events = rebalance_by(
                new_events.withColumn("hour", _hour_partition()), "hour"
            )
            partitioned_events.write.parquet(
                state_dir.uri, mode="append", partitionBy=["side", "hour"]
            )

    is_rotation = is_sensor(GYROSCOPE) & is_finite(*AXES)
    events = readings.filter(
        all_not_null("session_id", "sensor_time") & (is_impact() | is_rotation)
    ).select(
        "reading_id",
        "session_id",
        "sensor_time",
        floor_div("sensor_time", JOIN_TOLERANCE).alias("cell"),
        magnitude().alias("magnitude"),
        when(is_impact(), "impact").otherwise("rotation").alias("side"),
    )
    return start_foreach_batch(
        events, write_batch, [pair_log], f"{checkpoint}/stream", every
    )


def _find_new_pairs(
    new_events: DataFrame, state_dir: Location, batch_id: int
) -> DataFrame:
    """Return the pairs whose later-arriving event was first seen in this micro-batch."""
    impacts = _load_candidate_events(
        "impact", _explode_adjacent_buckets(new_events), new_events, state_dir
    )
    impacts = _explode_adjacent_buckets(
        materialize(_deduplicate_events(impacts), "impacts")
    )
    impact_buckets = KeyedAggregate(impacts.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS)
    new_rotations = impact_buckets.join_to(
        new_events.filter("side = 'rotation'"), id_range(), "semi"
    )
    new_impacts = impacts.filter(col("batch_id") == batch_id)
    affected_buckets = new_impacts.select(*_JOIN_KEYS).union(
        new_rotations.select(*_JOIN_KEYS)
    )
    affected_buckets = KeyedAggregate(affected_buckets.distinct(), _JOIN_KEYS)

    rotations = _load_candidate_events(
        "rotation", affected_buckets.rows, new_events, state_dir
    )
    rotations = _deduplicate_events(
        affected_buckets.join_to(rotations, id_range(), "semi")
    )
    offset_ns = col("rotation.sensor_time") - col("impact.sensor_time")
    return (
        rotations.alias("rotation")
        .join(impacts.alias("impact"), _JOIN_KEYS)
        .filter(F.abs(offset_ns) <= JOIN_TOLERANCE)
        .filter(greatest("impact.batch_id", "rotation.batch_id") == batch_id)
        .select(
            col("impact.reading_id").alias("impact_id"),
            col("rotation.reading_id").alias("rotation_id"),
            "session_id",
            offset_ns.alias("offset_ns"),
            col("impact.magnitude").alias("impact_magnitude"),
            col("rotation.magnitude").alias("rotation_magnitude"),
        )
    )


def _load_candidate_events(
    side: str, buckets: DataFrame, new_events: DataFrame, state_dir: Location
) -> DataFrame:
    """Union one side's new events with stored ones pruned to the hours and range of ``buckets``."""
    events = new_events.filter(col("side") == side).drop("side")
    side_dir = state_dir / f"side={side}"
    if not side_dir.exists():
        return events
    bucket_ranges = (
        buckets.groupBy(_hour_partition()).agg(F.min("cell"), F.max("cell")).collect()
    )
    hour_dirs = [side_dir / f"hour={hour}" for hour, _, _ in bucket_ranges]
    if not (paths := [hour_dir.uri for hour_dir in hour_dirs if hour_dir.exists()]):
        return events
    stored = new_events.sparkSession.read.schema(events.schema).parquet(*paths)
    _, min_buckets, max_buckets = zip(*bucket_ranges)
    return events.unionByName(
        stored.filter(col("cell").between(min(min_buckets), max(max_buckets)))
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest ``batch_id`` for each."""
    grouped = events.groupBy(
        "reading_id", "session_id", "sensor_time", "magnitude", "cell"
    )
    return grouped.agg(F.min("batch_id").alias("batch_id"))


def _explode_adjacent_buckets(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "cell", explode(sequence(col("cell") - 1, col("cell") + 1))
    )


def _hour_partition() -> Column:
    return floor_div("cell", BUCKETS_PER_HOUR)
