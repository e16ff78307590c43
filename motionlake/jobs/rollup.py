"""Incrementally maintain minute, hour and day statistics for every channel.

The table stores counts, sums, minimums and maximums rather than means, so a load is merged into the
affected periods without rereading earlier readings. An *increment* is the part of one load that
shares an arrival date, which may be null. Each load first publishes, alongside the table:

* ``totals``, the partial aggregates of each of its increments;
* ``ids``, a bitmap of the reading ids that it processed;
* ``files``, the input files that it read, if it came from files.

Later loads can therefore add data for any date; only already processed readings are skipped.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    struct,
    substring_index,
)

from motionlake.common.files import Location, escape_glob_path, publishing
from motionlake.common.frames import to_long_form
from motionlake.common.joins import KeyedAggregate
from motionlake.common.workspace import freeing_scratch, materialize
from motionlake.functions.clock import SECONDS_PER, event_period, floor_time, utc_date
from motionlake.functions.columns import finite_or_null
from motionlake.operators.readings import (
    each_reading_once,
    all_not_null,
    id_bit,
    id_word,
)
from motionlake.schemas import CHANNELS, TABLE_SCHEMAS
from motionlake.sources.versioned_table import IdempotencyKey, VersionedTable

log = logging.getLogger(__name__)

GRAINS = ("minute", "hour", "day")
PERIOD_KEY = ("grain", "period_start", "sensor_name", "channel")
PERIOD_DATE = "period_date"
# The statistics stored per period, and the function that merges partial aggregates of each.
AGGREGATIONS = {
    "n_values": F.sum,
    "total": F.sum,
    "min_value": F.min,
    "max_value": F.max,
}
_FILES_SCHEMA = "path string, modificationTime timestamp, length long"


@freeing_scratch()
def load_new_files(spark: SparkSession, source: str, path: str) -> VersionedTable:
    """Merge readings from Parquet files at ``source``, opening only new or modified files."""
    files = (
        spark.read.format("binaryFile")
        .load(source, recursiveFileLookup=True)
        .drop("content")
    )
    if _load_numbers(spark, path):
        loaded = spark.read.schema(_FILES_SCHEMA).parquet(f"{path}/loads/*/files")
        files = files.join(loaded, loaded.columns, "anti")
    files = materialize(files, "new-files")
    new_paths = [escape_glob_path(row.path) for row in files.toLocalIterator()]
    log.info("%s has %d new files", source, len(new_paths))
    if new_paths:
        readings = spark.read.schema(TABLE_SCHEMAS["sensor_readings"]).parquet(
            *new_paths
        )
        _publish_load(readings, path, files)
    return _merge_pending_loads(spark, path)


@freeing_scratch()
def load_by_arrival_date(readings: DataFrame, path: str) -> VersionedTable:
    """Merge unprocessed readings into the rollup, regardless of their dates."""
    _publish_load(readings, path)
    return _merge_pending_loads(readings.sparkSession, path)


def applied_increments(spark: SparkSession, path: str) -> DataFrame:
    """Return the number of values added per ``load`` and ``arrival_date`` (null if unparseable)."""
    totals = spark.read.parquet(f"{path}/loads/*/totals").filter(
        col("grain") == GRAINS[-1]
    )
    return totals.groupBy("load", "arrival_date").agg(
        F.sum("n_values").alias("n_values")
    )


def period_means(stored: DataFrame) -> DataFrame:
    """Return the rollup rows with means in place of the stored sums."""
    mean = (col("total") / col("n_values")).alias("mean_value")
    return stored.select(*PERIOD_KEY, "n_values", mean, "min_value", "max_value")


def _load_numbers(spark: SparkSession, path: str) -> range:
    return range(len(Location(spark, f"{path}/loads").names("load-")))


def _publish_load(
    readings: DataFrame, path: str, files: DataFrame | None = None
) -> None:
    spark = readings.sparkSession
    load_number = len(_load_numbers(spark, path))
    new_readings = _filter_unprocessed(readings, path) if load_number else readings
    id_bitmap = new_readings.groupBy(id_word().alias("word")).agg(
        bit_or(id_bit()).alias("bits")
    )
    with publishing(spark, f"{path}/loads", f"load-{load_number}") as load_dir:
        _period_totals(new_readings).withColumn("load", lit(load_number)).write.parquet(
            f"{load_dir}/totals"
        )
        id_bitmap.write.parquet(f"{load_dir}/ids")
        if files is None:
            (load_dir / "files").make_folder()
        else:
            files.write.parquet(f"{load_dir}/files")


def _filter_unprocessed(readings: DataFrame, path: str) -> DataFrame:
    """Drop processed readings. Ids are sequential, so a range filter prunes most stored ids."""
    min_word, max_word = readings.agg(F.min(id_word()), F.max(id_word())).first()
    stored = readings.sparkSession.read.parquet(f"{path}/loads/*/ids")
    in_range = stored.filter(col("word").between(min_word, max_word)).groupBy("word")
    processed_ids = KeyedAggregate(in_range.agg(bit_or("bits").alias("bits")), ["word"])
    joined = processed_ids.join_to(
        readings.withColumn("word", id_word()), col("reading_id"), "left"
    )
    return joined.filter(coalesce(id_bit().bitwiseAND(col("bits")), lit(0)) == 0)


def _merge_pending_loads(spark: SparkSession, path: str) -> VersionedTable:
    """Merge published loads that are not yet applied: the latest, and any left by failed jobs."""

    def merge_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        totals = [agg_func(name).alias(name) for name, agg_func in AGGREGATIONS.items()]
        return (
            stored.unionByName(incoming).groupBy(*PERIOD_KEY, PERIOD_DATE).agg(*totals)
        )

    table = VersionedTable(spark, path, PERIOD_DATE)
    if pending := _load_numbers(spark, path)[table.applied().get("load", -1) + 1 :]:
        totals = spark.read.parquet(
            *[f"{path}/loads/load-{number}/totals" for number in pending]
        )
        table.merge(
            totals.drop("load", "arrival_date"),
            merge_totals,
            IdempotencyKey("load", pending[-1]),
        )
    return table


def _period_totals(readings: DataFrame) -> DataFrame:
    """Aggregate finite values by arrival date and minute, emitting each result once per grain."""

    def aggregate_channel(column: str) -> Column:
        value = finite_or_null(column)
        totals = [count(value), F.sum(value), F.min(value), F.max(value)]
        return struct(
            *[total.alias(name) for total, name in zip(totals, AGGREGATIONS)]
        ).alias(column)

    keys = ("arrival_date", "minute", "sensor_name")
    arrival_date = substring_index("recording_timestamp", "T", 1).try_cast("date")
    starts = array(*[floor_time("minute", SECONDS_PER[grain]) for grain in GRAINS])
    periods = explode(map_from_arrays(lit(list(GRAINS)), starts))
    return (
        readings.filter(all_not_null("sensor_time"))
        .withColumns(
            {
                "arrival_date": arrival_date,
                "minute": event_period(SECONDS_PER["minute"]),
            }
        )
        .transform(each_reading_once, *keys, *CHANNELS.values())
        .groupBy(*keys)
        .agg(*map(aggregate_channel, CHANNELS.values()))
        .transform(to_long_form, keys, "channel", CHANNELS)
        .filter(col("value.n_values") > 0)
        .select("*", periods.alias("grain", "period_start"))
        .select(
            "arrival_date",
            *PERIOD_KEY,
            "value.*",
            utc_date("minute").alias(PERIOD_DATE),
        )
    )
