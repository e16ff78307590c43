"""Convert stored window metrics into chart series for the dashboard."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    dense_rank,
    desc,
    get,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from motionlake.functions.clock import floor_time
from motionlake.functions.columns import finite_or_null, is_finite
from motionlake.operators.metrics import newest_revisions
from motionlake.operators.readings import all_not_null, is_sensor
from motionlake.schemas import CHANNELS, CHART_SERIES, MEANS, PLOTTED_SENSORS

PANEL_ROWS = 10
SERIES_KEY = ("sensor_name", "series")
MIN_CORRELATION_WINDOWS = 3


def latest_rows(
    changelog: DataFrame, sensors: Sequence[str] = PLOTTED_SENSORS, n: int = PANEL_ROWS
) -> DataFrame:
    """Return the latest ``n`` changelog rows per sensor with their ``position``, in one scan.

    Revisions and duplicates each count towards ``n``. Every task keeps only its local top ``n``
    per sensor, so very little data is shuffled.
    """
    latest_first = [desc("enddate"), desc("batch_id"), desc("startdate")]
    rows = changelog.filter(is_sensor(*sensors))
    if len(sensors) == 1:
        # A global top-n uses a heap in each task and avoids a full sort.
        rows = rows.orderBy(*latest_first).limit(n)
    position = row_number().over(
        Window.partitionBy("sensor_name").orderBy(*latest_first)
    )
    return rows.select(position.alias("position"), "*").filter(col("position") <= n)


def latest_windows(
    changelog: DataFrame, sensors: Sequence[str] = PLOTTED_SENSORS, n: int = PANEL_ROWS
) -> DataFrame:
    """Return the latest revision of the ``n`` most recent distinct windows per sensor."""
    latest_first = Window.partitionBy("sensor_name").orderBy(
        desc("enddate"), desc("startdate")
    )
    return (
        newest_revisions(changelog.filter(is_sensor(*sensors)))
        .withColumn("position", row_number().over(latest_first))
        .filter(col("position") <= n)
        .select("sensor_name", "position", "batch_id", "startdate", "enddate", *MEANS)
    )


def to_series(metrics: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each row into one point per chart series, dropping sensors that aren't plotted."""

    def build_sensor_points(sensor: str) -> Column:
        points = [
            struct(lit(series).alias("series"), _stored_mean(series).alias("value"))
            for series in CHART_SERIES[sensor]
        ]
        return when(is_sensor(sensor), array(*points))

    points = inline(coalesce(*map(build_sensor_points, CHART_SERIES)))
    return metrics.select("*", points).select(*SERIES_KEY, *keep, "startdate", "value")


def feed(
    changelog: DataFrame, distinct_windows: bool = False, n: int = PANEL_ROWS
) -> DataFrame:
    """Return the points for one dashboard refresh, from the latest rows or distinct windows."""
    get_latest = latest_windows if distinct_windows else latest_rows
    return to_series(get_latest(changelog, n=n), keep=["position"])


def advance_feed(
    shown: DataFrame, revised: DataFrame, n: int = PANEL_ROWS
) -> DataFrame:
    """Upsert ``revised`` points into ``shown``, keeping the latest ``n`` windows per series."""
    key = [*SERIES_KEY, "startdate"]
    combined = shown.select(*key, "value", lit(1).alias("age")).unionByName(
        revised.select(*key, "value", lit(0).alias("age"))
    )
    latest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc("startdate"))
    return (
        combined.withColumn("position", dense_rank().over(latest_first))
        .filter(col("position") <= n)
        .groupBy(*SERIES_KEY, "position", "startdate")
        .agg(min_by("value", "age").alias("value"))
    )


def get_series_history(
    changelog: DataFrame, sensors: Sequence[str] = PLOTTED_SENSORS
) -> DataFrame:
    """Return the latest revision of every point in every series."""
    return to_series(newest_revisions(changelog.filter(is_sensor(*sensors))))


def get_finite_history(changelog: DataFrame) -> DataFrame:
    """Return the series history filtered to finite, plottable values."""
    return get_series_history(changelog).filter(is_finite("value"))


def profile_revisions(changelog: DataFrame) -> DataFrame:
    """Count revised points per series and measure the absolute change from first to latest value.

    ``mean_shift`` and ``max_shift`` only cover revised points where both values are finite.
    """
    points = to_series(changelog.filter(is_sensor(*PLOTTED_SENSORS)), keep=["batch_id"])
    first, latest = (
        agg_fn(finite_or_null("value"), "batch_id") for agg_fn in (min_by, max_by)
    )
    is_revised = F.min("batch_id") < F.max("batch_id")
    abs_change = when(is_revised, F.abs(latest - first))
    return (
        points.groupBy(*SERIES_KEY, "startdate")
        .agg(is_revised.alias("is_revised"), abs_change.alias("shift"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_points"),
            count_if("is_revised").alias("n_revised"),
            avg("shift").alias("mean_shift"),
            F.max("shift").alias("max_shift"),
        )
    )


def downsample(points: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Keep the first, last, minimum and maximum point per bucket, breaking ties by earliest time.

    With one bucket per pixel column, the rendered line chart is unchanged (M4 aggregation, Jugel
    et al., VLDB 2014).
    """
    time, value = col("startdate"), col("value")
    buckets = points.groupBy(
        *SERIES_KEY, floor_time(time, bucket_seconds).alias("bucket_start")
    )
    buckets = buckets.agg(
        count("*").alias("n_points"),
        array(
            F.min(struct(time, value)),
            F.max(struct(time, value)),
            min_by(struct(time, value), struct(value, time)),
            min_by(struct(time, value), struct(-value, time)),
        ).alias("kept"),
    )
    m4_points = inline(array_distinct("kept"))
    return buckets.select(*SERIES_KEY, m4_points, "bucket_start", "n_points")


def compute_correlations(changelog: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of series over windows where both are finite.

    The series are pivoted into one row per window, so the fixed-size correlation matrix can be
    computed without a self-join.
    """
    labelled_series = sorted(
        (f"{sensor}.{series}", sensor, series)
        for sensor, series_names in CHART_SERIES.items()
        for series in series_names
    )
    values = [
        F.max(when(is_sensor(sensor), finite_or_null(_stored_mean(series))))
        for _, sensor, series in labelled_series
    ]
    windows = (
        newest_revisions(changelog.filter(is_sensor(*PLOTTED_SENSORS)))
        .groupBy("startdate")
        .agg(array(*values).alias("values"))
    )
    rows, columns = zip(*combinations(range(len(labelled_series)), 2))
    cells = inline(arrays_zip(lit(list(rows)), lit(list(columns)))).alias(
        "row", "column"
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    labels = lit([label for label, _, _ in labelled_series])
    return (
        windows.select("values", cells)
        .withColumns({"a": get("values", "row"), "b": get("values", "column")})
        .filter(all_not_null("a", "b"))
        .groupBy("row", "column")
        .agg(
            count("*").alias("n_windows"),
            when(has_variance & (count("*") >= MIN_CORRELATION_WINDOWS), pearson).alias(
                "pearson"
            ),
        )
        .select(
            get(labels, "row").alias("series_a"),
            get(labels, "column").alias("series_b"),
            "n_windows",
            col("pearson").alias("correlation"),
        )
    )


def _stored_mean(series: str) -> Column:
    return col(f"avg_{CHANNELS[series.lower()]}")
