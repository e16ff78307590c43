"""Find the approximate nearest neighbours of each motion window in other sessions.

A k-d tree partitions the profile space into cells of roughly equal size. It is built and traversed
several levels at a time, with separate tasks per node, so no machine holds more than one node's
part of it. Each window first searches its own cell, which bounds the distance to its neighbours.

In nine dimensions that radius intersects more cells as the data grow, and few of them contain
closer neighbours. A sample of windows therefore searches them all, to estimate the fraction of the
radius (``reach``) needed for the target recall. The rest only search cells within that fraction.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    max_by,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from motionlake.common.joins import KeyedAggregate
from motionlake.common.workspace import freeing_scratch, materialize
from motionlake.functions.columns import sum_columns
from motionlake.operators.cells import (
    box_distances,
    knn_excluding_same_owner,
    assign_cells,
)
from motionlake.operators.motion import MOTION_WINDOW_KEY

WINDOWS_PER_CELL = 2_048
SAMPLE_PER_CELL = 16
LEVELS_PER_STEP = 8
SEARCHES_PER_TASK = 16_384
N_PROBES = 2_000
# A neighbour counts towards recall if its distance is within this factor of the true k-th distance.
SLACK_FACTOR = 1.05
TARGET_RECALL = 0.94

NEIGHBOUR_KEY = ("neighbour_session_id", "neighbour_startdate")


@freeing_scratch()
def similar_windows(
    profiles: DataFrame, k: int = 3, recall: float = TARGET_RECALL
) -> DataFrame:
    """Find each window's ``k`` nearest neighbours in other sessions by ``profile`` distance.

    ``recall`` is the approximate fraction of result rows within ``SLACK_FACTOR`` times their
    window's true ``k``-th distance. A recall of 1 makes the search exact.
    """
    # Encode the session and timestamp as integers for NumPy.
    numeric_keys = {
        "owner": xxhash64("session_id"),
        "startdate": unix_micros("startdate"),
    }
    tree = _KDTree(materialize(profiles.withColumns(numeric_keys), "profiles"), k)
    local_results = materialize(tree.search(tree.windows), "nearest-in-cell")
    is_probe = pmod(xxhash64(*MOTION_WINDOW_KEY), lit(tree.size)) < N_PROBES
    probes = local_results.filter(is_probe)
    probe_results = materialize(
        probes.unionByName(tree.search(tree.visits(probes, 1.0))), "probed"
    )
    reach = _estimate_search_radius(probe_results, k, recall) if recall < 1 else 1.0
    non_probes = local_results.filter(~is_probe)
    results = probe_results.unionByName(non_probes).unionByName(
        tree.search(tree.visits(non_probes, reach))
    )
    nearest = (
        _rank_neighbours(results)
        .filter(col("position") <= k)
        .withColumns(
            {name: timestamp_micros(name) for name in ("startdate", NEIGHBOUR_KEY[1])}
        )
        .select(*MOTION_WINDOW_KEY, "position", *NEIGHBOUR_KEY, "distance")
    )
    return materialize(nearest, "similar-windows", lasting=True)


class _KDTree:
    """Distributed k-d tree storing each window's cell and the cell bounding boxes at each step."""

    def __init__(self, windows: DataFrame, k: int):
        self.size, self._k = max(1, windows.count()), k
        depth = max(0, math.ceil(math.log2(self.size / WINDOWS_PER_CELL)))
        depths = [*range(LEVELS_PER_STEP, depth, LEVELS_PER_STEP), depth]
        windows, n_axes = _project_onto_principal_axes(windows, self.size)
        windows = windows.withColumn("cell", lit(0).cast("long"))
        for start_depth, end_depth in zip([0, *depths], depths):
            sampled = windows.sample(
                min(1.0, (SAMPLE_PER_CELL << end_depth) / self.size), seed=0
            )
            sample = sampled.select("cell", "profile").distinct()
            windows = materialize(
                _cogroup_by_cell(
                    windows,
                    sample,
                    partial(_assign_child_cells, end_depth - start_depth),
                ),
                "cells",
            )
        self.windows = windows.withColumns(
            {"home": col("cell"), "radius": lit(math.inf), "closeness": lit(0.0)}
        )
        self._candidates = materialize(
            _drop_excess_duplicates(windows, k), "candidates"
        )
        self._boxes = [
            materialize(
                _boxes(
                    self._candidates, n_axes, depth - end_depth, end_depth - start_depth
                ),
                "boxes",
            )
            for start_depth, end_depth in zip([0, *depths], depths)
        ]

    def visits(self, local_results: DataFrame, reach: float) -> DataFrame:
        """Route queries to other cells with ``closeness`` (distance / radius) at most ``reach``."""
        radius = coalesce(get("neighbours.distance", self._k - 1), "radius")
        queries = local_results.withColumns(
            {"radius": radius, "cell": lit(0).cast("long")}
        )
        queries = queries.drop("neighbours")
        for boxes in self._boxes:
            queries = materialize(
                _cogroup_by_cell(
                    queries, boxes, partial(_route_queries, self._k, reach)
                ),
                "visits",
            )
        return queries.filter(col("cell") != col("home"))

    def search(self, queries: DataFrame) -> DataFrame:
        """Add to each query up to ``k`` ``neighbours`` from its cell, within its ``radius``."""
        neighbour_type = f"struct<{NEIGHBOUR_KEY[0]} string, {NEIGHBOUR_KEY[1]} long, distance double>"
        schema = StructType.fromDDL(
            f"{queries.schema.toDDL()}, neighbours array<{neighbour_type}>"
        )
        return _cogroup_by_cell(
            queries, self._candidates, partial(_search_cell, self._k), schema
        )


def _estimate_search_radius(probe_results: DataFrame, k: int, recall: float) -> float:
    """Estimate the fraction of the search radius needed to achieve ``recall`` on the probes."""
    by_window = Window.partitionBy(*MOTION_WINDOW_KEY)
    kth_distance = F.max(when(col("position") <= k, col("distance"))).over(by_window)
    required_matches = (
        _rank_neighbours(probe_results)
        .withColumn("limit", SLACK_FACTOR * kth_distance)
        .filter(col("distance") <= col("limit"))
        .withColumn("position", F.row_number().over(by_window.orderBy("closeness")))
        .filter(col("position") <= k)
    )
    return (
        required_matches.agg(percentile_approx("closeness", recall)).first()[0] or 0.0
    )


def _rank_neighbours(results: DataFrame) -> DataFrame:
    nearest_first = Window.partitionBy(*MOTION_WINDOW_KEY).orderBy(
        "distance", *NEIGHBOUR_KEY
    )
    pairs = results.select(*MOTION_WINDOW_KEY, "closeness", inline("neighbours"))
    return pairs.withColumn("position", F.row_number().over(nearest_first))


def _project_onto_principal_axes(windows: DataFrame, n: int) -> tuple[DataFrame, int]:
    """Rotate profiles with PCA, which preserves distances and gives much tighter bounding boxes."""
    sampled = windows.sample(min(1.0, N_PROBES / n), seed=0).select("profile")
    sample = _to_matrix(sampled.toArrow()["profile"])
    if not len(sample):
        return windows, 1
    centred = sample - sample.mean(axis=0)
    axes = np.linalg.eigh(centred.T @ centred)[1].T.tolist()
    projected = [
        sum_columns(col("profile")[i] * weight for i, weight in enumerate(axis))
        for axis in axes
    ]
    return windows.withColumn("profile", array(*projected)), len(axes)


def _drop_excess_duplicates(windows: DataFrame, k: int) -> DataFrame:
    """Cap windows with identical profiles, keeping enough that ``k`` lie outside any one session.

    Further duplicates could only tie with those, and would skew a cell that cannot be split.
    """
    for keys, limit in ((["profile", "session_id"], k), (["profile"], 2 * k)):
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*MOTION_WINDOW_KEY)
        )
        windows = (
            windows.withColumn("place", row_number)
            .filter(col("place") <= limit)
            .drop("place")
        )
    return windows


def _boxes(candidates: DataFrame, n_axes: int, height: int, n_levels: int) -> DataFrame:
    """Compute the bounding box, most frequent owner and ancestor of each node at ``height``."""
    corners = {"low": F.min, "high": F.max}

    def corner(name: str, column: str) -> Column:
        return array(
            *[corners[name](col(column)[axis]) for axis in range(n_axes)]
        ).alias(name)

    return (
        candidates.groupBy(shiftright("cell", height).alias("child"), "owner")
        .agg(count("*").alias("n"), *[corner(name, "profile") for name in corners])
        .groupBy("child")
        .agg(
            F.sum("n").alias("n"),
            F.max("n").alias("n_main"),
            max_by("owner", "n").alias("main"),
            *[corner(name, name) for name in corners],
        )
        .withColumn("cell", shiftright("child", n_levels))
    )


def _cogroup_by_cell(
    queries: DataFrame,
    residents: DataFrame,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | None = None,
) -> DataFrame:
    """Cogroup both inputs by cell and apply ``function``, salting cells that have many queries."""
    n_parts = ceil(count("*") / SEARCHES_PER_TASK).alias("n_parts")
    salt_counts = KeyedAggregate(queries.groupBy("cell").agg(n_parts), ["cell"])
    window_hash = xxhash64(*MOTION_WINDOW_KEY)
    salted = salt_counts.join_to(queries, window_hash).withColumn(
        "part", pmod(window_hash, "n_parts")
    )
    all_salts = explode(sequence(lit(0), col("n_parts") - 1))
    replicated = salt_counts.join_to(residents, col("cell")).withColumn(
        "part", all_salts
    )
    # Both sides may derive from the same DataFrame, so re-alias their columns to avoid ambiguity.
    left, right = (
        side.toDF(*side.columns).groupBy("cell", "part")
        for side in (salted, replicated)
    )
    columns = queries.columns
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: function(
            left_table.select(columns), right_table
        ),
        (schema or queries.schema).toNullable(),
    )


def _assign_child_cells(n_levels: int, windows: pa.Table, sample: pa.Table) -> pa.Table:
    child_cells = assign_cells(
        _to_matrix(windows["profile"]), _to_matrix(sample["profile"]), n_levels
    )
    return _with_columns(
        windows, cell=windows["cell"].to_numpy() << n_levels | child_cells
    )


def _route_queries(
    k: int, reach: float, visitors: pa.Table, boxes: pa.Table
) -> pa.Table:
    """Route queries to child cells that are within ``reach`` and contain other sessions' windows.

    A long session can fill entire cells, leaving its windows with no distance bound. They use the
    distance to the farthest corner of a box guaranteed to hold ``k`` windows from other sessions.
    """
    corners = _to_matrix(boxes["low"]), _to_matrix(boxes["high"])
    min_distance, max_distance = box_distances(
        _to_matrix(visitors["profile"]), *corners
    )
    n, n_main, main_owner, child = (
        boxes[name].to_numpy() for name in ("n", "n_main", "main", "child")
    )
    n_eligible = np.where(
        visitors["owner"].to_numpy()[:, None] == main_owner, n - n_main, n_main
    )
    n_eligible = np.maximum(n_eligible, n - n_main)
    bound = (
        np.where(n_eligible >= k, max_distance, np.inf).min(axis=1) * (1 + 1e-9) + 1e-9
    )
    radius = np.minimum(visitors["radius"].to_numpy(), bound)
    row, box = np.nonzero((min_distance < radius[:, None]) & (n_eligible > 0))
    closeness = min_distance[row, box] / radius[row]
    routed = _with_columns(
        visitors.take(row), cell=child[box], radius=radius[row], closeness=closeness
    )
    return routed.filter(closeness <= reach)


def _search_cell(k: int, visitors: pa.Table, residents: pa.Table) -> pa.Table:
    indices, distances = knn_excluding_same_owner(
        *(_to_matrix(visitors["profile"]), visitors["owner"].to_numpy()),
        *(_to_matrix(residents["profile"]), residents["owner"].to_numpy()),
        k,
    )
    in_radius = distances < visitors["radius"].to_numpy()[:, None]
    neighbour_keys = [
        residents[name].take(indices[in_radius]).combine_chunks()
        for name in MOTION_WINDOW_KEY
    ]
    matches = pa.StructArray.from_arrays(
        [*neighbour_keys, distances[in_radius]], [*NEIGHBOUR_KEY, "distance"]
    )
    offsets = np.append(0, in_radius.sum(axis=1).cumsum()).astype(np.int32)
    return visitors.append_column(
        "neighbours", pa.ListArray.from_arrays(offsets, matches)
    )


def _with_columns(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def _to_matrix(profiles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.asarray(pc.list_flatten(profiles))
    return values.reshape(len(profiles), len(values) // max(1, len(profiles)))
