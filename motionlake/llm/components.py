"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from motionlake.llm.corpus import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, the smallest node connected to it.

    ``edge_list`` has two node columns. In each iteration a node keeps only the edge to its smallest
    neighbour and reattaches the others to that neighbour, followed by pointer jumping. Iterations
    are logarithmic in a component's diameter, and the edge count never grows. Both sides of each
    join are materialized, which lets adaptive query execution split skew from high-degree nodes.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    edges = stage(edges.filter(col("node") != col("parent")), "links")
    while True:
        min_parents = stage(
            edges.groupBy("node").agg(F.min("parent").alias("component")), "parents"
        )
        grandparents = min_parents.toDF("component", "grandparent")
        is_reattached = col("parent") != col("component")
        next_edges = edges.join(min_parents, "node").join(
            grandparents, "component", "left"
        )
        next_edges = next_edges.select(
            when(is_reattached, col("parent")).otherwise(col("node")).alias("node"),
            coalesce("grandparent", "component").alias("parent"),
            (is_reattached | col("grandparent").isNotNull()).alias("has_moved"),
        )
        edges = stage(next_edges, "links")
        if edges.filter("has_moved").isEmpty():
            return min_parents


def relabel(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids."""
    joined = rows.join(components.toDF(column, "new_label"), column, "left")
    return joined.withColumn(column, coalesce("new_label", column)).select(
        *rows.columns
    )
