"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Paths shrink geometrically, so the number of iterations is logarithmic in the length of the longest one. Each step is
an aggregation and a join; a node's full adjacency list is never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.frames import explode_records, allow_skew_join_split
from tillstone.sources.scratch import materialize


def edges_from_shared_values(
    df: DataFrame, node_column: str, value_column: str
) -> DataFrame:
    """Connect nodes that share a non-null value by linking each to the minimum node, avoiding all-pairs edges."""
    node_values = df.select(node_column, value_column).dropna()
    node_bounds = node_values.groupBy(value_column).agg(
        F.min(node_column).alias("_least"), F.max(node_column).alias("_greatest")
    )
    shared_values = node_bounds.filter(F.col("_least") < F.col("_greatest"))
    return node_values.join(allow_skew_join_split(shared_values), value_column).select(
        node_column, "_least"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its minimum node id) from a two-column edge list. Root nodes are omitted."""
    endpoints = edges.toDF("one", "another").filter(F.col("one") != F.col("another"))
    parent_edges = endpoints.select(
        F.greatest("one", "another").alias("node"),
        F.least("one", "another").alias("parent"),
    )
    parent_edges = materialize(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(
            _small_star(_large_star(parent_edges)), superseding=parent_edges
        )
    return parent_edges.withColumnRenamed("parent", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return allow_skew_join_split(
        edges.groupBy("node").agg(F.min("parent").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return (
        edges.join(grandparents, "parent", "left")
        .select("node", F.coalesce("least", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent, and attach its other parents to that minimum."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    updated_edges = edges.join(_get_min_parents(edges), "node").select(
        child.alias("node"), F.col("least").alias("parent")
    )
    return updated_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select(
        explode_records(
            [
                {"id": F.col("node"), "is_child": True},
                {"id": F.col("parent"), "is_child": False},
            ]
        )
    )
    node_status = endpoints.groupBy("id").agg(
        (F.bool_or("is_child") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
