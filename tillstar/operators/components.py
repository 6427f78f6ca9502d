"""Connected components of rows that are transitively linked by shared keys.

Rows that share a key are linked to the row with the minimum id rather than pairwise, giving at most
one edge per row and key. The graph is contracted by alternating large-star and small-star steps
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). In practice, the iteration
count is logarithmic in the graph diameter. Edges point from ``node`` to a smaller id, ``lower``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tillstar.operators.joins import lookup
from tillstar.runtime import checkpoint, scratch_folder, materialize_to_parquet


def find_connected_components(nodes: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``group_id``, the minimum id in each row's connected component.

    The first column of ``nodes`` is the unique node id. ``keys`` has that column and ``key``; rows
    with the same key are linked.
    """
    id_column = nodes.columns[0]
    with scratch_folder(nodes.sparkSession, "components") as scratch:
        keys = materialize_to_parquet(
            scratch, keys.selectExpr(f"{id_column} AS node", "key")
        )
        edges = materialize_to_parquet(scratch, _build_edges(keys))
        marked_edges = materialize_to_parquet(scratch, _mark_leaves(edges))
        # Most edges only attach a leaf node and cannot merge components, so the loop skips them.
        core_edges = marked_edges.filter("NOT is_leaf").withColumn("moved", lit(True))
        while not core_edges.filter("moved").isEmpty():
            core_edges = materialize_to_parquet(
                scratch, _small_star(_large_star(core_edges), keys_from=core_edges)
            )
        leaf_edges = _follow_pointers(
            marked_edges.filter("is_leaf"),
            core_edges.selectExpr("node AS lower", "lower lowest"),
        )
        labels = core_edges.select("node", "lower").union(
            leaf_edges.select("node", "lower")
        )
        labelled = nodes.join(labels.toDF(id_column, "group_id"), id_column, "left")
        return checkpoint(
            labelled.withColumn("group_id", coalesce("group_id", id_column))
        )


def _build_edges(keys: DataFrame) -> DataFrame:
    shared_keys = (
        keys.groupBy("key")
        .agg(F.min("node").alias("lower"), F.max("node").alias("highest"))
        .filter("lower < highest")
    )
    joined = lookup(keys, shared_keys, ["key"], spread_by="node", how="inner")
    return joined.filter("lower < node").select("node", "lower").distinct()


def _mark_leaves(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("explode(array(node, lower)) AS node")
    leaf_flags = endpoints.groupBy("node").agg(expr("count(*) = 1 AS is_leaf"))
    return lookup(edges, leaf_flags, ["node"], spread_by="lower")


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _follow_pointers(edges: DataFrame, pointers: DataFrame) -> DataFrame:
    return lookup(edges, pointers, ["lower"], spread_by="node").selectExpr(
        "node", "coalesce(lowest, lower) AS lower", "lowest IS NOT NULL AS moved"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour."""
    return _follow_pointers(
        edges, _lowest_neighbours(edges).withColumnRenamed("node", "lower")
    )


def _small_star(edges: DataFrame, keys_from: DataFrame) -> DataFrame:
    """Link each node and its other lower neighbours to its minimum neighbour."""
    return (
        lookup(
            edges,
            _lowest_neighbours(edges),
            ["node"],
            spread_by="lower",
            keys_from=keys_from,
        )
        .groupBy(
            expr("if(lower = lowest, node, lower) AS node"), expr("lowest AS lower")
        )
        .agg(expr("bool_or(moved OR lower != lowest) AS moved"))
    )
