"""Connected components of an undirected graph with integer node ids."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.operators.skew import lookup_join
from demandgrid.sources.storage import OwnFolder, materialize
from demandgrid.sources.tables import write_table

# In-memory size of a row with two node ids.
_EDGE_BYTES = 24


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a task-local edge list and the smallest id in each node's component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("below")]
    return (
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``one``, ``other``) to the smallest id in its ``component``.

    The smallest node of each component is omitted from the result. In each iteration, a node
    picks its smallest neighbour as its parent, reassigns its other edges to that parent and
    points to its grandparent (pointer jumping). This halves path lengths, never increases the
    edge count, and avoids collecting a node's adjacency list in a single task.
    """
    spark = edges.sparkSession
    edges = _orient_edges(edges, F.col("one"), F.col("other"), F.lit(True))
    previous_checkpoint = None
    while True:
        checkpoint = OwnFolder.shared(spark, "links")
        edges = write_table(edges, checkpoint.path, "links")
        if previous_checkpoint:
            previous_checkpoint.discard()
        previous_checkpoint = checkpoint

        edge_count, changed = edges.agg(F.count("*"), F.max("moved")).first()
        if not changed:
            return edges.select("node", F.col("below").alias("component"))
        size_bytes = edge_count * _EDGE_BYTES
        parents = materialize(edges.groupBy("node").agg(F.min("below").alias("parent")))
        edges = lookup_join(edges, parents, ["node"], "left", size_bytes)
        edges = lookup_join(
            edges, parents.toDF("below", "next"), ["below"], "left", size_bytes
        )
        is_parent_edge = F.col("below") == F.col("parent")
        edges = _orient_edges(
            edges,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("next", "below"),
            ~is_parent_edge | F.col("next").isNotNull(),
        )


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str = "component"
) -> DataFrame:
    """Add the component id of ``node_col`` as ``output_col``. Isolated nodes use their own id."""
    joined_df = lookup_join(df, components.toDF(node_col, output_col), [node_col])
    return joined_df.withColumn(output_col, F.coalesce(output_col, node_col))
