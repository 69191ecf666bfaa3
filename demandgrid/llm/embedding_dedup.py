"""Near-duplicate vector detection using a forest of random-projection spill trees.

Each node splits its vectors with its own random hyperplane, and vectors close to the plane spill
into both children. Hyperplanes are derived from the seed and the node ID, so trees are never stored
or broadcast: a task routes its vectors through many levels at once, and only oversized nodes are
split further. Vectors in the same leaf are compared by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.hashing import mix64
from demandgrid.llm.components import (
    connected_components,
    local_components,
    with_component,
)
from demandgrid.llm.frames import checkpoint_and_cleanup
from demandgrid.llm.tiles import intersection_sizes, split_tile, with_tiles
from demandgrid.operators.skew import lookup_join
from demandgrid.session import distribute_library
from demandgrid.settings import SEED
from demandgrid.sources.storage import materialize
from demandgrid.sources.tables import stage

# Number of random projection directions from which each node selects its hyperplane.
_NUM_PROJECTIONS = 2048

# Number of vector components that a task projects per batch.
_VALUES_PER_BATCH = 1 << 18

# A node that is still oversized after this many descents becomes a leaf and is compared in tiles.
_MAX_DESCENTS = 4

# Tolerance that prevents rounding errors from adding a vector to a clique.
_EPSILON = 1e-9

_ANGLE_STEPS = 256


@dataclass(frozen=True)
class SpillForestConfig:
    """Tuning parameters for the spill forest search.

    ``spill`` is the half-width of the band routed to both children, in standard deviations of a
    projection. At 0.1, one split separates a pair with cosine similarity 0.93 with probability
    5.6%, so twelve trees find 99.8% of such pairs among ten million uniformly distributed vectors,
    with higher recall for closer pairs. Deeper trees and lower thresholds separate more pairs, and
    vectors that share a direction split unevenly and so end up deeper. ``trees`` is a minimum: each
    label gets enough trees for the expected recall of pairs exactly at the threshold to reach
    ``recall``, at the observed depths of its deepest vector. A node is oversized once it exceeds
    twice ``leaf_size``.

    Each pass shuffles about ``copies_per_pass`` copies of the vectors. Higher values use more disk
    and fewer passes without changing the result.
    """

    trees: int = 12
    leaf_size: int = 512
    spill: float = 0.1
    seed: int = SEED
    copies_per_pass: float = 2.0
    recall: float = 0.99

    def __post_init__(self):
        if not 0 <= self.recall < 1:
            raise ValueError("recall must be at least 0 and below 1")

    def levels(self, num_vectors: Column) -> Column:
        """Return the expected number of splits that reduce ``num_vectors`` to the leaf size."""
        reduction_factor = 2 / (1 + math.erf(self.spill / math.sqrt(2)))
        return F.greatest(
            F.ceil(F.log(reduction_factor, num_vectors / self.leaf_size)), F.lit(0)
        )

    def parting_chance(self, cosine: float) -> float:
        """Return the probability that a split puts two vectors on opposite sides of the spill band.

        Integrates the random direction in polar coordinates over the plane spanned by the vectors.
        """
        half_angle = math.acos(cosine) / 2
        angles = (np.arange(_ANGLE_STEPS) + 0.5) * half_angle / _ANGLE_STEPS
        tail_probs = np.exp(
            -(self.spill**2) / np.maximum(2 * np.sin(angles) ** 2, _EPSILON)
        )
        return float(2 * half_angle / math.pi * tail_probs.mean())

    def trees_for(self, num_vectors: Column, threshold: float) -> Column:
        """Return the initial tree count for a label of size ``num_vectors``, assuming even splits."""
        return self.trees_at(
            F.pow(1 - self.parting_chance(threshold), self.levels(num_vectors))
        )

    def trees_at(self, collision_prob: Column) -> Column:
        """Return the required tree count, given the per-tree probability of a pair sharing a leaf."""
        required_trees = F.ceil(math.log1p(-self.recall) / F.log1p(-collision_prob))
        return F.greatest(required_trees, F.lit(self.trees)).cast("int")


def _unit_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = pc.list_flatten(batch["vector"]).to_numpy().reshape(len(batch), -1)
    return vectors / batch["norm"].to_numpy()[:, None]


def _route_batch(
    forest: SpillForestConfig, batch: pa.RecordBatch, directions: np.ndarray
) -> pa.RecordBatch:
    unit_vectors = _unit_vectors(batch)
    levels = batch["levels"].to_numpy()
    row_idx = pc.list_parent_indices(batch["nodes"]).to_numpy()
    node_ids = batch["nodes"].flatten().to_numpy().view(np.uint64)
    for level in range(levels.max()):
        projections = np.einsum(
            "ij,ij->i", unit_vectors[row_idx], directions[node_ids % _NUM_PROJECTIONS]
        )
        active = levels[row_idx] > level
        masks = [
            ~active,
            active & (projections <= forest.spill),
            active & (projections >= -forest.spill),
        ]
        row_idx = np.concatenate([row_idx[mask] for mask in masks])
        node_ids = np.concatenate(
            [node_ids[masks[0]], mix64(node_ids[masks[1]]), mix64(~node_ids[masks[2]])]
        )
    point_ids = batch["point"].take(row_idx)
    depths = (batch["depth"].to_numpy() + levels)[row_idx]
    return pa.record_batch(
        {"point": point_ids, "node": node_ids.view(np.int64), "depth": depths}
    )


def _route_points(
    forest: SpillForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each point ``levels`` levels down from its ``nodes`` and yield every node it ends in."""
    for batch in batches:
        dims = batch["vector"].value_lengths()
        for dim in dims.unique().to_pylist():
            directions = np.random.default_rng(forest.seed).standard_normal(
                (_NUM_PROJECTIONS, dim)
            )
            dim_batch = batch.filter(pc.equal(dims, dim))
            num_trees = max(
                pc.max(dim_batch["nodes"].value_lengths()).as_py(), forest.trees
            )
            chunk_size = max(_VALUES_PER_BATCH // (dim * num_trees), 1)
            for start in range(0, len(dim_batch), chunk_size):
                yield _route_batch(
                    forest, dim_batch.slice(start, chunk_size), directions
                )


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _compute_centroids(members_df: DataFrame) -> DataFrame:
    """Average each node's unit vectors. The centroid's squared norm is their mean cosine similarity."""
    return (
        members_df.select("node", "norm", F.posexplode("vector").alias("axis", "value"))
        .groupBy("node", "axis")
        .agg(F.avg(F.col("value") / F.col("norm")).alias("mean"))
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "centre"
            )
        )
    )


def _grow_trees(
    points_df: DataFrame,
    labels_df: DataFrame,
    forest: SpillForestConfig,
    threshold: float,
) -> DataFrame:
    """Return one row per ``point`` and new leaf ``node``, with its total ``depth`` across descents.

    For each label in ``labels_df``, builds the missing trees, from ``grown`` up to ``trees``.

    An oversized node of near-duplicates is not split, since splitting would not separate them. Its
    points within half the threshold angle of the centroid form a clique, and their ``core`` is set
    to the node's size and ID.
    """
    repeated_roots = F.array_repeat("root", F.col("trees"))
    roots = F.transform(
        repeated_roots, lambda root, tree_idx: F.xxhash64(root, tree_idx)
    )
    roots = F.slice(roots, F.col("grown") + 1, F.col("trees") - F.col("grown"))
    # A label that needs no split uses one root, since all its trees would be the same single leaf.
    roots = F.when(F.col("count") > forest.leaf_size, roots).otherwise(F.array("root"))
    frontier_df = lookup_join(points_df, labels_df, ["root"], "inner")
    frontier_df = frontier_df.withColumns({"nodes": roots, "depth": F.lit(0)})
    min_core_cosine = math.sqrt((1 + threshold) / 2) + _EPSILON
    null_core = F.lit(None).cast("struct<count: long, node: long>")
    leaf_dfs = []
    for remaining_descents in reversed(range(_MAX_DESCENTS)):
        levels = forest.levels(F.col("count")).alias("levels")
        frontier_df = frontier_df.select(
            "point", "vector", "norm", "nodes", "depth", levels
        )
        routed_df = frontier_df.mapInArrow(
            partial(_route_points, forest), "point long, node long, depth long"
        )
        routed_df = stage(routed_df, "at")
        node_counts_df = routed_df.groupBy("node").count()
        oversized_df = materialize(
            node_counts_df.filter(F.col("count") > 2 * forest.leaf_size)
        )
        leaf_dfs.append(
            lookup_join(routed_df, oversized_df, ["node"], "left_anti").withColumn(
                "core", null_core
            )
        )
        if not oversized_df.count():
            break

        members_df = lookup_join(routed_df, oversized_df, ["node"], "inner").join(
            points_df, "point"
        )
        centroids_df = materialize(
            _compute_centroids(members_df).withColumn(
                "likeness", _dot("centre", "centre")
            )
        )
        members_df = lookup_join(members_df, centroids_df, ["node"], "inner")
        is_leaf = (F.col("likeness") >= threshold) | F.lit(not remaining_descents)
        is_core = _dot("vector", "centre") / F.col("norm") > min_core_cosine * F.sqrt(
            "likeness"
        )
        core = F.when(is_core, F.struct("count", "node")).alias("core")
        leaf_dfs.append(
            members_df.filter(is_leaf).select("point", "node", "depth", core)
        )
        if not centroids_df.filter(~is_leaf).count():
            break
        frontier_df = members_df.filter(~is_leaf).withColumn("nodes", F.array("node"))
    return reduce(DataFrame.unionByName, leaf_dfs)


def _assign_leaves(
    points_df: DataFrame, forest: SpillForestConfig, threshold: float
) -> DataFrame:
    """Assign each point its ``leaves`` and ``clique``, adding trees until every label has enough.

    A point's probability of sharing a leaf with a neighbour is the harmonic mean over its leaves,
    so a few shallow leaves cannot offset many deep ones. A label's tree count is the maximum that
    any of its points requires. A small forest overestimates this, so the count at most doubles
    before depths are measured again. The loop terminates because the descent limit bounds the
    depth, and therefore the required tree count.
    """
    initial_cols = {
        "grown": F.lit(0),
        "trees": forest.trees_for(F.col("count"), threshold),
    }
    labels_df = materialize(points_df.groupBy("root").count().withColumns(initial_cols))
    collision_prob = 1 / F.avg(
        F.pow(1 - forest.parting_chance(threshold), -F.col("depth"))
    )
    leaf_dfs = []
    while True:
        leaf_dfs.append(_grow_trees(points_df, labels_df, forest, threshold))
        assignments_df = checkpoint_and_cleanup(
            reduce(DataFrame.unionByName, leaf_dfs)
            .groupBy("point")
            .agg(
                F.collect_set("node").alias("leaves"),
                F.max("core")["node"].alias("clique"),
                forest.trees_at(collision_prob).alias("needed"),
            )
        )
        required_trees_df = (
            assignments_df.filter(F.col("needed") > forest.trees)
            .join(points_df, "point")
            .groupBy("root")
            .agg(F.max("needed").alias("needed"))
        )
        labels_df = materialize(
            labels_df.join(required_trees_df, "root")
            .filter(F.col("needed") > F.col("trees"))
            .withColumns(
                {
                    "grown": F.col("trees"),
                    "trees": F.least("needed", 2 * F.col("trees")),
                }
            )
            .drop("needed")
        )
        if not labels_df.count():
            return assignments_df.drop("needed")


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return each point's count of new edges in a tile and the minimum point ID they connect it to.

    An edge is new only in the first leaf its endpoints share, and only if they are not in the same
    clique. Every edge is therefore counted once, without emitting any pairs from the task.
    """
    src, dst = np.empty((2, 0), np.int64)
    left, right, pair_mask = split_tile(tile)
    if pair_mask.size:
        cliques = [
            side["clique"].fill_null(side["point"]).to_numpy() for side in (left, right)
        ]
        pair_mask &= _unit_vectors(left) @ _unit_vectors(right).T >= threshold
        rows = np.flatnonzero(pair_mask.any(axis=1))
        columns = np.flatnonzero(pair_mask.any(axis=0))
        pair_mask = pair_mask[np.ix_(rows, columns)] & (
            cliques[0][rows, None] != cliques[1][columns]
        )
        pair_mask &= (
            intersection_sizes(
                left["earlier"].take(rows), right["earlier"].take(columns)
            )
            == 0
        )
        row_idx, col_idx = np.nonzero(pair_mask)
        src = left["point"].to_numpy()[rows[row_idx]]
        dst = right["point"].to_numpy()[columns[col_idx]]
    point_ids, component_ids = local_components(src, dst)
    degrees = np.unique(np.concatenate([src, dst]), return_counts=True)[1]
    return pa.table({"point": point_ids, "links": degrees, "least": component_ids})


def _find_tile_edges(
    points_df: DataFrame,
    assignments_df: DataFrame,
    forest: SpillForestConfig,
    threshold: float,
) -> DataFrame:
    """Compare the points in each leaf, processing the tiles in passes to limit shuffle disk usage.

    Each vector is replicated to dozens of tiles. A pass shuffles only a fraction of these copies
    and frees them once its edges are checkpointed, so losing an executor also costs at most one pass.
    """
    members_df = assignments_df.select(
        "point", "clique", F.explode("leaves").alias("node")
    )
    point_tiles_df = checkpoint_and_cleanup(
        with_tiles(
            members_df, "node", "point", "clique", F.lit(1), 2 * forest.leaf_size
        )
        .groupBy("point")
        .agg(
            F.max("clique").alias("clique"),
            F.collect_list(F.struct("node", "block", "tiles")).alias("visits"),
        )
        .join(points_df, "point")
    )
    replication_factor = (
        point_tiles_df.agg(F.avg(F.size(F.flatten("visits.tiles")))).first()[0] or 1
    )
    num_passes = math.ceil(replication_factor / forest.copies_per_pass)
    replicated_df = point_tiles_df.select("*", F.inline("visits")).withColumn(
        "tile", F.explode("tiles")
    )
    earlier_leaves = F.filter("visits.node", lambda leaf: leaf < F.col("node")).alias(
        "earlier"
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(threshold, tile)

    def run_pass(pass_idx: int) -> DataFrame:
        return checkpoint_and_cleanup(
            replicated_df.filter(
                F.pmod(F.xxhash64("node", "tile"), F.lit(num_passes)) == pass_idx
            )
            .select(
                "root",
                "node",
                "tile",
                "block",
                "point",
                "vector",
                "norm",
                "clique",
                earlier_leaves,
            )
            .groupBy("root", "node", "tile")
            .applyInArrow(compare, "point long, links long, least long")
        )

    return reduce(DataFrame.unionByName, map(run_pass, range(num_passes)))


def _find_edges(
    points_df: DataFrame, forest: SpillForestConfig, threshold: float
) -> DataFrame:
    """Return partial edge counts (``links``) and local component IDs (``least``) per ``point``."""
    assignments_df = _assign_leaves(points_df, forest, threshold)
    tile_edges_df = _find_tile_edges(points_df, assignments_df, forest, threshold)
    clique_points_df = assignments_df.filter(F.col("clique").isNotNull()).select(
        "point", "clique"
    )
    cliques_df = clique_points_df.groupBy("clique").agg(
        (F.count("*") - 1).alias("links"), F.min("point").alias("least")
    )
    clique_points_df = lookup_join(
        clique_points_df, materialize(cliques_df), ["clique"], "inner"
    ).drop("clique")
    return checkpoint_and_cleanup(tile_edges_df.unionByName(clique_points_df))


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    forest: SpillForestConfig = SpillForestConfig(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Cluster the vectors of each label, linking pairs with cosine similarity >= ``threshold``.

    Returns one row per input row with its ``vec_id``, its edge count (``n_links``), the minimum ID
    in its connected component (``component_id``), and whether it has that ID (``kept``). Every edge
    is verified in double precision; ``forest`` controls recall. If ``label`` is None, all vectors
    are compared.

    A row has no edges if its label or vector is null, or if the vector is empty, zero or has a null
    or non-finite component. Vectors of different dimensions are not compared. Duplicate rows are
    treated as separate vectors linked to each other. A null ID is never kept, and is the component
    ID only if the component has no other ID. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    distribute_library(df.sparkSession)
    label = F.col(label) if label else F.lit(0)
    points_df = df.select(
        F.monotonically_increasing_id().alias("point"),
        F.col(vec_id).alias("vec_id"),
        F.when(label.isNotNull(), F.xxhash64(label, F.size(vector))).alias("root"),
        F.col(vector).alias("vector"),
        F.aggregate(vector, F.lit(0.0), lambda norm, value: F.hypot(norm, value)).alias(
            "norm"
        ),
    )
    points_df = stage(points_df, "vectors")
    is_valid = (
        F.col("root").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )
    edges_df = _find_edges(points_df.filter(is_valid).drop("vec_id"), forest, threshold)

    components_df = connected_components(
        edges_df.select("point", "least").toDF("one", "other")
    )
    degrees_df = edges_df.groupBy("point").agg(F.sum("links").alias("n_links"))
    vertices_df = points_df.select("point", "vec_id").join(degrees_df, "point", "left")
    clustered_df = materialize(with_component(vertices_df, components_df, "point"))
    matched_df = clustered_df.filter(F.col("n_links") > 0)
    canonical_ids_df = materialize(
        matched_df.groupBy("component").agg(F.min("vec_id").alias("name"))
    )
    component_id = F.coalesce("name", "vec_id")
    return lookup_join(clustered_df, canonical_ids_df, ["component"]).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )
