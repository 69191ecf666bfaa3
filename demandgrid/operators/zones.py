"""Zones: the connected components of adjacent high-demand cells.

Label propagation would need one shuffle per hop across the widest component. Instead, the grid
is partitioned into nested tiles. Components are found within small tiles, then merged across
tile boundaries within progressively larger ones, so every zone is complete after three levels.
The grid bounds the edges per tile (at most 1.6 million at the last level), regardless of the data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.geohash import AXIS_BITS
from demandgrid.functions.values import round_for_comparison
from demandgrid.operators import grid
from demandgrid.operators.skew import lookup_join, estimate_table_bytes
from demandgrid.session import distribute_library
from demandgrid.settings import HIGH_DEMAND_THRESHOLD
from demandgrid.sources.storage import materialize

# At each level, a tile is 2**bits cells wide. The last level covers the whole grid.
_TILE_BITS = (8, 12, AXIS_BITS)

# Adjacency is symmetric, so half of the neighbour offsets cover every edge.
_FORWARD_OFFSETS = [(1, -1), (1, 0), (1, 1), (0, 1)]


def _merge_connected_labels(links: pa.Table) -> pa.Table:
    """Map each label in a tile's edge list to the smallest label in its connected component."""
    endpoints = np.stack([links["one"].to_numpy(), links["other"].to_numpy()])
    labels, endpoints = np.unique(endpoints, return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(labels))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"label": labels, "joined": labels[root]})


def _tile_id(x: str, y: str, bits: int) -> Column:
    return F.shiftleft(F.shiftright(x, bits), AXIS_BITS) + F.shiftright(y, bits)


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, mapping_bytes: int
) -> DataFrame:
    # One component can contain a large share of all cells and edges, so this join must handle skew.
    joined = lookup_join(
        df,
        mapping.withColumnRenamed("label", column),
        [column],
        table_bytes=mapping_bytes,
    )
    return joined.withColumn(column, F.coalesce("joined", column)).drop("joined")


def label_connected_components(cells: DataFrame) -> DataFrame:
    """Add ``zone``, the smallest ``code`` in each component, to cells with a grid position."""
    distribute_library(cells.sparkSession)
    targets = cells.select(
        *[F.col(name).alias(f"to_{name}") for name in ("x", "y", "code")]
    )
    edges = (
        grid.explode_neighbours(cells.select("x", "y", "code"), _FORWARD_OFFSETS)
        .join(targets, ["to_x", "to_y"])
        .withColumnsRenamed({"code": "one", "to_code": "other"})
    )
    labelled = cells.withColumn("zone", F.col("code"))
    for bits in _TILE_BITS:
        tile = _tile_id("x", "y", bits)
        within_tile = tile == _tile_id("to_x", "to_y", bits)
        mapping = materialize(
            edges.filter(within_tile)
            .select(tile.alias("tile"), "one", "other")
            .groupBy("tile")
            .applyInArrow(_merge_connected_labels, "label long, joined long")
        )
        mapping_bytes = estimate_table_bytes(mapping)
        labelled = _relabel(labelled, "zone", mapping, mapping_bytes)
        if bits < AXIS_BITS:
            edges = _relabel(edges.filter(~within_tile), "one", mapping, mapping_bytes)
            edges = _relabel(edges, "other", mapping, mapping_bytes)
    return labelled


def find_high_demand_zones(readings: DataFrame) -> DataFrame:
    """Return each high-demand cell with its zone's ID (smallest cell), size and mean demand."""
    high_demand_cells = (
        grid.aggregate_demand(grid.cell_rows(readings), "cell")
        .withColumn("mean_demand", F.col("demand_sum") / F.col("n_rows"))
        .filter(round_for_comparison(F.col("mean_demand")) >= HIGH_DEMAND_THRESHOLD)
    )
    labelled = materialize(
        label_connected_components(
            materialize(grid.with_grid_position(high_demand_cells))
        )
    )
    zones = labelled.groupBy("zone").agg(
        F.min("cell").alias("zone_id"),
        F.count("*").alias("zone_cells"),
        (F.sum("demand_sum") / F.sum("n_rows")).alias("zone_demand"),
    )
    return lookup_join(labelled, zones, ["zone"]).select(
        "cell", "mean_demand", "zone_id", "zone_cells", "zone_demand"
    )
