"""Exact nearest-neighbour search over grid cells, with no radius limit or cross join.

All queries traverse a hierarchy of bounding boxes over the candidate cells, with one equi-join
per level. The distance to any cell in a box is an upper bound on the nearest-neighbour distance,
so boxes beyond that bound are pruned. Only a few boxes per query remain after each level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions.geohash import AXIS_BITS, GRID_SIZE
from demandgrid.operators import grid
from demandgrid.operators.skew import lookup_join
from demandgrid.sources.storage import materialize

# Each level subdivides a box into an 8x8 grid.
_LEVEL_BITS = 3

# Estimated in-memory size of a bounding box or candidate cell.
_BOX_BYTES = 96

_CELL_HEIGHT_DEGREES = 180 / GRID_SIZE


def _squared_distance(dx: Column, dy: Column) -> Column:
    """Return squared distance in cell heights (width = 2 * height). Integers keep ties exact."""
    return 4 * dx * dx + dy * dy


def _box_id(bits: int) -> Column:
    return F.shiftright("code", 2 * bits)


def _build_bounding_boxes(candidates: DataFrame, bits: int) -> DataFrame:
    """Return the bounds of each non-empty box at a level, plus one cell on its western edge."""
    return candidates.groupBy(
        _box_id(bits + _LEVEL_BITS).alias("box"), _box_id(bits).alias("inner_box")
    ).agg(
        F.min("x").alias("west"),
        F.max("x").alias("east"),
        F.min("y").alias("south"),
        F.max("y").alias("north"),
        F.min_by("y", F.col("x") * GRID_SIZE + F.col("y")).alias("west_y"),
    )


def find_nearest_neighbours(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``nearest`` candidate row and its distance for each ``cell`` in ``queries``.

    Both inputs need grid position columns, and ``candidates`` should be materialized. Ties are
    broken by the lowest cell code. The result is empty if there are no candidates.
    """
    x = F.col("x")
    y = F.col("y")
    n_candidates = candidates.count()
    lower_bound = _squared_distance(
        F.greatest(F.col("west") - x, x - F.col("east"), F.lit(0)),
        F.greatest(F.col("south") - y, y - F.col("north"), F.lit(0)),
    )
    upper_bound = _squared_distance(F.col("west") - x, F.col("west_y") - y)

    active_boxes = queries.select("cell", x, y, _box_id(AXIS_BITS).alias("box"))
    for bits in range(AXIS_BITS - _LEVEL_BITS, 0, -_LEVEL_BITS):
        max_boxes = min(n_candidates, 4 ** (AXIS_BITS - bits))
        active_boxes = (
            lookup_join(
                active_boxes,
                _build_bounding_boxes(candidates, bits),
                ["box"],
                "inner",
                max_boxes * _BOX_BYTES,
            )
            .withColumn("bound", F.min(upper_bound).over(Window.partitionBy("cell")))
            .filter(lower_bound <= F.col("bound"))
            .select("cell", x, y, F.col("inner_box").alias("box"))
        )

    cells = candidates.select(
        _box_id(_LEVEL_BITS).alias("box"), F.struct("*").alias("candidate")
    )
    squared_distance = _squared_distance(
        F.col("candidate.x") - x, F.col("candidate.y") - y
    )
    return (
        lookup_join(active_boxes, cells, ["box"], "inner", n_candidates * _BOX_BYTES)
        .groupBy("cell")
        .agg(
            F.min_by("candidate", F.struct(squared_distance, "candidate.code")).alias(
                "nearest"
            ),
            F.sqrt(F.min(squared_distance) * _CELL_HEIGHT_DEGREES**2).alias(
                "distance_degrees"
            ),
        )
    )


def match_unseen_cells(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Match each scoring cell absent from the training data to the nearest training cell."""
    training_cells = (
        grid.cell_rows(training).groupBy("cell").agg(F.avg("demand").alias("demand"))
    )
    training_cells = materialize(grid.with_grid_position(training_cells))
    scoring_cells = (
        grid.cell_rows(scoring).groupBy("cell").agg(F.count("*").alias("n_rows"))
    )
    unseen = materialize(
        grid.with_grid_position(scoring_cells.join(training_cells, "cell", "left_anti"))
    )
    return unseen.join(
        find_nearest_neighbours(unseen, training_cells), "cell", "left"
    ).select(
        "cell",
        "n_rows",
        F.col("nearest.cell").alias("nearest_cell"),
        "distance_degrees",
        F.col("nearest.demand").alias("nearest_demand"),
    )
