"""Map layers: weighted points, markers, aggregates by zoom level and a smoothed grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.functions import geohash
from demandgrid.operators import grid
from demandgrid.operators.ranking import top_n

# Base marker radius, and the additional radius per unit of demand.
_MARKER_RADIUS = 5
_MARKER_RADIUS_SCALE = 20
_MARKER_LABEL_TEMPLATE = "Geohash: %s<br>Demand: %s"

_NEIGHBOURHOOD_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def heat_points(readings: DataFrame) -> DataFrame:
    """Return one heatmap point per reading, weighted by demand."""
    return grid.with_centroid_or_default(readings).select(
        "latitude", "longitude", "demand"
    )


def build_scatter_points(readings: DataFrame) -> DataFrame:
    """Return one point per reading, with null coordinates for invalid geohashes."""
    return grid.with_centroid(readings).select(
        "obs_id", "latitude", "longitude", "demand"
    )


def build_hotspot_markers(readings: DataFrame, limit: int = 20) -> DataFrame:
    """Build markers for the highest-demand readings, breaking ties by lowest ``obs_id``."""
    top_readings = top_n(
        readings.select("obs_id", "geohash", "demand"),
        [F.desc("demand"), "obs_id"],
        limit,
    )
    # Round small values first: ``format_number`` loses the carry when all retained digits are
    # zero, as in 0.00005.
    display_demand = F.when(F.col("demand") < 0.0001, F.round("demand", 4)).otherwise(
        F.col("demand")
    )
    popup = F.format_string(
        _MARKER_LABEL_TEMPLATE,
        F.coalesce("geohash", F.lit("nan")),
        F.format_number(display_demand, 4),
    )
    return grid.with_centroid_or_default(
        top_readings.select("rank_no", "obs_id", "geohash", "demand")
    ).withColumns(
        {
            "radius": _MARKER_RADIUS_SCALE * F.col("demand") + _MARKER_RADIUS,
            "popup": popup,
        }
    )


def build_zoom_layers(
    readings: DataFrame, max_zoom: int = geohash.CELL_LENGTH
) -> DataFrame:
    """Aggregate demand by geohash prefix for zoom levels 1 to ``max_zoom``.

    Readings are aggregated once at their finest level, then rolled up to the coarser levels.
    """
    finest_totals = (
        readings.filter(geohash.is_valid(F.col("geohash")))
        .groupBy(F.left(F.lower("geohash"), F.lit(max_zoom)).alias("finest"))
        .agg(
            F.count("*").alias("n"),
            F.sum("demand").alias("total"),
            F.max("demand").alias("top"),
        )
    )
    zoom_totals = (
        finest_totals.withColumn(
            "zoom", F.explode(F.sequence(F.lit(1), F.length("finest")))
        )
        .groupBy(F.left("finest", "zoom").alias("box"), "zoom")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("total").alias("demand_sum"),
            (F.sum("total") / F.sum("n")).alias("mean_demand"),
            F.max("top").alias("max_demand"),
        )
    )
    return grid.with_centroid(zoom_totals, "box").select(
        "box",
        "zoom",
        "latitude",
        "longitude",
        "n_rows",
        "demand_sum",
        "mean_demand",
        "max_demand",
    )


def build_smoothed_grid(readings: DataFrame) -> DataFrame:
    """Compute mean demand over each cell's 3x3 neighbourhood, even if the cell itself is empty."""
    cells = grid.with_grid_position(
        grid.aggregate_demand(grid.cell_rows(readings), "cell")
    )
    is_same_cell = (F.col("to_x") == F.col("x")) & (F.col("to_y") == F.col("y"))
    neighbourhoods = (
        grid.explode_neighbours(cells, _NEIGHBOURHOOD_OFFSETS)
        .groupBy("to_x", "to_y")
        .agg(
            F.sum(F.when(is_same_cell, F.col("n_rows")).otherwise(0)).alias("own_rows"),
            F.count("*").cast("int").alias("block_cells"),
            F.sum("n_rows").alias("block_rows"),
            (F.sum("demand_sum") / F.sum("n_rows")).alias("smoothed_demand"),
        )
    )
    cell = geohash.encode_cell(F.col("to_x"), F.col("to_y"))
    return neighbourhoods.select(cell.alias("cell"), "*").drop("to_x", "to_y")
