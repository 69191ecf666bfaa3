"""Geospatial jobs that analyse and map demand by geohash cell."""

from pyspark.sql import DataFrame, SparkSession

from demandgrid.operators import clusters, heat, history, nearest, rhythms, zones
from demandgrid.operators.grid import build_location_table, with_centroid
from demandgrid.operators.splits import filter_training_day
from demandgrid.sources.storage import new_work_dir
from demandgrid.sources.tables import read_table, write_table, write_tables


def geohash_cell_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a lookup table with the coordinates of every distinct geohash in the data."""
    table_names = ("observations", "scoring_rows", "scenario_requests")
    locations = build_location_table(
        [read_table(spark, data_dir, name) for name in table_names]
    )
    return write_table(
        locations, output_dir or new_work_dir(spark, "locations"), "locations"
    )


def hotspot_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write heatmap points for all readings and markers for the top 20, and return the markers."""
    readings = read_table(spark, data_dir, "observations")
    layers = {
        "heat_points": heat.heat_points(readings),
        "markers": heat.build_hotspot_markers(readings),
    }
    return write_tables(layers, output_dir or new_work_dir(spark, "hotspot-map"))[
        "markers"
    ]


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted heatmap point per reading, falling back to the default coordinates."""
    return heat.heat_points(read_table(spark, data_dir, "observations"))


def demand_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its coordinates, which are null if the geohash is invalid."""
    return heat.build_scatter_points(read_table(spark, data_dir, "observations"))


def heat_layer_by_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by geohash prefix at six zoom levels."""
    return heat.build_zoom_layers(read_table(spark, data_dir, "observations"))


def smoothed_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the demand grid by averaging the readings in each cell and its eight neighbours."""
    return heat.build_smoothed_grid(read_table(spark, data_dir, "observations"))


def hourly_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cells by mean demand for each hour of the day."""
    top_cells = rhythms.rank_cells_by_demand(
        read_table(spark, data_dir, "observations"), ["hour"]
    )
    return with_centroid(top_cells, "cell").select(
        "hour", "rank_no", "cell", "latitude", "longitude", "n_rows", "mean_demand"
    )


def cell_rush_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's rush-hour demand, off-peak demand and peak hour."""
    return rhythms.compute_rush_hour_profiles(
        read_table(spark, data_dir, "observations")
    )


def high_demand_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive high-demand time slots for each cell."""
    return rhythms.find_high_demand_episodes(
        read_table(spark, data_dir, "observations")
    )


def slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time slot coverage and the longest reporting gap per cell and day."""
    return rhythms.compute_slot_coverage(read_table(spark, data_dir, "observations"))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-demand cells into zones (connected components)."""
    return zones.find_high_demand_zones(read_table(spark, data_dir, "observations"))


def cell_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cells into four clusters by the shape of their daily demand profile."""
    readings = read_table(spark, data_dir, "observations")
    return clusters.cluster_profiles(clusters.daily_profiles(readings))


def unseen_cells_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scoring cell absent from the training data to the nearest training cell."""
    training = filter_training_day(read_table(spark, data_dir, "observations"))
    return nearest.match_unseen_cells(
        training, read_table(spark, data_dir, "scoring_rows")
    )


def demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 15-minute slots where a cell's demand is high and at least twice its hourly baseline."""
    return history.detect_surges(read_table(spark, data_dir, "observations"))
