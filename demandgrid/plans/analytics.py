"""Jobs that analyse demand: its distribution, and its relation to time, road and weather."""

from pyspark.sql import DataFrame, SparkSession

from demandgrid.functions.values import missing_to_null
from demandgrid.operators import distribution, relations
from demandgrid.operators.bootstrap import bootstrap_mean_intervals
from demandgrid.operators.grid import aggregate_demand
from demandgrid.operators.splits import sample_fixed_size
from demandgrid.sources.storage import new_work_dir
from demandgrid.sources.tables import read_table, write_table

BOX_DIMENSIONS = ("road_type", "weather")

_SCATTER_POINTS = 5_000


def analytics_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mean demand by hour, road type, lane count and weather, and the temperature trend.

    The four aggregates are written as partitions of ``mean_demand`` and returned together.
    """
    output_dir = output_dir or new_work_dir(spark, "analytics")
    write_table(temperature_trend(spark, data_dir), output_dir, "temperature_trend")
    readings = read_table(spark, data_dir, "observations")
    means = relations.aggregate_demand_by_dimension(
        aggregate_demand(readings, *relations.DIMENSION_INPUTS)
    )
    return write_table(means, output_dir, "mean_demand", partition_by=["dimension"])


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of demand on temperature."""
    return relations.fit_demand_trend(
        read_table(spark, data_dir, "observations"), "temperature"
    )


def temperature_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 5,000 readings for plotting demand against temperature."""
    points = read_table(spark, data_dir, "observations").select(
        "obs_id", "temperature", "demand"
    )
    return sample_fixed_size(missing_to_null(points), _SCATTER_POINTS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between demand and the numeric inputs."""
    readings = read_table(spark, data_dir, "observations")
    return relations.compute_correlations(
        relations.select_numeric_inputs(readings), ["temperature", "demand"]
    )


def weather_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand uplift in rain, fog and snow over sunny weather, matched by cell and hour."""
    return relations.weather_uplift(read_table(spark, data_dir, "observations"))


def demand_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand histograms with 50 equal-width bins, on linear and log scales."""
    return distribution.histograms(read_table(spark, data_dir, "observations"))


def demand_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand density curves on linear and log scales, to overlay on the histograms."""
    return distribution.densities(read_table(spark, data_dir, "observations"))


def demand_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of demand by road type and by weather condition."""
    readings = read_table(spark, data_dir, "observations")
    return distribution.box_statistics(readings, BOX_DIMENSIONS)


def lanes_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand by lane count, with a 95% bootstrap confidence interval."""
    return bootstrap_mean_intervals(
        read_table(spark, data_dir, "observations"), "lanes"
    )
