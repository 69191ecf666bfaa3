"""Jobs that write multi-table reports to an output directory."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators import distribution, profile, relations
from demandgrid.plans import analytics, maps, profiling
from demandgrid.session import run_concurrently
from demandgrid.sources.storage import new_work_dir
from demandgrid.sources.tables import (
    create_local_dataframe,
    read_table,
    write_table,
    write_tables,
)

logger = logging.getLogger(__name__)

_SUMMARY = (
    "column_name string, n_values bigint, mean_value double, std_value double, min_value double,"
    " q1 double, median_value double, q3 double, max_value double"
)


def _write_report(
    spark: SparkSession, sections: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Compute the sections concurrently and write each to a table of the same name."""

    def write_section(name: str) -> DataFrame:
        return write_table(sections[name](), folder, name)

    return dict(
        zip(
            sections,
            run_concurrently(
                spark, [partial(write_section, name) for name in sections]
            ),
        )
    )


def _build_profile_sections(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the column profile and dataset overview from a single scan of each table."""
    spark = tables["observations"].sparkSession
    tasks = [partial(profile.census, df) for df in tables.values()]
    table_stats = dict(zip(tables, run_concurrently(spark, tasks)))
    column_profiles = {
        name: profile.column_profile(tables[name], table_stats[name]) for name in tables
    }
    return {
        "column_profile": profile.union_profiles(column_profiles),
        "dataset_overview": profile.summarize_tables(tables, table_stats),
    }


def _build_demand_sections(readings: DataFrame) -> dict[str, DataFrame]:
    """Build the demand sections, computing their shared moments and quartiles only once."""
    spark = readings.sparkSession
    readings = readings.withColumn("all", F.lit("all"))
    moments = distribution.demand_moments(readings, "all", *relations.DIMENSION_INPUTS)
    dimensions = ["all", *analytics.BOX_DIMENSIONS]
    demand_distribution, quartiles = run_concurrently(
        spark,
        [
            partial(distribution.Distribution, readings, moments),
            partial(distribution.demand_quartiles, readings, dimensions, moments),
        ],
    )
    overall_quartiles = (
        quartiles.filter("dimension = 'all'").drop("dimension", "label").first()
        or [None] * 3
    )
    n_values, min_value, max_value, mean, stddev = demand_distribution.summaries.plain
    summary = (
        "demand",
        n_values,
        mean,
        stddev,
        min_value,
        *overall_quartiles,
        max_value,
    )
    box_stats = distribution.box_statistics(
        readings, analytics.BOX_DIMENSIONS, quartiles
    )
    return {
        "demand_summary": create_local_dataframe(spark, [summary], _SUMMARY),
        "demand_histograms": demand_distribution.histograms(),
        "demand_density": demand_distribution.densities(),
        "demand_box_stats": box_stats,
        "hourly_demand": relations.aggregate_demand_by_dimension(moments).filter(
            "dimension = 'hour'"
        ),
    }


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full exploratory analysis report and return the column profile of both tables."""
    tables = profiling.load_reading_tables(spark, data_dir)
    folder = output_dir or new_work_dir(spark, "exploration")
    standalone_jobs = (
        analytics.lanes_mean_interval,
        analytics.correlation_matrix,
        analytics.temperature_scatter_sample,
        maps.demand_points,
        profiling.first_readings,
    )
    sections = {job.__name__: partial(job, spark, data_dir) for job in standalone_jobs}
    tasks = [
        lambda: write_tables(_build_profile_sections(tables), folder),
        lambda: write_tables(_build_demand_sections(tables["observations"]), folder),
        lambda: _write_report(spark, sections, folder),
    ]
    return run_concurrently(spark, tasks)[0]["column_profile"]


def scoring_data_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit report for the scoring table and return its per-column value counts."""
    df = read_table(spark, data_dir, "scoring_rows")
    sort_columns = ["column_name", F.desc("n_rows"), "value_text", "value_number"]
    sections = {
        "value_counts": lambda: profile.value_counts(df).orderBy(*sort_columns),
        "first_rows": lambda: profile.first_rows(df, "row_id", 5),
        "numeric_summary": lambda: profile.describe(df),
        "missing_counts": lambda: profile.missing_counts(df),
        "repeat_counts": lambda: profile.repeat_counts(df),
    }
    audit = _write_report(spark, sections, output_dir or new_work_dir(spark, "audit"))
    n_rows, duplicate_rows = audit["repeat_counts"].first()
    logger.info("%d of %d scoring rows equal an earlier row", duplicate_rows, n_rows)
    return audit["value_counts"]
