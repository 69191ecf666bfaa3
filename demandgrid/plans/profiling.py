"""Data profiling and data quality jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators import profile, quality, sketches
from demandgrid.operators.grid import cell_rows
from demandgrid.operators.splits import filter_training_day
from demandgrid.sources.storage import new_work_dir
from demandgrid.sources.tables import read_table, write_tables

_TEXT_INPUTS = (
    "geohash",
    "time_of_day",
    "road_type",
    "large_vehicles",
    "landmarks",
    "weather",
)
_PREVIEW_ROWS = 3


def load_reading_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the labelled and unlabelled readings, keyed by table name."""
    return {
        name: read_table(spark, data_dir, name)
        for name in ("observations", "scoring_rows")
    }


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns, duplicate rows and distinct geohashes, per table and combined."""
    return profile.summarize_tables(load_reading_tables(spark, data_dir))


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first three labelled readings in arrival (``obs_id``) order."""
    return profile.first_rows(
        read_table(spark, data_dir, "observations"), "obs_id", _PREVIEW_ROWS
    )


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values in each table, with missing counts and percentages."""
    counts = profile.profile_tables(
        load_reading_tables(spark, data_dir), profile.missing_counts
    )
    return counts.filter(F.col("n_missing") > 0)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for both tables' numeric columns."""
    return profile.profile_tables(
        load_reading_tables(spark, data_dir), profile.describe
    )


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings, whether or not they share an ID."""
    return quality.find_duplicate_readings(read_table(spark, data_dir, "observations"))


def domain_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count values that violate the documented domain constraints and write the invalid rows."""
    tables = load_reading_tables(spark, data_dir)
    invalid_rows = {
        f"invalid_{name}": quality.find_invalid_rows(df) for name, df in tables.items()
    }
    write_tables(invalid_rows, output_dir or new_work_dir(spark, "violations"))
    return profile.profile_tables(tables, quality.violation_counts)


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each categorical input between the training day and the scoring table."""
    observations, scoring_rows = load_reading_tables(spark, data_dir).values()
    return quality.compute_drift(
        filter_training_day(observations), scoring_rows, (*_TEXT_INPUTS, "lanes")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column of both tables."""
    return profile.profile_tables(
        load_reading_tables(spark, data_dir), sketches.distinct_estimates
    )


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quartiles, p1 and p99 of demand and temperature within 0.1% rank error."""
    unpivoted = read_table(spark, data_dir, "observations").unpivot(
        "day_no", ["demand", "temperature"], "column_name", "value"
    )
    group_keys = ["day_no", "column_name"]
    probabilities = {str(pct): pct / 100 for pct in (1, 25, 50, 75, 99)}
    return (
        sketches.estimate_quantiles(
            unpivoted, group_keys, "value", probabilities, rank_error=0.001
        )
        .unpivot([*group_keys, "n_values"], list(probabilities), "pct", "estimate")
        .select(*group_keys, F.col("pct").cast("int"), "n_values", "estimate")
    )


def approx_cell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and p95 of demand per cell within 1% rank error."""
    df = cell_rows(read_table(spark, data_dir, "observations"))
    probabilities = {f"p{pct}": pct / 100 for pct in (25, 50, 75, 95)}
    estimates = sketches.estimate_quantiles(
        df, ["cell"], "demand", probabilities, rank_error=0.01
    )
    return estimates.withColumnRenamed("n_values", "n_rows")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 0.15% in each string column of the scoring table."""
    df = read_table(spark, data_dir, "scoring_rows")
    frequent_values = sketches.find_frequent_values(df, _TEXT_INPUTS, share=0.0015)
    return frequent_values.withColumnRenamed("n_rows", "approx_rows")
