"""Data quality checks for domain violations, duplicate readings and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.clock import is_quarter_hour
from demandgrid.functions.geohash import CELL_PATTERN
from demandgrid.functions.values import fingerprint, missing_to_null, nan_to_null
from demandgrid.operators.profile import aggregate_per_column
from demandgrid.operators.skew import lookup_join
from demandgrid.settings import ROAD_TYPES, WEATHER_TYPES
from demandgrid.sources.storage import materialize
from demandgrid.sources.tables import create_local_dataframe


def _domain_constraints() -> dict[str, Column]:
    """Return each input column's documented constraint, which is null for missing values."""
    return {
        "geohash": F.col("geohash").rlike(CELL_PATTERN),
        "time_of_day": is_quarter_hour("time_of_day"),
        "road_type": F.col("road_type").isin(*ROAD_TYPES),
        "lanes": F.col("lanes").between(1, 5),
        "large_vehicles": F.col("large_vehicles").isin("Allowed", "Not Allowed"),
        "landmarks": F.col("landmarks").isin("Yes", "No"),
        "temperature": nan_to_null("temperature").between(-10, 50),
        "weather": F.col("weather").isin(*WEATHER_TYPES),
    }


def violation_counts(rows: DataFrame) -> DataFrame:
    """Count missing, valid and invalid values per checked column. The first column is the ID."""
    checks = [is_valid.alias(name) for name, is_valid in _domain_constraints().items()]
    check_results = rows.select(F.col(rows.columns[0]).alias("id"), *checks)
    return aggregate_per_column(
        check_results,
        check_results.columns[1:],
        lambda name: [
            F.count_if(F.isnull(name)).alias("n_missing"),
            F.count_if(name).alias("n_valid"),
            F.count_if(~F.col(name)).alias("n_invalid"),
            F.min(F.when(~F.col(name), F.col("id"))).alias("first_invalid_id"),
        ],
    )


def find_invalid_rows(rows: DataFrame) -> DataFrame:
    """Return rows that violate a constraint, listing the failing columns in ``invalid_columns``."""
    violations = [
        F.when(~is_valid, name) for name, is_valid in _domain_constraints().items()
    ]
    flagged_df = rows.withColumn("invalid_columns", F.concat_ws(",", *violations))
    return flagged_df.filter(F.col("invalid_columns") != "")


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Return one row per group of duplicate readings, comparing all columns except the ID.

    Fingerprint counts identify the few candidate duplicates, and only those are compared in full.
    """
    content_cols = [name for name in readings.columns if name != "obs_id"]
    hashed_df = missing_to_null(readings).withColumn(
        "fingerprint", fingerprint(*content_cols)
    )
    candidates = (
        hashed_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    groups = (
        lookup_join(hashed_df, materialize(candidates), ["fingerprint"], "inner")
        .groupBy(*content_cols)
        .agg(
            F.min("obs_id").alias("first_obs_id"),
            F.max("obs_id").alias("last_obs_id"),
            F.count("*").alias("n_rows"),
            F.count_distinct("obs_id").alias("n_ids"),
        )
    )
    return groups.filter(F.col("n_rows") > 1).select(
        "first_obs_id",
        "last_obs_id",
        "geohash",
        "day_no",
        "time_of_day",
        "n_rows",
        "n_ids",
    )


def compute_drift(
    training: DataFrame, scoring: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's total variation ``distance`` and count values unseen in training."""

    def unpivot_values(rows: DataFrame, is_training: bool) -> DataFrame:
        string_cols = [F.col(name).cast("string") for name in columns]
        labelled_df = rows.select(F.lit(is_training).alias("is_training"), *string_cols)
        return labelled_df.unpivot("is_training", list(columns), "column_name", "value")

    def proportion(count: Column, rows: DataFrame) -> Column:
        return F.try_divide(count, rows.agg(F.count("*")).scalar())

    n_training = F.col("training_rows")
    n_scoring = F.col("scoring_rows")
    is_new = F.isnotnull("value") & (n_training == 0)
    drift_metrics = (
        unpivot_values(training, True)
        .unionByName(unpivot_values(scoring, False))
        .groupBy("column_name", "value")
        .agg(
            F.count_if("is_training").alias("training_rows"),
            F.count_if(~F.col("is_training")).alias("scoring_rows"),
        )
        .withColumn(
            "gap",
            F.abs(proportion(n_training, training) - proportion(n_scoring, scoring)),
        )
        .groupBy("column_name")
        .agg(
            (F.sum("gap") / 2).alias("distance"),
            F.count_if(is_new).alias("new_values"),
            F.sum(F.when(is_new, n_scoring)).alias("new_rows"),
        )
    )
    columns_df = create_local_dataframe(
        training.sparkSession, zip(columns), "column_name string"
    )
    return columns_df.join(drift_metrics, "column_name", "left").fillna(
        0, ["new_values", "new_rows"]
    )
