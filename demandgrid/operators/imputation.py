"""Imputation of missing input values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid import settings
from demandgrid.functions.values import indicator, nan_to_null
from demandgrid.operators.features import median_temperature


def _mode_or_default(df: DataFrame, column: str, default: str) -> Column:
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    mode = counts.orderBy(F.desc("count"), column).limit(1).select(column)
    return F.coalesce(mode.scalar(), F.lit(default))


def compute_imputation_stats(training: DataFrame) -> DataFrame:
    """Return one row with the median temperature, road type and weather modes, and mean demand."""
    totals = training.agg(
        F.count("*").alias("n_rows"), F.avg("demand").alias("mean_demand")
    )
    return totals.select(
        "n_rows",
        F.lit(median_temperature(training)).alias("median_temperature"),
        _mode_or_default(training, "road_type", settings.DEFAULT_ROAD_TYPE).alias(
            "mode_road_type"
        ),
        _mode_or_default(training, "weather", settings.DEFAULT_WEATHER).alias(
            "mode_weather"
        ),
        F.coalesce("mean_demand", F.lit(settings.DEFAULT_DEMAND)).alias("mean_demand"),
    )


def impute_missing_values(df: DataFrame, temperature: float) -> DataFrame:
    """Impute missing values as the feature pipeline does, and count them in ``n_filled``.

    Missing categories are set to Unknown rather than the mode, because models treat missingness
    as a signal.
    """
    fill_values = {
        "temperature": temperature,
        "road_type": settings.UNKNOWN,
        "weather": settings.UNKNOWN,
    }
    return (
        df.withColumn("temperature", nan_to_null("temperature"))
        .withColumn("n_filled", sum(indicator(F.isnull(name)) for name in fill_values))
        .withColumns(
            {
                name: F.coalesce(name, F.lit(value))
                for name, value in fill_values.items()
            }
        )
    )
