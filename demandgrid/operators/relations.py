"""Relationships between demand and inputs: group means, trend, correlations and weather uplift."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.functions import clock
from demandgrid.functions.values import nan_to_null
from demandgrid.operators.features import encode_categoricals
from demandgrid.operators.grid import filter_valid_cell_and_time
from demandgrid.settings import UNKNOWN, WEATHER_TYPES
from demandgrid.sources.storage import materialize
from demandgrid.sources.tables import create_local_dataframe

DIMENSIONS = ("hour", "road_type", "lanes", "weather")
DIMENSION_INPUTS = ("time_of_day", *DIMENSIONS[1:])


def aggregate_demand_by_dimension(totals: DataFrame) -> DataFrame:
    """Compute mean demand by hour, road type, lane count and weather.

    ``totals`` must be pre-aggregated by ``DIMENSION_INPUTS``. A null road type or weather forms its
    own group, labelled Unknown and flagged with ``was_null``. Unparseable times and null lane
    counts are excluded from their dimensions.
    """
    unpivoted_df = totals.withColumns(
        {
            "hour": clock.extract_hour("time_of_day").cast("string"),
            "lanes": F.col("lanes").cast("string"),
        }
    ).unpivot(["n_rows", "demand_sum"], list(DIMENSIONS), "dimension", "text")
    return (
        unpivoted_df.filter(
            F.isnotnull("text") | F.col("dimension").isin("road_type", "weather")
        )
        .groupBy(
            "dimension",
            F.coalesce("text", F.lit(UNKNOWN)).alias("label"),
            F.isnull("text").alias("was_null"),
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("demand_sum") / F.sum("n_rows")).alias("mean_demand"),
        )
    )


def _has_variance(column: str) -> Column:
    # Rounding error can give a constant column a non-zero variance; min and max are exact.
    return F.min(column) < F.max(column)


def fit_demand_trend(readings: DataFrame, column: str) -> DataFrame:
    """Return one row with the least-squares fit of demand on a double column, including ``r2``."""
    covariance = F.covar_pop(column, "demand")
    slope = F.when(_has_variance(column), F.try_divide(covariance, F.var_pop(column)))
    r_squared = F.try_divide(slope * covariance, F.var_pop("demand"))
    return readings.dropna(subset=column).agg(
        F.count("*").alias("n_pairs"),
        slope.alias("slope"),
        (F.avg("demand") - slope * F.avg(column)).alias("intercept"),
        F.when(_has_variance("demand"), r_squared).alias("r2"),
    )


def select_numeric_inputs(readings: DataFrame) -> DataFrame:
    """Select demand and the numeric features, without imputing missing values."""
    time_features = {
        "hour": clock.extract_hour("time_of_day"),
        "minute": clock.extract_minute("time_of_day"),
    }
    return readings.withColumns(time_features | encode_categoricals()).select(
        "lanes",
        nan_to_null("temperature").alias("temperature"),
        "hour",
        "minute",
        clock.fractional_hour(F.col("hour"), F.col("minute")).alias(
            "time_of_day_fraction"
        ),
        "large_vehicles_encoded",
        "landmarks_encoded",
        "demand",
    )


def _compute_pairwise_moments(
    df: DataFrame, continuous_cols: Sequence[str]
) -> DataFrame:
    """Compute per-group moments for each pair of non-null columns.

    Rows are grouped by their discrete values and the null pattern of their continuous columns,
    so only the few continuous columns need row-level aggregation.
    """
    columns = df.columns

    def covariance(*pair: str) -> Column:
        return (
            F.covar_pop(*sorted(pair))
            if set(pair) <= set(continuous_cols)
            else F.lit(0.0)
        )

    def aggregate_columns(agg_fn: Callable[[str], Column]) -> Column:
        return F.array(
            *[agg_fn(name) if name in continuous_cols else name for name in columns]
        )

    group_stats = (
        df.groupBy(
            *[F.isnull(name) if name in continuous_cols else name for name in columns]
        )
        .agg(
            F.count("*").alias("n"),
            aggregate_columns(F.avg).alias("mean"),
            aggregate_columns(F.min).alias("low"),
            aggregate_columns(F.max).alias("high"),
            F.array(*[covariance(a, b) for a in columns for b in columns]).alias(
                "covariance"
            ),
        )
        .select("n", "mean", "low", "high", "covariance")
    )
    a = F.col("a")
    b = F.col("b")
    last_index = F.lit(len(columns) - 1)
    stat_fields = [(stat, side) for stat in ("mean", "low", "high") for side in "ab"]
    cov_indices = {"aa": (a, a), "ab": (a, b), "bb": (b, b)}
    return (
        materialize(group_stats)
        .withColumn("a", F.explode(F.sequence(F.lit(0), last_index)))
        .withColumn("b", F.explode(F.sequence(a, last_index)))
        .select(
            a,
            b,
            "n",
            *[F.get(stat, side).alias(f"{stat}_{side}") for stat, side in stat_fields],
            *[
                F.get("covariance", i * len(columns) + j).alias(ij)
                for ij, (i, j) in cov_indices.items()
            ],
        )
        .dropna(subset=["mean_a", "mean_b"])
    )


def compute_correlations(df: DataFrame, continuous_cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over pairwise-complete rows.

    ``continuous_cols`` lists the high-cardinality columns. The table is scanned once.
    """
    moments = _compute_pairwise_moments(df, continuous_cols)
    n = F.col("n")
    pooled_means = moments.groupBy("a", "b").agg(
        *[
            (F.sum(n * F.col(f"mean_{side}")) / F.sum(n)).alias(f"centre_{side}")
            for side in "ab"
        ]
    )

    def co_moment(pair: str) -> Column:
        delta_x, delta_y = (
            F.col(f"mean_{side}") - F.col(f"centre_{side}") for side in pair
        )
        return F.sum(n * (F.col(pair) + delta_x * delta_y))

    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    pearson = F.try_divide(co_moment("ab"), F.sqrt(co_moment("aa") * co_moment("bb")))
    # The pooled means have one row per column pair, so they are safe to broadcast.
    correlations = (
        moments.join(F.broadcast(pooled_means), ["a", "b"])
        .groupBy("a", "b")
        .agg(F.sum(n).alias("n_pairs"), F.when(both_vary, pearson).alias("correlation"))
    )
    indexed_cols = list(enumerate(df.columns))
    all_pairs = create_local_dataframe(
        df.sparkSession,
        [
            (col_a, col_b, min(i, j), max(i, j))
            for i, col_a in indexed_cols
            for j, col_b in indexed_cols
        ],
        "variable_a string, variable_b string, a int, b int",
    )
    return (
        all_pairs.join(correlations, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, ["n_pairs"])
    )


def weather_uplift(readings: DataFrame) -> DataFrame:
    """Compute the ratio of adverse-weather to sunny-weather demand, matched by cell and hour."""
    sunny, *adverse_types = WEATHER_TYPES
    means = (
        filter_valid_cell_and_time(
            readings.filter(F.col("weather").isin(*WEATHER_TYPES))
        )
        .groupBy("cell", "hour")
        .agg(
            *[
                F.avg(F.when(F.col("weather") == weather_type, F.col("demand"))).alias(
                    weather_type
                )
                for weather_type in WEATHER_TYPES
            ]
        )
    )
    return (
        means.unpivot(["hour", sunny], adverse_types, "weather", "demand")
        .dropna()
        .groupBy("weather", clock.is_rush_hour(F.col("hour")).alias("is_rush_hour"))
        .agg(
            F.count("*").alias("n_matches"),
            F.avg("demand").alias("weather_demand"),
            F.avg(sunny).alias("sunny_demand"),
        )
        .withColumn("uplift", F.try_divide("weather_demand", "sunny_demand"))
    )
