"""Target encoding: represent each location by its smoothed mean demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.operators.grid import aggregate_demand
from demandgrid.operators.skew import lookup_join
from demandgrid.settings import DEFAULT_DEMAND, SMOOTHING_WEIGHT
from demandgrid.sources.storage import materialize


def smoothed_mean(demand_sum: Column, n_rows: Column, prior: Column) -> Column:
    """Return a group's mean demand shrunk towards ``prior``, more strongly for smaller groups."""
    return (demand_sum + SMOOTHING_WEIGHT * prior) / (n_rows + SMOOTHING_WEIGHT)


def encode_totals(totals: DataFrame, global_mean: Column) -> DataFrame:
    """Add ``global_mean`` and ``geohash_encoded`` to the demand totals of non-null geohashes."""
    encoded = smoothed_mean(F.col("demand_sum"), F.col("n_rows"), F.col("global_mean"))
    return (
        totals.filter(F.col("geohash").isNotNull())
        .withColumn("global_mean", global_mean)
        .withColumn("geohash_encoded", encoded)
    )


def overall_mean_subquery(totals: DataFrame) -> Column:
    """Return a scalar subquery that computes the global mean demand from ``totals``."""
    return totals.agg(F.sum("demand_sum") / F.sum("n_rows")).scalar()


def fit_target_encoding(training: DataFrame) -> DataFrame:
    """Return the raw and smoothed mean demand for each distinct geohash string."""
    totals = materialize(aggregate_demand(training, "geohash"))
    mean_demand = (F.col("demand_sum") / F.col("n_rows")).alias("mean_demand")
    return encode_totals(totals, overall_mean_subquery(totals)).select(
        "geohash", "n_rows", mean_demand, "geohash_encoded", "global_mean"
    )


def encode_out_of_fold(df: DataFrame) -> DataFrame:
    """Add ``other_rows`` and ``geohash_encoded``, computed from out-of-fold rows only.

    The other folds are summed directly rather than derived by subtraction, so a fold's own labels
    cannot leak even through floating-point rounding.
    """
    totals = materialize(aggregate_demand(df, "geohash", "fold"))
    fold_totals = (
        totals.groupBy("fold").agg(F.sum("n_rows"), F.sum("demand_sum")).collect()
    )
    prior = F.lit(DEFAULT_DEMAND)
    for fold, *_ in fold_totals:
        if other_totals := [
            sums for other_fold, *sums in sorted(fold_totals) if other_fold != fold
        ]:
            n_rows, demand_sum = map(sum, zip(*other_totals))
            prior = F.when(F.col("fold") == fold, demand_sum / n_rows).otherwise(prior)

    def sum_other_folds(column: str) -> Column:
        window = Window.partitionBy("geohash").orderBy("fold")
        preceding_sum = F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        following_sum = F.sum(column).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        )
        return F.zeroifnull(preceding_sum) + F.zeroifnull(following_sum)

    fold_encodings = totals.filter(F.col("geohash").isNotNull()).select(
        "geohash",
        "fold",
        sum_other_folds("n_rows").alias("other_rows"),
        smoothed_mean(
            sum_other_folds("demand_sum"), sum_other_folds("n_rows"), prior
        ).alias("known"),
    )
    return lookup_join(df, materialize(fold_encodings), ["geohash", "fold"]).select(
        *df.columns,
        F.zeroifnull("other_rows").alias("other_rows"),
        F.coalesce("known", prior).alias("geohash_encoded"),
    )
