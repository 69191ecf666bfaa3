"""Cluster cells by their daily demand profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.clock import HOURS_PER_DAY
from demandgrid.operators.grid import aggregate_demand, filter_valid_cell_and_time
from demandgrid.settings import SEED
from demandgrid.sources.storage import materialize
from demandgrid.sources.tables import create_local_dataframe

_MAX_ITERATIONS = 60

# K-means converges once centroids move less than this, in multiples of a cell's mean demand.
_CONVERGENCE_TOLERANCE = 0.005


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each cell's hourly mean demand, normalised by its overall mean.

    Hours without readings default to 1. Cells with no demand are excluded.
    """
    hourly_mean = F.struct("hour", F.col("demand_sum") / F.col("n_rows"))

    def relative_demand(hour: Column) -> Column:
        return F.coalesce(
            F.try_element_at("by_hour", hour) / F.col("mean_demand"), F.lit(1.0)
        )

    profile = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)), relative_demand
    )
    return (
        aggregate_demand(filter_valid_cell_and_time(readings), "cell", "hour")
        .groupBy("cell")
        .agg(
            (F.sum("demand_sum") / F.sum("n_rows")).alias("mean_demand"),
            F.map_from_entries(F.collect_list(hourly_mean)).alias("by_hour"),
        )
        .filter(F.col("mean_demand") > 0)
        .select("cell", "mean_demand", profile.alias("profile"))
    )


def _squared_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = F.zip_with(left_col, right_col, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Add each ``group``'s ``cluster_no`` and each row's ``squared_distance`` to its centroid."""
    mean_profile = F.array(
        *[F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY)]
    )
    groups = assignments.groupBy("group").agg(
        mean_profile.alias("centre"), F.min("cell").alias("cell")
    )
    sorted_groups = sorted(groups.collect(), key=lambda row: row.cell)
    centroids = create_local_dataframe(
        assignments.sparkSession,
        [
            (row.group, cluster_no, row.centre)
            for cluster_no, row in enumerate(sorted_groups)
        ],
        "group int, cluster_no int, centre array<double>",
    )
    distance = _squared_distance("profile", "centre")
    return assignments.join(centroids, "group").withColumn("squared_distance", distance)


def fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each empty cluster with the profile farthest from its current centroid.

    Profiles are only taken from clusters that have more than one distinct profile.
    """
    profile_hash = F.xxhash64("profile")
    while True:
        is_splittable = dict(
            assignments.groupBy("group")
            .agg(F.min(profile_hash) < F.max(profile_hash))
            .collect()
        )
        empty_groups = set(range(num_clusters)) - set(is_splittable)
        splittable_groups = [group for group in is_splittable if is_splittable[group]]
        if not (empty_groups and splittable_groups):
            return assignments
        candidates = _with_centroid_distance(
            assignments.filter(F.col("group").isin(splittable_groups))
        )
        farthest_hash = (
            candidates.orderBy(F.desc("squared_distance"), "cell")
            .select(profile_hash)
            .first()[0]
        )
        group = F.when(profile_hash == farthest_hash, min(empty_groups)).otherwise(
            F.col("group")
        )
        assignments = assignments.withColumn("group", group)


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = SEED
) -> DataFrame:
    """Run k-means on the daily profiles, numbering clusters in order of their minimum ``cell``."""
    profiles = materialize(profiles.sortWithinPartitions("cell"))
    if (
        profiles.select(F.xxhash64("profile"))
        .distinct()
        .limit(num_clusters + 1)
        .count()
        > num_clusters
    ):
        k_means = KMeans(
            featuresCol="profile",
            predictionCol="group",
            k=num_clusters,
            initSteps=num_clusters,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
        )
        assignments = k_means.fit(profiles).transform(profiles)
    else:
        # Too few distinct profiles for k-means; each is assigned its own cluster below.
        assignments = profiles.withColumn("group", F.lit(0))
    clustered = _with_centroid_distance(fill_empty_clusters(assignments, num_clusters))
    return clustered.select("cell", "mean_demand", "cluster_no", "squared_distance")
