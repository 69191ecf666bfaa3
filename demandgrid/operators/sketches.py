"""Approximate profiling with mergeable sketches whose size does not grow with the table."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.values import missing_to_null
from demandgrid.operators.profile import aggregate_per_column
from demandgrid.operators.skew import lookup_join

# A sketch of the 2^14 smallest hashes is exact up to that cardinality, and within 0.8% above it.
_DISTINCT_SKETCH_BITS = 14

# Estimated in-memory size of a frequent-value candidate (column name and value hash).
_CANDIDATE_BYTES = 64

_MAX_SKETCH_PARTITIONS = 16_384


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to a bounded number of partitions, without a shuffle.

    Each task sends its sketches to one reducer, whose load must not grow with the table.
    """
    return rows.coalesce(_MAX_SKETCH_PARTITIONS)


def _reducer() -> Column:
    """Return the grouping key for a two-stage sketch merge, which limits fan-in at each stage."""
    return F.floor(F.spark_partition_id() / math.isqrt(_MAX_SKETCH_PARTITIONS))


def distinct_estimates(rows: DataFrame) -> DataFrame:
    """Return the non-missing count and approximate distinct count of each column.

    The estimate depends only on the set of values, not on row order or duplicates.
    """

    def build_partial_agg(name: str) -> Column:
        sketch = F.theta_sketch_agg(name, _DISTINCT_SKETCH_BITS)
        return F.struct(F.count(name).alias("n"), sketch.alias("sketch")).alias(name)

    def build_final_aggs(name: str) -> list[Column]:
        merged_sketch = F.theta_union_agg(f"{name}.sketch", _DISTINCT_SKETCH_BITS)
        return [
            F.zeroifnull(F.sum(f"{name}.n")).alias("n_values"),
            F.theta_sketch_estimate(merged_sketch).alias("approx_distinct"),
        ]

    hashes = {
        name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in rows.columns
    }
    hashed_df = limit_partitions(missing_to_null(rows).withColumns(hashes))
    grouped = hashed_df.withColumn("_reducer", _reducer()).groupBy("_reducer")
    return aggregate_per_column(
        grouped.agg(*map(build_partial_agg, rows.columns)),
        rows.columns,
        build_final_aggs,
    )


def estimate_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return ``n_values`` and approximate quantiles per group, accurate to ``rank_error``."""
    # Use four times the requested accuracy to allow for error from merging partial sketches.
    estimates = F.percentile_approx(
        column, list(probabilities.values()), int(4 / rank_error)
    )
    return (
        limit_partitions(rows.dropna(subset=column))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[i] for i, name in enumerate(probabilities)}
        )
        .drop("estimates")
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return each column's string values found in at least ``share`` of rows, with ``n_rows``.

    The first scan finds a bounded candidate set guaranteed to include them (Misra-Gries).
    The second counts only those candidates, so rare values are never shuffled.
    """
    support = share / 2
    hashed_df = rows.select([F.xxhash64(name).alias(name) for name in columns])
    candidates = (
        limit_partitions(hashed_df)
        .freqItems(list(columns), support)
        .toDF(*columns)
        .unpivot([], list(columns), "column_name", "hashes")
        .select("column_name", F.explode("hashes").alias("value_hash"))
    )
    max_bytes = int(len(columns) * _CANDIDATE_BYTES / support)
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "value_text").dropna()
    unpivoted_df = unpivoted_df.withColumn("value_hash", F.xxhash64("value_text"))
    return (
        lookup_join(
            unpivoted_df, candidates, ["column_name", "value_hash"], "inner", max_bytes
        )
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") / rows.agg(F.count("*")).scalar() >= share)
    )
