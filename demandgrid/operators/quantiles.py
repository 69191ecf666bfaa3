"""Exact order statistics without sorting, shuffling or collecting the values.

The search tracks the value range containing each target rank. Each scan builds an equal-width
histogram of that range and narrows it to the bucket containing the rank. Only bucket counts are
shuffled. A trillion values take about four scans regardless of group skew, whereas Spark's
``percentile`` gathers each group's values in a single task.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions.values import missing_to_null, to_sql_literal
from demandgrid.operators.skew import lookup_join, estimate_table_bytes
from demandgrid.sources.storage import materialize

# Maps a group size to an array of zero-based target ranks.
RankSelector = Callable[[Column], Column]

QUARTILES = (0.25, 0.5, 0.75)

_NUM_BUCKETS = 4_096

# Ranges with at most this many values are grouped by exact value instead of by bucket.
_RESOLVED_AT = 32_768


class ValueRange(NamedTuple):
    """An inclusive value range, with the total count and the counts below and inside it."""

    n_values: int
    below: int
    inside: int
    low: float
    high: float

    def holds(self, rank: int) -> bool:
        """Return whether this range contains the value at ``rank``."""
        return self.below <= rank < self.below + self.inside


def _initial_range(column: str) -> Column:
    count_sql = f"count(`{column}`)"
    return F.expr(
        f"struct({count_sql} AS n_values, 0L AS below, {count_sql} AS inside,"
        f" min(`{column}`) AS low, max(`{column}`) AS high)"
    )


def _refine_ranges(
    joined_df: DataFrame, keys: Sequence[str], rank_selector: RankSelector
) -> DataFrame:
    """Return the buckets containing a target rank, given values joined to unresolved ranges."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    below, inside = F.col("below"), F.col("inside")
    # Halve before subtracting to avoid floating-point overflow.
    half_width = high / 2 - low / 2
    use_buckets = (inside > _RESOLVED_AT) & (half_width > 0)
    buckets = (
        joined_df.filter(value.between(low, high))
        .groupBy(
            *keys,
            "n_values",
            "below",
            F.when(
                use_buckets, F.floor((value / 2 - low / 2) / half_width * _NUM_BUCKETS)
            ).alias("bucket"),
            F.when(~use_buckets, value).alias("single_value"),
        )
        .agg(
            F.count("*").alias("inside"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    window = Window.partitionBy(*keys, "below").orderBy(low)
    return (
        buckets.withColumn("below", below + F.sum(inside).over(window) - inside)
        .filter(F.exists(rank_selector(F.col("n_values")), _contains_rank))
        .drop("bucket", "single_value")
    )


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("inside"))


def _join_ranges(
    df: DataFrame, column_index: int, ranges: Sequence[ValueRange]
) -> DataFrame:
    """Filter a column to values within ``ranges`` and attach the matching range to each."""
    cases = {
        f"value BETWEEN {to_sql_literal(r.low)} AND {to_sql_literal(r.high)}": ", ".join(
            f"{to_sql_literal(value)} AS {name}" for name, value in r._asdict().items()
        )
        for r in ranges
    }
    when_clauses = " ".join(
        f"WHEN {predicate} THEN struct({fields})" for predicate, fields in cases.items()
    )
    return (
        df.select(F.col(df.columns[column_index]).alias("value"))
        .filter(" OR ".join(cases))
        .selectExpr(
            f"{column_index} AS column_no",
            "value",
            f"inline(array(CASE {when_clauses} END))",
        )
    )


def find_values_at_ranks(
    df: DataFrame, rank_selector: RankSelector
) -> list[list[ValueRange]]:
    """Return the single-value ranges containing each column's target ranks.

    Columns must be all doubles or all integers. Nulls are ignored.
    """
    initial_ranges = [
        ValueRange(*fields)
        for fields in df.agg(*map(_initial_range, df.columns)).first()
    ]
    column_ranges = [[r] if r.n_values else [] for r in initial_ranges]
    while any(
        unresolved := [
            [r for r in ranges if r.low < r.high] for ranges in column_ranges
        ]
    ):
        joined_dfs = [
            _join_ranges(df, i, ranges) for i, ranges in enumerate(unresolved) if ranges
        ]
        column_ranges = [
            [r for r in ranges if r.low == r.high] for ranges in column_ranges
        ]
        refined_df = _refine_ranges(
            reduce(DataFrame.union, joined_dfs), ["column_no"], rank_selector
        )
        for column_index, *fields in refined_df.select(
            "column_no", *ValueRange._fields
        ).collect():
            column_ranges[column_index].append(ValueRange(*fields))
    return column_ranges


def _interpolation_ranks(probabilities: Sequence[float]) -> RankSelector:
    return lambda n: F.array(
        *[
            round_fn((n - 1) * p)
            for p in probabilities
            for round_fn in (F.floor, F.ceil)
        ]
    )


def compute_column_quantiles(
    df: DataFrame, probabilities: Sequence[float]
) -> list[list[float | None]]:
    """Compute exact, linearly interpolated quantiles per double column (None if it has no values)."""

    def interpolate_quantile(
        ranges: list[ValueRange], probability: float
    ) -> float | None:
        if not ranges:
            return None
        position = (ranges[0].n_values - 1) * probability
        lower, upper = (
            next(r.low for r in ranges if r.holds(round_fn(position)))
            for round_fn in (math.floor, math.ceil)
        )
        return (
            lower
            if lower == upper
            else lower * (1 - position % 1) + upper * (position % 1)
        )

    column_ranges = find_values_at_ranks(
        missing_to_null(df), _interpolation_ranks(probabilities)
    )
    return [
        [interpolate_quantile(ranges, p) for p in probabilities]
        for ranges in column_ranges
    ]


def median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of a column's non-missing values, or None if there are none."""
    return compute_column_quantiles(df.select(column), [0.5])[0][0]


def compute_grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    group_stats: DataFrame | None = None,
) -> DataFrame:
    """Compute exact, interpolated quantiles of ``value`` per group.

    ``probabilities`` maps output column names to quantile levels. The input must have no missing
    values. Ranges stay in a DataFrame, so there is no limit on the number of groups.
    Pass ``group_stats`` (``n_values``, ``low`` and ``high`` per group) to skip the first scan.
    """
    rank_selector = _interpolation_ranks(list(probabilities.values()))
    is_unresolved = F.col("low") < F.col("high")
    if group_stats is None:
        group_stats = df.groupBy(*keys).agg(_initial_range("value").alias("range"))
        group_stats = group_stats.select(*keys, "range.*")
    initial_counts = {"below": F.lit(0).cast("long"), "inside": F.col("n_values")}
    ranges = materialize(group_stats.withColumns(initial_counts))
    while unresolved_bytes := estimate_table_bytes(ranges.filter(is_unresolved)):
        joined_df = lookup_join(
            df, ranges.filter(is_unresolved), keys, "inner", unresolved_bytes
        )
        ranges = materialize(
            ranges.filter(~is_unresolved).unionByName(
                _refine_ranges(joined_df, keys, rank_selector)
            )
        )

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("n_values") - 1) * probability
        lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("low")))
        upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("low")))
        return lower + F.max(position % 1) * (upper - lower)

    return ranges.groupBy(*keys).agg(
        *[interpolate_quantile(p).alias(name) for name, p in probabilities.items()]
    )
