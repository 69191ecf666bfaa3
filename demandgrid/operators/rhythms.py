"""Intraday demand patterns per cell: peaks, rush hours, high-demand episodes and coverage gaps.

Each operator first aggregates readings to one row per cell and hour or slot, so subsequent
window partitions stay small regardless of how many readings a cell has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions.clock import SLOTS_PER_DAY, is_rush_hour
from demandgrid.functions.values import round_for_comparison
from demandgrid.operators.grid import aggregate_demand, filter_valid_cell_and_time
from demandgrid.operators.ranking import top_n_per_group
from demandgrid.settings import (
    EVENING_RUSH_HOURS,
    HIGH_DEMAND_THRESHOLD,
    MORNING_RUSH_HOURS,
)

_SLOTS_PER_MASK = SLOTS_PER_DAY // 2


def rank_cells_by_demand(
    readings: DataFrame, period_cols: Sequence[str], n: int = 20
) -> DataFrame:
    """Return the top ``n`` cells by ``mean_demand`` per period (e.g. hour), with ``rank_no``."""
    means = (
        filter_valid_cell_and_time(readings)
        .groupBy(*period_cols, "cell")
        .agg(F.count("*").alias("n_rows"), F.avg("demand").alias("mean_demand"))
    )
    return top_n_per_group(
        means,
        period_cols,
        [round_for_comparison(F.col("mean_demand")).desc(), "cell"],
        n,
    )


def compute_rush_hour_profiles(readings: DataFrame) -> DataFrame:
    """Compute each cell's peak hour and its mean morning-rush, evening-rush and off-peak demand."""
    hour = F.col("hour")
    n_rows = F.col("n_rows")
    demand_sum = F.col("demand_sum")

    def mean_where(condition: Column) -> Column:
        return F.sum(F.when(condition, demand_sum)) / F.sum(F.when(condition, n_rows))

    hourly_mean = demand_sum / n_rows
    peak_sort_key = F.struct(round_for_comparison(hourly_mean), -hour)
    return (
        aggregate_demand(filter_valid_cell_and_time(readings), "cell", "hour")
        .groupBy("cell")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            mean_where(hour.between(*MORNING_RUSH_HOURS)).alias("morning_demand"),
            mean_where(hour.between(*EVENING_RUSH_HOURS)).alias("evening_demand"),
            mean_where(~is_rush_hour(hour)).alias("off_peak_demand"),
            F.max_by(hour, peak_sort_key).alias("peak_hour"),
            F.max_by(hourly_mean, peak_sort_key).alias("peak_demand"),
        )
    )


def find_high_demand_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive slots with high mean demand per cell. Runs may span midnight."""
    high_demand_slots = (
        filter_valid_cell_and_time(readings)
        .groupBy("cell", "day_no", "slot")
        .agg(F.avg("demand").alias("demand"))
        .filter(round_for_comparison(F.col("demand")) >= HIGH_DEMAND_THRESHOLD)
        .withColumn(
            "tick", F.col("day_no").cast("long") * SLOTS_PER_DAY + F.col("slot")
        )
    )
    # Gaps and islands: tick minus row number is constant within a run of consecutive slots.
    episode_id = F.col("tick") - F.row_number().over(
        Window.partitionBy("cell").orderBy("tick")
    )
    return (
        high_demand_slots.withColumn("stretch", episode_id)
        .groupBy("cell", "stretch")
        .agg(
            F.min("day_no").alias("start_day"),
            F.min_by("slot", "tick").alias("start_slot"),
            F.max("day_no").alias("end_day"),
            F.max_by("slot", "tick").alias("end_slot"),
            F.count("*").cast("int").alias("n_slots"),
            F.max("demand").alias("peak_demand"),
        )
        .drop("stretch")
    )


def compute_slot_coverage(readings: DataFrame) -> DataFrame:
    """Count slots with readings and find the longest gap (earliest on ties) per cell and day.

    Each day's slots are encoded as two bitmasks, aggregated in one shuffle. A gap is a run of
    zeros in the resulting binary string.
    """

    def build_half_day_mask(first_slot: int) -> Column:
        bit = first_slot + _SLOTS_PER_MASK - 1 - F.col("slot")
        mask = F.when(
            bit.between(0, _SLOTS_PER_MASK - 1), F.pow(2, bit).cast("long")
        ).otherwise(0)
        return F.lpad(F.bin(F.bit_or(mask)), _SLOTS_PER_MASK, "0")

    daily_masks = (
        filter_valid_cell_and_time(readings)
        .groupBy("cell", "day_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.concat(
                build_half_day_mask(0), build_half_day_mask(_SLOTS_PER_MASK)
            ).alias("slots"),
        )
    )
    gaps = F.split("slots", "1")
    longest_gap = F.array_max(gaps)
    return daily_masks.withColumns(
        {
            "slots_reported": F.size(gaps) - 1,
            "longest_gap": F.length(longest_gap),
            "gap_start": F.when(
                longest_gap != "", F.position(longest_gap, "slots") - 1
            ),
        }
    ).drop("slots")
