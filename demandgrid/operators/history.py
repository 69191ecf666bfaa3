"""Lagged demand features and surge detection against a historical baseline.

Readings are pre-aggregated by cell and 15-minute slot, so a cell's window holds at most one row
per slot regardless of its reading count. The totals are partitioned into square spatial *tiles*
before being exploded to neighbouring cells, so the ninefold fan-out is never shuffled.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import clock, geohash
from demandgrid.functions.values import round_for_comparison
from demandgrid.operators import grid
from demandgrid.operators.copies import deduplicate_by_key
from demandgrid.operators.encoding import overall_mean_subquery, smoothed_mean
from demandgrid.operators.skew import lookup_join
from demandgrid.operators.splits import filter_training_day
from demandgrid.settings import DEFAULT_DEMAND, HIGH_DEMAND_THRESHOLD, TRAINING_DAY
from demandgrid.sources.storage import materialize

_SLOTS_PER_HOUR = clock.SLOTS_PER_DAY // clock.HOURS_PER_DAY
_NEIGHBOURHOOD_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
_CELL_TIME_KEYS = ["x", "y", "tick"]

# A tile is 2**_TILE_BITS cells wide. Totals on its boundary are replicated to adjacent tiles.
_TILE_BITS = 4

# Number of rows a task can aggregate and sort in memory.
_ROWS_PER_TASK = 2_000_000

_SURGE_FACTOR = 2


def _with_cell_time_keys(df: DataFrame) -> DataFrame:
    """Add the grid position and absolute slot index ``tick``; null for an invalid cell or time."""
    is_valid = geohash.is_cell(F.col("geohash")) & clock.is_valid_time("time_of_day")
    slot = clock.time_slot(*clock.parse_hour_and_minute("time_of_day"))
    tick = F.col("day_no").cast("long") * clock.SLOTS_PER_DAY + slot
    df = df.withColumn("cell", F.when(is_valid, F.lower("geohash")))
    return grid.with_grid_position(df).withColumn(
        "tick", F.when(F.isnotnull("cell"), tick)
    )


def _tile_id(x: Column, y: Column) -> Column:
    tile_x = F.shiftright(F.pmod(x, F.lit(geohash.GRID_SIZE)), _TILE_BITS)
    return tile_x * geohash.GRID_SIZE + F.shiftright(y, _TILE_BITS)


def _group_by_tile(observations: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Partition slot totals and lookup keys by ``tile``, including totals of bordering cells."""
    x, y = F.col("x"), F.col("y")
    slot_totals = grid.aggregate_demand(
        grid.filter_valid_cell_and_time(observations), "cell", "day_no", "slot"
    )
    corner_tiles = F.array(
        *[_tile_id(x + dx, y + dy) for dx, dy in _NEIGHBOURHOOD_OFFSETS if dx and dy]
    )
    totals = grid.with_grid_position(slot_totals).select(
        "x",
        "y",
        (F.col("day_no").cast("long") * clock.SLOTS_PER_DAY + F.col("slot")).alias(
            "tick"
        ),
        "n_rows",
        "demand_sum",
        F.explode(F.array_distinct(corner_tiles)).alias("tile"),
    )
    distinct_keys = lookup_keys.select(*_CELL_TIME_KEYS).dropna().distinct()
    distinct_keys = distinct_keys.withColumns(
        {"is_wanted": F.lit(True), "tile": _tile_id(x, y)}
    )
    # Each total explodes into nine rows, which Spark does not account for when sizing partitions.
    max_rows = len(_NEIGHBOURHOOD_OFFSETS) * observations.count() + lookup_keys.count()
    num_partitions = max(
        max_rows // _ROWS_PER_TASK,
        lookup_keys.sparkSession.sparkContext.defaultParallelism,
    )
    return totals.unionByName(distinct_keys, allowMissingColumns=True).repartition(
        num_partitions, "tile"
    )


def _build_cell_timelines(observations: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Compute own and neighbour totals per cell and tick, flagging lookup keys as ``is_wanted``."""
    to_x, to_y = F.col("to_x"), F.col("to_y")
    is_same_cell = (to_x == F.col("x")) & (to_y == F.col("y"))
    sums = [
        F.sum(F.when(condition, F.col(name))).alias(f"{prefix}_{name}")
        for prefix, condition in (("own", is_same_cell), ("near", ~is_same_cell))
        for name in ("n_rows", "demand_sum")
    ]
    return (
        grid.explode_neighbours(
            _group_by_tile(observations, lookup_keys), _NEIGHBOURHOOD_OFFSETS
        )
        .filter(
            (_tile_id(to_x, to_y) == F.col("tile"))
            & (is_same_cell | F.isnull("is_wanted"))
        )
        .groupBy("tile", "to_x", "to_y", "tick")
        .agg(F.max("is_wanted").alias("is_wanted"), *sums)
        .withColumnsRenamed({"to_x": "x", "to_y": "y"})
    )


def history_features(
    observations: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute lagged cell and neighbour demand features for each reading in ``tables``.

    Each table's first column is its id. ``last_demand`` is the mean of the cell's most recent
    prior slot with observations, ``last_age`` ticks ago. The other features are means over the past
    hour, the past day, the same slot a day ago, and the past hour in the eight neighbouring cells.
    The reading's own slot and later slots are excluded to prevent target leakage.
    All features are null if the cell or time is invalid.
    """
    readings = [
        deduplicate_by_key(
            _with_cell_time_keys(df).select(
                F.col(df.columns[0]).alias("reading_id"), *_CELL_TIME_KEYS
            ),
            "reading_id",
        ).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    ]
    readings = materialize(reduce(DataFrame.union, readings))
    cell_window = Window.partitionBy("tile", "x", "y").orderBy("tick")

    def rolling_mean(prefix: str, max_lag: int, min_lag: int = 1) -> Column:
        window = cell_window.rangeBetween(-max_lag, -min_lag)
        return F.sum(f"{prefix}_demand_sum").over(window) / F.sum(
            f"{prefix}_n_rows"
        ).over(window)

    def last_observed(value: Column) -> Column:
        window = cell_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(F.when(F.col("own_n_rows") > 0, value), ignorenulls=True).over(
            window
        )

    cell_features = {
        "last_demand": last_observed(F.col("own_demand_sum") / F.col("own_n_rows")),
        "last_age": F.col("tick") - last_observed(F.col("tick")),
        "past_hour_demand": rolling_mean("own", _SLOTS_PER_HOUR),
        "past_day_demand": rolling_mean("own", clock.SLOTS_PER_DAY),
        "day_ago_demand": rolling_mean("own", clock.SLOTS_PER_DAY, clock.SLOTS_PER_DAY),
    }
    feature_names = [*cell_features, "neighbour_demand"]
    slot_features = (
        _build_cell_timelines(observations, readings)
        .withColumn("neighbour_demand", rolling_mean("near", _SLOTS_PER_HOUR))
        .filter(F.col("is_wanted") | F.isnotnull("own_n_rows"))
        .withColumns(cell_features)
        .filter("is_wanted")
    )
    slot_features = materialize(slot_features.select(*_CELL_TIME_KEYS, *feature_names))
    return lookup_join(readings, slot_features, _CELL_TIME_KEYS).select(
        "table_name", "reading_id", *feature_names
    )


def detect_surges(readings: DataFrame) -> DataFrame:
    """Return slots after the training day where demand is high and at least twice the baseline.

    The baseline for a cell and hour is its training-day mean, shrunk towards the cell mean, which
    is in turn shrunk towards the global mean. Sparse history thus gives a conservative estimate.
    """
    n_rows = F.zeroifnull("usual_rows")
    demand_sum = F.zeroifnull("demand_sum")
    hourly_totals = grid.aggregate_demand(
        grid.filter_valid_cell_and_time(filter_training_day(readings)), "cell", "hour"
    )
    hourly_totals = materialize(hourly_totals)
    global_mean = F.coalesce(
        overall_mean_subquery(hourly_totals), F.lit(DEFAULT_DEMAND)
    )
    cell_totals = hourly_totals.groupBy("cell").agg(
        F.sum("demand_sum").alias("cell_sum"), F.sum("n_rows").alias("cell_rows")
    )
    cell_mean = smoothed_mean(
        F.zeroifnull("cell_sum"), F.zeroifnull("cell_rows"), global_mean
    )
    mean_demand = round_for_comparison(F.col("mean_demand"))
    return (
        grid.filter_valid_cell_and_time(readings.filter(F.col("day_no") > TRAINING_DAY))
        .groupBy("cell", "day_no", "hour", "slot")
        .agg(F.count("*").alias("n_rows"), F.avg("demand").alias("mean_demand"))
        .filter(mean_demand >= HIGH_DEMAND_THRESHOLD)
        .join(cell_totals, "cell", "left")
        .join(
            hourly_totals.withColumnRenamed("n_rows", "usual_rows"),
            ["cell", "hour"],
            "left",
        )
        .withColumns(
            {
                "usual_rows": n_rows,
                "usual_demand": smoothed_mean(demand_sum, n_rows, cell_mean),
            }
        )
        .filter(
            mean_demand >= round_for_comparison(_SURGE_FACTOR * F.col("usual_demand"))
        )
        .select(
            "cell",
            "day_no",
            "slot",
            "n_rows",
            "mean_demand",
            "usual_rows",
            "usual_demand",
        )
    )
