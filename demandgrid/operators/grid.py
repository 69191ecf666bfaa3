"""Map rows to coordinates, grid cells and time slots."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.functions import clock, geohash
from demandgrid.settings import DEFAULT_LATITUDE, DEFAULT_LONGITUDE


def with_centroid(df: DataFrame, column: str = "geohash") -> DataFrame:
    """Add the geohash centroid's ``latitude`` and ``longitude``; null for invalid geohashes."""
    geohash_col = F.col(column)
    latitude, longitude = geohash.centre("_valid", "_code")
    return (
        df.withColumn(
            "_valid", F.when(geohash.is_valid(geohash_col), F.lower(geohash_col))
        )
        .withColumn("_code", geohash.decode_cell("_valid"))
        .withColumns({"latitude": latitude, "longitude": longitude})
        .drop("_valid", "_code")
    )


def with_centroid_or_default(df: DataFrame, column: str = "geohash") -> DataFrame:
    """Like :func:`with_centroid`, but use the default coordinates for invalid geohashes."""
    return with_centroid(df, column).withColumns(
        {
            "latitude": F.coalesce("latitude", F.lit(DEFAULT_LATITUDE)),
            "longitude": F.coalesce("longitude", F.lit(DEFAULT_LONGITUDE)),
        }
    )


def build_location_table(tables: Sequence[DataFrame]) -> DataFrame:
    """Return the distinct non-null geohashes in ``tables`` with a validity flag and coordinates."""
    geohashes = (
        reduce(DataFrame.union, [df.select("geohash") for df in tables])
        .dropna()
        .distinct()
    )
    return with_centroid_or_default(
        geohashes.withColumn("is_valid", geohash.is_valid(F.col("geohash")))
    )


def cell_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose geohash is a valid cell, adding the lowercase geohash as ``cell``."""
    return df.filter(geohash.is_cell(F.col("geohash"))).withColumn(
        "cell", F.lower("geohash")
    )


def filter_valid_cell_and_time(df: DataFrame) -> DataFrame:
    """Keep rows with a valid cell and time, adding ``cell``, ``hour``, ``minute`` and ``slot``."""
    hour, minute = clock.parse_hour_and_minute("time_of_day")
    return (
        cell_rows(df.filter(clock.is_valid_time("time_of_day")))
        .withColumns({"hour": hour, "minute": minute})
        .withColumn("slot", clock.time_slot(F.col("hour"), F.col("minute")))
    )


def aggregate_demand(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_rows`` and ``demand_sum`` per key. Partial aggregation avoids hot-key skew."""
    return readings.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.sum("demand").alias("demand_sum")
    )


def with_grid_position(cells: DataFrame) -> DataFrame:
    """Add the grid indexes ``x`` and ``y``, and a ``code`` with the same sort order as ``cell``."""
    x, y = geohash.grid_position("code")
    return cells.withColumn("code", geohash.decode_cell("cell")).withColumns(
        {"x": x, "y": y}
    )


def explode_neighbours(
    cells: DataFrame, offsets: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return one row per cell and offset, with the neighbour's position in ``to_x`` and ``to_y``.

    Longitude wraps at the antimeridian. Positions beyond a pole are dropped.
    """
    offset_array = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets]
    )
    to_x = F.pmod(F.col("x") + F.col("dx"), F.lit(geohash.GRID_SIZE))
    return (
        cells.select("*", F.inline(offset_array))
        .withColumns({"to_x": to_x, "to_y": F.col("y") + F.col("dy")})
        .filter(F.col("to_y").between(0, geohash.GRID_SIZE - 1))
        .drop("dx", "dy")
    )
