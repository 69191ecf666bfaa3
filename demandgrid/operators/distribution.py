"""Demand distributions: histograms, kernel density estimates and box plot statistics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from demandgrid.operators.quantiles import QUARTILES, compute_grouped_quantiles
from demandgrid.operators.skew import lookup_join
from demandgrid.sources.storage import materialize
from demandgrid.sources.tables import create_local_dataframe

# Fine bin width, in bandwidths. Values are replaced by their bin's mean before the kernel is
# applied, which changes each density by at most 0.07%.
_FINE_BIN_WIDTH = 1 / 128

# Beyond this many bandwidths the kernel is below 3e-18 of its peak.
_KERNEL_RADIUS = 9

_FENCE_IN_IQRS = 1.5
_BOX_KEYS = ("dimension", "label")
_BOX_QUANTILES = dict(zip(("q1", "median_demand", "q3"), QUARTILES))


def _scales() -> dict[str, Column]:
    return {"plain": F.col("demand"), "log": F.log1p("demand")}


def demand_moments(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute demand totals per key, plus the min, max, mean and variance on each scale.

    The results can be rolled up over any of the keys, so several analyses can share one scan.
    """
    agg_funcs = {"low": F.min, "high": F.max, "mean": F.avg, "variance": F.var_pop}
    scale_stats = [
        agg_func(value).alias(f"{scale}_{name}")
        for scale, value in _scales().items()
        for name, agg_func in agg_funcs.items()
    ]
    totals = [F.count("*").alias("n_rows"), F.sum("demand").alias("demand_sum")]
    return materialize(readings.groupBy(*keys).agg(*totals, *scale_stats))


def _merge_moments(moments: DataFrame) -> Row:
    """Return the overall count, min, max, mean and sample standard deviation for each scale."""
    n = F.col("n_rows")
    means = [
        F.try_divide(F.sum(n * F.col(f"{scale}_mean")), F.sum(n)) for scale in _scales()
    ]

    def build_summary(scale: str, mean: float | None) -> Column:
        mean = F.lit(mean).cast("double")
        sum_of_squares = F.sum(
            n * (F.col(f"{scale}_variance") + (F.col(f"{scale}_mean") - mean) ** 2)
        )
        return F.struct(
            F.zeroifnull(F.sum(n)).alias("n"),
            F.min(f"{scale}_low").alias("low"),
            F.max(f"{scale}_high").alias("high"),
            mean.alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("spread"),
        ).alias(scale)

    return moments.agg(
        *map(build_summary, _scales(), moments.agg(*means).first())
    ).first()


class Distribution:
    """Histograms and density curves of demand and ln(1 + demand), computed from one scan.

    The scan aggregates rows into fine bins. Each bin contributes only to points within the kernel
    radius, so kernel evaluation cost is nearly independent of table size. Pass ``moments`` from
    :func:`demand_moments` to skip the additional scan that determines the axes.
    """

    def __init__(
        self,
        readings: DataFrame,
        moments: DataFrame | None = None,
        bins: int = 50,
        points: int = 200,
    ):
        self._spark = readings.sparkSession
        self._bins = bins
        self._points = points
        self.summaries = _merge_moments(moments or demand_moments(readings))
        scale_stats = {
            name: stats for name, stats in self.summaries.asDict().items() if stats.n
        }
        self._axes = {name: self._axis(stats) for name, stats in scale_stats.items()}
        self._pools = self._pool(readings) if scale_stats else None

    def _axis(self, stats: Row) -> dict[str, float | None]:
        """Compute the axis range and the bandwidth (Scott's rule).

        Constant demand gets a span of 1 centred on its value, and no density curve.
        """
        margin = 0.5 if stats.low == stats.high else 0.0
        low = stats.low - margin
        high = stats.high + margin
        bandwidth = (
            stats.spread * stats.n**-0.2 if not margin and stats.spread > 0 else None
        )
        return {"low": low, "span": high - low, "bandwidth": bandwidth, "n": stats.n}

    def _pool(self, readings: DataFrame) -> DataFrame:
        scale_structs = [
            F.struct(
                F.lit(scale).alias("scale_name"),
                (_scales()[scale] - axis["low"]).alias("offset"),
                *[
                    F.lit(value).cast("double").alias(name)
                    for name, value in axis.items()
                ],
            )
            for scale, axis in self._axes.items()
        ]
        bin_no = F.floor(F.col("offset") / F.col("span") * self._bins).cast("int")
        bin_no = F.least(bin_no, F.lit(self._bins - 1)).alias("bin_no")
        fine_bin = F.floor(
            F.col("offset") / F.col("bandwidth") / _FINE_BIN_WIDTH
        ).alias("pool_no")
        return materialize(
            readings.select(F.inline(F.array(*scale_structs)))
            .groupBy("scale_name", "span", "bandwidth", "n", bin_no, fine_bin)
            .agg(F.count("*").alias("n_rows"), F.sum("offset").alias("offsets"))
        )

    def histograms(self) -> DataFrame:
        """Return equal-width histograms, including empty bins."""
        bins = self._bins
        edges = create_local_dataframe(
            self._spark,
            [
                (
                    name,
                    i,
                    *(axis["low"] + edge * axis["span"] / bins for edge in (i, i + 1)),
                )
                for name, axis in self._axes.items()
                for i in range(bins)
            ],
            "scale_name string, bin_no int, bin_low double, bin_high double",
        )
        if not self._axes:
            return edges.withColumn("n_rows", F.lit(0).cast("long"))
        counts = self._pools.groupBy("scale_name", "bin_no").agg(
            F.sum("n_rows").alias("n_rows")
        )
        return edges.join(counts, ["scale_name", "bin_no"], "left").fillna(
            0, ["n_rows"]
        )

    def densities(self) -> DataFrame:
        """Return Gaussian kernel density estimates at equally spaced points."""
        last_point = self._points - 1
        curve = create_local_dataframe(
            self._spark,
            [
                (
                    name,
                    i,
                    axis["low"] + i * (axis["span"] / last_point),
                    axis["bandwidth"],
                )
                for name, axis in self._axes.items()
                for i in range(self._points)
                if axis["bandwidth"]
            ],
            "scale_name string, point_no int, x double, bandwidth double",
        )
        if not self._axes:
            return curve.withColumn("density", F.lit(0.0))

        offset = F.col("offset")
        step = F.col("span") / last_point
        bandwidth = F.col("bandwidth")
        radius = _KERNEL_RADIUS * bandwidth
        start_index = F.greatest(F.floor((offset - radius) / step), F.lit(0)).cast(
            "int"
        )
        end_index = F.least(F.ceil((offset + radius) / step), F.lit(last_point)).cast(
            "int"
        )
        z = (F.col("point_no") * step - offset) / bandwidth
        kernel = F.exp(-z * z / 2) / (bandwidth * math.sqrt(math.tau))
        estimates = (
            self._pools.dropna(subset="bandwidth")
            .groupBy("scale_name", "span", "bandwidth", "n", "pool_no")
            .agg(
                (F.sum("n_rows") / F.col("n")).alias("share"),
                (F.sum("offsets") / F.sum("n_rows")).alias("offset"),
            )
            .withColumn("point_no", F.explode(F.sequence(start_index, end_index)))
            .groupBy("scale_name", "point_no")
            .agg(F.sum(F.col("share") * kernel).alias("density"))
        )
        return curve.join(estimates, ["scale_name", "point_no"], "left").fillna(
            0.0, ["density"]
        )


def histograms(readings: DataFrame, bins: int = 50) -> DataFrame:
    """Return equal-width histograms of demand and ln(1 + demand), including empty bins."""
    return Distribution(readings, bins=bins).histograms()


def densities(readings: DataFrame, points: int = 200) -> DataFrame:
    """Return Gaussian kernel density estimates of demand and ln(1 + demand), using Scott's rule."""
    return Distribution(readings, points=points).densities()


def _unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    return df.unpivot(list(id_cols), list(dimensions), *_BOX_KEYS).dropna(
        subset="label"
    )


def demand_quartiles(
    readings: DataFrame, dimensions: Sequence[str], moments: DataFrame | None = None
) -> DataFrame:
    """Compute exact demand quartiles per dimension and label.

    Pass ``moments`` grouped by the same dimensions to avoid an extra scan.
    """
    moments = moments or demand_moments(readings, *dimensions)
    bounds = (
        _unpivot_dimensions(moments, dimensions, "n_rows", "plain_low", "plain_high")
        .groupBy(*_BOX_KEYS)
        .agg(
            F.sum("n_rows").alias("n_values"),
            F.min("plain_low").alias("low"),
            F.max("plain_high").alias("high"),
        )
    )
    values = _unpivot_dimensions(readings, dimensions, F.col("demand").alias("value"))
    return compute_grouped_quantiles(values, _BOX_KEYS, _BOX_QUANTILES, bounds)


def box_statistics(
    readings: DataFrame, dimensions: Sequence[str], quartiles: DataFrame | None = None
) -> DataFrame:
    """Compute exact demand quartiles, whiskers and outlier counts per dimension and label."""
    quartiles = quartiles or demand_quartiles(readings, dimensions)
    values = _unpivot_dimensions(readings, dimensions, F.col("demand").alias("value"))
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    lower_fence = q1 - _FENCE_IN_IQRS * (q3 - q1)
    upper_fence = q3 + _FENCE_IN_IQRS * (q3 - q1)
    return (
        lookup_join(values, quartiles, _BOX_KEYS, "inner")
        .groupBy(*_BOX_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            *[F.max(name).alias(name) for name in _BOX_QUANTILES],
            F.min(F.least(q1, F.when(value >= lower_fence, value))).alias(
                "whisker_low"
            ),
            F.max(F.greatest(q3, F.when(value <= upper_fence, value))).alias(
                "whisker_high"
            ),
            F.count_if(~value.between(lower_fence, upper_fence)).alias("n_outliers"),
        )
    )
