"""Bootstrap confidence intervals for group means, without materialising the resampled rows.

In a Poisson bootstrap (Chamandy et al., 2012) each row gets a Poisson(1) weight in each resample.
Identical rows have a combined Poisson(count) weight, so one draw per distinct value is enough.
Tasks pre-aggregate their draws and shuffle only two partial sums per group and resample.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.functions.hashing import GOLDEN_GAMMA, mix64
from demandgrid.session import distribute_library
from demandgrid.settings import SEED

# Up to this count, draws come from a lookup table indexed by 16 random bits.
_MAX_TABULATED_COUNT = 32
_DRAW_VALUES = 2**16

_VALUES_PER_BATCH = 128


@cache
def _poisson_quantiles(mean: int) -> np.ndarray:
    pmf = np.exp(-mean) * np.cumprod([1, *(mean / np.arange(1, 200))])
    levels = (np.arange(_DRAW_VALUES) + 0.5) / _DRAW_VALUES
    return np.searchsorted(np.cumsum(pmf), levels).astype(np.uint8)


def _draw_resample_weights(seeds: np.ndarray, count: int, resamples: int) -> np.ndarray:
    """Draw a Poisson weight per value and resample, for values that occur ``count`` times."""
    if count > _MAX_TABULATED_COUNT:
        return np.array(
            [np.random.default_rng(seed).poisson(count, resamples) for seed in seeds]
        )
    offsets = np.arange(-(-resamples // 4), dtype=np.uint64) * GOLDEN_GAMMA
    return _poisson_quantiles(count)[
        mix64(seeds[:, None] + offsets).view("<u2")[:, :resamples]
    ]


def _partial_sums(batch: pa.RecordBatch, resamples: int) -> dict:
    """Compute a single-group batch's partial aggregates for the observed data and each resample."""
    demand = batch["demand"].to_numpy()
    counts = batch["count"].to_numpy()
    seeds = batch["seed"].to_numpy().view(np.uint64)
    sums = np.zeros((2, resamples))
    for count in np.unique(counts).tolist():
        indices = np.flatnonzero(counts == count)
        for chunk in np.array_split(indices, -(-len(indices) // _VALUES_PER_BATCH)):
            weights = _draw_resample_weights(seeds[chunk], count, resamples).astype(
                float
            )
            sums += weights.sum(axis=0), np.einsum("i,ij->j", demand[chunk], weights)
    stats = {
        "n": counts.sum(),
        "total": counts @ demand,
        "low": demand.min(),
        "high": demand.max(),
    }
    aggregates = stats | {"rows": sums[0], "demand": sums[1]}
    return {
        "label": batch["label"][:1],
        **{name: [value] for name, value in aggregates.items()},
    }


def _resample(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].dictionary_encode().indices.to_numpy()
        for label in np.unique(labels):
            yield pa.record_batch(
                _partial_sums(batch.filter(labels == label), resamples)
            )


def bootstrap_mean_intervals(
    readings: DataFrame,
    key: str,
    resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute mean demand for each non-null ``key``, with a percentile bootstrap interval.

    Draws are seeded from the values, so intervals do not depend on partitioning or row order. Very
    small groups can produce empty resamples, which have no mean and are excluded.
    """
    distribute_library(readings.sparkSession)
    demand_df = readings.select(F.col(key).alias("label"), "demand").dropna(
        subset="label"
    )
    resampled = (
        demand_df.groupBy("label", "demand")
        .count()
        .withColumn("seed", F.xxhash64(F.lit(seed), "label", "demand"))
        .mapInArrow(
            partial(_resample, resamples=resamples),
            f"label {dict(demand_df.dtypes)['label']}, n bigint, total double, low double,"
            " high double, rows array<double>, demand array<double>",
        )
        .select(
            "*", F.posexplode(F.arrays_zip("rows", "demand")).alias("resample", "drawn")
        )
        .groupBy("label", "resample")
        .agg(
            F.sum("n").alias("n_rows"),
            (F.sum("total") / F.sum("n")).alias("mean_demand"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.try_divide(F.sum("drawn.demand"), F.sum("drawn.rows")).alias("mean"),
        )
    )
    ci_bounds = [
        F.least(
            F.greatest(F.percentile("mean", quantile), F.min("low")), F.max("high")
        ).alias(name)
        for name, quantile in (
            ("ci_low", (1 - confidence) / 2),
            ("ci_high", (1 + confidence) / 2),
        )
    ]
    observed_stats = [F.max(name).alias(name) for name in ("n_rows", "mean_demand")]
    return resampled.groupBy(F.col("label").alias(key)).agg(*observed_stats, *ci_bounds)
