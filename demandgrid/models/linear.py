"""Single-pass least squares using tall-and-skinny QR (TSQR) factorisation (Demmel et al., 2012).

Several features are constant within a day or are sums of others, so the solution is not unique.
Spark ML then falls back to an iterative solver that returns an arbitrary solution. Here each task
reduces its partition to a small R factor, the factors are merged by tree aggregation, and the
final factor gives the exact minimum-norm weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.models.examples import NoTrainingRows, to_matrix, exclude_fold
from demandgrid.models.grids import Fit
from demandgrid.schema import FEATURE_COLUMNS
from demandgrid.session import distribute_library

# Relative tolerances below which a feature's variation, or a singular value, is treated as
# floating-point noise.
_CONSTANT_FEATURE_TOLERANCE = 1e-12
_RANK_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """Linear model that predicts the intercept ``base`` plus a weighted sum of the features."""

    base: float
    weights: tuple[float, ...]

    def with_forecast(
        self, df: DataFrame, inputs: Sequence[Column], output_col: str
    ) -> DataFrame:
        """Add the unclipped forecast as ``output_col``."""
        terms = (
            weight * value for weight, value in zip(self.weights, inputs, strict=True)
        )
        return df.withColumn(output_col, sum(terms, F.lit(self.base)))

    def importances(self, n_features: int) -> list[float]:
        """Return the absolute weight of each feature."""
        return [abs(self.weights[feature]) for feature in range(n_features)]

    def to_table(self) -> pa.Table:
        """Serialise the weights to an Arrow table."""
        return pa.table({"feature": range(len(self.weights)), "weight": self.weights})

    @classmethod
    def from_table(cls, base: float, table: pa.Table) -> "LinearModel":
        """Deserialise a model from the output of :meth:`to_table`."""
        return cls(base, tuple(table.sort_by("feature")["weight"].to_pylist()))


def _merge(*stacked: np.ndarray) -> np.ndarray:
    """Return the R factor of the stacked matrices, which has the same least-squares solution."""
    return np.linalg.qr(np.vstack(stacked), mode="r")


def _reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    r_factor = None
    for batch in batches:
        rows = to_matrix(batch.columns).T
        r_factor = _merge(rows) if r_factor is None else _merge(r_factor, rows)
    if r_factor is not None:
        yield pa.record_batch({"triangle": [r_factor.tolist()]})


def _compute_r_factor(examples: DataFrame) -> np.ndarray:
    """Compute the R factor of the augmented matrix ``[1, features, demand]``."""
    augmented_df = examples.select(F.lit(1.0).alias("one"), *FEATURE_COLUMNS, "demand")
    zero_value = np.zeros((0, len(augmented_df.columns)))
    r_factors = augmented_df.mapInArrow(
        _reduce_partition, "triangle array<array<double>>"
    ).rdd
    r_factor = r_factors.treeAggregate(
        zero_value, lambda acc, row: _merge(acc, row.triangle), _merge
    )
    if not len(r_factor):
        raise NoTrainingRows("A linear model needs at least one training row")
    return r_factor


def _solve_min_norm(design: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares weights."""
    # Scale the features before estimating the rank, so large-magnitude ones cannot dominate.
    scale = np.linalg.norm(design, axis=0)
    u, singular_values, vt = np.linalg.svd(design / scale)
    rank = np.count_nonzero(singular_values > _RANK_TOLERANCE * singular_values[0])
    inverse = u[:, :rank] / singular_values[:rank] @ vt[:rank] / scale
    weights = demand @ inverse

    is_dependent = np.linalg.norm(vt[rank:], axis=0) > _CONSTANT_FEATURE_TOLERANCE
    null_space = np.linalg.qr((vt[rank:] * is_dependent / scale).T).Q
    weights -= null_space @ (weights @ null_space)
    # One step of iterative refinement corrects the floating-point error from the projection.
    return weights + (demand - design @ weights) @ inverse


def _solve(r_factor: np.ndarray, fit_intercept: bool) -> LinearModel:
    """Solve for the model given an R factor. Constant features get zero weight."""
    # Dropping the first row gives the R factor of the centred columns.
    system = r_factor[1:] if fit_intercept else r_factor
    design, demand = system[:, 1:-1], system[:, -1]
    ones_norm, *norms, _ = np.linalg.norm(r_factor, axis=0)
    is_varying = np.linalg.norm(
        design, axis=0
    ) > _CONSTANT_FEATURE_TOLERANCE * np.maximum(norms, ones_norm)

    weights = np.zeros(len(is_varying))
    if is_varying.any():
        weights[is_varying] = _solve_min_norm(design[:, is_varying], demand)
    means = r_factor[0, 1:] / r_factor[0, 0]
    intercept = means[-1] - means[:-1] @ weights if fit_intercept else 0.0
    return LinearModel(float(intercept), tuple(weights.tolist()))


def fit_linear(examples: DataFrame, fits: Sequence[Fit]) -> list[LinearModel]:
    """Train a least-squares model for each fit. Fits with the same held-out fold share one scan."""
    distribute_library(examples.sparkSession)
    folds = {fit.held_out for fit in fits}
    r_factors = {
        fold: _compute_r_factor(exclude_fold(examples, fold)) for fold in folds
    }
    return [_solve(r_factors[fit.held_out], fit.setting.intercept) for fit in fits]
