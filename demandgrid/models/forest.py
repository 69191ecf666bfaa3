"""Random forests, trained and evaluated with Spark ML.

A forest is a sequence of tree batches, each a Spark ML model. A large forest keeps its batches in
shared storage and sums their predictions a few batches at a time. No forest has to fit in memory,
and one with fewer trees is a prefix of a larger one. Likewise, a shallow forest is a deeper one
truncated by depth, so cross-validation does not retrain it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.models.examples import NoTrainingRows, exclude_fold
from demandgrid.models.grids import Fit, ModelConfig
from demandgrid.schema import FEATURE_COLUMNS
from demandgrid.session import run_concurrently
from demandgrid.settings import SEED
from demandgrid.sources import storage

_SPLIT_POINTS = 64

# Spark ML ships all unfinished trees with every pass, so deep trees are trained in small batches.
# A forest with more nodes than this is also kept in storage instead of memory.
_NODES_PER_FIT = 2**17

# A scan evaluates batches until it reaches either limit, then materializes its running sums.
_NODES_PER_SCAN = 2**19
_BATCHES_PER_SCAN = 16

# Spark ML adds the partition index to the seed, so seeds must be spaced apart to avoid overlap.
_SEED_STRIDE = 2**32

# Up to this many nodes, a depth-truncated forest produces an SQL expression of reasonable size.
_NODES_PER_TOP = 2**11

_VECTOR, _PREDICTION = "_features", "_prediction"


class TreeBatch(NamedTuple):
    """A batch of trees in a forest. ``source`` is the Spark ML model or its saved path."""

    n_trees: int
    n_nodes: int
    importances: Sequence[float]
    source: RandomForestRegressionModel | str

    def open(self) -> RandomForestRegressionModel:
        """Return the Spark ML model, loading it from storage if needed."""
        is_stored = isinstance(self.source, str)
        return (
            RandomForestRegressionModel.load(self.source) if is_stored else self.source
        )


@dataclass(frozen=True)
class ForestModel:
    """Averages tree predictions, clipped to the training demand range ``[least, greatest]``.

    With very few rows, a bootstrap sample can be empty. Its tree predicts 0, hence the clipping.
    """

    batches: Sequence[TreeBatch]
    least: float
    greatest: float

    def first(self, n_trees: int) -> "ForestModel":
        """Return a forest of the first ``n_trees`` trees, which must end on a batch boundary."""
        boundaries = list(accumulate(batch.n_trees for batch in self.batches))
        return replace(self, batches=self.batches[: boundaries.index(n_trees) + 1])

    def with_forecast(
        self, rows: DataFrame, inputs: Sequence[Column], name: str
    ) -> DataFrame:
        """Add the forecast as column ``name``, computed in the JVM."""
        rows = rows.withColumns(
            {_VECTOR: array_to_vector(F.array(*inputs)), name: F.lit(0.0)}
        )
        node_counts: list[int] = []
        for batch in self.batches:
            if (
                sum(node_counts) >= _NODES_PER_SCAN
                or len(node_counts) == _BATCHES_PER_SCAN
            ):
                rows, node_counts = storage.materialize(rows), []
            total = F.col(name) + batch.n_trees * F.col(_PREDICTION)
            rows = (
                batch.open().transform(rows).withColumn(name, total).drop(_PREDICTION)
            )
            node_counts.append(batch.n_nodes)
        mean = F.col(name) / sum(batch.n_trees for batch in self.batches)
        clipped = F.least(F.greatest(mean, F.lit(self.least)), F.lit(self.greatest))
        return rows.withColumn(name, clipped).drop(_VECTOR)

    def importances(self, n_features: int) -> list[float]:
        """Return each feature's share of the squared-error reduction, averaged over the trees."""
        weighted = (
            batch.n_trees * np.array(batch.importances) for batch in self.batches
        )
        totals = sum(weighted, np.zeros(n_features))
        return (totals / (totals.sum() or 1.0)).tolist()

    def write(self, model_dir: str) -> dict:
        """Save the batches one at a time, and return the metadata that :meth:`read` needs."""
        for i, batch in enumerate(self.batches):
            batch.open().save(storage.join(model_dir, f"batch-{i}"))
        return vars(self) | {"batches": [batch[:-1] for batch in self.batches]}

    @classmethod
    def read(
        cls, model_dir: str, batches: Sequence, least: float, greatest: float
    ) -> "ForestModel":
        """Load a forest saved by :meth:`write`."""
        paths = [storage.join(model_dir, f"batch-{i}") for i in range(len(batches))]
        batches = [TreeBatch(*metadata, path) for metadata, path in zip(batches, paths)]
        if sum(batch.n_nodes for batch in batches) <= _NODES_PER_FIT:
            batches = [batch._replace(source=batch.open()) for batch in batches]
        return cls(batches, least, greatest)


def _tree_to_sql(node, depth: int) -> str:
    """Convert a Spark ML subtree to an SQL prediction expression, at most ``depth`` splits deep."""
    if not depth or node.getClass().getSimpleName() == "LeafNode":
        return f"DOUBLE('{node.prediction()!r}')"
    split = node.split()
    left, right = (
        _tree_to_sql(child, depth - 1)
        for child in (node.leftChild(), node.rightChild())
    )
    return f"IF({_VECTOR}[{split.featureIndex()}] <= {split.threshold()!r}D, {left}, {right})"


@dataclass(frozen=True)
class ForestTop:
    """A depth-truncated forest with one SQL expression per tree. Supports prediction only."""

    trees: Sequence[str]
    least: float
    greatest: float

    @classmethod
    def of(cls, forest: ForestModel, depth: int) -> "ForestTop":
        """Truncate a forest, as if trained to ``depth`` on the same bootstrap samples."""
        trees = [tree for batch in forest.batches for tree in batch.open().trees]
        tree_exprs = [_tree_to_sql(tree._java_obj.rootNode(), depth) for tree in trees]
        return cls(tree_exprs, forest.least, forest.greatest)

    def first(self, n_trees: int) -> "ForestTop":
        """Return a forest of the first ``n_trees`` trees."""
        return replace(self, trees=self.trees[:n_trees])

    def with_forecast(
        self, rows: DataFrame, inputs: Sequence[Column], name: str
    ) -> DataFrame:
        """Add the forecast as column ``name``, computed in the JVM."""
        # A plain sum would become one generated method, too large for the JVM to compile.
        total = F.aggregate(
            F.array(*map(F.expr, self.trees)), F.lit(0.0), lambda acc, x: acc + x
        )
        mean = total / len(self.trees)
        clipped = F.least(F.greatest(mean, F.lit(self.least)), F.lit(self.greatest))
        return (
            rows.withColumn(_VECTOR, F.array(*inputs))
            .withColumn(name, clipped)
            .drop(_VECTOR)
        )


def _grow_batch(
    vectors: DataFrame, setting: ModelConfig, n_trees: int, seed: int
) -> TreeBatch:
    # Spark ML sets a minimum per child, so requiring half in each enforces min_split_rows overall.
    model = RandomForestRegressor(
        featuresCol=_VECTOR,
        labelCol="demand",
        predictionCol=_PREDICTION,
        numTrees=n_trees,
        maxDepth=setting.max_depth,
        minInstancesPerNode=math.ceil(setting.min_split_rows / 2),
        maxBins=_SPLIT_POINTS,
        featureSubsetStrategy="all",
        seed=seed,
    ).fit(vectors)
    return TreeBatch(
        n_trees, model.totalNumNodes, model.featureImportances.toArray().tolist(), model
    )


def _grow_forest(
    examples: DataFrame, setting: ModelConfig, sizes: set[int]
) -> ForestModel:
    """Train a forest with a batch boundary at each tree count in ``sizes``."""
    n_rows, *demand_range = examples.agg(
        F.count("*"), F.min("demand"), F.max("demand")
    ).first()
    if not n_rows:
        raise NoTrainingRows("A forest needs at least one training row")
    max_batch_size = math.ceil(_NODES_PER_FIT / (2 * min(2**setting.max_depth, n_rows)))
    vectors = examples.select(
        "demand", array_to_vector(F.array(*FEATURE_COLUMNS)).alias(_VECTOR)
    )

    batches, n_trained = [], 0
    while n_trained < max(sizes):
        n_trees = min(
            max_batch_size, *(size - n_trained for size in sizes if size > n_trained)
        )
        batch = _grow_batch(vectors, setting, n_trees, SEED + n_trained * _SEED_STRIDE)
        if max_batch_size < max(sizes):
            path = storage.new_work_dir(examples.sparkSession, "trees")
            batch.source.save(path)
            batch = batch._replace(source=path)
        batches.append(batch)
        n_trained += n_trees
    return ForestModel(batches, *demand_range)


def _find_source_series(series: Fit, sizes: Mapping[Fit, set[int]]) -> Fit:
    """Return the series to train: this one or, for a fold, a deeper one with the same samples."""
    config = series.setting
    n_trees = max(sizes[series])
    if (
        series.held_out is None
        or n_trees * 2 ** (config.max_depth + 1) > _NODES_PER_TOP
    ):
        return series
    candidates = [
        other
        for other, tree_counts in sizes.items()
        if Fit(replace(other.setting, max_depth=config.max_depth), other.held_out)
        == series
        and tree_counts == sizes[series]
        and n_trees * 2 ** (other.setting.max_depth + 1) <= _NODES_PER_FIT
    ]
    return max([series, *candidates], key=lambda other: other.setting.max_depth)


def fit_forests(
    examples: DataFrame, fits: Sequence[Fit]
) -> list[ForestModel | ForestTop]:
    """Train a forest for each fit, with bootstrap sampling and no feature subsampling."""
    sizes: dict[Fit, set[int]] = {}
    for fit in fits:
        sizes.setdefault(fit.series, set()).add(fit.setting.n_trees)
    sources = {series: _find_source_series(series, sizes) for series in sizes}
    jobs = {
        source: partial(
            _grow_forest,
            exclude_fold(examples, source.held_out),
            source.setting,
            tree_counts,
        )
        for source, tree_counts in sizes.items()
        if source in sources.values()
    }
    forests = dict(zip(jobs, run_concurrently(examples.sparkSession, jobs.values())))
    for series in sizes.keys() - jobs.keys():
        forests[series] = ForestTop.of(
            forests[sources[series]], series.setting.max_depth
        )
    return [forests[fit.series].first(fit.setting.n_trees) for fit in fits]
