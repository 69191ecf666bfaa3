"""Representation and scoring of fitted boosted regression trees."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.models.examples import to_matrix
from demandgrid.session import distribute_library

# A tree is an array of nodes, root first. A row goes to node ``left`` if its ``feature`` is at most
# ``threshold``, otherwise to ``left + 1``. A leaf points to itself. ``gain`` is a split's reduction
# in squared error, and every node stores the ``value`` it would predict as a leaf.
NODE = np.dtype(
    [
        ("feature", "i2"),
        ("depth", "i2"),
        ("left", "i4"),
        ("threshold", "f8"),
        ("value", "f8"),
        ("gain", "f8"),
        ("rows", "i8"),
    ]
)

_WORD_BITS = 64

# Number of (row, tree) pairs per batch, sized to fit in the CPU cache.
_PAIRS_AT_A_TIME = 2**15


def new_leaves(start_index: int, depths: Sequence[int]) -> np.ndarray:
    """Create leaf nodes with the given depths, indexed from ``start_index``."""
    leaves = np.zeros(len(depths), NODE)
    leaves["left"] = start_index + np.arange(len(depths))
    leaves["depth"], leaves["threshold"] = depths, np.inf
    return leaves


def is_leaf(tree: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the leaf nodes."""
    return tree["left"] == np.arange(len(tree))


def leaf_of(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row. ``matrix`` has shape (n_features, n_rows)."""
    n_rows = matrix.shape[1]
    values = matrix.ravel()
    row_indices = np.arange(n_rows)
    feature_offsets = tree["feature"].astype(np.intp) * n_rows
    left = tree["left"].astype(np.intp)
    threshold = tree["threshold"].copy()
    node = left[0] + (matrix[tree["feature"][0]] > threshold[0])
    for _ in range(1, tree["depth"].max()):
        # Indices are always in range; "wrap" is only used to skip the bounds check.
        value = values.take(
            feature_offsets.take(node, mode="wrap") + row_indices, mode="wrap"
        )
        node = left.take(node, mode="wrap") + (
            value > threshold.take(node, mode="wrap")
        )
    return node


def prune(tree: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    """Return a copy of the tree with every split not in ``keep_mask`` collapsed into a leaf."""
    is_split = keep_mask & ~is_leaf(tree)
    is_reachable = np.arange(len(tree)) == 0
    for depth in range(tree["depth"].max()):
        children = tree["left"][is_reachable & is_split & (tree["depth"] == depth)]
        is_reachable[children] = is_reachable[children + 1] = True
    pruned = tree[is_reachable]
    is_split = is_split[is_reachable]
    new_indices = np.cumsum(is_reachable) - 1
    pruned["left"] = np.where(
        is_split, new_indices[pruned["left"]], np.arange(len(pruned))
    )
    for field, leaf_default in (("feature", 0), ("threshold", np.inf), ("gain", 0.0)):
        pruned[field][~is_split] = leaf_default
    return pruned


class _QuickScorer:
    """Finds a row's exit leaf in all trees at once using QuickScorer (Lucchese et al., 2015).

    Each leaf is assigned a bit. For each bin between adjacent thresholds of a feature, a per-tree
    bitmask marks the reachable leaves. ANDing all features' masks yields one exit leaf per tree.
    """

    def __init__(self, trees: Sequence[np.ndarray], max_leaves: int):
        splits = np.concatenate([tree[~is_leaf(tree)] for tree in trees])
        self._cuts = {
            feature: np.unique(splits["threshold"][splits["feature"] == feature])
            for feature in np.unique(splits["feature"]).tolist()
        }
        leaf_ids = [np.flatnonzero(is_leaf(tree)).tolist() for tree in trees]
        mask_type = np.min_scalar_type(2**max_leaves - 1).type
        self._every = np.array([2 ** len(ids) - 1 for ids in leaf_ids], mask_type)
        self._masks = {
            f: np.tile(self._every, (len(cuts) + 1, 1))
            for f, cuts in self._cuts.items()
        }
        self._values = np.concatenate(
            [tree["value"][ids] for tree, ids in zip(trees, leaf_ids)]
        )
        self._first_values = np.cumsum([0, *map(len, leaf_ids[:-1])])
        for tree_index, tree in enumerate(trees):
            node_masks = {
                leaf: mask_type(1 << bit)
                for bit, leaf in enumerate(leaf_ids[tree_index])
            }
            nodes = tree[["feature", "left", "threshold"]].tolist()
            for node in np.flatnonzero(~is_leaf(tree))[::-1].tolist():
                feature, left, threshold = nodes[node]
                node_masks[node] = node_masks[left] | node_masks[left + 1]
                first_right_bin = np.searchsorted(self._cuts[feature], threshold) + 1
                self._masks[feature][:first_right_bin, tree_index] &= ~node_masks[
                    left + 1
                ]
                self._masks[feature][first_right_bin:, tree_index] &= ~node_masks[left]

    def _stretch(self, feature: int, values: np.ndarray | float) -> np.ndarray:
        # NaN never exceeds a threshold, so map it to the first bin.
        return np.searchsorted(self._cuts[feature], np.fmax(values, -np.inf))

    def allowed(
        self, matrix: np.ndarray, excluded_feature: int | None = None
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's row slice and reachable-leaf masks, ignoring ``excluded_feature``."""
        bins = {
            f: self._stretch(f, matrix[f]) for f in self._cuts if f != excluded_feature
        }
        n_rows = matrix.shape[1]
        step = max(1, _PAIRS_AT_A_TIME // len(self._every))
        for start in range(0, n_rows, step):
            batch = slice(start, start + step)
            masks = np.tile(self._every, (min(step, n_rows - start), 1))
            for feature, bin_indices in bins.items():
                masks &= self._masks[feature].take(
                    bin_indices[batch], axis=0, mode="wrap"
                )
            yield batch, masks

    def mask(self, feature: int, value: float) -> np.ndarray:
        """Return each tree's bitmask of the leaves reachable for the given feature value."""
        is_used = feature in self._masks
        return (
            self._masks[feature][self._stretch(feature, value)]
            if is_used
            else self._every
        )

    def stages(self, leaf_masks: np.ndarray, base: float) -> np.ndarray:
        """Return cumulative forecasts over the trees. Each mask must select exactly one leaf."""
        values = self._values.take(
            np.bitwise_count(leaf_masks - 1) + self._first_values, mode="wrap"
        )
        values[:, 0] += base
        return values.cumsum(axis=1)


@dataclass(frozen=True, eq=False)
class TreeModel:
    """Tree ensemble that predicts ``base`` plus the sum of a row's leaf values."""

    base: float
    trees: Sequence[np.ndarray]

    @property
    def nbytes(self) -> int:
        """The model's in-memory size per task, in bytes."""
        return sum(tree.nbytes for tree in self.trees)

    def first(self, n_trees: int) -> "TreeModel":
        """Return the model truncated to its first ``n_trees`` trees."""
        return TreeModel(self.base, self.trees[:n_trees])

    @cached_property
    def _sieve(self) -> _QuickScorer | None:
        """The QuickScorer, or None to use tree traversal if a tree has over ``_WORD_BITS`` leaves."""
        max_leaves = max((int(is_leaf(tree).sum()) for tree in self.trees), default=0)
        return (
            _QuickScorer(self.trees, max_leaves)
            if 0 < max_leaves <= _WORD_BITS
            else None
        )

    def stages(self, matrix: np.ndarray) -> np.ndarray:
        """Return the forecasts after each boosting stage, with shape (n_trees, n_rows)."""
        if self._sieve is None:
            values = [tree["value"][leaf_of(tree, matrix)] for tree in self.trees]
            return np.cumsum([np.full(matrix.shape[1], self.base), *values], axis=0)[1:]
        predictions = np.empty((matrix.shape[1], len(self.trees)))
        for batch, leaf_masks in self._sieve.allowed(matrix):
            predictions[batch] = self._sieve.stages(leaf_masks, self.base)
        return predictions.T

    def forecasts(self, matrix: np.ndarray) -> np.ndarray:
        """Return the forecasts of the full ensemble."""
        predictions = np.full(matrix.shape[1], self.base)
        if self._sieve is None:
            return sum(
                (tree["value"][leaf_of(tree, matrix)] for tree in self.trees),
                predictions,
            )
        for batch, leaf_masks in self._sieve.allowed(matrix):
            predictions[batch] = self._sieve.stages(leaf_masks, self.base)[:, -1]
        return predictions

    def with_forecast(
        self, rows: DataFrame, inputs: Sequence[Column], name: str
    ) -> DataFrame:
        """Add the unclipped forecast, computed on Arrow batches."""
        return rows.withColumn(
            name, predict_with_models(rows.sparkSession, [self], inputs)[0]
        )

    def forecasts_if(
        self, matrix: np.ndarray, feature: int, values: Sequence[float]
    ) -> np.ndarray:
        """Return each row's forecasts with ``feature`` set to each of ``values``."""
        predictions = np.empty((matrix.shape[1], len(values)))
        if self._sieve is None:
            modified_matrix = matrix.copy()
            for i, value in enumerate(values):
                modified_matrix[feature] = value
                predictions[:, i] = self.forecasts(modified_matrix)
            return predictions
        value_masks = [self._sieve.mask(feature, value) for value in values]
        for batch, leaf_masks in self._sieve.allowed(matrix, feature):
            for i, mask in enumerate(value_masks):
                predictions[batch, i] = self._sieve.stages(
                    leaf_masks & mask, self.base
                )[:, -1]
        return predictions

    def importances(self, n_features: int) -> list[float]:
        """Return each feature's share of the total split gain (reduction in squared error)."""
        gains = sum(
            np.bincount(tree["feature"], tree["gain"], n_features)
            for tree in self.trees
        )
        return (gains / (gains.sum() or 1.0)).tolist()

    def to_table(self) -> pa.Table:
        """Serialise the trees to an Arrow table with one row per node."""
        nodes = np.concatenate(self.trees)
        return pa.table(
            {"node_no": np.arange(len(nodes)), **{f: nodes[f] for f in NODE.names}}
        )

    @classmethod
    def from_table(cls, base: float, table: pa.Table) -> "TreeModel":
        """Deserialise a model from the output of :meth:`to_table`."""
        table = table.sort_by("node_no")
        nodes = np.zeros(len(table), NODE)
        for field in NODE.names:
            nodes[field] = table[field].to_numpy()
        return cls(base, np.split(nodes, np.flatnonzero(nodes["depth"] == 0)[1:]))


def _to_list_array(predictions: np.ndarray) -> pa.Array:
    offsets = np.arange(len(predictions) + 1, dtype=np.int32) * predictions.shape[1]
    return pa.ListArray.from_arrays(offsets, predictions.ravel())


def predict_with_models(
    spark: SparkSession, models: Sequence[TreeModel], inputs: Sequence[Column]
) -> Column:
    """Return an array column of each model's unclipped forecast, using one broadcast and one UDF.

    Model size is bounded by the configured tree count and depth, regardless of the training data.
    """
    distribute_library(spark)
    broadcast = spark.sparkContext.broadcast(list(models))

    @F.arrow_udf("array<double>")
    def tree_forecasts(*columns: pa.Array) -> pa.Array:
        matrix = to_matrix(columns)
        return _to_list_array(
            np.column_stack([model.forecasts(matrix) for model in broadcast.value])
        )

    return tree_forecasts(*inputs)


def predict_for_feature_values(
    spark: SparkSession,
    model: TreeModel,
    inputs: Sequence[Column],
    feature: int,
    values: Sequence[float],
) -> Column:
    """Return an array column of unclipped forecasts for each value of a feature, using one UDF."""
    distribute_library(spark)
    broadcast = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def tree_forecasts(*columns: pa.Array) -> pa.Array:
        return _to_list_array(
            broadcast.value.forecasts_if(to_matrix(columns), feature, values)
        )

    return tree_forecasts(*inputs)
