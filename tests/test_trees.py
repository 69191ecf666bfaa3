"""Test vectorized tree ensemble scoring against per-tree traversal."""

import numpy as np
import pytest

from demandgrid.models import grids, trees
from demandgrid.models.trees import TreeModel, is_leaf, leaf_of, new_leaves
from demandgrid.operators.splits import split_on_fixed_days
from demandgrid.schema import FEATURE_COLUMNS
from demandgrid.settings import WEATHER_TYPES


def make_random_model(*leaf_counts):
    rng, ensemble = np.random.default_rng(5), []
    for n_leaves in leaf_counts:
        tree = new_leaves(0, [0])
        for _ in range(n_leaves - 1):
            node = rng.choice(np.flatnonzero(is_leaf(tree)))
            tree["left"][node], tree["feature"][node] = len(tree), rng.integers(
                len(FEATURE_COLUMNS)
            )
            tree["threshold"][node] = rng.integers(8) / 2
            tree = np.concatenate(
                [tree, new_leaves(len(tree), [tree["depth"][node] + 1] * 2)]
            )
        tree["value"] = rng.normal(0, 0.1, len(tree))
        ensemble.append(tree)
    return TreeModel(0.3, ensemble)


def make_random_matrix():
    """Return a feature matrix with values at, between and beyond the split thresholds."""
    values = [*np.arange(-1, 5, 0.25), np.nan, np.inf, -np.inf]
    return np.random.default_rng(6).choice(values, (len(FEATURE_COLUMNS), 20_000))


def predict_by_traversal(model, matrix):
    leaf_values = [tree["value"][leaf_of(tree, matrix)] for tree in model.trees]
    return np.cumsum([np.full(matrix.shape[1], model.base), *leaf_values], axis=0)[1:]


@pytest.mark.parametrize(
    "leaf_counts", [(1,), (8, 1, 5), (31, 32, 2), (64, 33), (65, 3)]
)
def test_staged_predictions_require_traversal_only_for_large_trees(
    monkeypatch, leaf_counts
):
    model = make_random_model(*leaf_counts)
    matrix = make_random_matrix()
    if max(leaf_counts) <= 64:
        monkeypatch.delattr(trees, "leaf_of")
    np.testing.assert_array_equal(
        list(model.stages(matrix)), predict_by_traversal(model, matrix)
    )


@pytest.mark.parametrize("leaf_counts", [(1,), (31, 64, 2), (65, 3)])
def test_forecasts_require_traversal_only_for_large_trees(monkeypatch, leaf_counts):
    model = make_random_model(*leaf_counts)
    matrix = make_random_matrix()
    if max(leaf_counts) <= 64:
        monkeypatch.delattr(trees, "leaf_of")
    np.testing.assert_array_equal(
        model.forecasts(matrix), predict_by_traversal(model, matrix)[-1]
    )
