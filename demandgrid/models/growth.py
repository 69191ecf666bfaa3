"""Grow a boosted tree level by level from residual histograms aggregated by Spark.

A *total* is a complex number with the residual sum as its real part and the row count as its
imaginary part, so one addition updates both. A *histogram* is a matrix of totals with one row per
leaf and one column per bin, ordered by feature.
"""

import heapq

import numpy as np

from demandgrid.models.grids import BOOST_DEPTHWISE, BOOST_LEAFWISE, ModelConfig
from demandgrid.models.trees import is_leaf, new_leaves, prune

_MIN_LEAF_ROWS = {BOOST_DEPTHWISE: 1, BOOST_LEAFWISE: 20}

# A squared-error reduction below this is treated as floating-point noise.
_MIN_GAIN = 1e-10


def _split_gain(
    left: np.ndarray, parent: np.ndarray, min_leaf_rows: int = 1
) -> np.ndarray:
    """Return the squared-error reduction from splitting ``parent`` into ``left`` and the rest.

    The gain is 0 if either child would have fewer than ``min_leaf_rows`` rows.
    """
    n_left, n_parent = left.imag.copy(), parent.imag
    size_product = n_left * (n_parent - n_left)
    size_product[
        size_product
        < min_leaf_rows * np.maximum(n_parent - min_leaf_rows, min_leaf_rows)
    ] = np.inf
    deviation = left.real - n_left * (parent.real / np.maximum(n_parent, 1))
    return deviation**2 * n_parent / size_product


def _select_best_first_splits(tree: np.ndarray, max_leaves: int) -> np.ndarray:
    """Return a mask of the splits made in best-first order by gain, up to ``max_leaves`` leaves."""
    gain = tree["gain"].tolist()
    left = tree["left"].tolist()
    leaf_mask = is_leaf(tree).tolist()
    selected = np.zeros(len(tree), bool)
    heap = [(-gain[0], 0)]
    for _ in range(max_leaves - 1):
        _, node = heapq.heappop(heap)
        selected[node] = True
        for child in (left[node], left[node] + 1):
            if not leaf_mask[child]:
                heapq.heappush(heap, (-gain[child], child))
    return selected


class GrowingTree:
    """A tree being trained on ``features`` with ``n_bins`` bins each. Thresholds are bin indices.

    Only the leaves in ``counted`` need a histogram computed from the data. They are the smaller
    children of the latest splits; each sibling's histogram is obtained by subtraction from the
    parent's. The tree is complete when ``counted`` is empty.

    With a leaf limit, each level is pruned to the splits that best-first growth selects. Deeper
    splits can only displace others, so the result matches growing the tree one leaf at a time.
    """

    def __init__(self, features: np.ndarray, n_bins: np.ndarray, setting: ModelConfig):
        self.features = features
        self.n_bins = n_bins
        self._setting = setting
        self.nodes = new_leaves(0, [0])
        self.counted = np.array([0])
        self._parent_histogram = None

    def _with_siblings(self, histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self._parent_histogram is None:
            return self.counted, histogram
        sibling_histogram = self._parent_histogram - histogram
        sibling_histogram[sibling_histogram.imag == 0] = 0
        # Left children have odd indices.
        siblings = self.counted + np.where(self.counted % 2, 1, -1)
        return np.concatenate([self.counted, siblings]), np.vstack(
            [histogram, sibling_histogram]
        )

    def deepen(self, histogram: np.ndarray) -> None:
        """Split the frontier leaves at their best bins, given the histogram for ``counted``."""
        config, (leaves, histogram) = self._setting, self._with_siblings(histogram)
        offsets = np.cumsum(self.n_bins) - self.n_bins
        cumulative = np.hstack(
            [part.cumsum(axis=1) for part in np.hsplit(histogram, offsets[1:])]
        )
        gains = _split_gain(
            cumulative, cumulative[:, -1:], _MIN_LEAF_ROWS[config.family]
        )
        to_split = np.flatnonzero(gains.max(axis=1) > _MIN_GAIN)
        best_bin = gains.argmax(axis=1)[to_split]
        feature_idx = np.searchsorted(offsets, best_bin, side="right") - 1

        parents = leaves[to_split]
        first_child = len(self.nodes)
        depth = self.nodes["depth"][leaves[0]] + 1
        children = first_child + 2 * np.arange(len(parents))
        tree = np.concatenate(
            [self.nodes, new_leaves(first_child, [depth] * 2 * len(parents))]
        )
        tree["left"][parents], tree["gain"][parents] = (
            children,
            gains[to_split, best_bin],
        )
        tree["feature"][parents] = self.features[feature_idx]
        tree["threshold"][parents] = best_bin - offsets[feature_idx]
        leaf_totals = cumulative[:, -1]
        left = cumulative[to_split, best_bin]
        right = leaf_totals[to_split] - left
        for nodes, totals in (
            (leaves, leaf_totals),
            (children, left),
            (children + 1, right),
        ):
            tree["rows"][nodes] = totals.imag
            tree["value"][nodes] = (
                config.rate * totals.real / np.maximum(totals.imag, 1)
            )

        can_grow = np.full(len(parents), depth < config.max_depth)
        if config.family == BOOST_LEAFWISE and is_leaf(tree).sum() > config.max_leaves:
            selected = _select_best_first_splits(tree, config.max_leaves)
            tree = prune(tree, selected)
            can_grow = can_grow & selected[parents]
        frontier_left = np.arange(len(tree) - 2 * can_grow.sum(), len(tree), 2)
        self.nodes, self.counted = (
            tree,
            frontier_left + (right.imag < left.imag)[can_grow],
        )
        self._parent_histogram = histogram[to_split[can_grow]]
