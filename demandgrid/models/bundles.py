"""Feature bundling: several binned features share one code, so a pass reads few values per row.

Many features have few bins or are derived from others, such as the time features. A *bundle*
dictionary-encodes the bin combinations that occur in a block of rows. The encoding is lossless:
per-code totals sum to per-bin totals, and a code determines which leaves its rows can reach.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from demandgrid.models.trees import is_leaf

# Limits a bundle's cardinality so that its totals fit in the CPU cache.
_MAX_CODES = 2**11

# In smaller blocks, converting per-code totals to per-bin totals costs as much as bundling saves.
_MIN_BUNDLED_ROWS = 2**16

_WORD_BITS = 64


class FeatureBundle(NamedTuple):
    """A group of ``features``. ``bins`` has one row per feature, mapping each code to its bin."""

    features: list[int]
    bins: np.ndarray

    @property
    def n_codes(self) -> int:
        """The number of distinct codes."""
        return self.bins.shape[1]


def bundle_features(
    bins: np.ndarray, n_bins: np.ndarray
) -> tuple[list[FeatureBundle], list[np.ndarray]]:
    """Return the bundles for ``bins`` (one row per feature) and the codes (one array per bundle).

    Each feature is added to the bundle whose cardinality grows by the smallest factor, or starts
    a new bundle if none has room.
    """
    bundles, codes = [], []
    for feature in np.argsort(-n_bins, stable=True).tolist():
        feature_bins = bins[feature]
        bin_count = n_bins[feature]
        candidates = []
        if len(feature_bins) >= _MIN_BUNDLED_ROWS:
            for i, bundle in enumerate(bundles):
                observed = np.bincount(codes[i] * bin_count + feature_bins) > 0
                if observed.sum() <= _MAX_CODES:
                    candidates.append((observed.sum() / bundle.n_codes, i, observed))
        if not candidates:
            bundles.append(
                FeatureBundle([feature], np.arange(bin_count, dtype=np.uint8)[None])
            )
            codes.append(feature_bins.astype(np.intp))
            continue
        _, i, observed = min(candidates)
        old_codes, new_bins = np.divmod(np.flatnonzero(observed), bin_count)
        bin_lookup = np.vstack(
            [bundles[i].bins[:, old_codes], new_bins.astype(np.uint8)]
        )
        bundles[i] = FeatureBundle([*bundles[i].features, feature], bin_lookup)
        codes[i] = (np.cumsum(observed) - 1)[codes[i] * bin_count + feature_bins]
    min_dtypes = (np.min_scalar_type(bundle.n_codes - 1) for bundle in bundles)
    return bundles, [code.astype(dtype) for code, dtype in zip(codes, min_dtypes)]


class Leaves(NamedTuple):
    """A group of leaves, one bit each. ``masks`` maps each feature's bins to reachable leaves."""

    values: np.ndarray
    masks: dict[int, np.ndarray]

    def by_code(self, bundles: Sequence[FeatureBundle]) -> "Leaves":
        """Return a copy with masks indexed by bundle and code instead of feature and bin."""
        masks = {}
        for i, bundle in enumerate(bundles):
            if feature_masks := [
                self.masks[f].take(bins) for f, bins in zip(*bundle) if f in self.masks
            ]:
                masks[i] = reduce(np.bitwise_and, feature_masks)
        return self._replace(masks=masks)

    def reached(self, codes: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's leaf bit, or 0 if it reaches no leaf in this group."""
        reachable = (mask.take(codes[i], mode="wrap") for i, mask in self.masks.items())
        return reduce(np.bitwise_and, reachable)

    def forecasts(self, codes: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's leaf value, or 0 if it reaches no leaf in this group."""
        leaf_idx = np.bitwise_count(self.reached(codes) - 1)
        return np.append(self.values, 0.0).take(leaf_idx, mode="clip")


def encode_leaves(tree: np.ndarray, leaf_ids: np.ndarray, n_bins: int) -> list[Leaves]:
    """Encode the given leaves as bitmasks in word-sized groups. Thresholds must be bin indices."""
    splits = np.flatnonzero(~is_leaf(tree))[::-1]
    groups = []
    bottom_up = list(
        zip(splits.tolist(), tree[["feature", "left", "threshold"]][splits].tolist())
    )
    for start in range(0, len(leaf_ids), _WORD_BITS):
        chunk = leaf_ids[start : start + _WORD_BITS]
        subtree_bits = {leaf: 1 << bit for bit, leaf in enumerate(chunk.tolist())}
        all_bits = (1 << len(chunk)) - 1
        full_mask = np.full(n_bins, all_bits, np.min_scalar_type(all_bits))
        masks = {int(tree["feature"][0]): full_mask.copy()}
        for node, (feature, left, threshold) in bottom_up:
            left_bits = subtree_bits.get(left, 0)
            right_bits = subtree_bits.get(left + 1, 0)
            if left_bits or right_bits:
                subtree_bits[node] = left_bits | right_bits
                mask = masks.setdefault(feature, full_mask.copy())
                mask[: int(threshold) + 1] &= all_bits ^ right_bits
                mask[int(threshold) + 1 :] &= all_bits ^ left_bits
        groups.append(Leaves(tree["value"][chunk], masks))
    return groups
