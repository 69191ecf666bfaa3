"""Tests comparing histograms over bundled features with direct per-bin sums."""

import pickle

import numpy as np
import pytest

from demandgrid.models import boosting, grids
from demandgrid.models.grids import ModelConfig
from demandgrid.models.trees import leaf_of

N_ROWS = 150_000
N_BINS = np.array([1, 64, 16, 2, 64, 64, 5, 3, 65, 40])


def make_binned_rows():
    """Generate binned features (some derived from others), ID hashes and residuals."""
    rng = np.random.default_rng(3)
    bins = rng.integers(N_BINS[:, None], size=(len(N_BINS), N_ROWS)).astype(np.uint8)
    bins[2], bins[3], bins[5] = bins[1] // 4, bins[1] % 2, 63 - bins[4]
    residual = (bins / N_BINS[:, None]).sum(axis=0) + rng.normal(0, 0.1, N_ROWS)
    return bins, rng.integers(2**64, size=N_ROWS, dtype=np.uint64), residual


def build_blocks(arrays, draws_rows):
    offsets = range(0, N_ROWS, 10_000)
    packed = [
        [array[..., offset : offset + 10_000].tobytes() for array in arrays]
        for offset in offsets
    ]
    return list(boosting._to_blocks(packed, N_BINS, [0], draws_rows))


def test_feature_bundling_is_compact_and_lossless():
    bins, *_ = arrays = make_binned_rows()
    [block] = build_blocks(arrays, draws_rows=False)
    assert len(block.codes) == 4 and len(pickle.dumps(block)) < 17 * N_ROWS
    decoded = np.full_like(bins, 255)
    for bundle, code in zip(block.bundles, block.codes):
        decoded[bundle.features] = bundle.bins[:, code]
    np.testing.assert_array_equal(decoded, bins)


@pytest.mark.parametrize(
    "setting",
    [
        ModelConfig(
            grids.BOOST_DEPTHWISE,
            n_trees=3,
            max_depth=9,
            row_share=0.8,
            feature_share=0.8,
        ),
        ModelConfig(grids.BOOST_LEAFWISE, n_trees=3, max_depth=8),
    ],
)
def test_histograms_match_per_leaf_sums_at_every_level(monkeypatch, setting):
    monkeypatch.setattr(boosting, "_BLOCK_ROWS", 70_000)
    bins, hashes, initial_residual = arrays = make_binned_rows()
    blocks, run = build_blocks(arrays, draws_rows=True), boosting._BoostingRun(
        setting, N_BINS
    )
    while not run.is_complete:
        if len(run.unsettled) == 2:
            blocks = [
                boosting._update_residuals(block, {0: run.unsettled})
                for block in blocks
            ]
            run.unsettled = []
        level = run.next_level()
        actual = sum(level.histogram(block, block.residuals[0]) for block in blocks)

        residual = initial_residual - sum(
            tree["value"][leaf_of(tree, bins)] for tree in run.finished
        )
        is_sampled = (hashes * level.scramble).astype(
            float
        ) <= setting.row_share * 2**64
        leaf_ids = leaf_of(level.nodes, bins)
        expected = [
            np.zeros((len(level.nodes), n_bins), complex) for n_bins in level.n_bins
        ]
        for histogram, feature in zip(expected, level.features):
            np.add.at(
                histogram, (leaf_ids, bins[feature]), (residual + 1j) * is_sampled
            )
        np.testing.assert_allclose(
            actual, np.hstack(expected)[level.counted], rtol=1e-11
        )
        run.advance(actual)


def test_bundle_codes_use_smallest_sufficient_dtype():
    [block] = build_blocks(make_binned_rows(), draws_rows=False)
    widths = [1 if bundle.n_codes <= 256 else 2 for bundle in block.bundles]
    assert set(widths) == {1, 2} and [code.itemsize for code in block.codes] == widths


def test_slice_histograms_match_full_block_histograms(monkeypatch):
    monkeypatch.setattr(boosting, "_BLOCK_ROWS", 70_000)
    blocks = build_blocks(make_binned_rows(), draws_rows=True)
    slices = [block_slice for block in blocks for block_slice in block.slices()]
    assert (
        len(slices) == 7
        and max(len(pickle.dumps(block_slice)) for block_slice in slices) < 2**20
    )

    config = ModelConfig(grids.BOOST_LEAFWISE, n_trees=4, max_depth=4, row_share=0.8)
    run = boosting._BoostingRun(config, N_BINS)
    while not run.is_complete:
        if len(run.unsettled) == 2:
            blocks = [
                boosting._update_residuals(block, {0: run.unsettled})
                for block in blocks
            ]
            slices, run.unsettled = (
                list(boosting._update_slice_residuals(slices, {0: run.unsettled})),
                [],
            )
        level = run.next_level()
        [(_, actual)] = boosting._compute_histograms(slices, {0: level})
        expected = sum(level.histogram(block, block.residuals[0]) for block in blocks)
        np.testing.assert_array_equal(actual, expected)
        run.advance(actual)
