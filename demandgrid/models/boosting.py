"""Gradient boosting with squared-error loss, implemented as a series of map-reduce passes.

Trees are built sequentially, each fitted to the residuals of all earlier trees. A pass adds one
level: tasks aggregate residuals by leaf and bin, the histograms are merged per tree, and the splits
are chosen from them. Spark ML's booster works the same way, but has no leaf limit or per-tree
feature subsampling, and repeats its passes for every config and fold. Here all configs and folds
advance in the same pass, and a model with fewer trees is a prefix of a larger one.

The rows stay on the executors, binned and bundled into a few codes each (see ``bundles``). They are
stored as an RDD because each block carries its residuals between passes. Only one level of
histograms is collected at a time, and its size depends on the configs, not on the data volume.
"""

import gc
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.models.bundles import (
    FeatureBundle,
    Leaves,
    encode_leaves,
    bundle_features,
)
from demandgrid.models.examples import NoTrainingRows, exclude_fold
from demandgrid.models.grids import Fit, ModelConfig
from demandgrid.models.growth import GrowingTree
from demandgrid.models.trees import TreeModel, is_leaf
from demandgrid.operators.sketches import limit_partitions
from demandgrid.schema import FEATURE_COLUMNS
from demandgrid.session import run_concurrently, distribute_library
from demandgrid.settings import SEED
from demandgrid.sources.storage import get_shared_root

_BINS = 64
_QUANTILE_ACCURACY = 1_000
_PACKED = "bins binary, hash binary, residual binary"

# Target rows per block. All rows in a block share the same feature bundles.
_BLOCK_ROWS = 2**19

# Rows per slice, the unit of caching, transfer and processing. Small enough to stay in the CPU
# cache from the JVM through aggregation, and large enough to amortize a NumPy call.
_SLICE_ROWS = 2**15

# Blocks are already pickled. A serialized storage level would add deserialization to every pass.
_AS_THEY_ARE = StorageLevel.MEMORY_AND_DISK_DESER

# Limits the residual arrays held by one task.
_MOST_RUNS_PER_TASK = 16

# Scanning one partition takes no longer than launching its task, so a task may process several.
_MOST_PARTITIONS_PER_TASK = 4

# Maximum number of histograms that one reducer merges per tree.
_FAN_IN = 128

# Target histogram bytes per reducer. A pass that produces no more than this skips the shuffle.
_REDUCER_BYTES = 2**24

# Interval, in passes, at which finished trees are applied to the cached residuals.
_SETTLE_EVERY = 10

# Interval, in passes, at which the lineage is also truncated, so a lost block is cheap to rebuild.
_CHECKPOINT_EVERY = 100


class _Block(NamedTuple):
    """A block of rows: codes (one array per bundle), id hashes if subsampling, and residuals.

    A block is cached as a sequence of slices, and only the first slice holds ``bundles``.
    """

    bundles: list[FeatureBundle]
    codes: list[np.ndarray]
    hashes: np.ndarray | None
    residuals: dict[int, np.ndarray]

    def slices(self) -> Iterator["_Block"]:
        """Yield the block in slices of at most ``_SLICE_ROWS`` rows."""
        for start in range(0, len(self.codes[0]), _SLICE_ROWS):
            row_range = slice(start, start + _SLICE_ROWS)
            yield _Block(
                [] if start else self.bundles,
                [code[row_range] for code in self.codes],
                None if self.hashes is None else self.hashes[row_range],
                {
                    run_no: residual[row_range]
                    for run_no, residual in self.residuals.items()
                },
            )

    def leaves(self, tree: np.ndarray, leaf_ids: np.ndarray) -> list[Leaves]:
        """Encode the given leaves of a tree as bitmasks indexed by this block's codes."""
        return [
            group.by_code(self.bundles)
            for group in encode_leaves(tree, leaf_ids, _BINS + 1)
        ]

    def all_leaves(self, trees: Iterable[np.ndarray]) -> list[Leaves]:
        """Encode all leaves of the given trees, in tree order."""
        return [
            group
            for tree in trees
            for group in self.leaves(tree, np.flatnonzero(is_leaf(tree)))
        ]


class _Binning(NamedTuple):
    """The mean demand and per-feature bin edges for the training rows of one fit."""

    mean_demand: float
    cuts: list[np.ndarray]

    @property
    def n_bins(self) -> np.ndarray:
        """The number of bins for each feature."""
        return np.array([len(edges) + 1 for edges in self.cuts])

    def to_model(self, trees: list[np.ndarray]) -> TreeModel:
        """Build a model, converting tree thresholds from bin indices to feature values in place."""
        all_edges = np.concatenate(self.cuts)
        offsets = np.cumsum([0, *map(len, self.cuts)])
        for tree in trees:
            is_split = ~is_leaf(tree)
            edge_idx = offsets[tree["feature"][is_split]] + tree["threshold"][
                is_split
            ].astype(int)
            tree["threshold"][is_split] = all_edges[edge_idx]
        return TreeModel(self.mean_demand, trees)


class _LevelSpec(NamedTuple):
    """The state that tasks need to compute the histogram for the next level of a run's tree."""

    unsettled: list[np.ndarray]
    nodes: np.ndarray
    counted: np.ndarray
    features: np.ndarray
    n_bins: np.ndarray
    row_share: float
    scramble: np.uint64

    def histogram(self, block: _Block, cached_residual: np.ndarray) -> np.ndarray:
        """Compute the histogram of the ``counted`` leaves from a block and its cached residuals."""
        acc = _HistogramAccumulator(self, block)
        acc.add(block, cached_residual)
        return acc.histogram()


class _HistogramAccumulator:
    """Accumulates a level's totals by leaf and code over the slices of one block."""

    def __init__(self, level: _LevelSpec, first_slice: _Block):
        self._level = level
        self._bundles = first_slice.bundles
        self._unsettled = first_slice.all_leaves(level.unsettled)
        self._counted = first_slice.leaves(level.nodes, level.counted)
        self._sums = [
            [
                np.zeros(len(leaves.values) * bundle.n_codes, complex)
                for bundle in first_slice.bundles
            ]
            for leaves in self._counted
        ]

    def add(self, some: _Block, cached_residual: np.ndarray) -> None:
        """Add a slice of the block to the totals, given its cached residuals."""
        level = self._level
        for leaves, sums in zip(self._counted, self._sums):
            codes, residual, leaf_idx = some.codes, cached_residual, None
            if len(level.nodes) > 1 or level.row_share < 1:
                leaf_bits = leaves.reached(codes)
                row_mask = leaf_bits != 0
                if level.row_share < 1:
                    row_mask &= some.hashes * level.scramble < np.uint64(
                        level.row_share * 2**64
                    )
                rows = np.flatnonzero(row_mask)
                residual, *codes = (
                    array.take(rows, mode="wrap") for array in (cached_residual, *codes)
                )
                if len(leaves.values) > 1:
                    leaf_idx = np.bitwise_count(
                        leaf_bits.take(rows, mode="wrap") - 1
                    ).astype(np.intp)
            codes = [code.astype(np.intp) for code in codes]
            totals = _subtract_leaf_values(residual, self._unsettled, codes) + 1j
            for bundle_sums, bundle, code in zip(sums, self._bundles, codes):
                if leaf_idx is not None:
                    code += leaf_idx * bundle.n_codes
                np.add.at(bundle_sums, code, totals)

    def histogram(self) -> np.ndarray:
        """Return the totals by leaf and bin."""
        ends, parts = np.cumsum(self._level.n_bins), []
        starts = dict(zip(self._level.features.tolist(), ends - self._level.n_bins))
        for leaves, sums in zip(self._counted, self._sums):
            part = np.zeros(len(leaves.values) * ends[-1], complex)
            for bundle, totals in zip(self._bundles, sums):
                nonempty = np.flatnonzero(totals.imag > 0)
                leaf_idx, code = np.divmod(nonempty, bundle.n_codes)
                offsets = leaf_idx * ends[-1]
                totals = totals.take(nonempty)
                for feature, bins in zip(*bundle):
                    if feature in starts:
                        np.add.at(
                            part[starts[feature] :], offsets + bins.take(code), totals
                        )
            parts.append(part)
        return np.concatenate(parts).reshape(-1, ends[-1])


class _BoostingRun:
    """A model's training state. Finished trees are ``unsettled`` until applied to the residuals."""

    def __init__(self, setting: ModelConfig, n_bins: np.ndarray):
        self._setting, self._n_bins = setting, n_bins
        self.finished: list[np.ndarray] = []
        self.unsettled: list[np.ndarray] = []
        self._begin_tree()

    @property
    def is_complete(self) -> bool:
        """Whether the model has all its trees."""
        return len(self.finished) == self._setting.n_trees

    def _begin_tree(self) -> None:
        """Start the next tree, drawing its features and the hash multiplier for row subsampling."""
        rng = np.random.default_rng([SEED, len(self.finished)])
        candidates = (
            np.flatnonzero(self._n_bins > 1)
            if self._n_bins.max() > 1
            else np.array([0])
        )
        n_features = math.ceil(self._setting.feature_share * len(candidates))
        features = np.sort(rng.choice(candidates, n_features, replace=False))
        self._tree = GrowingTree(features, self._n_bins[features], self._setting)
        self._scramble = rng.integers(2**64, dtype=np.uint64) | 1

    def next_level(self) -> _LevelSpec:
        """Return the level spec for the next pass."""
        tree = self._tree
        sampling = (self._setting.row_share, self._scramble)
        return _LevelSpec(
            self.unsettled,
            tree.nodes,
            tree.counted,
            tree.features,
            tree.n_bins,
            *sampling,
        )

    def advance(self, histogram: np.ndarray) -> None:
        """Grow the current tree by one level, and start the next tree if it is complete."""
        self._tree.deepen(histogram)
        if not len(self._tree.counted):
            self.finished.append(self._tree.nodes)
            self.unsettled.append(self._tree.nodes)
            self._begin_tree()


def _subtract_leaf_values(
    residual: np.ndarray, leaves: list[Leaves], codes: list[np.ndarray]
) -> np.ndarray:
    for group in leaves:
        residual = residual - group.forecasts(codes)
    return residual


def _fit_binning(examples: DataFrame) -> _Binning:
    """Compute the mean demand and approximate quantile bins for each feature."""
    probs = F.expr(
        f"array({', '.join(str(step / _BINS) for step in range(_BINS + 1))})"
    )
    sketches = [
        F.percentile_approx(name, probs, _QUANTILE_ACCURACY) for name in FEATURE_COLUMNS
    ]
    mean_demand, *quantiles = (
        limit_partitions(examples).agg(F.avg("demand"), *sketches).first()
    )
    if mean_demand is None:
        raise NoTrainingRows("Boosting needs at least one training row")
    midpoints = [
        values[:-1] / 2 + values[1:] / 2 for values in map(np.unique, quantiles)
    ]
    return _Binning(mean_demand, midpoints)


def _bin_batches(
    batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins = [
            np.searchsorted(edges, batch[name].to_numpy())
            for name, edges in zip(FEATURE_COLUMNS, cuts)
        ]
        arrays = [
            np.array(bins, np.uint8),
            batch["hash"].to_numpy(),
            batch["residual"].to_numpy(),
        ]
        yield pa.record_batch(
            [[array.tobytes()] for array in arrays], ["bins", "hash", "residual"]
        )


def _to_blocks(
    packed: Iterable[Sequence[bytes]],
    n_bins: np.ndarray,
    run_nos: Sequence[int],
    draws_rows: bool,
) -> Iterator[_Block]:
    def build_block(batches: list[Sequence[bytes]]) -> _Block:
        bins, hashes, residual = zip(*batches)
        bins = np.hstack(
            [np.frombuffer(buf, np.uint8).reshape(len(n_bins), -1) for buf in bins]
        )
        return _Block(
            *bundle_features(bins, n_bins),
            np.frombuffer(b"".join(hashes), np.uint64) if draws_rows else None,
            dict.fromkeys(run_nos, np.frombuffer(b"".join(residual))),
        )

    buffered, n_rows = [], 0
    for batch in packed:
        buffered.append(batch)
        n_rows += len(batch[0]) // len(n_bins)
        if n_rows >= _BLOCK_ROWS:
            yield build_block(buffered)
            buffered, n_rows = [], 0
    if buffered:
        yield build_block(buffered)


def _build_block_rdds(
    examples: DataFrame, binning: _Binning, run_nos: Sequence[int], draws_rows: bool
) -> list[RDD]:
    """Build one RDD of block slices for each group of runs that trains on the examples."""
    residual = (F.col("demand") - binning.mean_demand).alias("residual")
    packed = (
        examples.select(*FEATURE_COLUMNS, F.xxhash64("obs_id").alias("hash"), residual)
        .mapInArrow(partial(_bin_batches, cuts=binning.cuts), _PACKED)
        .rdd
    )
    n_groups = math.ceil(len(run_nos) / _MOST_RUNS_PER_TASK)
    build_blocks = partial(_to_blocks, n_bins=binning.n_bins, draws_rows=draws_rows)
    run_groups = [run_nos[i::n_groups] for i in range(n_groups)]
    block_rdds = [
        packed.mapPartitions(partial(build_blocks, run_nos=group))
        for group in run_groups
    ]
    return [blocks.flatMap(_Block.slices) for blocks in block_rdds]


def _group_by_block(slices: Iterable[_Block]) -> Iterator[Iterator[_Block]]:
    """Group consecutive slices by the block they belong to."""
    n_blocks = 0

    def assign_block_id(some: _Block) -> int:
        nonlocal n_blocks
        n_blocks += bool(some.bundles)
        return n_blocks

    return (group for _, group in groupby(slices, assign_block_id))


def _update_residuals(
    some: _Block,
    unsettled: Mapping[int, list[np.ndarray]],
    leaves: dict[int, list[Leaves]] | None = None,
) -> _Block:
    """Apply pending trees to residuals. A block's first slice fills ``leaves`` for later slices."""
    run_nos, leaves = some.residuals.keys() & unsettled.keys(), (
        {} if leaves is None else leaves
    )
    if some.bundles:
        leaves.update(
            {run_no: some.all_leaves(unsettled[run_no]) for run_no in run_nos}
        )
    codes = [code.astype(np.intp) for code in some.codes]
    updated = {
        run_no: _subtract_leaf_values(some.residuals[run_no], leaves[run_no], codes)
        for run_no in run_nos
    }
    return some._replace(residuals=updated)


def _update_slice_residuals(
    slices: Iterable[_Block], unsettled: Mapping[int, list[np.ndarray]]
) -> Iterator[_Block]:
    _freeze_worker_gc()
    return map(partial(_update_residuals, unsettled=unsettled, leaves={}), slices)


@cache
def _freeze_worker_gc() -> None:
    """Exempt the loaded modules from the garbage collection that PySpark runs after each task.

    Scanning them takes several times as long as a small task itself.
    """
    gc.freeze()


def _compute_histograms(
    partition: Iterable[_Block], levels: Mapping[int, _LevelSpec]
) -> Iterator[tuple]:
    """Yield ``(run_no, histogram)`` for each active run that trains on the partition."""
    _freeze_worker_gc()
    histograms: dict[int, np.ndarray] = {}
    for slices in _group_by_block(partition):
        first = next(slices)
        accumulators = {
            run_no: _HistogramAccumulator(levels[run_no], first)
            for run_no in first.residuals.keys() & levels.keys()
        }
        for block_slice in chain([first], slices):
            for run_no, acc in accumulators.items():
                acc.add(block_slice, block_slice.residuals[run_no])
        for run_no, acc in accumulators.items():
            histograms[run_no] = histograms.get(run_no, 0) + acc.histogram()
    yield from histograms.items()


def _with_salt(
    partition: int, histograms: Iterable[tuple], ways: int
) -> Iterator[tuple]:
    return (((key, partition % ways), histogram) for key, histogram in histograms)


def _reduce_histograms(histograms: RDD, n_per_tree: int, n_reducers: int) -> RDD:
    """Sum each tree's histograms, using salted stages while ``n_per_tree`` exceeds ``_FAN_IN``."""
    while n_per_tree > _FAN_IN:
        n_per_tree = math.ceil(n_per_tree / _FAN_IN)
        n_partitions = max(
            n_reducers, math.ceil(histograms.getNumPartitions() / _FAN_IN)
        )
        histograms = (
            histograms.mapPartitionsWithIndex(partial(_with_salt, ways=n_per_tree))
            .reduceByKey(np.add, n_partitions)
            .map(lambda salted: (salted[0][0], salted[1]))
        )
    return histograms.reduceByKey(np.add, n_reducers)


def _make_pass(blocks: RDD, runs: Sequence[_BoostingRun], row_tasks: int) -> None:
    """Add one level to the current tree of every incomplete run."""
    levels = {
        run_no: run.next_level()
        for run_no, run in enumerate(runs)
        if not run.is_complete
    }
    histograms = blocks.mapPartitions(partial(_compute_histograms, levels=levels))
    n_totals = sum(
        len(level.counted) * int(level.n_bins.sum()) for level in levels.values()
    )
    n_bytes = row_tasks * n_totals * np.dtype(complex).itemsize
    if n_bytes <= _REDUCER_BYTES:
        merged = histograms.reduceByKeyLocally(np.add)
    else:
        n_reducers = min(
            math.ceil(n_bytes / _REDUCER_BYTES), blocks.context.defaultParallelism
        )
        merged = _reduce_histograms(histograms, row_tasks, n_reducers).collectAsMap()
    for run_no, histogram in merged.items():
        runs[run_no].advance(histogram)


def _apply_pending_trees(blocks: RDD, runs: Sequence[_BoostingRun]) -> RDD:
    """Apply all pending trees to the residuals of incomplete runs, and persist the result."""
    pending_trees = {
        run_no: run.unsettled for run_no, run in enumerate(runs) if not run.is_complete
    }
    for run in runs:
        run.unsettled = []
    return blocks.mapPartitions(
        partial(_update_slice_residuals, unsettled=pending_trees)
    ).persist(_AS_THEY_ARE)


def _boost(blocks: RDD, runs: Sequence[_BoostingRun], row_tasks: int) -> None:
    """Run boosting passes until every run is complete."""
    cached_rdds = [blocks.persist(_AS_THEY_ARE)]
    pass_no = 0
    try:
        while not all(run.is_complete for run in runs):
            if pass_no and pass_no % _SETTLE_EVERY == 0:
                cached_rdds.append(_apply_pending_trees(cached_rdds[-1], runs))
                if pass_no % _CHECKPOINT_EVERY == 0:
                    cached_rdds[-1].checkpoint()
            _make_pass(cached_rdds[-1], runs, row_tasks)
            pass_no += 1
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def fit_boosted(examples: DataFrame, fits: Sequence[Fit]) -> list[TreeModel]:
    """Train a depth-wise or leaf-wise boosted model for each fit."""
    spark = examples.sparkSession
    distribute_library(spark)
    # Sets the SparkContext's checkpoint directory if it is not already set.
    get_shared_root(spark)

    train_dfs = {
        fold: exclude_fold(examples, fold)
        for fold in dict.fromkeys(f.held_out for f in fits)
    }
    binning_jobs = [partial(_fit_binning, df) for df in train_dfs.values()]
    binnings = dict(zip(train_dfs, run_concurrently(spark, binning_jobs)))
    largest_fits = {
        fit.series: fit for fit in sorted(fits, key=lambda fit: fit.setting.n_trees)
    }
    runs = [
        _BoostingRun(config, binnings[fold].n_bins)
        for config, fold in largest_fits.values()
    ]

    block_rdds: list[RDD] = []
    subsample_rows = any(fit.setting.row_share < 1 for fit in fits)
    for fold in train_dfs:
        run_nos = [
            run_no
            for run_no, series in enumerate(largest_fits)
            if series.held_out == fold
        ]
        block_rdds += _build_block_rdds(
            train_dfs[fold], binnings[fold], run_nos, subsample_rows
        )
    sc = spark.sparkContext
    n_partitions = block_rdds[0].getNumPartitions()
    min_tasks = n_partitions * max(
        len(runs) / _MOST_RUNS_PER_TASK, 1 / _MOST_PARTITIONS_PER_TASK
    )
    n_tasks = (
        math.ceil(max(min_tasks, 1) / sc.defaultParallelism) * sc.defaultParallelism
    )
    _boost(sc.union(block_rdds).coalesce(n_tasks), runs, n_partitions)

    models = {
        key: binnings[key.held_out].to_model(run.finished)
        for key, run in zip(largest_fits, runs)
    }
    return [models[fit.series].first(fit.setting.n_trees) for fit in fits]
