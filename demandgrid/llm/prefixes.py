"""Prefix-filter signatures for shingle sets: any two similar texts share at least one.

Shingles are ordered by ascending document frequency across the corpus. A text is indexed under each
rare shingle in its prefix. Frequent shingles would produce too many candidates, so they are hashed
into bins and indexed as k-combinations within a bin. Up to k - 1 shared shingles per bin can then
go undetected, and the prefix is extended to compensate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from demandgrid.llm.ragged import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    positions_within_runs,
)
from demandgrid.llm.shingles import SHINGLE_WORDS, shingle_sets

SIGNATURE_SCHEMA = (
    "digest binary, text_no long, size long,"
    " shared array<long>, signatures array<long>, largest_partners array<long>"
)

# Base schema of the rows shuffled between text blocks and shingle buckets.
_MESSAGE_SCHEMA = "bucket int, block int, keys binary"

# Every block exchanges a message with every bucket, so use as few buckets as memory allows. A
# bucket with this many blocks' worth of shingles needs about as much memory as hashing one block.
_BLOCKS_PER_BUCKET = 4

# ``text_no`` packs a text's fraction of unique shingles, its block id and its index in the block.
# Among near-duplicates, the lowest ``text_no`` is therefore the text most similar to the others.
_SHARE_BITS, _BLOCK_BITS, _PLACE_BITS = 8, 31, 24


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity and indexing settings.

    Shingles whose document frequency exceeds the first of ``class_limits`` are indexed in pairs,
    those above the second in triples, and so on. A task processes about ``block_bytes`` of text at
    a time and needs twenty times that in memory. Neither setting affects the result.
    """

    threshold: float = 0.8
    width: int = SHINGLE_WORDS
    class_limits: tuple[int, ...] = (64, 65_536)
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(str(self.threshold))

    def links(self, overlap, left_size, right_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts columns or arrays."""
        union = left_size + right_size - overlap
        return overlap * self.ratio.denominator >= union * self.ratio.numerator

    def _combinations(self, shared: np.ndarray, k: np.ndarray, size: int, tier: int):
        """Return the signatures for pairs whose smaller set has at least ``tier`` shingles.

        Also return, per signature, the number of shingles a candidate must be missing if that
        signature is the first one they share.
        """
        slack_per_bin = max(sum(range(len(self.class_limits) + 1)), 1)
        n_bins = min(tier // 8, (math.ceil(self.ratio * tier) - 1) // slack_per_bin)
        rank = np.zeros(len(shared), np.int64)
        order = np.arange(len(shared))
        if n_bins and k[-1] > 1:
            bin_ids = np.where(
                k > 1, k * n_bins + (shared % n_bins).astype(np.int64), -1 - order
            )
            order = np.argsort(bin_ids, stable=True)
            rank[order] = np.arange(len(order)) - np.searchsorted(
                bin_ids[order], bin_ids[order]
            )
        else:
            k = np.ones_like(k)
        ends_combination = rank >= k - 1
        n_missing = size - len(shared) + np.cumsum(ends_combination) - ends_combination
        in_prefix = ends_combination & (
            n_missing <= size - math.ceil(self.ratio * size)
        )

        shared = shared[order]
        rank = rank[order]
        last_idx = np.flatnonzero(in_prefix[order])
        sums, n_missing, remaining = (
            shared[last_idx],
            n_missing[order][last_idx],
            k[order][last_idx] - 1,
        )
        while remaining.any():
            n_choices = np.where(remaining > 0, rank[last_idx], 1)
            sums, n_missing, remaining = (
                np.repeat(arr, n_choices) for arr in (sums, n_missing, remaining)
            )
            last_idx = np.repeat(last_idx, n_choices) - (
                positions_within_runs(n_choices) + 1
            ) * (remaining > 0)
            sums, remaining = sums + shared[last_idx] * (remaining > 0), np.maximum(
                remaining - 1, 0
            )
        return sums, n_missing

    def sign(self, shared: np.ndarray, levels: np.ndarray, size: int):
        """Return a text's signatures and the maximum candidate set size for each.

        ``shared`` holds those of the text's ``size`` shingles that also occur in other texts,
        sorted ascending, and ``levels`` holds their log2 frequencies. The bin count grows with set
        size: a pair uses the bins of the smaller set's size tier, a power of two.
        """
        order = np.argsort(levels, stable=True)
        k = 1 + np.searchsorted(np.log2(self.class_limits), levels[order])
        tiers = range(math.ceil(self.ratio * size).bit_length() - 1, size.bit_length())
        tier_results = [
            self._combinations(shared[order], k, size, 1 << tier) for tier in tiers
        ]
        sums, n_missing = map(np.concatenate, zip(*tier_results))
        missing_order = np.argsort(n_missing)
        signatures, first_idx = np.unique(sums[missing_order], return_index=True)
        max_overlap = size - n_missing[missing_order][first_idx]
        num, denom = self.ratio.as_integer_ratio()
        return signatures.view(np.int64), max_overlap * (num + denom) // num - size


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition by digest so that exact duplicates cannot skew a block."""
    seen = set()
    for batch in batches:
        rows = {
            key: row
            for row, key in enumerate(batch["digest"].to_pylist())
            if key not in seen
        }
        seen.update(rows)
        yield batch.take(pa.array(rows.values(), pa.int64()))


def _distinct_shingle_sets(
    block: pa.Table, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    digests = block["digest"].unique().sort()
    texts = block["text"].take(pc.index_in(digests, block["digest"])).combine_chunks()
    return digests, *shingle_sets(texts, width)


def _counter_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build each shingle's counter key from its bucket id and the low 32 bits of its hash.

    Collisions inflate frequencies consistently for all texts, so no matches are lost.
    """
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32 << 32) | (
        hashes & np.uint64(0xFFFFFFFF)
    )


def _count_block_shingles(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Count a block's shingles and pack the keys and counts into one row per bucket."""
    hashes = _distinct_shingle_sets(block, width)[2]
    keys, counts = np.unique(_counter_keys(hashes, n_buckets), return_counts=True)
    bucket, sizes = np.unique((keys >> 32).astype(np.int32), return_counts=True)
    return pa.table(
        {
            "bucket": bucket,
            "block": pa.repeat(block["block"][0], len(bucket)),
            "keys": to_binary_array(lengths_to_offsets(sizes), keys.astype(np.uint32)),
            "counts": to_binary_array(
                lengths_to_offsets(sizes), counts.astype(np.uint32)
            ),
        }
    )


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Return the log2 frequency levels of each block's non-unique shingles."""
    offsets, keys = from_binary_array(bucket["keys"], np.uint32)
    counts = from_binary_array(bucket["counts"], np.uint32)[1]
    ordered = np.sort(keys)
    repeated = pa.array(
        np.r_[ordered[1:][ordered[1:] == ordered[:-1]], keys[counts > 1]]
    ).unique()
    key_ids = pc.index_in(keys, repeated).fill_null(-1).to_numpy()
    shared_idx = np.flatnonzero(key_ids >= 0)
    levels = np.ceil(
        np.log2(np.bincount(key_ids[shared_idx], counts[shared_idx]))
    ).astype(np.uint8)
    offsets = np.searchsorted(shared_idx, offsets)
    return (
        bucket.select(["bucket", "block"])
        .append_column("keys", to_binary_array(offsets, keys[shared_idx]))
        .append_column("levels", to_binary_array(offsets, levels[key_ids[shared_idx]]))
        .filter(np.diff(offsets) > 0)
    )


def _compute_block_signatures(
    block: pa.Table, frequencies: pa.Table, config: SimilarityConfig, n_buckets: int
) -> pa.Table:
    digests, offsets, hashes = _distinct_shingle_sets(block, config.width)
    ends, keys = from_binary_array(frequencies["keys"], np.uint32)
    keys = (
        np.repeat(frequencies["bucket"].to_numpy().astype(np.uint64), np.diff(ends))
        << 32
        | keys
    )
    key_idx = pc.index_in(_counter_keys(hashes, n_buckets), pa.array(keys))
    levels = (
        pc.take(from_binary_array(frequencies["levels"], np.uint8)[1], key_idx)
        .fill_null(0)
        .to_numpy()
    )

    sizes = np.diff(offsets)
    n_shared = np.diff(np.searchsorted(np.flatnonzero(levels), offsets))
    rows = [(None, None, None)] * len(sizes)
    for i in np.flatnonzero((sizes > 0) & config.links(n_shared, n_shared, sizes)):
        text_levels = levels[offsets[i] : offsets[i + 1]]
        shared = hashes[offsets[i] : offsets[i + 1]][text_levels > 0]
        rows[i] = (
            shared.view(np.int64),
            *config.sign(shared, text_levels[text_levels > 0], int(sizes[i])),
        )

    unique_fraction = ((sizes - n_shared) << _SHARE_BITS) // (sizes + 1)
    base_text_no = (
        unique_fraction << _BLOCK_BITS | block["block"][0].as_py()
    ) << _PLACE_BITS
    columns = [pa.array(values, pa.list_(pa.int64())) for values in zip(*rows)]
    return pa.table(
        [digests, base_text_no + np.arange(len(sizes)), sizes, *columns],
        ["digest", "text_no", "size", "shared", "signatures", "largest_partners"],
    )


def compute_signatures(
    texts: DataFrame, total_bytes: int, config: SimilarityConfig
) -> DataFrame:
    """Return one ``SIGNATURE_SCHEMA`` row per distinct ``text``, keyed by its input ``digest``.

    Texts are hash-partitioned into blocks. Each block sends its shingle counts to buckets, which
    sum them and return the frequencies, so a bucket receives each shingle at most once per block.
    Texts with too many unique shingles to match any other text get null arrays.
    """
    spark = texts.sparkSession
    texts = texts.select("digest", "text")
    parallelism = spark.sparkContext.defaultParallelism
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compute_group_count(group_bytes: int) -> int:
        min_groups = max(total_bytes // group_bytes + 1, parallelism)
        return min_groups + -min_groups % min(min_groups, max_partitions)

    n_blocks = compute_group_count(config.block_bytes)
    n_buckets = compute_group_count(config.block_bytes * _BLOCKS_PER_BUCKET)

    def repartition_and_group(df: DataFrame, group_col: str) -> GroupedData:
        """Spread groups evenly across partitions; hash partitioning so few keys would be skewed."""
        n_groups = {"block": n_blocks, "bucket": n_buckets}[group_col]
        return df.repartitionById(min(n_groups, max_partitions), group_col).groupBy(
            group_col
        )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, config.width, n_buckets)

    def build_signatures(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _compute_block_signatures(block, frequencies, config, n_buckets)

    block_id = F.pmod(F.xxhash64("digest"), F.lit(n_blocks)).cast("int").alias("block")
    blocks = repartition_and_group(
        texts.mapInArrow(_deduplicate_partition, texts.schema).select("*", block_id),
        "block",
    )
    counts = repartition_and_group(
        blocks.applyInArrow(count_shingles, f"{_MESSAGE_SCHEMA}, counts binary"),
        "bucket",
    )
    frequencies = repartition_and_group(
        counts.applyInArrow(
            _compute_frequency_levels, f"{_MESSAGE_SCHEMA}, levels binary"
        ),
        "block",
    )
    return blocks.cogroup(frequencies).applyInArrow(build_signatures, SIGNATURE_SCHEMA)
