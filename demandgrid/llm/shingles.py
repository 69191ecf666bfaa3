"""Vectorized hashing of words and word shingles.

Texts are tokenized on ASCII whitespace, and only A-Z is lowercased. Results are ragged arrays:
pairs of offsets (one run per text) and 64-bit hashes.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandgrid.functions.hashing import GOLDEN_GAMMA, mix64
from demandgrid.llm.ragged import (
    from_binary_array,
    lengths_to_offsets,
    positions_within_runs,
    iter_chunks,
)

SHINGLE_WORDS = 5

# Texts are hashed in chunks small enough to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

_LANE_BYTES = 8
_LANE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64)

RaggedArray = tuple[np.ndarray, np.ndarray]


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash the words of each text, preserving word order."""
    offsets, data = from_binary_array(pc.ascii_lower(texts), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    # Read words eight bytes at a time through a strided view with a uint64 at every byte offset.
    padded = np.concatenate([data, np.zeros(_LANE_BYTES, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_lane(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        lane = uint64_view[start] & _LANE_MASKS[np.minimum(remaining, _LANE_BYTES)]
        return mix64(lane + remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_lane(starts, lengths)
    long_words = np.flatnonzero(lengths > _LANE_BYTES)
    extra_lanes = (lengths[long_words] - 1) // _LANE_BYTES
    word_idx = np.repeat(long_words, extra_lanes)
    lane_offset = (positions_within_runs(extra_lanes) + 1) * _LANE_BYTES
    np.add.at(
        hashes,
        word_idx,
        hash_lane(starts[word_idx] + lane_offset, lengths[word_idx] - lane_offset),
    )
    return np.searchsorted(starts, offsets), hashes


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each sliding window of ``width`` words. A shorter, non-empty text yields one shingle."""
    offsets, hashes = words
    n_words = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], width - 1), 0)
    n_windows = max(len(padded) - width + 1, 0)
    combined = padded[:n_windows].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift + n_windows]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = offsets[:-1] + np.arange(len(n_words)) * (width - 1)
    return lengths_to_offsets(counts), mix64(
        combined[np.repeat(starts, counts) + positions_within_runs(counts)]
    )


def distinct(runs: RaggedArray) -> RaggedArray:
    """Return the distinct values of each run in ascending order."""
    offsets, values = runs[0], runs[1].copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return np.searchsorted(unique_idx, offsets), values[unique_idx]


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    sizes = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for chunk in iter_chunks(texts, CHUNK_BYTES):
        offsets, values = distinct(shingle_hashes(word_hashes(texts[chunk]), width))
        sizes.append(np.diff(offsets))
        hashes.append(values)
    return lengths_to_offsets(np.concatenate(sizes)), np.concatenate(hashes)
