"""Byte-level BPE encoding and decoding for Spark columns.

Text is pre-tokenized into pieces with a regex. Within each piece, the adjacent pair with the
lowest rank is merged until no mergeable pairs remain. A segment tree over byte positions stores
``rank * width + position`` for the pair starting at each position, so its root is the leftmost
lowest-rank pair. A merge updates three leaves: both merged tokens and the preceding token.
"""

import base64
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm.frames import to_column, sanitize_text
from demandgrid.llm.ragged import (
    EncodedParts,
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    iter_chunks,
)
from demandgrid.session import distribute_library

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Chunk sizes within a task: bytes for encoding, token ids for decoding.
_CHUNK_BYTES = 8 << 20
_CHUNK_TOKENS = 2 << 20

# Trees of equal width are vectorized when the batch is large enough to amortize the overhead.
_MAX_VECTORIZED_LEAVES = 1 << 17
_MIN_VECTORIZED_BATCH = 64

_IDS = pa.list_(pa.int32())


class _Vocabulary:
    """Per-task BPE vocabulary. ``absent`` is a no-token sentinel greater than every rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.absent = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(tokens_by_rank.get, range(self.absent)), pa.binary())
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """Lookup table from token pairs to merged ranks. A miss (index -1) maps to ``absent``."""
        merge_ranks = {
            self.ranks[token[:i]] * (self.absent + 1) + self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        return pd.Index(list(merge_ranks), np.int64), np.array(
            [*merge_ranks.values(), self.absent]
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self._pairs
        indices = keys.get_indexer((left * (self.absent + 1) + right).ravel())
        return ranks[indices].reshape(left.shape)

    def merge_alone(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a single piece and return its token ids."""
        width = len(piece)
        get_rank = self.ranks.get
        sentinel = self.absent
        pair_keys = [
            get_rank(piece[pos : pos + 2], sentinel) * width + pos
            for pos in range(width - 1)
        ]
        tree = [0] * width + pair_keys + [sentinel * width]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        next_pos = list(range(1, width + 1))
        prev_pos = list(range(-1, width))

        def update_tree(pos: int, rank: int) -> None:
            node, key = width + pos, rank * width + pos
            while node and tree[node] != key:
                tree[node] = key
                node, key = node >> 1, min(key, tree[node ^ 1])

        while tree[1] < sentinel * width:
            left = tree[1] % width
            right = next_pos[left]
            end = next_pos[right]
            next_pos[left], prev_pos[end] = end, left
            update_tree(right, sentinel)
            update_tree(
                left,
                (
                    get_rank(piece[left : next_pos[end]], sentinel)
                    if end < width
                    else sentinel
                ),
            )
            if left:
                update_tree(
                    prev_pos[left], get_rank(piece[prev_pos[left] : end], sentinel)
                )

        ids, pos = [], 0
        while pos < width:
            ids.append(self.ranks[piece[pos : next_pos[pos]]])
            pos = next_pos[pos]
        return ids

    def merge_in_step(self, pieces: pa.Array, width: int) -> pa.ListArray:
        """Apply vectorized BPE merges to a batch of pieces and return their token ids.

        Each piece has its own segment tree and is padded at both ends.
        """
        offsets, data = from_binary_array(pieces, np.uint8)
        count, positions = len(pieces), np.arange(width)
        ids = np.full((count, width), self.absent)
        ids[(positions > 0) & (positions <= np.diff(offsets)[:, None])] = self.byte_ids[
            data
        ]
        tree = np.full((count, 2 * width), self.absent * width)
        tree[:, width:-1] = (
            self._pair_ranks(ids[:, :-1], ids[:, 1:]) * width + positions[:-1]
        )
        level_starts = [width >> depth for depth in range(1, width.bit_length())]
        for start in level_starts:
            children = tree[:, 2 * start : 4 * start]
            tree[:, start : 2 * start] = np.minimum(children[:, ::2], children[:, 1::2])
        next_pos = np.tile(positions + 1, (count, 1))
        prev_pos = np.tile(positions - 1, (count, 1))
        nodes = tree.reshape(-1)

        def update_trees(
            rows: np.ndarray, pos: np.ndarray, rank: np.ndarray | int
        ) -> None:
            tree_offset = rows * (2 * width)
            node = width + pos
            key = rank * width + pos
            for _ in level_starts:
                nodes[tree_offset + node] = key
                node, key = node >> 1, np.minimum(key, nodes[tree_offset + (node ^ 1)])
            nodes[tree_offset + 1] = key

        rows = np.arange(count)
        while len(rows := rows[tree[rows, 1] < self.absent * width]):
            rank, left = np.divmod(tree[rows, 1], width)
            previous = prev_pos[rows, left]
            right = next_pos[rows, left]
            end = next_pos[rows, right]
            ids[rows, left], ids[rows, right] = rank, self.absent
            next_pos[rows, left], prev_pos[rows, end] = end, left
            update_trees(rows, right, self.absent)
            update_trees(rows, left, self._pair_ranks(rank, ids[rows, end]))
            update_trees(rows, previous, self._pair_ranks(ids[rows, previous], rank))
        is_token = ids < self.absent
        return to_list_array(
            lengths_to_offsets(is_token.sum(axis=1)), ids[is_token].astype(np.int32)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces. An exact vocabulary match is one token, even if unreachable by merges."""
        pieces = pieces.cast(pa.binary())
        match_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        matched = np.flatnonzero(match_ids >= 0)
        order = [matched]
        ids = [to_list_array(np.arange(len(matched) + 1), match_ids[matched])]
        widths = 2 ** np.ceil(np.log2(pc.binary_length(pieces).to_numpy() + 2)).astype(
            int
        )
        for width in np.unique(widths[match_ids < 0]).tolist():
            bucket = np.flatnonzero((match_ids < 0) & (widths == width))
            for batch in np.array_split(
                bucket, -(-len(bucket) * width // _MAX_VECTORIZED_LEAVES)
            ):
                order.append(batch)
                if len(batch) >= _MIN_VECTORIZED_BATCH:
                    ids.append(self.merge_in_step(pieces.take(batch), width))
                else:
                    merged = map(self.merge_alone, pieces.take(batch).to_pylist())
                    ids.append(pa.array(merged, _IDS))
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(order)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = [pa.array(self.split(text.as_py()), pa.string()) for text in texts]
        offsets = lengths_to_offsets([len(text_pieces) for text_pieces in pieces])
        pieces = to_list_array(offsets, pa.concat_arrays(pieces))
        return EncodedParts(pieces, self._encode_pieces).ids(0, len(texts))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.absent))
        )
        byte_offsets, data = from_binary_array(tokens.fill_null(b""), np.uint8)
        row_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        unknown_positions = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        is_valid = np.diff(np.searchsorted(unknown_positions, row_offsets)) == 0
        return pc.if_else(
            is_valid, to_binary_array(byte_offsets[row_offsets], data), None
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


class BytePairCodec:
    """Encode a text column to token ids and decode it back, without special tokens or a shuffle.

    Each line of ``ranks_file`` holds a Base64-encoded token and its rank, which is also its id.
    Rows are processed independently, so duplicate rows, extra columns and empty tables need no
    special handling. Null is treated as empty. Encoding an n-byte piece is O(n log n) for any n.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ):
        fields = Path(ranks_file).read_bytes().split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{ranks_file} does not have a token for every byte")
        distribute_library(spark)
        self._definition = spark.sparkContext.broadcast((ranks, pattern))

    def _apply(
        self, func: Callable, column: Column, chunk_size: int, return_type: str
    ) -> Column:
        vocabulary_broadcast = self._definition

        @F.arrow_udf(return_type)
        def bpe_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _Vocabulary(*vocabulary_broadcast.value)
            for batch in batches:
                for chunk in iter_chunks(batch, chunk_size):
                    yield func(vocabulary, batch[chunk])

        return bpe_udf(column)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. On rank ties, the leftmost pair merges first."""
        return self._apply(
            _Vocabulary.encode, sanitize_text(text), _CHUNK_BYTES, "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if any id is null or unknown."""
        ids = F.coalesce(to_column(ids), F.array()).cast("array<long>")
        return self._apply(_Vocabulary.decode, ids, _CHUNK_TOKENS, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
        return_type = "struct<ids: array<int>, decoded: binary>"
        return self._apply(
            _Vocabulary.round_trip, sanitize_text(text), _CHUNK_BYTES, return_type
        )
