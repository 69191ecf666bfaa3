"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing."""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandgrid.llm.frames import sanitize_text
from demandgrid.llm.ragged import (
    EncodedParts,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    positions_within_runs,
    iter_chunks,
)
from demandgrid.session import distribute_library

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)

# Bytes of text a task tokenizes at a time, and documents it splits into pieces at a time.
_CHUNK_BYTES = 32 << 20
_DOCUMENTS_PER_BATCH = 512

# Pieces are packed in blocks holding this many sequences' worth of tokens.
_BLOCK_SEQUENCES = 128

# A block's least-filled windows are repacked with the next block if below the target fill ratio.
_MAX_CARRYOVER_WINDOWS = 32
_TARGET_FILL_RATIO = 0.98

# A sequence id is the partition id followed by a per-partition counter of this many bits.
_SEQUENCE_BITS = 33

# Words are tokenized in batches, joined into one string with this control character as a separator.
_WORDS_PER_BATCH = 256
_WORD_SEPARATOR = "\x01"


def partition_by_differencing(
    lengths: Sequence[int], n_windows: int
) -> tuple[np.ndarray, int]:
    """Balance lengths across windows. Return each item's window index and the maximum load.

    Each item starts as a partial partition with one non-empty window. The two partitions with
    the largest load difference are merged, pairing the fullest windows of one with the emptiest
    of the other, until one remains. A partition stores only its non-empty windows, in ascending
    order, encoded as ``load * n_items + root``; ``parents`` is a union-find forest that links the
    window's other items to that root.
    """
    n_items = len(lengths)
    parents = list(range(n_items))
    heap = [
        (-length, idx, [length * n_items + idx]) for idx, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, idx, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        overlap = max(len(left) + len(right) - n_windows, 0)
        for i in range(overlap):
            load, root = divmod(right[overlap - 1 - i], n_items)
            parents[root] = left[i] % n_items
            left[i] += load * n_items
        left += right[overlap:]
        left.sort()
        min_load = left[0] // n_items if len(left) == n_windows else 0
        heapq.heappush(heap, (min_load - left[-1] // n_items, idx, left))

    roots = np.array(parents)
    while (roots[roots] != roots).any():
        roots = roots[roots]
    return np.unique(roots, return_inverse=True)[1], heap[0][2][-1] // n_items


def pack_windows(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Return each item's window index, adding windows from the lower bound until all items fit."""
    n_windows = max(
        -(-sum(lengths) // capacity), sum(2 * length > capacity for length in lengths)
    )
    while True:
        window_ids, max_load = partition_by_differencing(lengths, n_windows)
        if max_load <= capacity:
            return window_ids
        n_windows += 1 + n_windows * (max_load - capacity) // (4 * capacity)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encoded = (
        tokenizer.encode_batch_fast([t.as_py()], add_special_tokens=False)[0]
        for t in texts
    )
    return pa.array(
        [np.array(enc.ids, np.int32) for enc in encoded], pa.list_(pa.int32())
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the same ids as :func:`_encode_texts`, batching words to reduce tokenizer calls."""
    separator_ids = tokenizer.encode(_WORD_SEPARATOR, add_special_tokens=False).ids
    encoded = [_encode_texts(tokenizer, words[:0])]
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = words[start : start + _WORDS_PER_BATCH]
        joined_text = f" {_WORD_SEPARATOR} ".join([*batch.to_pylist(), ""])
        ids = _encode_texts(tokenizer, pa.array([joined_text])).values.to_numpy()
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(ends) == len(batch):
            encoded.append(
                to_list_array(
                    np.r_[0, ends - np.arange(len(ends))], np.delete(ids, ends)
                )
            )
        else:
            encoded.append(_encode_texts(tokenizer, batch))
    return pa.concat_arrays(encoded)


def _tokenize_batches(
    tokenizer: Tokenizer, docs: pa.RecordBatch, by_word: bool
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield evenly sized batches of documents with their token ids."""
    if by_word:
        encode = partial(_encode_words, tokenizer)
        words = EncodedParts(pc.ascii_split_whitespace(docs["text"]), encode)
    bounds = np.linspace(
        0, len(docs), -(-len(docs) // _DOCUMENTS_PER_BATCH) + 1
    ).astype(int)
    for start, end in pairwise(bounds.tolist()):
        batch = docs[start:end]
        yield batch, (
            words.ids(start, end)
            if by_word
            else _encode_texts(tokenizer, batch["text"])
        )


def _split_into_pieces(
    docs: pa.RecordBatch, ids: pa.ListArray, eos_id: int, capacity: int
) -> pa.Table:
    n_ids = ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(ids.flatten().to_numpy().view("<u4"), np.cumsum(n_ids), eos_id)
    n_pieces = n_ids // capacity + 1
    doc_idx = np.repeat(np.arange(len(ids)), n_pieces)
    starts = positions_within_runs(n_pieces) * capacity
    lengths = np.minimum(n_ids[doc_idx] + 1 - starts, capacity)
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(lengths_to_offsets(lengths), tokens),
            "doc_tokens": n_ids[doc_idx] + 1,
            "partition": docs["partition"].take(doc_idx),
        }
    )


def _assign_windows(
    batches: Iterable[pa.Table], capacity: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the pieces of finalized windows with their window indices. Blocks can span batches."""
    block_tokens = _BLOCK_SEQUENCES * capacity
    pending = None
    for pieces in batches:
        is_full = pieces["length"].to_numpy() == capacity
        if is_full.any():
            yield pieces.filter(is_full), np.arange(is_full.sum())
        short_pieces = pieces.filter(~is_full)
        pending = pa.concat_tables([pending, short_pieces]) if pending else short_pieces
        while (lengths := pending["length"].to_numpy()).sum() > block_tokens:
            end = np.searchsorted(lengths.cumsum(), block_tokens, "right")
            block = pending[:end]
            window_ids = pack_windows(lengths[:end].tolist(), capacity)
            loads = np.bincount(window_ids, lengths[:end])
            emptiest = np.argsort(loads, stable=True)[:_MAX_CARRYOVER_WINDOWS]
            is_carryover = np.isin(
                window_ids, emptiest[loads[emptiest] < _TARGET_FILL_RATIO * capacity]
            )
            yield block.filter(~is_carryover), window_ids[~is_carryover]
            pending = pa.concat_tables([block.filter(is_carryover), pending[end:]])
    if pending:
        yield pending, pack_windows(pending["length"].to_pylist(), capacity)


def _assign_sequence_positions(
    assignments: Iterable[tuple[pa.Table, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Assign a sequence id to each window in a partition, and an offset within it to each piece."""
    next_id = 0
    for pieces, window_ids in assignments:
        seq_ids = next_id + np.unique(window_ids, return_inverse=True)[1]
        next_id = seq_ids.max() + 1
        order = np.argsort(seq_ids, stable=True)
        starts = lengths_to_offsets(pieces["length"].to_numpy()[order])[:-1]
        offsets = np.empty_like(starts)
        offsets[order] = (
            starts - starts[np.searchsorted(seq_ids[order], seq_ids[order])]
        )
        seq_ids += pieces["partition"][0].as_py() << _SEQUENCE_BITS
        packed = pieces.drop_columns("partition").append_column(
            "sequence_id", pa.array(seq_ids)
        )
        yield from packed.append_column(
            "offset", pa.array(offsets)
        ).combine_chunks().to_batches()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded with special tokens treated as plain text, then ``eos_id`` is appended.
    Only documents longer than a sequence are split, into full sequences and a remainder. The result
    has one row per piece (``PIECES_SCHEMA``), with ``ids`` as little-endian 32-bit integers. Set
    ``by_word`` for a tokenizer that discards whitespace; each distinct word is then tokenized once
    per chunk.

    Each task packs its own partition, so there is no shuffle. Rows are sorted first so that task
    retries produce the same sequences. Sequence ids are unique but not consecutive. Pieces are
    packed in blocks of 128 sequences' worth of tokens, and up to 32 underfilled windows per block
    are repacked with the next block.

    Null or empty text yields only ``eos_id``. Duplicate rows are packed separately, null ids stay
    null, ties in length are broken by id, and other columns are ignored. Empty input produces
    empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    distribute_library(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        piece_batches = (
            _split_into_pieces(doc_batch, ids, eos_id, capacity)
            for batch in batches
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES)
            for doc_batch, ids in _tokenize_batches(tokenizer, batch[chunk], by_word)
        )
        yield from _assign_sequence_positions(_assign_windows(piece_batches, capacity))

    return (
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", F.spark_partition_id())
        .mapInArrow(pack_partition, PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and document offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(4, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(token_ids, 4 * capacity, padding).alias("ids"),
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
