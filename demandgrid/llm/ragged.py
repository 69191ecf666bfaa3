"""Vectorized helpers for ragged arrays within a task, avoiding a Python object per element."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack each run of ``values`` into a byte string to avoid per-element overhead in Spark."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary array without nulls into offsets and values of type ``dtype``."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    array = array.cast(pa.large_binary())
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return (byte_offsets - byte_offsets[0]) // values.itemsize, values


def iter_chunks(array: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_size`` bytes or list elements, in whole rows."""
    is_list = pa.types.is_nested(array.type)
    lengths = pc.list_value_length(array) if is_list else pc.binary_length(array)
    chunk_ids = lengths_to_offsets(lengths.to_numpy())[:-1] // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(array)]):
        yield slice(start, end)
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


class EncodedParts:
    """Texts split into parts, such as words, with each distinct part encoded only once."""

    def __init__(self, parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]):
        dict_array = parts.flatten().dictionary_encode()
        self._first_parts = lengths_to_offsets(parts.value_lengths().to_numpy())
        self._parts = dict_array.indices
        self._ids = encode(dict_array.dictionary)

    def ids(self, start: int, end: int) -> pa.ListArray:
        """Return the concatenated token ids of the parts of each text in ``[start, end)``."""
        part_offsets = self._first_parts[start : end + 1]
        ids = self._ids.take(self._parts[part_offsets[0] : part_offsets[-1]])
        return to_list_array(
            ids.offsets.to_numpy()[part_offsets - part_offsets[0]], ids.values
        )
