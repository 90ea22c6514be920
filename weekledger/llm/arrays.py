"""NumPy and Arrow helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_CACHE_CHUNK_SIZE = 1 << 15


def iter_cache_slices(length: int) -> Iterator[slice]:
    """Iterate over array slices small enough to stay in the CPU cache across multiple passes."""
    return (
        slice(start, min(start + _CACHE_CHUNK_SIZE, length))
        for start in range(0, length, _CACHE_CHUNK_SIZE)
    )


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each seed gives a different permutation of the 64-bit range."""
    mixed = values + np.uint64((seed + 1) * GOLDEN_RATIO_64 % 2**64)
    for chunk in (mixed[chunk_slice] for chunk_slice in iter_cache_slices(len(mixed))):
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            chunk ^= chunk >> np.uint64(shift)
            chunk *= np.uint64(multiplier)
        chunk ^= chunk >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit accumulator. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def count_covering_intervals(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Count the intervals ``[start, stop)`` that cover each of ``size`` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(stops, minlength=size + 1)
    )[:size]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of the runs of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def pack(values: np.ndarray, offsets: ArrayLike) -> pa.BinaryArray:
    """Serialize each segment as one binary value, which Spark transfers much faster than an array."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(np.asarray(offsets) * row_bytes, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column without nulls. Inverse of :func:`pack`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def pack_varints(values: np.ndarray, offsets: ArrayLike) -> pa.BinaryArray:
    """Serialize segments like :func:`pack`, using ZigZag varint encoding for int64 values that are mostly near 0."""
    flat = values.ravel()
    zigzag = (flat << 1 ^ flat >> 63).view(np.uint64)
    lengths = np.ones(len(zigzag), np.uint8)
    multibyte = np.flatnonzero(zigzag > 127)
    lengths[multibyte] = (1 << np.arange(0, 64, 7, dtype=np.uint64)).searchsorted(
        zigzag[multibyte], side="right"
    )
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(zigzag):
        has_more = zigzag > 127
        data[positions] = zigzag.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        zigzag = zigzag[has_more] >> 7
    return pack(
        data, byte_offsets[np.asarray(offsets) * int(np.prod(values.shape[1:]))]
    )


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column produced by :func:`pack_varints` into a flat int64 array."""
    data = unpack(column, np.uint8)[0]
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint64)
    pending = np.arange(len(positions))
    while (has_more := data[positions - 1] > 127).any():
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | data[positions] & 127
    return (values >> 1).view(np.int64) ^ -(values & 1).view(np.int64)


def to_list_array(values: ArrayLike | pa.Array, offsets: ArrayLike) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
