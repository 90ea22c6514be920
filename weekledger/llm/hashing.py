"""Vectorized 64-bit XXH3 hashing of strings.

The overhead of calling ``xxhash`` far exceeds the cost of hashing a word. Inputs of up to 16 bytes
need only a few multiplications, which are vectorized here; longer strings fall back to the library.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from weekledger.llm.arrays import iter_cache_slices, pack


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def _read_little_endian(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Read a little-endian integer of ``size`` bytes at each offset."""
    return np.ndarray(len(data) - size + 1, f"<u{size}", data, strides=(1,))[
        offsets
    ].astype(np.uint64, copy=False)


def _hash_up_to_3_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        _read_little_endian(data, starts + offset, 1)
        for offset in (0, lengths >> 1, lengths - 1)
    )
    hashes = (
        middle << 24 | first << 16 | lengths.view(np.uint64) << 8 | last
    ) ^ 0x87275A9B
    hashes *= 0xC2B2AE3D27D4EB4F
    hashes = (hashes ^ hashes >> 29) * 0x165667B19E3779F9
    return hashes ^ hashes >> 32


def _hash_up_to_8_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = (
        _read_little_endian(data, starts, 4) << 32
        | _read_little_endian(data, starts + lengths - 4, 4)
    ) ^ 0xC73AB174C5ECD5A2
    hashes ^= (hashes << 49 | hashes >> 15) ^ (hashes << 24 | hashes >> 40)
    hashes *= 0x9FB21C651E98DF25
    hashes = (hashes ^ (hashes >> 35) + lengths.view(np.uint64)) * 0x9FB21C651E98DF25
    return hashes ^ hashes >> 28


def _hash_up_to_16_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    head = _read_little_endian(data, starts, 8) ^ 0x6782737BEA4239B9
    tail = _read_little_endian(data, starts + lengths - 8, 8) ^ 0xAF56BC3B0996523A
    (head_high, head_low), (tail_high, tail_low) = (
        (part >> 32, part & 0xFFFFFFFF) for part in (head, tail)
    )
    cross_term = head_high * tail_low + (head_low * tail_low >> 32)
    product_high = (
        head_high * tail_high
        + (cross_term >> 32)
        + (head_low * tail_high + (cross_term & 0xFFFFFFFF) >> 32)
    )
    hashes = (
        lengths.view(np.uint64) + head.byteswap() + tail + (head * tail ^ product_high)
    )
    hashes = (hashes ^ hashes >> 37) * 0x165667919E3779F9
    return hashes ^ hashes >> 32


def _hash_long_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    spans_and_gaps = pack(data, np.column_stack([starts, starts + lengths]).ravel())
    return string_hashes(spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2)))


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each byte span ``[start, stop)``, matching :func:`string_hashes`. Spans must be ascending and non-empty."""
    hashes = np.empty(len(starts), np.uint64)
    dispatch_table = (
        (1, 3, _hash_up_to_3_bytes),
        (4, 8, _hash_up_to_8_bytes),
        (9, 16, _hash_up_to_16_bytes),
        (17, len(data), _hash_long_spans),
    )
    for chunk in iter_cache_slices(len(starts)):
        lengths = stops[chunk] - starts[chunk]
        for min_length, max_length, hash_fn in dispatch_table:
            if len(
                indices := np.flatnonzero(
                    (lengths >= min_length) & (lengths <= max_length)
                )
            ):
                hashes[chunk][indices] = hash_fn(
                    data, starts[chunk][indices], lengths[indices]
                )
    return hashes
