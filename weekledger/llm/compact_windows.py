"""Compact windows: all subsequences of a text, grouped by their min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, each node is the minimum of the span that its
subtree covers. All subsequences of that span that contain the node share its hash as their
min-hash. Only about ``2 n / width`` of a text's ``n`` nodes span ``width`` tokens or more.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from weekledger.llm.arrays import GOLDEN_RATIO_64, iter_cache_slices

# Break ties between equal hashes by hashed position, which keeps the tree of a repetitive text shallow.
_HASH_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> 32)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(GOLDEN_RATIO_64 >> 32, -1, 2**32))


class CompactWindows(NamedTuple):
    """Windows ``[left, right)`` in which every subsequence containing ``centre`` has its min-hash at that position."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's range ``[first, stop)`` of start positions for subsequences of exactly ``width`` tokens."""
        return (
            np.maximum(self.left, self.centre - width + 1),
            np.minimum(self.centre, self.right - width) + 1,
        )


def _local_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the positions that hold the minimum of the ``window_size`` values starting or ending there."""
    is_minimum = np.zeros(len(values), bool)
    for chunk in iter_cache_slices(len(values) - window_size + 1):
        rolling_min = values[chunk.start : chunk.stop + window_size - 1]
        current_size = 1
        while step := min(current_size, window_size - current_size):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            current_size = current_size + step
        for offset in (0, window_size - 1):
            is_minimum[offset:][chunk] |= values[offset:][chunk] == rolling_min
    return np.flatnonzero(is_minimum)


def _split_at_centre(
    left: np.ndarray, centre: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.column_stack([left, centre + 1]).ravel(),
        np.column_stack([centre, right]).ravel(),
    )


def compact_windows(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> CompactWindows:
    """Return the nodes covering at least ``width`` tokens in the Cartesian trees of the ascending spans ``[left, right)``.

    Hashes are compared by their upper 32 bits. All trees are built together, breadth-first. A qualifying node
    is the minimum of more than ``width / 2`` tokens on one of its sides, so most tokens are pruned up front.
    """
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    positions = _local_minima(values, width // 2 + 1)
    sort_keys = np.append(
        values[positions].astype(np.uint64) << 32
        | positions.astype(np.uint32) * _HASH_MULTIPLIER,
        np.uint64(0),
    )
    low = positions.searchsorted(left)
    high = positions.searchsorted(right)
    candidate_indices = np.empty(len(values), np.int32)
    candidate_indices[positions] = np.arange(len(positions))
    levels = [np.zeros((3, 0), np.int64)]
    while (is_wide := right - left >= width).any():
        left = left[is_wide]
        right = right[is_wide]
        low = low[is_wide]
        high = high[is_wide]
        min_keys = np.minimum.reduceat(
            sort_keys[: high[-1] + 1], np.column_stack([low, high]).ravel()
        )[::2]
        centre = (min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE).astype(
            np.int64
        )
        levels.append(np.stack([left, centre, right]))
        (left, right), (low, high) = _split_at_centre(
            left, centre, right
        ), _split_at_centre(low, candidate_indices[centre], high)
    return CompactWindows(*np.hstack(levels))


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals ``[start, stop)`` within each group, in a single sweep.

    Returns the sort order of the intervals, the index in that order where each merged interval begins,
    and the maximum overlap depth within each merged interval.
    """
    group_offsets = np.unique(groups, return_inverse=True)[1] * (
        stops.max(initial=0) + 1
    )
    order = np.argsort(group_offsets + starts)
    starts = (group_offsets + starts)[order]
    stops = (group_offsets + stops)[order]
    overlap_depths = np.arange(1, len(order) + 1) - np.sort(stops).searchsorted(
        starts, side="right"
    )
    first_indices = np.flatnonzero(
        starts > np.append(-1, np.maximum.accumulate(stops))[:-1]
    )
    return order, first_indices, np.maximum.reduceat(overlap_depths, first_indices)
