"""NumPy array utilities shared by executor-side code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit integers."""
    # The shifts and multipliers come from the SplitMix64 generator.
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + size)`` into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` chunks whose total weight, excluding the last item, is less than ``limit``."""
    if len(weights):
        split_points = (
            np.flatnonzero(np.diff(sizes_to_offsets(weights)[:-1] // limit)) + 1
        )
        yield from pairwise([0, *split_points.tolist(), len(weights)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest in which every node points to the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
