"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) for the items within a single task."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

from starsift.llm.arrays import find_run_starts

NUM_GROUPS = 256

# Fractions of the capacity above which an item is large. The best threshold depends on the length distribution:
# more large items mean more rounding but less heuristic placement.
SMALL_ITEM_THRESHOLDS = (1 / 4, 1 / 3)

# Column generation stops within this relative gap of the optimum, or within half a bin of it.
OPTIMALITY_GAP = 2e-4
EPSILON = 1e-9


def pack_lengths(
    lengths: np.ndarray, capacity: int, num_groups: int = NUM_GROUPS
) -> np.ndarray:
    """Return each item's zero-based bin index, using whichever of ``SMALL_ITEM_THRESHOLDS`` needs the fewest bins."""
    return min(
        (
            pack_by_grouping(lengths, capacity, num_groups, threshold)
            for threshold in SMALL_ITEM_THRESHOLDS
        ),
        key=np.max,
    )


def pack_by_grouping(
    lengths: np.ndarray, capacity: int, num_groups: int, small_item_threshold: float
) -> np.ndarray:
    """Pack items by linear grouping and return each item's zero-based bin index.

    Lengths above ``small_item_threshold * capacity`` are sorted into ``num_groups`` groups of equal cardinality and
    rounded up to their group's maximum. This leaves few enough sizes for a linear programme to choose how many bins
    use each configuration. The actual items then fill the slots of the rounded ones. Small items, and the few left
    over from rounding down the fractional solution, are packed into the remaining space by best fit.
    """
    order = np.argsort(-lengths, kind="stable")
    sorted_lengths = lengths[order]
    bins = np.full(len(lengths), -1)
    if num_large := int(
        np.count_nonzero(sorted_lengths > capacity * small_item_threshold)
    ):
        group_size = -(-num_large // num_groups)
        rounded = sorted_lengths[:num_large:group_size].repeat(group_size)[:num_large]
        group_starts = find_run_starts(rounded)
        configurations, bin_counts = optimise_configurations(
            rounded[group_starts], np.diff(group_starts, append=num_large), capacity
        )
        _assign_items_to_bins(
            bins, group_starts, configurations, np.floor(bin_counts).astype(np.int64)
        )
    _pack_best_fit(bins, sorted_lengths, capacity)
    return bins[np.argsort(order)]


def optimise_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (item counts per size) and fractional bin counts that meet demand in the fewest bins.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961): a knapsack over the dual prices
    generates candidate configurations that would reduce the total.
    """
    configurations = np.diag(np.minimum(capacity // sizes, demand))
    basis_inverse = np.diag(1 / configurations.diagonal())
    # Perturb the demand slightly to avoid ties between pivots, which can cause cycling.
    bin_counts = basis_inverse @ (
        demand + np.random.default_rng(0).uniform(1e-4, 2e-4, len(sizes))
    )
    lower_bound = sizes @ demand / capacity
    while True:
        candidates = _solve_pricing_knapsack(sizes, basis_inverse.sum(axis=0), capacity)
        candidate_values = candidates @ basis_inverse.sum(axis=0)
        lower_bound = max(lower_bound, bin_counts.sum() / candidate_values.max())
        if bin_counts.sum() - lower_bound <= max(0.5, OPTIMALITY_GAP * lower_bound):
            return configurations, bin_counts
        pivot_threshold = 1 + (candidate_values.max() - 1) / 4
        while candidate_values.max() > pivot_threshold:
            entering = candidates[candidate_values.argmax()]
            direction = basis_inverse @ entering
            ratios = np.divide(
                bin_counts,
                direction,
                out=np.full(len(bin_counts), np.inf),
                where=direction > EPSILON,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
            basis_inverse[leaving], bin_counts[leaving], configurations[leaving] = (
                pivot_row,
                ratios[leaving],
                entering,
            )
            candidate_values = candidates @ basis_inverse.sum(axis=0)


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the configuration containing it that has the highest total dual price."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[remaining] + dual_prices, 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        added_items = last_item[free_space[unfilled]]
        configurations[unfilled, added_items] += 1
        free_space[unfilled] -= sizes[added_items]
    return configurations


def _assign_items_to_bins(
    bins: np.ndarray,
    group_starts: np.ndarray,
    configurations: np.ndarray,
    bin_counts: np.ndarray,
) -> None:
    """Open the bins for each configuration and fill their slots with the next items from each size group.

    In configurations with several slots, the smallest is left for best fit, which uses the actual free space. This
    recovers most of the capacity lost to rounding: a few tokens per bin, too few to hold any item.
    """
    next_item, num_bins = group_starts.copy(), 0
    for configuration, count in zip(configurations.copy(), bin_counts):
        if configuration.sum() > 1:
            configuration[np.flatnonzero(configuration)[-1]] -= 1
        for group in np.flatnonzero(configuration):
            bin_ids = np.arange(num_bins, num_bins + count).repeat(configuration[group])
            bins[next_item[group] : next_item[group] + len(bin_ids)] = bin_ids
            next_item[group] += len(bin_ids)
        num_bins += count


def _pack_best_fit(bins: np.ndarray, lengths: np.ndarray, capacity: int) -> None:
    """Assign each unassigned item, in order, to the fullest bin it fits in, opening a new bin if needed."""
    is_assigned = bins >= 0
    loads = np.bincount(bins[is_assigned], lengths[is_assigned]).astype(np.int64)
    bins_by_free_space = defaultdict(list)
    for bin_id, free_space in enumerate((capacity - loads).tolist()):
        bins_by_free_space[free_space].append(bin_id)
    free_spaces = sorted(bins_by_free_space)
    num_bins = len(loads)

    for item, length in zip(
        np.flatnonzero(~is_assigned).tolist(), lengths[~is_assigned].tolist()
    ):
        best_fit_idx = bisect_left(free_spaces, length)
        if best_fit_idx == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bins[item] = bin_id
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
