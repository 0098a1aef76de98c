"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best fit decreasing.

Items of equal length are interchangeable, so bins are represented as patterns with a multiplicity.
Run time and plan size depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A layout of ``runs``, as (length, item count) pairs, shared by ``bins`` identical bins."""

    runs: tuple[tuple[int, int], ...]
    bins: int

    @property
    def filled(self) -> int:
        return sum(length * count for length, count in self.runs)


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that hold exactly the given number of items of each length."""
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Fix bins of up to three items that belong to some optimal packing.

    Returns the fixed patterns and a histogram of the remaining items. Removing items only removes
    alternatives, so a dominant set stays dominant and is fixed as many times as the item counts
    allow. That can make other sets dominant, so the reduction repeats until nothing changes.
    """
    remaining = +Counter(histogram)
    fixed_patterns = []
    prev_num_fixed = -1
    # The dominance checks inspect at most four items, so keep at most four of each length.
    items = sorted(
        length for length, count in remaining.items() for _ in range(min(count, 4))
    )
    while prev_num_fixed < len(fixed_patterns):
        prev_num_fixed = len(fixed_patterns)
        for length in sorted(remaining, reverse=True):
            while remaining[length]:
                candidates = items[: bisect_right(items, capacity - length)]
                if 2 * length <= capacity:
                    candidates.remove(length)
                dominant_set = _find_dominant_set(candidates, capacity - length)
                if dominant_set is None:
                    break
                bin_items = Counter([length, *dominant_set])
                num_bins = min(
                    remaining[size] // count for size, count in bin_items.items()
                )
                fixed_patterns.append(BinPattern(tuple(bin_items.items()), num_bins))
                for size, count in bin_items.items():
                    remaining[size] -= count * num_bins
                    size_slice = slice(
                        bisect_left(items, size), bisect_right(items, size)
                    )
                    items[size_slice] = [size] * min(remaining[size], 4)
    return fixed_patterns, +remaining


def _find_dominant_set(candidates: list[int], free_space: int) -> list[int] | None:
    """Return a subset of ``candidates`` that dominates all feasible ones, or None if none is found.

    ``candidates`` holds the item lengths that fit into ``free_space``, in ascending order. Set A
    dominates set B if B can be partitioned so that each subset is no longer than a distinct item
    of A. Swapping B for A then never makes a packing worse.
    """
    if not candidates:
        return []
    *shorter, longest = candidates
    if longest == free_space:
        return [longest]
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None
    if _max_pair_sum(candidates, free_space) <= longest:
        return [longest]
    num_pairable = bisect_right(shorter, free_space - longest)
    competing_pair = candidates[num_pairable : num_pairable + 2]
    if num_pairable and (len(competing_pair) < 2 or sum(competing_pair) > free_space):
        return [longest, shorter[num_pairable - 1]]
    return None


def _max_pair_sum(sorted_lengths: list[int], limit: int) -> int:
    """Return the largest sum of two lengths that is at most ``limit``, or 0 if no pair fits."""
    low, high, best = 0, len(sorted_lengths) - 1, 0
    while low < high:
        total = sorted_lengths[low] + sorted_lengths[high]
        if total > limit:
            high -= 1
        else:
            low, best = low + 1, max(best, total)
    return best


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, longest first, to the bin with the least free space that can hold it.

    The selected bin remains the best fit for that length, so it takes as many such items as fit.
    """
    by_free_space: list[tuple[int, BinPattern]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(by_free_space, (length,))
            empty_bins = capacity, BinPattern((), count)
            free_space, best_fit = (
                by_free_space.pop(index) if index < len(by_free_space) else empty_bins
            )
            per_bin = min(free_space // length, count)
            num_bins = min(best_fit.bins, count // per_bin)
            insort(
                by_free_space,
                (
                    free_space - per_bin * length,
                    BinPattern((*best_fit.runs, (length, per_bin)), num_bins),
                ),
            )
            if best_fit.runs and num_bins < best_fit.bins:
                insort(
                    by_free_space,
                    (free_space, BinPattern(best_fit.runs, best_fit.bins - num_bins)),
                )
            count -= per_bin * num_bins
    return [pattern for _, pattern in by_free_space]
