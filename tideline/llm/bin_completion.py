"""Bin packing by bin completion (Korf, "An improved algorithm for optimal bin packing", 2003).

The search fills one bin at a time, starting from the largest remaining item, and branches only on
undominated completions. Best-fit decreasing provides the initial incumbent. A branch is pruned as
soon as its wasted capacity rules out a packing with fewer bins than the incumbent.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

Bins = list[list[int]]


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack `sizes` into bins. Each size must be between 1 and `capacity`.

    The packing is optimal if the search finishes within `max_steps`, otherwise the best one found.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Place each item, largest first, in the fullest bin that has room for it."""
    bins: Bins = []
    residuals: list[int] = []
    bins_by_residual: dict[int, Bins] = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, size)
        if index < len(residuals):
            residual = residuals.pop(index)
            target_bin = bins_by_residual[residual].pop()
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        if residual > size:
            insort(residuals, residual - size)
            bins_by_residual[residual - size].append(target_bin)
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Bound the bin count from below using total size plus unavoidable waste beside large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = fill_volume = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= residual:
            fill_volume += small_sizes.pop()
        waste = waste + max(residual - fill_volume, 0)
        fill_volume = max(fill_volume - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first search. Bit s of `_present` is set while an item of size s is unpacked."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._volume = sum(sizes)
        self._steps_left = max_steps
        self._unpacked = Counter(sizes)
        self._present = sum(1 << size for size in self._unpacked)
        self._best = best_fit_decreasing(sizes, capacity)
        self._fewest = bin_count_lower_bound(sizes, capacity)

    def run(self) -> Bins:
        """Improve the incumbent until it is proven optimal or the step budget is exhausted."""
        branches, bins = [self._completions(wasted=0)], []
        while branches and self._steps_left > 0 and len(self._best) > self._fewest:
            del bins[len(branches) - 1 :]
            completed_bin, wasted = next(branches[-1], (None, 0))
            if completed_bin is None:
                branches.pop()
            elif self._present:
                bins.append(completed_bin)
                branches.append(self._completions(wasted))
            else:
                self._best = [*bins, completed_bin]
        return self._best

    def _completions(self, wasted: int) -> Iterator[tuple[list[int], int]]:
        """Yield undominated bins containing the largest item, each with the cumulative waste.

        Tighter fits come first. A bin's items stay marked as packed until the generator resumes.
        """
        largest = self._largest_up_to(self._capacity)
        self._take(largest)
        min_waste = max_waste = 0
        while min_waste <= min(
            self._allowed_waste() - wasted, self._capacity - largest
        ):
            for completion, waste in self._fillings(self._capacity - largest):
                in_bounds = (
                    min_waste <= waste <= min(max_waste, self._allowed_waste() - wasted)
                )
                if in_bounds and not self._is_dominated(completion, waste):
                    yield [largest, *completion], wasted + waste
            min_waste = max_waste + 1
            max_waste = 8 * max_waste + 7
        self._put_back(largest)

    def _fillings(self, residual: int) -> Iterator[tuple[list[int], int]]:
        """Yield each descending item sequence that fits and can't be extended, with its waste."""
        completion, limit = [], residual
        while self._steps_left > 0:
            while size := self._largest_up_to(min(limit, residual)):
                self._take(size)
                completion.append(size)
                residual, limit = residual - size, size
            yield completion, residual
            # Backtrack. Excluding an item only helps if a smaller one can replace it.
            limit = 0
            while not self._largest_up_to(limit):
                if not completion:
                    return
                size = completion.pop()
                self._put_back(size)
                residual, limit = residual + size, size - 1

    def _is_dominated(self, completion: list[int], waste: int) -> bool:
        """Check if one unpacked item could replace an equal or smaller subset of `completion`."""
        subset_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= subset_sums << size
            subset_sums |= (subset_sums | 1) << size
        larger_sizes = (subset_sums | 1) << 1 if waste else 0
        width = 1
        while width < waste:
            step = min(width, waste - width)
            larger_sizes = larger_sizes | larger_sizes << step
            width = width + step
        self._steps_left -= len(completion)
        return bool((multi_item_sums | larger_sizes) & self._present)

    def _allowed_waste(self) -> int:
        return (len(self._best) - 1) * self._capacity - self._volume

    def _largest_up_to(self, limit: int) -> int:
        return max((self._present & ((2 << limit) - 1)).bit_length() - 1, 0)

    def _take(self, size: int) -> None:
        self._steps_left -= 1
        self._unpacked[size] -= 1
        if not self._unpacked[size]:
            self._present ^= 1 << size

    def _put_back(self, size: int) -> None:
        self._unpacked[size] += 1
        self._present |= 1 << size
