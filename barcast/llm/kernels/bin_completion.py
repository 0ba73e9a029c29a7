"""Bin completion, Korf's branch-and-bound search for a packing with the fewest bins."""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain


def improve_packing(
    incumbent: list[list[int]], capacity: int, steps: int
) -> list[list[int]]:
    """Return the item sizes per bin for the best packing found within `steps` search steps.

    The search fills one bin at a time, starting from the largest remaining item, and prunes branches that waste too
    much space to use fewer bins than the incumbent. The result is optimal unless the step budget runs out.
    """
    histogram = Counter(chain.from_iterable(incumbent))
    total_size = sum(map(sum, incumbent))
    best = incumbent
    min_bins = lower_bound(histogram, capacity)
    while len(best) > min_bins:
        stock = Stock(histogram, capacity, steps)
        improved = stock.pack_within((len(best) - 1) * capacity - total_size)
        if improved is None:
            break
        best, steps = improved, stock.steps
    return best


def lower_bound(histogram: Mapping[int, int], capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    The bound covers the total item size plus the space next to large items that smaller items cannot fill.
    """
    small_sizes = sorted(
        (size for size in histogram if 2 * size <= capacity), reverse=True
    )
    waste = small_total = 0
    for size in sorted(
        (size for size in histogram if 2 * size > capacity), reverse=True
    ):
        while small_sizes and small_sizes[-1] <= capacity - size:
            small_total += small_sizes[-1] * histogram[small_sizes.pop()]
        free_space = (capacity - size) * histogram[size]
        waste = waste + max(free_space - small_total, 0)
        small_total = max(small_total - free_space, 0)
    return -(
        -(sum(size * count for size, count in histogram.items()) + waste) // capacity
    )


class Stock:
    """Search state that tracks unpacked items as a count per size and a bitset of available sizes."""

    def __init__(self, histogram: Mapping[int, int], capacity: int, steps: int):
        self.counts = dict(histogram)
        self.present = sum(1 << size for size in histogram)
        self.capacity = capacity
        self.steps = steps

    def pack_within(self, waste_budget: int) -> list[list[int]] | None:
        """Return a packing that wastes at most `waste_budget`, or None if none exists or the step budget runs out."""
        bins, stack = [], [self.completions(waste_budget)]
        while stack and self.steps > 0:
            completion = next(stack[-1], None)
            if completion is None:
                stack.pop()
                waste_budget += self.capacity - sum(bins.pop()) if bins else 0
                continue
            bins.append(completion)
            waste_budget -= self.capacity - sum(completion)
            if not self.present:
                return bins
            stack.append(self.completions(waste_budget))
        return None

    def completions(self, waste_budget: int) -> Iterator[list[int]]:
        """Yield undominated bins that contain the largest item and waste at most `waste_budget`, fuller bins first.

        A yielded bin's items stay marked as packed until the generator is resumed.
        """
        largest = self._largest_up_to(self.capacity)
        self._take(largest)
        free_space, min_waste = self.capacity - largest, 0
        while min_waste <= min(waste_budget, free_space):
            for items in self._fillings(
                free_space, min_waste, min(2 * min_waste, waste_budget)
            ):
                yield [largest, *items]
            min_waste = 2 * min_waste + 1
        self._put_back(largest)

    def _fillings(
        self, free_space: int, min_waste: int, max_waste: int
    ) -> Iterator[list[int]]:
        selected, max_size, is_new = [], free_space, True
        while self.steps > 0:
            self.steps -= 1
            if (
                is_new
                and free_space <= max_waste
                and not self._dominated(selected, free_space)
            ):
                yield selected
            size = self._largest_up_to(min(max_size, free_space - min_waste))
            if is_new := size > 0:
                self._take(size)
                selected.append(size)
                free_space, max_size = free_space - size, size
            elif selected:
                size = selected.pop()
                self._put_back(size)
                free_space, max_size = free_space + size, size - 1
            else:
                return

    def _dominated(self, selected: list[int], waste: int) -> bool:
        """Return whether an unpacked item could be added to the bin or replace a subset of no greater total size."""
        single_sizes = subset_sums = 0
        for size in selected:
            subset_sums |= (subset_sums | single_sizes) << size
            single_sizes |= 1 << size
        return bool(
            self.present
            & (
                _dilate_bits(subset_sums, waste + 1)
                | _dilate_bits((single_sizes | 1) << 1, waste)
            )
        )

    def _largest_up_to(self, max_size: int) -> int:
        return (self.present & ((2 << max_size) - 1)).bit_length() - 1

    def _take(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            self.present ^= 1 << size

    def _put_back(self, size: int) -> None:
        self.counts[size] += 1
        self.present |= 1 << size


def _dilate_bits(bits: int, width: int) -> int:
    """Extend each set bit into a run of `width` bits toward the most significant end."""
    run_length = 1
    while run_length < width:
        bits |= bits << min(run_length, width - run_length)
        run_length *= 2
    return bits if width else 0
