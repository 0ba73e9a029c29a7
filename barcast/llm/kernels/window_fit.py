"""Best-fit-decreasing bin packing with a segment tree over remaining capacity, based on Ding et al. (2024).

Identically filled windows are tracked as a single run of consecutive IDs, so the running time depends on the capacity
rather than the number of pieces.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of `extent` equal-length pieces, from rank `first`, to consecutive windows, `per_window` in each."""

    length: int
    first: int
    extent: int
    first_window: int
    per_window: int
    first_offset: int


class OpenWindows:
    """Runs of open windows, indexed by remaining capacity in a max segment tree.

    Leaf r holds r if any window has that remaining capacity, and 0 otherwise.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.runs: dict[int, deque[range]] = {}

    def add(self, free_space: int, windows: range) -> None:
        if free_space and windows:
            self.runs.setdefault(free_space, deque()).append(windows)
            self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting run for `length` and return its free space and windows, or None if nothing fits."""
        if self.tree[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.tree[2 * node] < length)
        free_space = node - self.leaves
        windows = self.runs[free_space].popleft()
        if not self.runs[free_space]:
            self._set(free_space, 0)
        return free_space, windows

    def _set(self, free_space: int, value: int) -> None:
        node = self.leaves + free_space
        self.tree[node] = value
        while node := node // 2:
            self.tree[node] = max(self.tree[2 * node], self.tree[2 * node + 1])


def plan_windows(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield the best-fit-decreasing placements for a histogram of piece lengths.

    A window that receives a piece remains the best fit until that length no longer fits. Each length adds at most two
    runs, and a window holds at most sqrt(2 * capacity) distinct lengths, which bounds the number of placements.
    """
    open_windows = OpenWindows(capacity)
    num_windows = 0
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_remaining := count - num_placed:
            if best_fit := open_windows.take_tightest(length):
                free_space, windows = best_fit
            else:
                free_space = capacity
                windows = range(
                    num_windows,
                    num_windows + 1 + (num_remaining - 1) // (capacity // length),
                )
                num_windows = windows.stop
            per_window = free_space // length
            num_pieces = min(num_remaining, per_window * len(windows))
            yield Placement(
                length,
                num_placed,
                num_pieces,
                windows.start,
                per_window,
                capacity - free_space,
            )
            num_filled, remainder = divmod(num_pieces, per_window)
            num_used = num_filled + bool(remainder)
            open_windows.add(free_space % length, windows[:num_filled])
            open_windows.add(
                free_space - remainder * length, windows[num_filled:num_used]
            )
            open_windows.add(free_space, windows[num_used:])
            num_placed += num_pieces
