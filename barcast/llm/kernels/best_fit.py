"""Best-fit-decreasing bin packing over a histogram that maps each positive size to its item count."""

from collections.abc import Iterator, Mapping

from barcast.llm.kernels.tree import insert, max_key, pop_at_least


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, n_bins: int | None = None
) -> Iterator[tuple[int, int, int]]:
    """Assign items, largest first, to the fullest bin they fit in, and yield runs of (size, count, bin ID).

    The selected bin remains the best fit for further items of the same size, so a whole run is assigned in one step.
    An item that fits nowhere opens a new bin or, if `n_bins` is fixed, overfills the bin with the most free space.
    """
    bin_tree, n_open = None, n_bins or 0
    for bin_id in range(n_open):
        bin_tree = insert(bin_tree, (capacity, bin_id))
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_bin, bin_tree = pop_at_least(bin_tree, (size, 0))
            if best_bin is None and n_bins:
                best_bin, bin_tree = pop_at_least(bin_tree, max_key(bin_tree))
            elif best_bin is None:
                best_bin, n_open = (capacity, n_open), n_open + 1
            free_space, bin_id = best_bin
            count = max(1, min(remaining, free_space // size))
            bin_tree = insert(bin_tree, (free_space - count * size, bin_id))
            remaining -= count
            yield size, count, bin_id


def compute_balanced_capacity(histogram: Mapping[int, int], n_bins: int) -> int:
    """Return the mean bin load, rounded up, excluding items above that mean and a dedicated bin for each."""
    total = sum(size * count for size, count in histogram.items())
    for size, count in sorted(histogram.items(), reverse=True):
        if size * n_bins <= total:
            break
        total = total - size * count
        n_bins = n_bins - count
    return -(-total // n_bins)
