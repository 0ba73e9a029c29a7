"""Equal-average nearest neighbour search in integer codebooks, after Guan and Kamel (1992) and Ra and Kim (1993)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Subvectors per search chunk: enough to amortize NumPy call overhead while the arrays still fit in the CPU cache.
_CHUNK_SUBVECTORS = 2**15


class CodebookSearch:
    """Nearest-codeword search over codebooks of shape (subspace, codeword, component).

    By the Cauchy-Schwarz inequality, the squared difference of two component sums divided by the number of components
    is a lower bound on the squared distance. Codewords are sorted by sum and scanned in both directions from the
    subvector's sum. A scan stops only when the bound strictly exceeds the best distance, so ties are still evaluated.
    """

    def __init__(self, books: np.ndarray):
        self.n_parts, self.n_entries, self.width = books.shape
        order = np.argsort(books.sum(axis=2), axis=1, kind="stable")
        sorted_books = np.take_along_axis(books, order[:, :, None], axis=1)
        self.sums = sorted_books.sum(axis=2)
        self.indexes = order.ravel()
        self.components = sorted_books.reshape(-1, self.width).T.copy()
        self.n_distances = 0

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest codeword index and squared distance, breaking ties by lowest index."""
        results = np.empty((2, len(vectors), self.n_parts), np.int64)
        chunk_size = max(1, _CHUNK_SUBVECTORS // self.n_parts)
        for start in range(0, len(vectors), chunk_size):
            results[:, start : start + chunk_size] = self._search(
                vectors[start : start + chunk_size]
            )
        return results[0], results[1]

    def _search(self, vectors: np.ndarray) -> np.ndarray:
        components = vectors.reshape(-1, self.width).T.copy()
        sums = components.sum(axis=0)
        codeword_sums = self.sums.ravel()
        query_ids = np.arange(len(sums))
        offsets = query_ids % self.n_parts * self.n_entries
        positions = [
            np.searchsorted(book, query)
            for book, query in zip(self.sums, sums.reshape(-1, self.n_parts).T)
        ]
        starts = offsets + np.column_stack(positions).ravel()
        best = np.full(len(sums), np.iinfo(np.int64).max // self.width)
        codes = np.zeros(len(sums), np.int64)

        scans = [
            (1, offsets + self.n_entries, query_ids, starts),
            (-1, offsets - 1, query_ids, starts - 1),
        ]
        while scans:
            direction, ends, active, pos = scans.pop(0)
            diffs = codeword_sums.take(pos, mode="clip") - sums[active]
            bounds = best[active]
            unpruned = np.flatnonzero(
                (pos != ends[active]) & (diffs * diffs <= self.width * bounds)
            )
            if len(unpruned):
                active, pos, bounds = active[unpruned], pos[unpruned], bounds[unpruned]
                distances = sum(
                    (query[active] - entry[pos]) ** 2
                    for query, entry in zip(components, self.components)
                )
                hits = np.flatnonzero(distances <= bounds)
                improved = hits[
                    (distances[hits] < bounds[hits])
                    | (self.indexes[pos[hits]] < codes[active[hits]])
                ]
                best[active[improved]], codes[active[improved]] = (
                    distances[improved],
                    self.indexes[pos[improved]],
                )
                self.n_distances += len(active)
                scans.append((direction, ends, active, pos + direction))
        return np.stack([codes, best]).reshape(2, -1, self.n_parts)


def as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null vector."""
    return vectors.flatten().to_numpy().reshape(-1, dimension)


def entry_totals(
    batches: Iterator[pa.RecordBatch], books: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's subvectors by nearest codeword.

    Each codeword gets its component sums followed by its subvector count. Nonzero values are emitted as rows of
    `cell` (the flattened index) and `total`.
    """
    search = CodebookSearch(books)
    totals = np.zeros((search.width + 1, search.n_parts * search.n_entries), np.int64)
    for batch in batches:
        vectors = as_matrix(batch[0], search.n_parts * search.width)
        codeword_ids = (
            search.nearest(vectors)[0] + np.arange(search.n_parts) * search.n_entries
        ).ravel()
        for total, values in zip(totals, [*vectors.reshape(-1, search.width).T, 1]):
            np.add.at(total, codeword_ids, values)
    flat = totals.T.ravel()
    yield pa.record_batch([np.flatnonzero(flat), flat[flat != 0]], ["cell", "total"])
