"""Near-duplicate verification of candidate pairs within a block of texts."""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from barcast.llm.kernels.order_minhash import hash_words, hash_shingles

# Floating-point tolerance, so a pair exactly on the similarity threshold is not rejected.
EPSILON = 1e-9
# Number of columns processed before the edit distance band shifts down.
_STRIP = 256


def link_blocks(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield (`node`, `parent`) edges between labels connected by near-duplicate texts.

    Input rows have the columns `block`, `label`, `text` and `earlier`, and must be sorted by block.
    """
    rows = (
        zip(batch[0].to_pylist(), batch[1].to_pylist(), batch["text"], batch["earlier"])
        for batch in batches
    )
    edges = []
    for _, block_rows in groupby(chain.from_iterable(rows), itemgetter(0)):
        _, labels, texts, earlier = zip(*block_rows)
        if len(set(labels)) > 1:
            words = [hash_words(text.as_py()) for text in texts]
            blocks = [ids.values.to_numpy() for ids in earlier]
            edges += cluster_block(
                labels, words, count_pairwise_overlaps(blocks) > 0, similarity
            )
        if len(edges) >= 10_000:
            yield _edges_to_batch(edges)
            edges = []
    yield _edges_to_batch(edges)


def cluster_block(
    labels: Sequence[int],
    words: Sequence[np.ndarray],
    compared: np.ndarray,
    similarity: float,
) -> list[tuple]:
    """Cluster near-duplicates and return an edge from each non-root label to the smallest label in its cluster.

    The edit distance check is skipped for pairs that are already connected, are `compared` in another block, or share
    too few words (each word of the longer text that is missing from the other costs at least one edit).
    """
    clusters = np.array(labels)
    lengths = np.array([len(text) for text in words])
    overlaps = np.where(
        compared,
        -1,
        count_pairwise_overlaps([hash_shingles(text, 1) for text in words]),
    )
    for i, length in enumerate(lengths):
        max_lengths = np.maximum(lengths[:i], length)
        max_edits = ((1 - similarity) * max_lengths + EPSILON).astype(int)
        for j in np.flatnonzero(
            (overlaps[i, :i] >= max_lengths - max_edits) & (clusters[:i] != clusters[i])
        ).tolist():
            if clusters[i] != clusters[j] and is_within_edit_distance(
                words[i], words[j], int(max_edits[j])
            ):
                low, high = sorted((clusters[i], clusters[j]))
                clusters[clusters == high] = low
    return sorted(
        {
            (label, root)
            for label, root in zip(labels, clusters.tolist())
            if label != root
        }
    )


def count_pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal values are not meaningful."""
    members = np.concatenate(sets)
    order = np.argsort(members)
    members = members[order]
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[order]
    is_duplicate = np.diff(members, prepend=~members[:1]) == 0
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    counts = np.zeros((len(sets), len(sets)))
    n_cols = columns.max(initial=-1) + 1
    step = max(1, 2**22 // len(sets))
    for start in range(0, n_cols, step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sets), min(step, n_cols - start)), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        counts += incidence @ incidence.T
    return counts


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between `a` and `b` is at most `max_edits`.

    Computes only Ukkonen's band of reachable diagonals, column by column, with Myers' bit-parallel algorithm. Runs in
    roughly O(length * max_edits / machine word size) and exits early once the final cell's diagonal exceeds
    `max_edits`. Long texts are tried with a narrower band first.
    """
    length_diff = len(a) - len(b)
    if abs(length_diff) > max_edits:
        return False
    if max_edits > 4 * _STRIP and is_within_edit_distance(a, b, max_edits // 4):
        return True
    slack = (max_edits - abs(length_diff)) // 2
    # A column is encoded as its score at row `top` plus bit vectors of the +1 (`vp`) and -1 (`vn`) vertical deltas
    # down to row `bottom`. `hp` and `hn` are the horizontal equivalents, and `d0` marks zero diagonal deltas.
    top = bottom = top_score = vp = vn = 0

    def score_at(row: int) -> int:
        prefix_mask = (1 << row - top) - 1
        return (
            top_score + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(b), _STRIP):
        end = min(start + _STRIP, len(b))
        new_top = max(start + min(length_diff, 0) - slack, 0)
        new_bottom = min(end + max(length_diff, 0) + slack, len(a))
        vp |= (1 << new_bottom - top) - (1 << bottom - top)
        top_score, vp, vn = (
            score_at(new_top) + end - start,
            vp >> new_top - top,
            vn >> new_top - top,
        )
        top, bottom = new_top, new_bottom
        band_mask = (1 << bottom - top) - 1
        for packed in np.packbits(
            b[start:end, None] == a[top:bottom], axis=1, bitorder="little"
        ):
            match_mask = int.from_bytes(packed, "little")
            d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            hn = (vp & d0) << 1
            vp, vn = (hn | band_mask ^ (d0 | hp)) & band_mask, hp & d0 & band_mask
        if end + length_diff >= top and score_at(end + length_diff) > max_edits:
            return False
    return True


def _edges_to_batch(edges: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "parent"]
    )
