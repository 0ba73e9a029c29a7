"""Order MinHash sketches of word sequences, after Marçais, DeBlasio, Pandey and Kingsford."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The odd multipliers of SplitMix64.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Number of cells per chunk when aggregating a token count table.
_CHUNK_SIZE = 2**16
# Sentinels used instead of a cluster label for cells owned by no cluster or by multiple clusters.
_FREE, _CONTESTED = -1, -2


def hash_words(text: str | None) -> np.ndarray:
    """Hash each lowercased word. Null or blank text is treated as a single empty word."""
    words = (text or "").lower().encode().split() or [b""]
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of `width` words together with its occurrence index. A shorter text yields one shingle."""
    count = max(len(words) - width + 1, 1)
    shingles = words[:count]
    for shift in range(1, min(width, len(words))):
        shingles = shingles * _GOLDEN + words[shift : shift + count]
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence = np.empty(count, np.uint64)
    occurrence[order] = np.arange(count) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return _mix_hash(_mix_hash(shingles) + occurrence)


class OrderMinHasher:
    """Hashes a text's `sketch_size` smallest shingles, in text order, under each of `n_sketches` random permutations."""

    def __init__(self, n_sketches: int, sketch_size: int):
        seeds = (
            _mix_hash(
                np.arange(1, n_sketches * (sketch_size + 1) + 1, dtype=np.uint64)
                * _GOLDEN
            ).reshape(n_sketches, -1)
            | 1
        )
        self.orders = seeds[:, :1]
        self.places = seeds[:, 1:]

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        sketch_size = min(self.places.shape[1], len(shingles))
        step = max(1, 2**20 // len(shingles))
        min_indices = [
            np.sort(
                np.argpartition(
                    self.orders[start : start + step] * shingles, sketch_size - 1
                )[:, :sketch_size]
            )
            for start in range(0, len(self.orders), step)
        ]
        return (
            (shingles[np.concatenate(min_indices)] * self.places[:, :sketch_size])
            .sum(axis=1)
            .view(np.int64)
        )


def count_tokens(
    batches: Iterator[pa.RecordBatch], cells: int
) -> Iterator[pa.RecordBatch]:
    """Count a partition's occurrence-indexed unigrams and bigrams in a hash table of size `cells`.

    Yields one row per nonempty, fixed-size chunk, with its offset (`first`), nonzero `cells` and their `counts`.
    """
    table = np.zeros(cells, np.int32)
    for text in chain.from_iterable(batch["text"] for batch in batches):
        words = hash_words(text.as_py())
        table[
            np.r_[hash_shingles(words, 1), hash_shingles(words, 2)].view(np.int64)
            % cells
        ] += 1
    for offset in range(0, cells, _CHUNK_SIZE):
        if len(
            occupied := offset
            + np.flatnonzero(table[offset : offset + _CHUNK_SIZE]).astype(np.int32)
        ):
            yield pa.record_batch(
                {"first": [offset], "cells": [occupied], "counts": [table[occupied]]}
            )


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts from `count_tokens` into one row per chunk: its offset (`first`) and dense `counts`."""
    totals = defaultdict(lambda: np.zeros(_CHUNK_SIZE, np.int64))
    for offset, cells, counts in chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        totals[offset.as_py()][
            cells.values.to_numpy() - offset.as_py()
        ] += counts.values.to_numpy()
    for offset, counts in totals.items():
        yield pa.record_batch(
            {"first": [offset], "counts": [counts.clip(max=2**31 - 1).astype(np.int32)]}
        )


def select_rare_tokens(
    words: np.ndarray, frequencies: np.ndarray, similarity: float, max_frequency: int
) -> dict:
    """Select rare `tokens` for prefix filtering, with the maximum near-duplicate length for each (`reaches`).

    An edit changes at most n n-grams, so two near-duplicates must share one of their rarest tokens. The later the
    first shared token ranks, the less their lengths can differ. Bigrams rarely match by chance but need a prefix twice
    as long. Bigrams above `max_frequency` are dropped, and a text that needed one also emits unigrams, which match
    other texts that used the same fallback.

    `frequencies` is the aggregated table from `count_tokens`. Any token order is valid as long as all texts share it.
    Hash collisions can only overcount, so a token with a count of one is unique to its text and is dropped.
    """
    tokens, max_lengths = [], []
    for width in (2, 1) if similarity > 0.5 else (1,):
        min_overlap_ratio = 1 - width * (1 - similarity)
        shingles = hash_shingles(words, width).view(np.int64)
        frequency = frequencies[shingles % len(frequencies)]
        length_bounds = (
            (len(words) - np.arange(len(shingles))) / min_overlap_ratio + 1e-6
        ).astype(np.int64)
        prefix = np.lexsort((shingles, frequency))[length_bounds >= len(words)]
        selected = prefix if width == 1 else prefix[frequency[prefix] <= max_frequency]
        is_shared = frequency[selected] > 1
        tokens.append(shingles[selected][is_shared])
        max_lengths.append(length_bounds[: len(selected)][is_shared])
        # Very short texts also need unigrams, since they may share no bigrams with their near-duplicates.
        if len(selected) == len(prefix) and min_overlap_ratio * len(words) > 1 + 1e-6:
            break
    return {"tokens": np.concatenate(tokens), "reaches": np.concatenate(max_lengths)}


def claim_cells(
    batches: Iterator[pa.RecordBatch], cells: int
) -> Iterator[pa.RecordBatch]:
    """Mark each row's `label` as an owner of the cells its `tokens` hash to. Yield `cells` and `owners` per chunk."""
    table = np.full(cells, _FREE)
    for label, tokens in chain.from_iterable(
        zip(batch["label"].to_pylist(), batch["tokens"]) for batch in batches
    ):
        _mark_cell_owners(table, tokens.values.to_numpy() % cells, label)
    for offset in range(0, cells, _CHUNK_SIZE):
        if len(
            occupied := offset
            + np.flatnonzero(table[offset : offset + _CHUNK_SIZE] != _FREE).astype(
                np.int32
            )
        ):
            yield pa.record_batch(
                {"first": [offset], "cells": [occupied], "owners": [table[occupied]]}
            )


def contested_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge `claim_cells` output into each chunk's offset (`first`) and a bitmap (`bits`) of multi-cluster cells."""
    tables = defaultdict(lambda: np.full(_CHUNK_SIZE, _FREE))
    for offset, cells, owners in chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        _mark_cell_owners(
            tables[offset.as_py()],
            cells.values.to_numpy() - offset.as_py(),
            owners.values.to_numpy(),
        )
    for offset, table in tables.items():
        yield pa.record_batch(
            {"first": [offset], "bits": [np.packbits(table == _CONTESTED).tobytes()]}
        )


def _mark_cell_owners(
    table: np.ndarray, cells: np.ndarray, owners: np.ndarray | int
) -> None:
    table[cells] = np.where(
        (table[cells] == _FREE) | (table[cells] == owners), owners, _CONTESTED
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)
