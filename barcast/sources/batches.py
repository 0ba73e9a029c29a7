"""Discovery of a table's active batch folders and selection of batches for compaction.

Nothing is ever deleted, so a frequently written table accumulates many numbered batch folders. They are nested in
range partitions, which lets a reader find the latest with a few small listings. Each path also records the first
batch it covers, so a reader can skip directly to the previous active batch.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from barcast.sources import files

# Batches up to SMALL_BATCH_BYTES form the lowest tier, and each further tier holds batches MAX_BATCHES times as large.
# A table has at most MAX_BATCHES batches per tier.
MAX_BATCHES = 8
SMALL_BATCH_BYTES = 32 * 2**20

# Partition levels, and how many batch numbers one partition covers at each level.
_PARTITION_SPANS = {"hall": 32**3, "rack": 32**2, "shelf": 32, "batch": 1}


class Batch(NamedTuple):
    """A single write, or the result of compacting all batches from `since` onward."""

    number: int
    since: int

    def folder(self, part: str = "rows") -> str:
        return f"{_get_partition_path(self.number)}/since={self.since}/part={part}"


def get_last_batch_number(spark: SparkSession, root: str) -> int:
    """Return the highest batch number in use, committed or not, or 0 if there are no batches."""
    folder, batch_number = root, 0
    for level in _PARTITION_SPANS:
        paths = files.find(spark, f"{folder}/{level}=*")
        if not paths:
            break
        batch_number = max(int(path.rpartition("=")[2]) for path in paths)
        folder += f"/{level}={batch_number}"
    return batch_number


def list_active_batches(spark: SparkSession, root: str) -> list[Batch]:
    """List the committed batches that have not been superseded by compaction, oldest first."""
    active_batches = []
    batch_number = get_last_batch_number(spark, root)
    while batch_number > 0:
        for marker_path in files.find(
            spark,
            f"{root}/{_get_partition_path(batch_number)}/since=*/part=rows/_SUCCESS",
        ):
            active_batches.append(
                Batch(batch_number, int(re.findall(r"/since=(\d+)/", marker_path)[-1]))
            )
            batch_number = active_batches[-1].since
        batch_number -= 1
    return active_batches[::-1]


def count_batches_to_compact(batch_sizes: Sequence[int]) -> int:
    """Return how many of the latest batches to compact, given all batch sizes in bytes, oldest first.

    Only adjacent batches can be compacted, because later batches override earlier ones. A batch is rewritten only
    together with many of its own size tier or with larger ones, so each byte is rewritten about once per tier.
    """
    n_to_compact = 0
    tier_max_bytes = SMALL_BATCH_BYTES
    count_threshold = MAX_BATCHES
    for count, size in enumerate(reversed(batch_sizes), 1):
        while size > tier_max_bytes:
            tier_max_bytes = tier_max_bytes * MAX_BATCHES
            count_threshold = count_threshold + MAX_BATCHES
        if count >= count_threshold:
            n_to_compact = count
    return n_to_compact


def _get_partition_path(batch_number: int) -> str:
    return "/".join(
        f"{level}={batch_number - batch_number % span}"
        for level, span in _PARTITION_SPANS.items()
    )
