"""Task count estimates for stages whose memory use far exceeds their shuffle size.

Spark sizes tasks by compressed shuffle input and never creates more tasks than shuffle partitions. Series gain columns
and are replicated and sorted several times after the shuffle, so the task count is derived from the input instead.
"""

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from barcast.sources.files import total_bytes

# About 200,000 bars or trades in Parquet.
FILE_BYTES_PER_TASK = 4 * 2**20
# Total lookback, in calendar days, across all snapshots in one task.
SNAPSHOT_DAYS_PER_TASK = 500_000
_FILE_SAMPLE_SIZE = 64


def estimate_file_tasks(df: DataFrame) -> int | None:
    """Estimate the task count from sampled input file sizes. Return None if Spark's default is sufficient."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    if not files:
        return None
    sampled_files = files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
    size = (
        sum(total_bytes(spark, unquote(file)) for file in sampled_files)
        * len(files)
        / len(sampled_files)
    )
    n_tasks = math.ceil(size / FILE_BYTES_PER_TASK)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A join reshuffles the side with fewer partitions, so never go below the session's shuffle partition count.
    return (
        max(n_tasks, n_partitions)
        if n_tasks > min(spark.sparkContext.defaultParallelism, n_partitions)
        else None
    )


def estimate_snapshot_tasks(df: DataFrame, days_per_row: int) -> int:
    """Estimate the task count for the requested snapshots, with at least one per core. Triggers a count of `df`."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(df.count() * days_per_row / SNAPSHOT_DAYS_PER_TASK))


def spread(df: DataFrame, keys: Sequence[str], n_tasks: int | None) -> DataFrame:
    """Repartition by `keys` if `n_tasks` is set. Later windows, aggregations and joins on them avoid a shuffle."""
    return df.repartition(n_tasks, *keys) if n_tasks else df
