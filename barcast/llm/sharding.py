"""Assign indivisible groups of documents to shards using best-fit-decreasing bin packing."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.llm.formulas import TEXT, digest
from barcast.llm.kernels.best_fit import best_fit_decreasing, compute_balanced_capacity
from barcast.llm.numbering import (
    join_ranges,
    add_cumulative_offset,
    choose_range_bin_width,
)
from barcast.llm.rows import nest_row, get_shuffle_partitions, unnest_row
from barcast.operators.frames import aggregate, project
from barcast.session import checkpoint

# Record size is the text's byte length plus an 8-byte id.
RECORD_BYTES = f"octet_length({TEXT}) + 8L"
TEXT_DIGEST = digest(TEXT)

# Maximum salt buckets per group, so that numbering the rows of a very large group is spread across tasks.
CELLS = 4096


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: str = TEXT_DIGEST,
    size: str = RECORD_BYTES,
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous row index within the shard. Rows with the same `group` share a shard.

    Groups are assigned, largest first, to the fullest shard that still fits them. With `capacity`, shards are opened
    only as needed, and only a single oversized group can exceed the capacity. With `shards`, the capacity is the mean
    load, and each shard deviates from it by less than one group. Best fit depends only on sizes, so it is planned on
    a size histogram, and Spark then assigns the groups of each size to the planned runs. Sizes are exact, but
    distinct sizes sum at least quadratically, so the histogram has fewer than sqrt(2 * total size) rows.

    Null text is treated as empty (0 bytes). Null `group` values form one group, and a null `size` counts as 0. Groups
    of equal size are ordered by hash. Every row gets its own slot, including duplicates and rows with a null id.
    Empty input yields empty output. Other columns are preserved unless they are named `shard` or `slot`.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    salted_df = nest_row(
        docs,
        _group=f"named_struct('key', {group})",
        _cell=f"pmod(xxhash64(doc_id), {CELLS})",
        _size=f"bigint({size})",
    )
    buckets = aggregate(
        salted_df, ["_group", "_cell"], size="sum(_size)", rows="count(*)"
    )
    groups = aggregate(
        buckets,
        ["_group"],
        total="greatest(sum(size), 1)",
        cells="collect_list(struct(_cell, rows))",
    )
    assigned_groups = _assign_groups(
        checkpoint(project(groups, "_group", "cells", size="total")), capacity, shards
    )

    assigned_buckets = checkpoint(
        project(assigned_groups, "shard", "_group", "inline(cells)")
    )
    bucket_offsets = add_cumulative_offset(
        assigned_buckets, "shard", "_group, _cell", "rows", "first_slot"
    )
    slot_expr = "first_slot + row_number() OVER (PARTITION BY _group, _cell ORDER BY row.doc_id, _size) - 1"
    return unnest_row(
        salted_df.join(bucket_offsets, ["_group", "_cell"]),
        shard="shard",
        slot=slot_expr,
    )


def write_shards(df: DataFrame, path: str, rows_per_task: int = 200_000) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned by shard with files sorted by slot.

    Empty input creates a directory with no shard partitions.
    """
    partitioned_df = nest_row(
        df, _shard="shard", _part=f"slot DIV {rows_per_task}"
    ).repartition("_shard", "_part")
    unnest_row(partitioned_df).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _assign_groups(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    histogram = dict(groups.groupBy("size").count().collect())
    runs, assigned_counts = [], Counter()
    for size, count, shard in best_fit_decreasing(
        histogram, capacity or compute_balanced_capacity(histogram, shards), shards
    ):
        runs.append(
            {
                "size": size,
                "first": assigned_counts[size],
                "extent": count,
                "shard": shard,
            }
        )
        assigned_counts[size] += count
    schema = pa.schema(
        {
            "size": pa.int64(),
            "first": pa.int64(),
            "extent": pa.int64(),
            "shard": pa.int32(),
        }
    )
    plan = groups.sparkSession.createDataFrame(pa.Table.from_pylist(runs, schema))
    ranked_df = add_cumulative_offset(groups, "size", "_group", "1", "rank")
    return join_ranges(
        ranked_df,
        "rank",
        plan,
        choose_range_bin_width(
            assigned_counts.total(), len(runs), get_shuffle_partitions(groups)
        ),
        ["size"],
    )
