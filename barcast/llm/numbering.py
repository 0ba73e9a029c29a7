"""Cumulative offsets and range joins that avoid sending all rows of a key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barcast.llm.rows import get_shuffle_partitions
from barcast.operators.frames import aggregate, project


def add_cumulative_offset(
    df: DataFrame, key: str, id_cols: str, length_expr: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `length_expr` over the preceding rows with the same non-null `key`.

    Rows are ordered by a hash of `id_cols`. The hash's leading bits split each key into buckets that are summed in
    separate tasks, so the result does not depend on the partitioning. The input is read twice.
    """
    bucket_bits = (4 * get_shuffle_partitions(df)).bit_length()
    bucketed_df = project(
        df,
        "*",
        _order=f"xxhash64({id_cols})",
        _stretch=f"shiftright(_order, {64 - bucket_bits})",
    )
    bucket_totals = aggregate(
        bucketed_df, [key, "_stretch"], _total=f"sum({length_expr})"
    )
    bucket_offsets = project(
        bucket_totals,
        key,
        "_stretch",
        _base=f"sum(_total) OVER (PARTITION BY {key} ORDER BY _stretch) - _total",
    )
    window_spec = f"PARTITION BY {key}, _stretch ORDER BY _order, {id_cols} ROWS UNBOUNDED PRECEDING"
    offset_expr = f"_base + sum({length_expr}) OVER ({window_spec}) - {length_expr}"
    return project(
        bucketed_df.join(bucket_offsets, [key, "_stretch"]),
        *df.columns,
        **{output_col: offset_expr},
    )


def join_ranges(
    df: DataFrame,
    position_col: str,
    ranges: DataFrame,
    bin_width: int,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the range `[first, first + extent)` that has the same `join_keys` and contains `position_col`.

    Both sides are split into bins of `bin_width` positions, which turns this into an equi-join without hot keys. With
    the width from `choose_range_bin_width`, each row is compared with two ranges on average.
    """
    bin_expr = f"explode(sequence(first DIV {bin_width}, (first + extent - 1) DIV {bin_width}))"
    binned_ranges = project(ranges.filter("extent > 0"), "*", _strip=bin_expr)
    joined_df = project(df, "*", _strip=f"{position_col} DIV {bin_width}").join(
        binned_ranges, [*join_keys, "_strip"]
    )
    return joined_df.filter(
        f"{position_col} >= first AND {position_col} < first + extent"
    ).drop("_strip", "first", "extent")


def choose_range_bin_width(num_positions: int, num_ranges: int, num_tasks: int) -> int:
    """Return a bin width that gives about one bin per range and several bins per task."""
    return max(1, num_positions // (num_ranges + 16 * num_tasks))
