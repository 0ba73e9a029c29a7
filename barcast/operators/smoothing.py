"""Exponential smoothing with built-in window functions.

The recurrence s[t] = keep * s[t-1] + x[t] cannot be a window function, but its closed form can: multiply each x by
keep^-t, take a running sum and divide by keep^-t again. The factors would overflow on a long series, so the sum is
computed in blocks sized to fit the range of a double, and each block carries over the previous block's final sum.
The omitted terms are at least one block old. With the standard periods that is 4,929 rows and a weight below 1e-158,
which is negligible in double precision if any recent value contributed to the sum. After a long run of zeros only
those terms would remain, so a ratio of two sums must be evaluated at the last row that contributed to them.

A chunk of a series is summarized by its sum and the row at which it was evaluated. Two summaries are merged by
decaying the earlier one to the later one's row and adding them. The merge is associative, so chunks can be smoothed
independently, in different tasks or on different days, and combined afterwards.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barcast.functions.literals import literal
from barcast.operators.frames import with_columns, project
from barcast.operators.series import Series

# Factors within a block range from e^-550 to e^550, leaving 69 orders of magnitude of headroom for the values.
_EXPONENT_RANGE = 1100
# Decaying by this power of e underflows even the largest double to 0.
_UNDERFLOW_EXPONENT = 1455


@dataclass(frozen=True)
class DecayedSum:
    """An exponentially decayed running sum of `value`, with `keep` as the per-row decay factor.

    `taken_at` may name a marker column, to evaluate the sum at the last marked row. `value` must be 0 in unmarked rows.
    """

    value: str
    keep: float
    taken_at: str = "row_no"

    def __post_init__(self) -> None:
        if not 0 < self.keep < 1:
            raise ValueError("a smoothing period must be longer than one bar")

    @property
    def rate(self) -> float:
        return -math.log(self.keep)

    def decayed(self, total: str, n_rows: str) -> str:
        """Return an expression for `total` decayed over `n_rows` rows, or 0 if either is null."""
        return f"coalesce({total} * pow({literal(self.keep)}, {n_rows}), 0D)"


def add_decayed_sums(
    df: DataFrame, sums: Mapping[str, DecayedSum], series: Series, position: str
) -> DataFrame:
    """Append the named decayed sums of non-null values at every row. `position` is the zero-based index in the series.

    The fastest decay sets the block size. Sums that decay too slowly for that size are computed with larger blocks.
    """
    pending = dict(sums)
    while pending:
        block_size = int(_EXPONENT_RANGE / max(spec.rate for spec in pending.values()))
        eligible = [
            name
            for name, spec in pending.items()
            if math.exp(-block_size * spec.rate) <= math.ulp(1.0)
        ]
        df = _add_blockwise_sums(
            df,
            {name: pending.pop(name) for name in eligible},
            series,
            position,
            block_size,
        )
    return df


def prefix_scan_summaries(
    summaries: DataFrame,
    sums: Mapping[str, DecayedSum],
    marker_cols: Iterable[str],
    chunks: Series,
    chunk_rows: int,
) -> DataFrame:
    """Convert each chunk's final `row_no`, markers and sums into cumulative values for the series up to that chunk.

    This is a parallel prefix scan (Hillis and Steele, 1986): each step merges a summary with the one `stride` chunks
    back, then doubles the stride. The scan stops once all older contributions would underflow to 0.
    """
    position_cols = {name: f"{name}_so_far" for name in ("row_no", *marker_cols)}
    df = with_columns(
        summaries,
        **{
            alias: chunks.running(f"max({name})")
            for name, alias in position_cols.items()
        },
    )

    def merge_expr(name: str, stride: int) -> str:
        position = position_cols[sums[name].taken_at]
        carry = sums[name].decayed(
            chunks.lag(name, stride), f"{position} - {chunks.lag(position, stride)}"
        )
        return f"coalesce({name}, 0D) + {carry}"

    stride = 1
    while any(
        (stride - 1) * chunk_rows * spec.rate < _UNDERFLOW_EXPONENT
        for spec in sums.values()
    ):
        df = with_columns(df, **{name: merge_expr(name, stride) for name in sums})
        stride *= 2
    # Forward-fill chunks that have no marked row with the last evaluated sum, regardless of its age.
    totals = {
        name: f"last(IF({spec.taken_at} IS NULL, NULL, {name}), true)"
        for name, spec in sums.items()
    }
    forward_filled = {name: chunks.running(total) for name, total in totals.items()}
    return project(df, *chunks.keys, *chunks.order, **forward_filled, **position_cols)


def _add_blockwise_sums(
    df: DataFrame,
    sums: Mapping[str, DecayedSum],
    series: Series,
    position: str,
    block_size: int,
) -> DataFrame:
    offset = f"{position} % {block_size}"
    factor_cols = {
        rate: f"_factor_{i}"
        for i, rate in enumerate(sorted({spec.rate for spec in sums.values()}))
    }
    weighted = with_columns(
        df,
        _block=f"{position} DIV {block_size}",
        _ends_block=f"{offset} = {block_size - 1}",
        **{
            name: f"exp({literal(rate)} * ({offset} - {block_size // 2}))"
            for rate, name in factor_cols.items()
        },
    )
    fits_one_block = series.max_rows is not None and series.max_rows <= block_size
    block = series if fits_one_block else series.within("_block")
    partial_sums, final_sums = {}, {}
    for name, spec in sums.items():
        factor = factor_cols[spec.rate]
        total = f"{name}_in_block"
        partial_sums[total] = block.running(f"sum({spec.value} * {factor})")
        if not fits_one_block:
            carry = series.earlier(f"last(IF(_ends_block, {total}, NULL), true)")
            # The decay over a whole block can underflow, so it is applied in two halves.
            half_block_decay = literal(math.exp(-spec.rate * block_size / 2))
            total = f"({total} + coalesce({carry}, 0) * {half_block_decay} * {half_block_decay})"
        final_sums[name] = f"try_divide({total}, {factor})"
    return project(with_columns(weighted, **partial_sums), *df.columns, **final_sums)
