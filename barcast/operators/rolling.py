"""Rolling window aggregates over a series.

Spark evaluates a sliding frame by re-aggregating all its rows for every output row, outside whole-stage codegen.
For short frames it is about twice as fast to fetch the preceding values with `lag` and combine them with plain
arithmetic, which is compiled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barcast.functions.literals import literal
from barcast.operators.frames import with_columns, project
from barcast.operators.series import Series

_MAX_SHORT_FRAME_ROWS = 32

# Represent missing values as NaN, which propagates like null without needing a null check at every step.
_NAN = "double('nan')"


def _scale_factor(values: list[str]) -> str:
    """Build a power-of-two scale factor that prevents overflow and underflow when squaring (1 for realistic prices)."""
    magnitude = " + ".join(f"abs({value})" for value in values)
    return f"CASE WHEN {magnitude} > 1e150 THEN pow(2, -600) WHEN {magnitude} < 1e-130 THEN pow(2, 600) ELSE 1D END"


def _sample_stddev(values: list[str], scale: str) -> str:
    """Build a sample standard deviation expression.

    Shifting by the first value avoids catastrophic cancellation and gives exactly 0 when all values are equal.
    """
    offsets = [f"({value} * {scale} - {values[0]} * {scale})" for value in values[1:]]
    sum_squares = " + ".join(f"{offset} * {offset}" for offset in offsets)
    centered_sum_squares = (
        f"{sum_squares} - pow({' + '.join(offsets)}, 2) * {literal(1 / len(values))}"
    )
    return f"try_divide(sqrt(({centered_sum_squares}) * {literal(1 / len(offsets))}), {scale})"


# Spark orders NaN above all numbers, so the minimum uses a negated `greatest` to propagate missing values.
_ROW_WISE_AGGREGATES = {
    "sum": " + ".join,
    "max": lambda values: f"greatest({', '.join(values)})",
    "min": lambda values: f"-greatest({', '.join(f'-{value}' for value in values)})",
}


@dataclass(frozen=True)
class RollingAggregate:
    """The sum, min, max or stddev_samp of a column over the last `rows` rows; null unless all of them have a value."""

    function: str
    column: str
    rows: int

    def __post_init__(self) -> None:
        if self.rows < 2:
            raise ValueError("a rolling period must be longer than one bar")


def add_rolling(
    df: DataFrame, windows: Mapping[str, RollingAggregate], series: Series
) -> DataFrame:
    """Append the named rolling aggregates as double columns."""
    lag_exprs, scale_exprs, agg_exprs = {}, {}, {}
    for name, window in windows.items():
        if window.rows > _MAX_SHORT_FRAME_ROWS:
            non_null_count = series.trailing(f"count({window.column})", window.rows)
            value = series.trailing(
                f"{window.function}(double({window.column}))", window.rows
            )
            agg_exprs[name] = f"IF({non_null_count} = {window.rows}, {value}, NULL)"
            continue
        current_column, *lag_columns = frame_columns = [
            f"_{window.column}_{n}_back" for n in range(window.rows)
        ]
        lag_exprs |= {
            column: series.lag(current_column, n, _NAN)
            for n, column in enumerate(lag_columns, 1)
        }
        if window.function == "stddev_samp":
            scale_exprs[f"{name}_unit"] = _scale_factor(frame_columns)
            agg_exprs[name] = (
                f"nanvl({_sample_stddev(frame_columns, f'{name}_unit')}, NULL)"
            )
        else:
            agg_exprs[name] = (
                f"nanvl({_ROW_WISE_AGGREGATES[window.function](frame_columns)}, NULL)"
            )
    input_exprs = {
        f"_{spec.column}_0_back": f"coalesce(double({spec.column}), {_NAN})"
        for spec in windows.values()
    }
    return project(
        with_columns(
            with_columns(with_columns(df, **input_exprs), **lag_exprs), **scale_exprs
        ),
        *df.columns,
        **agg_exprs,
    )
