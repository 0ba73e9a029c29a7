"""Technical indicators.

Each factory function defines one family of indicators; `add_indicators` evaluates any set of them together, with one
shuffle and shared window passes. Periods count bars, not days, and no indicator looks ahead.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from barcast.functions.literals import literal, struct
from barcast.functions.numeric import safe_divide, finite_or_null, percent_change
from barcast.operators.bars import has_missing_columns
from barcast.operators.frames import with_columns, project, require_columns
from barcast.operators.rolling import RollingAggregate, add_rolling
from barcast.operators.series import (
    CHUNK_ROWS,
    DAILY,
    Series,
    split_into_overlapping_chunks,
)
from barcast.operators.smoothing import (
    DecayedSum,
    add_decayed_sums,
    prefix_scan_summaries,
)
from barcast.operators.tasks import spread, estimate_file_tasks
from barcast.schemas import RANGE_COLUMNS, Schema
from barcast.session import checkpoint


@dataclass(frozen=True)
class Lag:
    """The value of a column `rows` bars ago."""

    column: str
    rows: int

    def over(self, series: Series) -> str:
        return series.lag(self.column, self.rows)


@dataclass(frozen=True)
class FullWindowCheck:
    """A check that a column is non-null in each of the last `rows` bars."""

    column: str
    rows: int

    def over(self, series: Series) -> str:
        last_null = series.running(f"max(IF({self.column} IS NULL, _position, -1))")
        return f"_position - {last_null} >= {self.rows}"


@dataclass(frozen=True)
class Indicator:
    """SQL expressions for the output `columns`, and the named window values that they reference.

    Expressions may also reference bar columns, earlier output columns, and `_change` and `_return`, the absolute and
    percent change in adjusted close since the previous bar. Each entry in `marks` tracks the row number of the last
    row that matched its condition.
    """

    columns: dict[str, str]
    rolling: dict[str, RollingAggregate] = field(default_factory=dict)
    lookups: dict[str, Lag | FullWindowCheck] = field(default_factory=dict)
    sums: dict[str, DecayedSum] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)


def rsi(periods: Sequence[int] = (7, 14)) -> Indicator:
    """Define the relative strength index: smoothed gains as a percentage of smoothed gains and losses.

    There is no warm-up period; RSI is a neutral 50 until the first price drop. While the price is flat, gains and
    losses decay at the same rate, so RSI keeps its value from the last change even if both would underflow a double.
    """
    change_exprs = {
        "gain": "greatest(_change, 0D)",
        "loss": "greatest(0 - _change, 0D)",
    }
    columns, sums = dict(change_exprs), {}
    for n in periods:
        sums |= {
            f"_{name}_{n}": DecayedSum(expr, 1 - 1 / n, taken_at="_moved_at")
            for name, expr in change_exprs.items()
        }
        rsi_expr = f"try_divide(100 * _gain_{n}, _gain_{n} + _loss_{n})"
        columns[f"rsi_{n}"] = f"IF(_fell_at IS NULL, 50, coalesce({rsi_expr}, 50))"
    return Indicator(
        columns,
        sums=sums,
        marks={"_moved_at": "_change != 0", "_fell_at": "_change < 0"},
    )


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Define the fast and slow exponential moving averages (EMAs), MACD line, signal line and histogram.

    An EMA seeded with the first price is offset from the price by a decayed sum of price changes. The EMA of
    such a sum is in turn a difference of two decayed sums, so the signal line needs no second smoothing pass, and a
    flat series gives exactly 0.
    """
    if signal in (fast, slow):
        raise ValueError("the signal span must differ from the fast and slow spans")
    decay = {span: 1 - 2 / (span + 1) for span in (fast, slow, signal)}
    ema_offset = {span: f"{literal(decay[span])} * _changes_{span}" for span in decay}

    def smooth_offset(span: int) -> str:
        weight = decay[span] * (1 - decay[signal]) / (decay[span] - decay[signal])
        return f"{literal(weight)} * ({ema_offset[span]} - {ema_offset[signal]})"

    columns = {
        f"ema{fast}": f"adj_close - {ema_offset[fast]}",
        f"ema{slow}": f"adj_close - {ema_offset[slow]}",
        "macd": f"{ema_offset[slow]} - {ema_offset[fast]}",
        "macd_signal": f"{smooth_offset(slow)} - {smooth_offset(fast)}",
        "macd_histogram": "macd - macd_signal",
    }
    return Indicator(
        columns,
        sums={f"_changes_{span}": DecayedSum("_change", decay[span]) for span in decay},
    )


def moving_averages(
    periods: Sequence[int] = (3, 5, 9), distances: Sequence[int] = (3, 9)
) -> Indicator:
    """Define simple moving averages, and the price's percent distance from those listed in `distances`."""
    window_sizes = sorted({*periods, *distances})
    columns = {f"ma{n}": f"_price_sum_{n} / {n}" for n in window_sizes}
    columns |= {
        f"distance_ma{n}": safe_divide(
            f"100 * (adj_close - ma{n})", f"ma{n}", if_zero=0
        )
        for n in distances
    }
    return Indicator(
        columns,
        {
            f"_price_sum_{n}": RollingAggregate("sum", "adj_close", n)
            for n in window_sizes
        },
    )


def returns(periods: Sequence[int] = (1, 3), roc_period: int = 3) -> Indicator:
    """Define percent returns and the rate of change (ROC). If the base price is 0, returns are null and ROC is 0."""
    columns = {
        f"return_{n}d": percent_change("adj_close", f"_price_{n}_ago") for n in periods
    }
    base = f"_price_{roc_period}_ago"
    columns[f"roc_{roc_period}"] = (
        f"IF({base} = 0, 0, {percent_change('adj_close', base)})"
    )
    return Indicator(
        columns,
        lookups={
            f"_price_{n}_ago": Lag("adj_close", n) for n in (*periods, roc_period)
        },
    )


def volatility(short: int = 5, long: int = 10) -> Indicator:
    """Define the short and long rolling sample standard deviations of one-bar returns, and their ratio."""
    columns = {f"volatility_{n}d": f"_return_deviation_{n}" for n in (short, long)}
    columns["volatility_ratio"] = safe_divide(
        f"volatility_{short}d", f"volatility_{long}d", if_zero=1
    )
    return Indicator(
        columns,
        {
            f"_return_deviation_{n}": RollingAggregate("stddev_samp", "_return", n)
            for n in (short, long)
        },
    )


def volume_ratios(long: int = 20, short: int = 5) -> Indicator:
    """Define the ratios of volume to its long and short moving averages."""
    window_sizes = {"relative_volume": long, f"volume_ratio_{short}": short}
    columns = {
        name: safe_divide(f"{n}D * volume", f"_volume_sum_{n}", if_zero=1)
        for name, n in window_sizes.items()
    }
    return Indicator(
        columns,
        {
            f"_volume_sum_{n}": RollingAggregate("sum", "volume", n)
            for n in window_sizes.values()
        },
    )


def bollinger(period: int = 20, num_std: float = 2.0) -> Indicator:
    """Define Bollinger Bands and the price's unclipped position between them (%B), which is 0.5 for a flat window."""
    mean = f"_price_sum_{period} / {period}"
    half_width = f"{literal(num_std)} * _price_deviation_{period}"
    columns = {
        "bb_lower": f"{mean} - {half_width}",
        "bb_upper": f"{mean} + {half_width}",
        "bb_position": "0.5 + "
        + safe_divide(f"adj_close - {mean}", f"2 * {half_width}", if_zero=0),
    }
    windows = {
        f"_price_sum_{period}": RollingAggregate("sum", "adj_close", period),
        f"_price_deviation_{period}": RollingAggregate(
            "stddev_samp", "adj_close", period
        ),
    }
    return Indicator(columns, windows)


def stochastic(period: int = 5) -> Indicator:
    """Define stochastic %K: the unclipped position of the unadjusted close in the recent low-to-high range."""
    return Indicator(
        {
            "stoch_k": safe_divide(
                "100 * (close_price - _lowest)", "_highest - _lowest", if_zero=50
            )
        },
        {
            "_lowest": RollingAggregate("min", "low_price", period),
            "_highest": RollingAggregate("max", "high_price", period),
        },
    )


def opening_gap() -> Indicator:
    """Define the opening gap: the percent change from the previous unadjusted close to the open."""
    return Indicator(
        {
            "gap": safe_divide(
                "100 * (open_price - _previous_close)", "_previous_close", if_zero=0
            )
        },
        lookups={"_previous_close": Lag("close_price", 1)},
    )


def standard_indicators(bar_columns: Collection[str]) -> list[Indicator]:
    """Return the feature tables' indicators. %K requires open, high and low; the gap is 0 if there is no open."""
    indicators = [
        rsi(),
        macd(),
        moving_averages(),
        returns(),
        volatility(),
        volume_ratios(),
        bollinger(),
    ]
    if all(column in bar_columns for column in RANGE_COLUMNS):
        indicators.append(
            _override_when(
                has_missing_columns(bar_columns, *RANGE_COLUMNS), stochastic(), "NULL"
            )
        )
    if "open_price" not in bar_columns:
        return [*indicators, Indicator({"gap": "0D"})]
    return [
        *indicators,
        _override_when(
            has_missing_columns(bar_columns, "open_price"), opening_gap(), "0D"
        ),
    ]


def windows_full(indicators: Sequence[Indicator], name: str) -> Indicator:
    """Define a flag for rows whose indicator windows are all fully populated. Much cheaper than the indicators."""
    merged = _merge(indicators)
    sorted_windows = sorted(merged.rolling.values(), key=lambda window: window.rows)
    longest_window_checks = {
        f"_{window.column}_unbroken": FullWindowCheck(window.column, window.rows)
        for window in sorted_windows
    }
    conditions = [
        *longest_window_checks,
        *(f"{column} IS NOT NULL" for column in merged.lookups),
    ]
    return Indicator(
        {name: " AND ".join(conditions) or "true"},
        lookups=merged.lookups | longest_window_checks,
    )


def lookback_rows(indicators: Sequence[Indicator]) -> int:
    """Return the number of preceding bars that the indicators depend on, excluding `sums` and `marks`."""
    merged = _merge(indicators)
    return max(
        (
            window.rows
            for window in (*merged.rolling.values(), *merged.lookups.values())
        ),
        default=1,
    )


def carry_schema(indicators: Sequence[Indicator]) -> Schema:
    """Return the schema of `carry`, the indicator state that summarizes history beyond the lookback window."""
    merged = _merge(indicators)
    return dict.fromkeys(("row_no", *merged.marks), "bigint") | dict.fromkeys(
        merged.sums, "double"
    )


def add_indicators(
    bars: DataFrame, indicators: Sequence[Indicator], series: Series = DAILY
) -> DataFrame:
    """Append the indicator columns. Each bar must have a non-null `adj_close` and a unique sort key in its series."""
    require_columns(bars, [*series.keys, *series.order, "adj_close"])
    merged = _merge(indicators)
    return project(
        _add_window_values(series.spread(bars), merged, series),
        *bars.columns,
        **merged.columns,
    )


def add_indicators_to_slices(
    bars: DataFrame,
    indicators: Sequence[Indicator],
    slice_fn: Callable[[DataFrame], DataFrame],
    slices: Series,
) -> DataFrame:
    """Append indicators to the contiguous slices that `slice_fn` extracts from each ticker's daily series.

    Equivalent to `add_indicators` on `slice_fn(bars)`. A full rolling window contains the same bars in every slice,
    so it is computed once, before slicing. Only the smoothing and the warm-up restart in each slice.
    """
    merged = _merge(indicators)
    rolling_df = add_rolling(_add_price_changes(bars, DAILY), merged.rolling, DAILY)
    sliced_df = _add_window_values(
        slice_fn(project(rolling_df, *bars.columns, *merged.rolling)),
        replace(merged, rolling={}),
        slices,
    )
    # A slice's first bar has no return, so a window of returns is full one bar later.
    warmup_exprs = {
        name: f"IF(_position >= {window.rows - (window.column != '_return')}, {name}, NULL)"
        for name, window in merged.rolling.items()
    }
    return project(
        with_columns(sliced_df, **warmup_exprs),
        *dict.fromkeys([*slices.keys, *bars.columns]),
        **merged.columns,
    )


def resume_indicators(
    bars: DataFrame, indicators: Sequence[Indicator], series: Series = DAILY
) -> DataFrame:
    """Compute `add_indicators` incrementally, for only the latest batch of each series.

    Each bar must have its `row_no` in the full series and the `carry` state of the bar preceding the batch (null at
    the start of a series). The input must also include that bar and the `lookback_rows` before it, with `is_overlap`
    set. In the output, `carry` holds each bar's own state, from which a later call can resume.
    """
    merged = _merge(indicators)
    df = _apply_carry(_compute_chunk_values(bars, merged, series), merged)
    return project(
        df, *bars.drop("carry").columns, **merged.columns, carry=_carry_struct(merged)
    )


def add_indicators_in_chunks(
    bars: DataFrame,
    indicators: Sequence[Indicator],
    series: Series,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Compute `add_indicators` in chunks, for series too long for one task. The result is independent of `chunk_rows`.

    Each chunk is computed once, independently, with an overlap only for its rolling windows. A prefix scan over the
    chunks' last rows then gives each chunk the `carry` state of all preceding chunks.
    """
    merged = _merge(indicators)
    chunk_series = series.within("chunk")
    num_tasks = estimate_file_tasks(bars)
    chunks_df = split_into_overlapping_chunks(
        bars, series, lookback_rows(indicators), chunk_rows
    )
    df = _compute_chunk_values(
        spread(chunks_df, chunk_series.keys, num_tasks), merged, chunk_series
    ).filter("NOT is_overlap")
    if merged.sums or merged.marks:
        df = checkpoint(df.drop("is_overlap", "_position", "_previous"))
        chunk_ends_df = project(
            df.filter(f"(row_no + 1) % {chunk_rows} = 0"),
            *chunk_series.keys,
            *carry_schema(indicators),
        )
        scanned_df = prefix_scan_summaries(
            chunk_ends_df,
            merged.sums,
            merged.marks,
            Series(series.keys, ("chunk",)),
            chunk_rows,
        )
        carry_df = project(
            scanned_df, *series.keys, carry=_carry_struct(merged), chunk="chunk + 1"
        )
        df = _apply_carry(
            spread(df, chunk_series.keys, num_tasks).join(
                carry_df, list(chunk_series.keys), "left"
            ),
            merged,
        )
    return project(df, *bars.columns, **merged.columns)


def _compute_chunk_values(
    bars: DataFrame, merged: Indicator, series: Series
) -> DataFrame:
    """Add window values, excluding overlap rows from `sums` and `marks` because `carry` already covers them."""
    sums = {
        name: replace(spec, value=f"IF(is_overlap, 0D, {spec.value})")
        for name, spec in merged.sums.items()
    }
    marks = {
        name: f"NOT is_overlap AND ({condition})"
        for name, condition in merged.marks.items()
    }
    return _add_window_values(
        bars, replace(merged, sums=sums, marks=marks), series, "row_no"
    )


def _apply_carry(df: DataFrame, merged: Indicator) -> DataFrame:
    marked_df = with_columns(
        df, **{name: f"coalesce({name}, carry.{name})" for name in merged.marks}
    )
    total_exprs = {
        name: f"coalesce({name}, 0D) + {spec.decayed(f'carry.{name}', f'{spec.taken_at} - carry.{spec.taken_at}')}"
        for name, spec in merged.sums.items()
    }
    return with_columns(marked_df, **total_exprs)


def _carry_struct(merged: Indicator) -> str:
    return struct({name: name for name in carry_schema([merged])})


def _add_price_changes(bars: DataFrame, series: Series) -> DataFrame:
    df = with_columns(
        bars, _position=series.position(), _previous=series.lag("adj_close")
    )
    one_bar_return = finite_or_null(percent_change("adj_close", "_previous"))
    return with_columns(
        df, _change="coalesce(adj_close - _previous, 0D)", _return=one_bar_return
    )


def _add_window_values(
    bars: DataFrame, merged: Indicator, series: Series, row_no: str = "_position"
) -> DataFrame:
    df = _add_price_changes(bars, series)
    # Each step has its own window pass, which also splits up the generated code. A single method would exceed the
    # JVM's size limit for JIT compilation and run three times slower.
    df = add_decayed_sums(df, merged.sums, series, "_position")
    if merged.rolling:
        df = add_rolling(df, merged.rolling, series)
    lookup_exprs = {
        name: lookup.over(series) for name, lookup in merged.lookups.items()
    }
    ffill_sources = {name: (name, row_no) for name in merged.marks}
    ffill_sources |= {
        name: (spec.taken_at, name)
        for name, spec in merged.sums.items()
        if spec.taken_at in merged.marks
    }
    ffill_exprs = {
        name: f"last(IF({merged.marks[mark]}, {value}, NULL), true)"
        for name, (mark, value) in ffill_sources.items()
    }
    return with_columns(
        df,
        **lookup_exprs,
        **{name: series.running(expr) for name, expr in ffill_exprs.items()},
    )


def _override_when(condition: str, indicator: Indicator, fallback: str) -> Indicator:
    columns = {
        name: f"IF({condition}, {fallback}, {expr})"
        for name, expr in indicator.columns.items()
    }
    return replace(indicator, columns=columns)


def _merge(indicators: Sequence[Indicator]) -> Indicator:
    merged = Indicator({})
    for indicator in indicators:
        merged.columns.update(indicator.columns)
        merged.rolling.update(indicator.rolling)
        merged.lookups.update(indicator.lookups)
        merged.sums.update(indicator.sums)
        merged.marks.update(indicator.marks)
    return merged
