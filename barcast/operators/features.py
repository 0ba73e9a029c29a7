"""Build feature tables: bars with the standard indicators, labelled for training or null-filled for prediction."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from barcast.operators.bars import has_missing_columns
from barcast.operators.frames import aggregate, with_columns, project, require_columns
from barcast.operators.indicators import (
    add_indicators,
    add_indicators_to_slices,
    lookback_rows,
    standard_indicators,
    windows_full,
)
from barcast.operators.series import DAILY, Series
from barcast.schemas import (
    BAR_FIELD_TO_COLUMN,
    BAR_VALUES_SCHEMA,
    FEATURES,
    INDICATORS,
    RANGE_COLUMNS,
    REQUIRED_FIELDS,
    UNSUPPLIED_COLUMN,
)

_NON_NULL_FEATURES = ("adj_close", "rsi_7", "rsi_14", "macd_histogram")
# The indicators that are computed only if a bar's source has certain optional columns.
_FEATURE_DEPENDENCIES = {"stoch_k": RANGE_COLUMNS, "gap": ("open_price",)}


def add_features(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Append the standard indicators, which are null during their warm-up period."""
    require_columns(bars, [BAR_FIELD_TO_COLUMN[name] for name in REQUIRED_FIELDS])
    indicators_df = add_indicators(bars, standard_indicators(bars.columns), series)
    return project(
        indicators_df, *bars.columns, *_existing_columns(INDICATORS, indicators_df)
    ).drop(UNSUPPLIED_COLUMN)


def add_target(bars: DataFrame, horizon: int = 1, name: str = "target") -> DataFrame:
    """Label each bar with the adjusted close `horizon` bars ahead, and that bar's date as `<name>_date`."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one bar")
    return with_columns(
        bars,
        **{
            name: DAILY.lead("adj_close", horizon),
            f"{name}_date": DAILY.lead("bar_date", horizon),
        },
    )


def fill_gaps(features: DataFrame, series: Series = DAILY) -> DataFrame:
    """Forward-fill null features within each series, then backfill any remaining nulls."""
    # Only leading nulls remain after the forward fill, so backfill with the series' first non-null value. This
    # avoids a shrinking window frame, which Spark evaluates in quadratic time.
    fill_exprs = {
        column: f"coalesce({series.running(f'last({column}, true)')}, {series.whole(f'first({column}, true)')})"
        for column in _existing_columns(FEATURES.values(), features)
        if column not in _NON_NULL_FEATURES
    }
    return with_columns(features, **fill_exprs)


def build_labelled_features(
    bars: DataFrame, horizon: int = 1, series: Series = DAILY
) -> DataFrame:
    """Return every bar with its indicators, `target` and an `is_complete` flag that is true if no value is null.

    The flag ignores columns that the bar's source does not supply, and %K if it depends on them. An indicator is
    never null when all its inputs are present, regardless of their magnitude, so the flag is derived from the inputs.
    Jobs that need only the training rows' dates or prices can therefore skip computing the indicators.
    """
    base_df = series.spread(_select_bar_columns(bars, series))
    indicators = standard_indicators(base_df.columns)
    warmup_groups = {
        "_is_warm": [
            ind
            for ind in indicators
            if _FEATURE_DEPENDENCIES.keys().isdisjoint(ind.columns)
        ]
    }
    warmup_groups |= {
        f"_{name}_is_warm": [ind for ind in indicators if name in ind.columns]
        for name in _FEATURE_DEPENDENCIES
    }
    warmup_flags = [windows_full(group, flag) for flag, group in warmup_groups.items()]
    indicators_df = add_indicators(
        add_target(base_df, horizon), [*indicators, *warmup_flags], series
    )
    conditions = [
        "_is_warm",
        *(
            f"(_{name}_is_warm OR {has_missing_columns(base_df.columns, *required)})"
            for name, required in _FEATURE_DEPENDENCIES.items()
        ),
        *(
            f"({column} IS NOT NULL OR {has_missing_columns(base_df.columns, column)})"
            for column in _existing_columns(BAR_VALUES_SCHEMA, base_df)
        ),
        "target IS NOT NULL",
    ]
    output_columns = [
        *base_df.columns,
        *_existing_columns(INDICATORS, indicators_df),
        "target",
    ]
    return project(
        indicators_df, *output_columns, is_complete=" AND ".join(conditions)
    ).drop(UNSUPPLIED_COLUMN)


def training_features(
    bars: DataFrame, horizon: int = 1, series: Series = DAILY
) -> DataFrame:
    """Return only complete rows, with indicators and `target`. Dropped rows still contribute to window values."""
    return (
        build_labelled_features(bars, horizon, series)
        .filter("is_complete")
        .drop("is_complete")
    )


def prediction_features(
    bars: DataFrame, series: Series = DAILY, last_rows: str | None = None
) -> DataFrame:
    """Return every bar with its indicators, nulls filled and no label.

    `last_rows` optionally names a column holding the number of latest rows to return per series. Feature values are
    unaffected, and the length of the full series is added as `series_rows`.
    """
    if last_rows is None:
        return fill_gaps(
            add_features(_select_bar_columns(bars, series), series), series
        )
    bar_columns = _select_bar_columns(bars, series).columns
    indicators = standard_indicators(bar_columns)
    indexed_df = project(
        bars,
        *bar_columns,
        last_rows,
        _place=series.position(),
        series_rows=series.whole("count(*)"),
    )
    smoothed_df = add_indicators(
        indexed_df, [ind for ind in indicators if ind.sums], series
    )
    output_start = f"series_rows - {last_rows}"
    recent_df = _trim_to_lookback(
        smoothed_df, series, output_start, lookback_rows(indicators)
    )
    indicators_df = add_indicators(
        recent_df, [ind for ind in indicators if not ind.sums], series
    )
    output_columns = [
        *bar_columns,
        *_existing_columns(INDICATORS, indicators_df),
        "series_rows",
    ]
    filled_df = fill_gaps(
        project(
            indicators_df.filter("_place >= _anchor"),
            *output_columns,
            last_rows,
            "_place",
        ),
        series,
    )
    return project(filled_df.filter(f"_place >= {output_start}"), *output_columns).drop(
        UNSUPPLIED_COLUMN
    )


def build_sliced_features(
    bars: DataFrame, slice_fn: Callable[[DataFrame], DataFrame], slices: Series
) -> DataFrame:
    """Compute `prediction_features` for the overlapping slices that `slice_fn` extracts from each ticker's series."""
    base_df = _select_bar_columns(bars, DAILY)
    indicators_df = add_indicators_to_slices(
        base_df, standard_indicators(base_df.columns), slice_fn, slices
    )
    output_columns = [
        *_select_bar_columns(indicators_df, slices).columns,
        *_existing_columns(INDICATORS, indicators_df),
    ]
    return fill_gaps(
        project(indicators_df, *output_columns).drop(UNSUPPLIED_COLUMN), slices
    )


def build_latest_features(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest prediction features, with its series length as `n_bars`."""
    features = add_features(bars)
    last_value_exprs = {
        name: f"max_by({name}, IF({name} IS NULL, NULL, bar_date))"
        for name in ("adj_close", *_existing_columns(INDICATORS, features))
    }
    return aggregate(
        features,
        ["ticker"],
        bar_date="max(bar_date)",
        n_bars="count(*)",
        **last_value_exprs,
    )


def _trim_to_lookback(
    bars: DataFrame, series: Series, output_start: str, lookback: int
) -> DataFrame:
    """Keep only the bars needed to compute rolling windows and fill nulls for rows with `_place >= output_start`.

    A bar that ends a full lookback window of valid bars has every feature, so forward fill needs no earlier rows.
    `_anchor` is the position of the last such bar at or before `output_start`, or 0 if there is none.
    """
    not_null_checks = [
        f"{column} IS NOT NULL" for column in _existing_columns(BAR_VALUES_SCHEMA, bars)
    ]
    is_valid = " AND ".join(
        [*not_null_checks, "abs(adj_close) > 1e-100", "abs(adj_close) < 1e100"]
    )
    marked_df = with_columns(
        bars, _last_odd=series.running(f"max(IF({is_valid}, -1, _place))")
    )
    is_anchor = f"_place <= {output_start} AND _place - _last_odd > {lookback}"
    anchored_df = with_columns(
        marked_df, _anchor=series.whole(f"max(IF({is_anchor}, _place, 0))")
    )
    return anchored_df.filter(f"_place >= _anchor - {lookback}")


def _select_bar_columns(bars: DataFrame, series: Series) -> DataFrame:
    require_columns(
        bars,
        [
            *series.keys,
            *series.order,
            *(BAR_FIELD_TO_COLUMN[name] for name in REQUIRED_FIELDS),
        ],
    )
    return project(
        bars,
        *series.keys,
        *series.order,
        *_existing_columns([*BAR_VALUES_SCHEMA, UNSUPPLIED_COLUMN], bars),
    )


def _existing_columns(names: Iterable[str], df: DataFrame) -> list[str]:
    columns = df.columns
    return [name for name in names if name in columns]
