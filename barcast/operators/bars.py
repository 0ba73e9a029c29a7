"""Deduplicate raw deliveries to one current bar per ticker and date, and profile the resulting series."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from barcast.functions.dates import in_periods
from barcast.functions.numeric import finite_or_null, is_finite
from barcast.operators.frames import (
    aggregate,
    conform_to_schema,
    with_columns,
    project,
    require_columns,
)
from barcast.operators.keyed import get_latest_per_key
from barcast.operators.series import Series
from barcast.schemas import (
    BAR_FIELD_TO_COLUMN,
    BAR_KEY,
    BAR_VALUES_SCHEMA,
    DELIVERY_SCHEMA,
    DELIVERY_ORDER,
    FILE_ORIGIN_SCHEMA,
    OPTIONAL_COLUMNS,
    REQUIRED_FIELDS,
    UNSUPPLIED_COLUMN,
)

REQUIRED_COLUMNS = (
    *BAR_KEY,
    *DELIVERY_ORDER,
    *(BAR_FIELD_TO_COLUMN[name] for name in REQUIRED_FIELDS),
)


def current_bars(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per ticker and date, replacing non-finite values with null.

    A latest delivery without a finite adjusted close acts as a tombstone: the bar is dropped, with no fallback to
    older deliveries.
    """
    require_columns(deliveries, REQUIRED_COLUMNS)
    # Deliveries arrive roughly in date order, so putting the date first in the key makes the sort cheaper.
    return filter_usable_bars(
        get_latest_per_key(deliveries, ["bar_date", "ticker"], DELIVERY_ORDER),
        "fetched_at",
    )


def filter_usable_bars(deliveries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select bar and passthrough columns where the adjusted close is finite. Other non-finite values become null."""
    value_exprs = {
        column: finite_or_null(column) if dtype == "double" else column
        for column, dtype in (*BAR_VALUES_SCHEMA.items(), (UNSUPPLIED_COLUMN, "int"))
        if column in deliveries.columns
    }
    return project(
        deliveries.filter(is_finite("adj_close")),
        *BAR_KEY,
        **value_exprs,
        **{name: name for name in passthrough_cols},
    )


def mark_missing_columns(deliveries: DataFrame) -> DataFrame:
    """Flag optional columns absent from the DataFrame in each row's bitmask, preserving flags from its source file."""
    columns = deliveries.columns
    mask = missing_columns_mask(
        {name: "true" for name in OPTIONAL_COLUMNS if name not in columns}
    )
    return with_columns(
        deliveries,
        **{
            UNSUPPLIED_COLUMN: (
                f"{UNSUPPLIED_COLUMN} | {mask}"
                if UNSUPPLIED_COLUMN in columns
                else mask
            )
        },
    )


def missing_columns_mask(conditions: Mapping[str, str]) -> str:
    """Build a SQL expression for the missing-columns bitmask, setting each column's bit when its condition is true."""
    return f"({' + '.join(f'IF({is_missing}, {_column_bit(name)}, 0)' for name, is_missing in conditions.items()) or 0})"


def has_missing_columns(bar_columns: Collection[str], *columns: str) -> str:
    """Return a SQL predicate for bars whose source was missing any of `columns`."""
    mask = sum(_column_bit(name) for name in columns if name in OPTIONAL_COLUMNS)
    return (
        f"(({UNSUPPLIED_COLUMN} & {mask}) != 0)"
        if mask and UNSUPPLIED_COLUMN in bar_columns
        else "false"
    )


def in_period(start: date | None, end: date | None) -> str:
    """Return a SQL predicate for `bar_date` in [start, end). A bound of None is unbounded."""
    return in_periods("bar_date", [(start, end)])


def series_extremes(condition: str = "true") -> dict[str, str]:
    """Return aggregate expressions for the min and max date and price of bars matching `condition`."""
    return {
        "first_date": f"min(bar_date) FILTER (WHERE {condition})",
        "last_date": f"max(bar_date) FILTER (WHERE {condition})",
        "min_price": f"min(adj_close) FILTER (WHERE {condition})",
        "max_price": f"max(adj_close) FILTER (WHERE {condition})",
    }


def profile_series(deliveries: DataFrame) -> DataFrame:
    """Return per-ticker counts of deliveries, bars and withdrawn days, along with date and price ranges."""
    deduplicated = project(
        deliveries, *BAR_KEY, *DELIVERY_ORDER, "adj_close"
    ).distinct()
    daily_stats = aggregate(
        deduplicated,
        BAR_KEY,
        n_deliveries="count(*)",
        adj_close="max_by(adj_close, struct(fetched_at, delivery_id))",
    )
    return aggregate(
        with_columns(daily_stats, is_bar=f"{finite_or_null('adj_close')} IS NOT NULL"),
        ["ticker"],
        n_deliveries="sum(n_deliveries)",
        n_bars="count_if(is_bar)",
        n_dropped="count_if(NOT is_bar)",
        **series_extremes("is_bar"),
    )


def profile_column_coverage(bars: DataFrame) -> DataFrame:
    """Return missing-column counts, null counts and the non-null date range per ticker and optional column.

    Nulls reduce the number of training rows while missing columns do not, so this helps diagnose a short history.
    """
    flagged = conform_to_schema(mark_missing_columns(bars), DELIVERY_SCHEMA)
    stack_args = ", ".join(
        f"'{name}', {name}, {has_missing_columns(flagged.columns, name)}"
        for name in OPTIONAL_COLUMNS
    )
    return aggregate(
        project(
            flagged,
            *BAR_KEY,
            f"stack({len(OPTIONAL_COLUMNS)}, {stack_args}) AS (column_name, value, is_lacking)",
        ),
        ["ticker", "column_name"],
        n_bars="count(*)",
        n_unsupplied="count_if(is_lacking)",
        n_null="count_if(value IS NULL AND NOT is_lacking)",
        first_date="min(bar_date) FILTER (WHERE value IS NOT NULL)",
        last_date="max(bar_date) FILTER (WHERE value IS NOT NULL)",
    )


def summarize_bar_provenance(deliveries: DataFrame) -> DataFrame:
    """Summarize row and day counts, missing columns and contribution to the current series per file and ticker.

    `deliveries` must include `file_path` and `missing_columns`. Of a file's `n_days`, `n_current` are current bars,
    `n_withdrawn` are withdrawn by that file and the rest are superseded by other files. Invalid files contribute no
    bars. A delivery duplicated across files is attributed to the greatest path, so each current bar is counted once.
    """
    group_cols = [*FILE_ORIGIN_SCHEMA, "ticker"]
    daily_stats = aggregate(
        deliveries,
        [*group_cols, "bar_date"],
        n_rows="count(*)",
        latest=f"max(struct({', '.join(DELIVERY_ORDER)}, {finite_or_null('adj_close')} IS NOT NULL AS is_bar))",
        **{UNSUPPLIED_COLUMN: f"bit_or({UNSUPPLIED_COLUMN})"},
    )
    precedence_window = Series(
        BAR_KEY, ("missing_columns NULLS FIRST", "latest DESC", "file_path DESC")
    )
    missing_names = ", ".join(
        f"IF(any({has_missing_columns([UNSUPPLIED_COLUMN], name)}), '{name}', NULL)"
        for name in OPTIONAL_COLUMNS
    )
    return aggregate(
        with_columns(
            daily_stats,
            is_newest=f"missing_columns IS NULL AND {precedence_window.position()} = 0",
        ),
        group_cols,
        unsupplied_columns=f"nullif(concat_ws(', ', {missing_names}), '')",
        n_rows="sum(n_rows)",
        n_days="count(bar_date)",
        n_current="count_if(is_newest AND latest.is_bar)",
        n_withdrawn="count_if(is_newest AND NOT latest.is_bar)",
        first_date="min(bar_date)",
        last_date="max(bar_date)",
    )


def _column_bit(column: str) -> int:
    return 1 << OPTIONAL_COLUMNS.index(column)
