"""Update each ticker's latest indicators incrementally from a small state instead of recomputing its full history.

The state is captured a few bars before the latest, so routine revisions to recent bars are also handled incrementally.
It stores that bar's date, smoothing state (`carry`) and forward-filled indicators, along with all later deliveries
and enough earlier ones to cover the rolling window lookback.
"""

from pyspark.sql import DataFrame

from barcast.functions.literals import struct
from barcast.functions.numeric import is_finite
from barcast.operators.bars import filter_usable_bars
from barcast.operators.frames import aggregate, with_columns, project
from barcast.operators.indicators import (
    carry_schema,
    lookback_rows,
    resume_indicators,
    standard_indicators,
)
from barcast.operators.series import DAILY, Series
from barcast.schemas import (
    DELIVERY_SCHEMA,
    INDICATOR_VALUES_SCHEMA,
    INDICATORS,
    to_struct_type,
)

REVISABLE_BARS = 5

_STANDARD_INDICATORS = standard_indicators(DELIVERY_SCHEMA)

BOARD_STATE_SCHEMA = {
    "settled_on": "date",
    "carry": to_struct_type(carry_schema(_STANDARD_INDICATORS)),
    "filled": to_struct_type(INDICATOR_VALUES_SCHEMA),
    "tail": f"array<{to_struct_type(DELIVERY_SCHEMA)}>",
}


def get_resumable_states(board: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the state of each ticker whose earliest changed bar (`first_date` in `changes`) is after `settled_on`."""
    return project(
        board.join(changes, "ticker").filter("first_date > state.settled_on"),
        "ticker",
        "state.*",
    )


def update_board(deliveries: DataFrame, states: DataFrame) -> DataFrame:
    """Return the same rows as `build_latest_features`, plus a `state` to resume from (null if the series is too short).

    `deliveries` must hold the latest delivery per bar, including withdrawals. Tickers in `states` need deliveries from
    the start of their `tail` onward; all other tickers need their full history.
    """
    bars = filter_usable_bars(deliveries).join(states.drop("tail"), "ticker", "left")
    numbered = with_columns(
        with_columns(bars, is_overlap="(bar_date <= settled_on) <=> true"),
        row_no=f"{DAILY.position()} + coalesce(carry.row_no + 1 - {DAILY.whole('count_if(is_overlap)')}, 0)",
        n_later=f"{DAILY.whole('count(*)')} - 1 - {DAILY.position()}",
    )
    indicators = resume_indicators(numbered, _STANDARD_INDICATORS).filter(
        "NOT is_overlap OR bar_date = settled_on"
    )
    ffill_expr = struct(
        {
            name: f"coalesce({DAILY.running(f'last({name}, true)')}, filled.{name})"
            for name in INDICATORS
        }
    )
    filled = project(
        indicators,
        "ticker",
        "n_later",
        bar=f"struct(bar_date, row_no, adj_close, carry, {ffill_expr} AS filled)",
    )
    latest_and_settled = filled.filter(f"n_later IN (0, {REVISABLE_BARS})")
    board = project(
        with_columns(
            latest_and_settled, settled=Series(("ticker",), ("n_later",)).lead("bar")
        ).filter("n_later = 0"),
        *(
            "ticker",
            "bar.bar_date",
            "bar.row_no + 1 AS n_bars",
            "bar.adj_close",
            "bar.filled.*",
        ),
        *("settled.bar_date AS settled_on", "settled.carry", "settled.filled"),
    )
    state_expr = (
        f"IF(settled_on IS NULL, NULL, struct({', '.join(BOARD_STATE_SCHEMA)}))"
    )
    return with_columns(
        board.join(_collect_recent_bars(deliveries), "ticker"), state=state_expr
    ).drop(*BOARD_STATE_SCHEMA)


def _collect_recent_bars(deliveries: DataFrame) -> DataFrame:
    later_bar_count = Series(("ticker",), ("bar_date DESC",)).earlier(
        f"count_if({is_finite('adj_close')})"
    )
    recent = with_columns(deliveries, n_later=later_bar_count).filter(
        f"n_later <= {REVISABLE_BARS + lookback_rows(_STANDARD_INDICATORS)}"
    )
    return aggregate(
        recent, ["ticker"], tail=f"collect_list(struct({', '.join(DELIVERY_SCHEMA)}))"
    ).hint("merge")
