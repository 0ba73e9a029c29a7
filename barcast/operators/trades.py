"""Aggregate trades into bars, or treat each trade as its own bar for tick-level indicators.

Unlike a daily series, a ticker's trades are unbounded, so no operator here moves a whole ticker into one partition.
"""

from pyspark.sql import DataFrame

from barcast.defaults import MARKET_ZONE
from barcast.functions.dates import to_market_date
from barcast.functions.literals import literal
from barcast.functions.numeric import is_finite
from barcast.operators import indicators
from barcast.operators.frames import aggregate, with_columns, project
from barcast.operators.indicators import add_indicators_in_chunks
from barcast.operators.keyed import get_latest_per_key
from barcast.operators.series import CHUNK_ROWS, Series
from barcast.schemas import INDICATORS

TICK_SERIES = Series(("ticker",), ("traded_at", "trade_id"))
INTRADAY_SERIES = Series(("ticker",), ("bar_start",))

# State for incremental bar updates: the first and last trade, and the minimum trade ID of the last merged batch.
_TRADE_ORDER_TYPE = "struct<traded_at: timestamp, trade_id: bigint>"
BAR_STATE_SCHEMA = {
    "opened": _TRADE_ORDER_TYPE,
    "closed": _TRADE_ORDER_TYPE,
    "last_added": "bigint",
}


def clean_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a finite, positive price, fill null quantities with 0 and deduplicate."""
    valid = trades.filter(f"price > 0 AND {is_finite('price')}")
    return project(
        valid,
        "trade_id",
        "ticker",
        "traded_at",
        "price",
        quantity="coalesce(quantity, 0)",
    ).distinct()


def add_bar_start(trades: DataFrame, interval: str) -> DataFrame:
    """Add the start of each trade's UTC-aligned tumbling window of length `interval`, e.g. '1 hour' or '15 minutes'."""
    return with_columns(
        trades, bar_start=f"window(traded_at, {literal(interval)}).start"
    )


def daily_bars(trades: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Aggregate valid trades into one bar per ticker and market day, including after-hours trades."""
    return _aggregate_bars(
        with_columns(trades, bar_date=to_market_date("traded_at", zone)), "bar_date"
    )


def intraday_bars(trades: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Aggregate valid trades into one bar per ticker and interval. Intervals without trades produce no bar."""
    return _aggregate_bars(add_bar_start(trades, interval), "bar_start")


def merge_trades_into_bars(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Merge new, valid trades that have a `bar_start` into intraday bars and update the `BAR_STATE_SCHEMA` columns.

    Replaying exactly the batch last merged into a bar is idempotent, so an interrupted step can be retried.
    """
    keys = ["ticker", "bar_start"]
    order = "struct(traded_at, trade_id)"
    updates = _aggregate_bars(
        trades,
        "bar_start",
        opened=f"min({order})",
        closed=f"max({order})",
        last_added="min(trade_id)",
    )
    partial_bars = with_columns(bars, is_stored="true").unionByName(
        with_columns(updates, is_stored="false")
    )
    return aggregate(
        get_latest_per_key(
            partial_bars.repartition(*keys), [*keys, "last_added"], ["is_stored"]
        ),
        keys,
        open_price="min_by(open_price, opened)",
        high_price="max(high_price)",
        low_price="min(low_price)",
        close_price="max_by(close_price, closed)",
        volume="sum(volume)",
        n_trades="sum(n_trades)",
        opened="min(opened)",
        closed="max(closed)",
        last_added="min_by(last_added, is_stored)",
    )


def compute_intraday_features(
    bars: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """The standard indicators on intraday bars, which run on across nights and have no adjusted close of their own."""
    families = indicators.standard_indicators(bars.columns)
    features = add_indicators_in_chunks(
        with_columns(bars, adj_close="close_price"),
        families,
        INTRADAY_SERIES,
        chunk_rows,
    )
    return project(
        features, "ticker", "bar_start", "close_price", "volume", *INDICATORS
    )


def compute_tick_bands(trades: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Compute the moving average, Bollinger band position, volatility and relative volume for each valid trade."""
    families = [
        indicators.moving_averages(),
        indicators.bollinger(),
        indicators.volatility(),
        indicators.volume_ratios(),
    ]
    return _compute_tick_indicators(
        trades,
        families,
        chunk_rows,
        "ma9",
        "bb_position",
        "volatility_5d",
        "relative_volume",
    )


def compute_tick_momentum(trades: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Compute RSI and MACD for each valid trade."""
    return _compute_tick_indicators(
        trades,
        [indicators.rsi(), indicators.macd()],
        chunk_rows,
        "rsi_7",
        "rsi_14",
        "macd_histogram",
    )


def _aggregate_bars(
    trades: DataFrame, period_col: str, **extra_aggregates: str
) -> DataFrame:
    return aggregate(
        trades,
        ["ticker", period_col],
        open_price="min_by(price, struct(traded_at, trade_id))",
        high_price="max(price)",
        low_price="min(price)",
        close_price="max_by(price, struct(traded_at, trade_id))",
        volume="sum(quantity)",
        n_trades="count(*)",
        **extra_aggregates,
    )


def _compute_tick_indicators(
    trades: DataFrame,
    families: list[indicators.Indicator],
    chunk_rows: int,
    *columns: str,
) -> DataFrame:
    ticks = project(
        trades, "trade_id", "ticker", "traded_at", adj_close="price", volume="quantity"
    )
    features = add_indicators_in_chunks(ticks, families, TICK_SERIES, chunk_rows)
    return project(features, "trade_id", "ticker", "traded_at", *columns)
