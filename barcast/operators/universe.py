"""The set of tickers that the jobs are configured to process."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from barcast.defaults import HISTORY_END, HISTORY_START, LOOKBACK_DAYS
from barcast.functions.names import strip, ticker_to_symbol
from barcast.operators.bars import in_period
from barcast.operators.frames import aggregate, project


def ticker_universe(ticker_lists: DataFrame) -> DataFrame:
    """Return one row per ticker in the comma-separated lists, with its provider symbol and list count."""
    list_counts = aggregate(
        _explode_ticker_lists(ticker_lists), ["ticker"], n_lists="count(*)"
    )
    return project(
        list_counts, "ticker", symbol=ticker_to_symbol("ticker"), n_lists="n_lists"
    )


def get_listed_tickers(ticker_lists: DataFrame) -> DataFrame:
    """Return the distinct tickers in the universe."""
    return _explode_ticker_lists(ticker_lists).distinct()


def require_tickers(ticker_lists: DataFrame) -> None:
    """Raise ValueError if no tickers are configured, since a job would otherwise silently do nothing."""
    if _explode_ticker_lists(ticker_lists).isEmpty():
        raise ValueError("no ticker list names any ticker")


def missing_tickers(
    tickers: DataFrame,
    bars: DataFrame,
    as_of: date,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find tickers with no bars in the history range [start, end) or none in the lookback window of `as_of`."""
    coverage = aggregate(
        bars,
        ["ticker"],
        has_history=f"bool_or({in_period(start, end)})",
        has_snapshot=f"bool_or({in_period(as_of - timedelta(lookback_days), as_of)})",
        last_bar_date="max(bar_date)",
    )
    return project(
        tickers.join(coverage, "ticker", "left"),
        "ticker",
        lacks_history="has_history IS NOT TRUE",
        lacks_snapshot="has_snapshot IS NOT TRUE",
        last_bar_date="last_bar_date",
    ).filter("lacks_history OR lacks_snapshot")


def _explode_ticker_lists(ticker_lists: DataFrame) -> DataFrame:
    tickers_expr = (
        f"array_distinct(transform(split(tickers, ','), entry -> {strip('entry')}))"
    )
    return project(ticker_lists, ticker=f"explode({tickers_expr})").filter(
        "ticker != ''"
    )
