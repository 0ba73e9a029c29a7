"""Jobs that build and refresh the feature history used for model training."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from barcast.defaults import HISTORY_END, HISTORY_START
from barcast.operators.bars import current_bars, in_period
from barcast.operators.features import training_features
from barcast.operators.frames import with_columns, project
from barcast.operators.keyed import KeySet
from barcast.operators.series import DAILY
from barcast.operators.universe import get_listed_tickers, require_tickers
from barcast.session import checkpoint
from barcast.sources.warehouse import Warehouse


def build_history(
    warehouse: Warehouse,
    deliveries: DataFrame,
    ticker_lists: DataFrame,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Rebuild the history of every listed ticker from its bars in [start, end), and return the stored history.

    Tickers without bars are skipped. Any error aborts the job and leaves the stored history unchanged.
    """
    require_tickers(ticker_lists)
    store_history(warehouse, deliveries, get_listed_tickers(ticker_lists), start, end)
    return warehouse.history.read()


def store_history(
    warehouse: Warehouse,
    deliveries: DataFrame,
    tickers: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Overwrite the history of the `tickers` that have bars in the period (all dates by default)."""
    bars = checkpoint(
        _get_period_bars(deliveries, KeySet.of(project(tickers, "ticker")), start, end)
    )
    warehouse.history.replace(
        _build_history_rows(bars, start, end), groups=project(bars, "ticker").distinct()
    )


def refresh_history(
    warehouse: Warehouse,
    deliveries: DataFrame,
    ticker_lists: DataFrame,
    since: datetime,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Incrementally refresh the history and return the refreshed tickers.

    Only listed tickers with a delivery for the period fetched at or after `since` are refreshed. Each is fully
    recomputed, because one revised bar changes the smoothed indicators of every later bar.
    """
    require_tickers(ticker_lists)
    new_deliveries = deliveries.filter(deliveries["fetched_at"] >= since).filter(
        in_period(start, end)
    )
    affected_tickers = KeySet.of(
        project(new_deliveries, "ticker")
        .distinct()
        .join(get_listed_tickers(ticker_lists), "ticker")
    )
    bars = _get_period_bars(deliveries, affected_tickers, start, end)
    warehouse.history.replace(
        _build_history_rows(bars, start, end), groups=affected_tickers.keys
    )
    return affected_tickers.keys


def _get_period_bars(
    deliveries: DataFrame, tickers: KeySet, start: date | None, end: date | None
) -> DataFrame:
    if start and end and start >= end:
        raise ValueError(f"the period from {start} to {end} is empty")
    return tickers.select_from(deliveries.filter(in_period(start, end)), current_bars)


def _build_history_rows(
    bars: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    series = replace(DAILY, max_rows=(end - start).days) if start and end else DAILY
    return with_columns(
        training_features(bars, series=series),
        execution_timestamp="current_timestamp()",
    )
