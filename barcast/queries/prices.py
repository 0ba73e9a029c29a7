"""Queries for tickers, bars, provider responses and trades."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import bars, downloads, trades, universe
from barcast.operators.frames import with_columns, project
from barcast.plans.ingest import load_deliveries, load_downloads
from barcast.queries.market import REPORT_DAY, MarketData
from barcast.schemas import UNSUPPLIED_COLUMN
from barcast.sources.bar_files import read_deliveries_with_provenance


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the warehouse and return one validated current bar per ticker and day."""
    market = MarketData(spark, data_dir)
    return load_deliveries(market.empty_warehouse(), market.read("daily_bars")).drop(
        UNSUPPLIED_COLUMN
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count, date range and price range of each ticker's series."""
    return bars.profile_series(MarketData(spark, data_dir).read("daily_bars"))


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ticker and optional column, count bars whose source lacked the column and bars with a null value."""
    return bars.profile_column_coverage(MarketData(spark, data_dir).bars())


def bar_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source files of each ticker's current bars and their missing columns.

    File paths are relative to `data_dir`.
    """
    report = bars.summarize_bar_provenance(
        read_deliveries_with_provenance(
            spark, MarketData(spark, data_dir).path("daily_bars")
        )
    )
    return with_columns(
        report, file_path="regexp_extract(file_path, '/(daily_bars[.]parquet(/.*)?)$')"
    )


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured tickers with their provider symbols."""
    ticker_lists = MarketData(spark, data_dir).read("ticker_lists")
    universe.require_tickers(ticker_lists)
    return universe.ticker_universe(ticker_lists)


def missing_tickers(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find configured tickers that have no data for the history job or the daily job."""
    market = MarketData(spark, data_dir)
    return universe.missing_tickers(market.tickers(), market.bars(), day)


def downloads_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each provider response."""
    columns = (
        "download_id",
        "status",
        "is_wide",
        "has_ohlc",
        "missing_fields",
        "n_lines",
        "n_bad_lines",
    )
    return project(_load_inspected_downloads(spark, data_dir), *columns)


def downloads_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid single-ticker responses and return the stored bars."""
    market = MarketData(spark, data_dir)
    return load_downloads(market.empty_warehouse(), market.read("bar_downloads")).drop(
        "fetched_at", "line_no"
    )


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot multi-ticker responses to one row per ticker and day."""
    return downloads.wide_to_long(_load_inspected_downloads(spark, data_dir))


def download_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction features directly from each single-ticker response."""
    return downloads.compute_download_features(
        downloads.parse_single_ticker_bars(_load_inspected_downloads(spark, data_dir))
    )


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample trades into bars by trading day."""
    return trades.daily_bars(_load_valid_trades(spark, data_dir))


def resample_hourly(
    spark: SparkSession, data_dir: str, interval: str = "1 hour"
) -> DataFrame:
    """Trades as intraday bars."""
    return trades.intraday_bars(_load_valid_trades(spark, data_dir), interval)


def hourly_features(
    spark: SparkSession, data_dir: str, interval: str = "1 hour"
) -> DataFrame:
    """The standard indicators on intraday bars."""
    return trades.compute_intraday_features(resample_hourly(spark, data_dir, interval))


def trade_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI and MACD for each trade."""
    return trades.compute_tick_momentum(_load_valid_trades(spark, data_dir))


def trade_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, band position, volatility and relative size for each trade."""
    return trades.compute_tick_bands(_load_valid_trades(spark, data_dir))


def _load_inspected_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return downloads.inspect_downloads(
        MarketData(spark, data_dir).read("bar_downloads")
    )


def _load_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.clean_trades(MarketData(spark, data_dir).read("trades"))
