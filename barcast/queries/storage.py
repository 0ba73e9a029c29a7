"""Queries that run the history and daily jobs and report on their output."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from barcast.defaults import HISTORY_END, HISTORY_START
from barcast.operators import snapshots
from barcast.operators.bars import in_period
from barcast.operators.frames import aggregate, with_columns, project
from barcast.plans import history as history_jobs
from barcast.plans import snapshots as snapshot_jobs
from barcast.queries.market import REPORT_DAY, MarketData
from barcast.schemas import INDICATORS

# Timestamp of the last history build, used by the refresh report.
LAST_BUILD = datetime(2025, 11, 1, tzinfo=UTC)


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the feature history of the configured tickers."""
    market = MarketData(spark, data_dir)
    tables = map(market.read, ("daily_bars", "ticker_lists"))
    return history_jobs.build_history(market.empty_warehouse(), *tables).drop(
        "execution_timestamp"
    )


def history_refresh(
    spark: SparkSession, data_dir: str, last_build: datetime = LAST_BUILD
) -> DataFrame:
    """Build the history as of `last_build`, refresh it with later deliveries, and compare the results per ticker."""
    market = MarketData(spark, data_dir)
    warehouse = market.empty_warehouse()
    deliveries = market.read("daily_bars")
    ticker_lists = market.read("ticker_lists")
    initial_history = history_jobs.build_history(
        warehouse,
        deliveries.filter(deliveries["fetched_at"] < last_build),
        ticker_lists,
    )
    refreshed_tickers = history_jobs.refresh_history(
        warehouse, deliveries, ticker_lists, since=last_build
    )
    mean_exprs = {"mean_target": "avg(target)", "mean_rsi_14": "avg(rsi_14)"}
    delivered_tickers = project(
        deliveries.filter(in_period(HISTORY_START, HISTORY_END)), "ticker"
    ).distinct()
    report = (
        delivered_tickers.join(market.tickers(), "ticker")
        .join(with_columns(refreshed_tickers, refreshed="true"), "ticker", "left")
        .join(
            aggregate(initial_history, ["ticker"], rows_before="count(*)"),
            "ticker",
            "left",
        )
        .join(
            aggregate(
                warehouse.history.read(),
                ["ticker"],
                rows_after="count(*)",
                **mean_exprs
            ),
            "ticker",
            "left",
        )
    )
    return report.fillna({"refreshed": False, "rows_before": 0, "rows_after": 0})


def build_snapshot(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build, store and return the snapshots for `day`."""
    market = MarketData(spark, data_dir)
    tables = map(market.read, ("daily_bars", "ticker_lists"))
    return snapshot_jobs.build_snapshot(
        market.empty_warehouse(), *tables, day
    ).rows.drop("execution_timestamp")


def provider_daily_run(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run the daily job on raw provider responses and return each configured ticker's outcome and latest indicators."""
    market = MarketData(spark, data_dir)
    tables = map(market.read, ("bar_downloads", "ticker_lists"))
    report = snapshot_jobs.snapshot_from_downloads(
        market.empty_warehouse(), *tables, day
    )
    snapshot_rows = project(
        report.rows, "ticker", "adj_close", *INDICATORS, last_bar_date="bar_date"
    )
    outcome_columns = (
        "download_id",
        "outcome",
        "reason",
        "missing_fields",
        "n_rows",
        "last_bar_date",
    )
    joined = report.outcomes.join(snapshot_rows, ["ticker", "last_bar_date"], "left")
    return project(joined, "ticker", *outcome_columns, "adj_close", *INDICATORS)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the snapshots for every date with an accepted daily job call."""
    market = MarketData(spark, data_dir)
    tables = map(market.read, ("daily_bars", "ticker_lists", "snapshot_calls"))
    return snapshot_jobs.backfill_snapshots(market.empty_warehouse(), *tables).drop(
        "execution_timestamp"
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data availability, row count and snapshot name per accepted date and configured ticker."""
    market = MarketData(spark, data_dir)
    calendar = market.calendar()
    return snapshots.ingest_outcomes(
        calendar.slots(market.tickers()), calendar.slices(market.bars())
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each daily job call."""
    return snapshots.ingest_summary(
        MarketData(spark, data_dir).calls(), ingest_outcomes(spark, data_dir)
    )


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that need rebuilding because of late-arriving or revised bars."""
    market = MarketData(spark, data_dir)
    return snapshots.stale_snapshots(
        market.calls(), market.read("daily_bars"), market.tickers()
    )


def snapshot_history_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in the smoothed indicators."""
    market = MarketData(spark, data_dir)
    return snapshots.snapshot_history_skew(
        market.bars().join(market.tickers(), "ticker"), market.calendar()
    )
