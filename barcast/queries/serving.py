"""Queries for service requests, the forecast cache and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barcast.defaults import HISTORY_END
from barcast.functions.literals import literal
from barcast.operators import drift, requests, scoring
from barcast.operators.as_of import attach_latest, snapshot_editions
from barcast.operators.frames import with_columns, project
from barcast.operators.snapshots import get_first_call_per_day
from barcast.plans import forecasting
from barcast.plans.ingest import load_prediction_writes
from barcast.queries.market import REPORT_DAY, MarketData
from barcast.schemas import FORECAST_KEY, SNAPSHOT_KEY, VERSION_KEY


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate all service requests."""
    return requests.normalize_requests(
        MarketData(spark, data_dir).read("service_requests")
    ).drop("received_at")


def predictions_upsert(
    spark: SparkSession, data_dir: str, cutoff_date: date = HISTORY_END
) -> DataFrame:
    """Load the writes for prediction dates before `cutoff_date`, upsert the rest, and return the stored cache."""
    market = MarketData(spark, data_dir)
    warehouse = market.empty_warehouse()
    writes = market.read("prediction_writes")
    is_recent = f"prediction_date >= {literal(cutoff_date)}"
    load_prediction_writes(warehouse, writes.filter(f"NOT {is_recent}"))
    load_prediction_writes(warehouse, writes.filter(is_recent))
    return project(
        warehouse.cache.read(),
        *FORECAST_KEY,
        "record_id",
        "data_date",
        "predicted_price",
        "written_at",
    )


def cache_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast request's model version and its cached price, if any."""
    lookups = _lookup_cached_forecasts(MarketData(spark, data_dir))
    return project(
        lookups, "request_id", *FORECAST_KEY, "outcome", "predicted_price", "cached_at"
    )


def requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model version, cached price and snapshot version as of each forecast request's arrival time."""
    market = MarketData(spark, data_dir)
    forecast_requests = requests.normalize_requests(
        market.read("service_requests"), "predict"
    )
    lookups = requests.probe_cache_at(
        forecast_requests,
        market.read("version_writes"),
        market.read("prediction_writes"),
    )
    calendar = market.calendar()
    slots = calendar.slots(market.tickers()).join(
        get_first_call_per_day(market.calls()), "as_of"
    )
    snapshot_versions = snapshot_editions(market.read("daily_bars"), slots, calendar)
    joined = attach_latest(
        with_columns(lookups, as_of="data_date"),
        "received_at",
        snapshot_versions,
        SNAPSHOT_KEY,
        ["available_at"],
    )
    output_columns = (
        "request_id",
        *FORECAST_KEY,
        "outcome",
        "predicted_price",
        "cached_at",
    )
    return project(joined, *output_columns, snapshot_available_at="available_at")


def cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct uncached forecasts and whether the model and snapshot for each exist."""
    market = MarketData(spark, data_dir)
    slices = market.calendar().slices(market.bars().join(market.tickers(), "ticker"))
    return requests.miss_prospects(
        requests.cache_misses(_lookup_cached_forecasts(market)), market.models(), slices
    )


def request_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forecast cache lookups per day."""
    return requests.request_cardinality(
        _lookup_cached_forecasts(MarketData(spark, data_dir))
    )


def metrics_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each metrics request."""
    market = MarketData(spark, data_dir)
    warehouse = market.running_warehouse(cache=False, models=False)
    return forecasting.metrics_lookup(warehouse, market.read("service_requests"))


def last_sequence(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the latest input sequence for each ticker's serving model."""
    sequences = _build_serving_sequences(MarketData(spark, data_dir), day)
    metadata_columns = ("status", "n_rows", "first_date", "last_date")
    return project(
        sequences, *VERSION_KEY, *metadata_columns, x="CAST(x AS array<array<float>>)"
    )


def serving_range_drift(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Report which input features of each serving model fall outside its scaler's fitted range."""
    return drift.serving_range_drift(
        _build_serving_sequences(MarketData(spark, data_dir), day)
    )


def forecast_next(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Forecast the next price with each stored model."""
    market = MarketData(spark, data_dir)
    return scoring.forecast_all(
        market.models(), market.snapshot(day), market.read("model_artifacts")
    )


def forecast_with_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshots for all accepted dates, then return the response to each forecast request."""
    market = MarketData(spark, data_dir)
    tables = map(
        market.read,
        ("daily_bars", "ticker_lists", "snapshot_calls", "service_requests"),
    )
    return forecasting.backfill_and_forecast(market.running_warehouse(), *tables).drop(
        "priced_at"
    )


def daily_forecast_run(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run the daily forecast job for all configured tickers."""
    market = MarketData(spark, data_dir)
    tables = map(market.read, ("daily_bars", "ticker_lists"))
    return forecasting.daily_forecast_run(market.running_warehouse(), *tables, day)


def cold_start_forecasts(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Generate the initial forecasts with no existing registry, models or cache."""
    market = MarketData(spark, data_dir)
    tables = map(market.read, ("daily_bars", "ticker_lists", "ticker_settings"))
    return forecasting.cold_start(market.empty_warehouse(), *tables, day).drop(
        "reason", "missing_features"
    )


def _lookup_cached_forecasts(market: MarketData) -> DataFrame:
    forecast_requests = requests.normalize_requests(
        market.read("service_requests"), "predict"
    )
    return requests.lookup_cache(
        forecast_requests, market.records(), market.read("prediction_writes")
    )


def _build_serving_sequences(market: MarketData, day: date) -> DataFrame:
    serving_models = scoring.serving_models(
        market.read("model_artifacts"), market.records()
    )
    return scoring.last_sequences(serving_models, market.snapshot(day))
