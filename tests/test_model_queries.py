"""Check queries with no SQL equivalent against brute-force inference, exact quantiles and holdout accuracy."""

import json
import math
import statistics
from collections import defaultdict
from datetime import date
from zoneinfo import ZoneInfo

import pytest
from pytest import approx

from barcast.queries import features, registry, serving
from barcast.schemas import FORECAST_KEY, INDICATORS, VERSION_KEY
from tests import brute_force
from tests.builders import keyed
from tests.compare import run_reference_query, group_reference_rows


@pytest.fixture(scope="module")
def models(small_data) -> dict:
    return {
        key: rows[0]
        for key, rows in group_reference_rows(
            small_data, "usable_models", *VERSION_KEY
        ).items()
    }


@pytest.fixture(scope="module")
def histories(small_data) -> dict:
    return group_reference_rows(small_data, "features_train", "ticker")


@pytest.fixture(scope="module")
def latest(small_data) -> dict:
    return {
        row["ticker"]: row
        for row in run_reference_query(small_data, "latest_version").to_pylist()
    }


def expected_uncached_result(model: dict | None, snapshot: list[dict]) -> tuple:
    if model is None or not snapshot:
        return "no_model" if model is None else "no_snapshot", None, None
    price = brute_force.predict_price(model, snapshot)
    return (
        ("insufficient_history", None, None) if price is None else ("ok", False, price)
    )


def assert_quantile(estimate: float, values: list[float], probability: float) -> None:
    sorted_values, n = sorted(values), len(values)
    min_rank = math.floor((probability - 0.002) * n)
    max_rank = math.ceil((probability + 0.002) * n) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1] - 1e-9
        <= estimate
        <= sorted_values[min(max_rank, n) - 1] + 1e-9
    )


def test_forecast_next(spark, small_data, models):
    snapshots = group_reference_rows(small_data, "build_snapshot", "ticker")
    expected_prices = {
        key: brute_force.predict_price(model, snapshots[key[:1]])
        for key, model in models.items()
    }
    actual = keyed(serving.forecast_next(spark, small_data), *VERSION_KEY)
    assert actual and actual.keys() == {
        key for key, price in expected_prices.items() if price is not None
    }
    for key, row in actual.items():
        assert row["predicted_price"] == approx(expected_prices[key], rel=1e-9)
        assert row["last_bar_date"] == snapshots[key[:1]][-1]["bar_date"]
        assert row["prediction_date"] == date(2025, 11, 15)


def test_daily_forecast_run(spark, small_data, models, latest):
    snapshots = group_reference_rows(small_data, "build_snapshot", "ticker")
    cache = group_reference_rows(small_data, "predictions_upsert", *FORECAST_KEY)
    actual = keyed(serving.daily_forecast_run(spark, small_data), "ticker")
    assert actual.keys() == set(
        run_reference_query(small_data, "ticker_universe")["ticker"].to_pylist()
    )
    for ticker, row in actual.items():
        version = latest.get(ticker, {}).get("model_version")
        expected = expected_uncached_result(
            models.get((ticker, version)), snapshots[(ticker,)]
        )
        if version is None:
            expected = "no_version", None, None
        for cached in cache[ticker, version, date(2025, 11, 15)]:
            expected = "ok", True, cached["predicted_price"]
        assert (row["status"], row["from_cache"], row["predicted_price"]) == approx(
            expected
        )
        assert (row["model_version"], row["n_rows"]) == (
            version,
            len(snapshots[(ticker,)]),
        )


def test_metrics_document_round_trip(spark, small_data):
    records = group_reference_rows(small_data, "current_records", *VERSION_KEY)
    actual = keyed(registry.metrics_document(spark, small_data), *VERSION_KEY)
    assert actual.keys() == {
        key
        for key, (row,) in records.items()
        if row["status"] == "completed" and row["metrics"]
    }
    for key, row in actual.items():
        (record,), config = records[key], {
            name.upper(): value for name, value in row["config"].items()
        }
        assert json.loads(row["json_text"]) == {
            "validacao": row["validation"],
            "teste": row["test"],
            "config": config,
        }
        assert config == {
            name: json.loads(record["hyperparams"]).get(name) for name in config
        }
        assert row["test"]["mae"] == record["metrics"]["test"]["mae"]


def test_feature_quantiles(spark, medium_data):
    rows_by_year = defaultdict(list)
    for row in run_reference_query(medium_data, "features_train").to_pylist():
        rows_by_year[row["bar_date"].year].append(row)
    actual = keyed(
        features.feature_quantiles(spark, medium_data), "bar_year", "indicator_name"
    )
    assert actual.keys() == {
        (year, name) for year in rows_by_year for name in INDICATORS
    }
    for (year, name), row in actual.items():
        values = [feature_row[name] for feature_row in rows_by_year[year]]
        expected_stats = len(values), min(values), max(values)
        assert (row["n_values"], row["min_value"], row["max_value"]) == approx(
            expected_stats, abs=1e-9
        )
        for column, probability in {"p01": 0.01, "p50": 0.5, "p99": 0.99}.items():
            assert_quantile(row[column], values, probability)


def test_request_cardinality(spark, medium_data):
    requests = group_reference_rows(medium_data, "parsed_requests", "request_id")
    lookups_by_day = defaultdict(list)
    for row in run_reference_query(medium_data, "cache_lookup").to_pylist():
        if row["outcome"] in ("hit", "miss"):
            received_at = requests[(row["request_id"],)][0]["received_at"]
            lookups_by_day[
                received_at.astimezone(ZoneInfo("America/Sao_Paulo")).date()
            ].append(row)
    actual = keyed(serving.request_cardinality(spark, medium_data), "request_date")
    assert actual.keys() == lookups_by_day.keys()
    for day, row in actual.items():
        forecast_keys = {
            tuple(lookup[name] for name in FORECAST_KEY)
            for lookup in lookups_by_day[day]
        }
        assert row["n_requests"] == len(lookups_by_day[day])
        assert row["n_hits"] == sum(
            lookup["outcome"] == "hit" for lookup in lookups_by_day[day]
        )
        assert row["approx_tickers"] == approx(
            len({key[0] for key in forecast_keys}), rel=0.05, abs=2
        )
        assert row["approx_forecasts"] == approx(len(forecast_keys), rel=0.05, abs=2)
