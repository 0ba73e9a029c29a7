"""Tests for loading and computing features from bars with missing optional columns or extreme prices."""

import math
import statistics

import pytest

from barcast.operators.bars import REQUIRED_COLUMNS, current_bars
from barcast.operators.features import training_features
from barcast.plans.ingest import load_deliveries
from tests.builders import day, make_df, keyed, collect_sorted, series, sine_wave


def make_minimal_bars(spark, **lengths: int):
    rows = [
        row
        for ticker, length in lengths.items()
        for row in series(ticker, sine_wave(length))
    ]
    return make_df(spark, "daily_bars", rows).select(*REQUIRED_COLUMNS)


@pytest.mark.parametrize("spike", [1e200, 1e-200, -1.7e308])
def test_extreme_price_produces_no_nulls_in_training_features(spark, spike):
    prices = [*sine_wave(30), spike, *sine_wave(30)]
    rows = keyed(
        training_features(
            current_bars(make_df(spark, "daily_bars", series("A", prices)))
        ),
        "bar_date",
    )
    assert day(59) in rows and not any(None in row.values() for row in rows.values())
    if spike > 0:
        assert len(rows) == 41
        window_prices = prices[21:41]
        expected_position = 0.5 + (
            window_prices[-1] - statistics.fmean(window_prices)
        ) / (4 * statistics.stdev(window_prices))
        assert rows[day(40)]["bb_position"] == pytest.approx(expected_position)


def test_rows_are_dropped_for_null_values_but_not_for_missing_columns(spark, warehouse):
    load_deliveries(warehouse, make_minimal_bars(spark, BARE=30))
    full_schema_bars = series("FULL", sine_wave(30)) + series(
        "NULLS", sine_wave(30), dividends=None
    )
    rows = collect_sorted(
        training_features(
            load_deliveries(warehouse, make_df(spark, "daily_bars", full_schema_bars))
        )
    )
    assert sorted(row["ticker"] for row in rows) == ["BARE"] * 10 + ["FULL"] * 10
    assert all(
        (row["stoch_k"] is None) == (row["gap"] == 0) == (row["ticker"] == "BARE")
        for row in rows
    )
