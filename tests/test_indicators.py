import pytest
from pytest import approx

from barcast.operators import indicators
from barcast.operators.bars import current_bars
from barcast.operators.features import (
    add_features,
    add_target,
    prediction_features,
    training_features,
)
from barcast.operators.series import DAILY
from barcast.schemas import INDICATORS
from tests import brute_force
from tests.builders import day, make_df, random_walk, collect_sorted, series, sine_wave
from tests.compare import assert_same_rows

FLAT = {"open_price": 0.2, "high_price": 0.2, "low_price": 0.2, "volume": 0}
WALK = random_walk(60)
LONG = random_walk(11_000, seed=2)
RISING_AFTER_ONE_FALL = [10.0, *(9 + n / 100 for n in range(11_000))]


def make_series_with_bad_values() -> list[dict]:
    """Build several series, each with one null, zero or extreme value on day 30."""
    columns = (
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "dividends",
    )
    overrides = [{column: None} for column in columns] + [
        {"adj_close": 0.0},
        {"close_price": 0.0},
        {"volume": 2**62},
    ]
    return [
        bar | (override if bar["bar_date"] == day(30) else {})
        for n, override in enumerate(overrides)
        for bar in series(f"HOLE{n}", WALK)
    ]


@pytest.fixture(scope="module")
def bars(spark):
    rows = [
        *series("FLAT", [0.1] * 25, **FLAT),
        *series("UPDOWN", [10.0, 11.0, 10.0]),
        *series("RISING", map(float, range(1, 30))),
        *series("ZERO", [4.0, 0.0, 2.0, 3.0, 6.0]),
        *series("TWENTY", sine_wave(20)),
        *series("TWENTYONE", sine_wave(21)),
        *series("WALK", WALK),
        *series("REVISED", [*WALK[:-1], 999.0]),
        *make_series_with_bad_values(),
    ]
    return current_bars(make_df(spark, "daily_bars", rows))


def group_by_ticker(df) -> dict[str, list[dict]]:
    rows_by_ticker = {}
    for row in collect_sorted(df, "bar_date"):
        rows_by_ticker.setdefault(row["ticker"], []).append(row)
    return rows_by_ticker


@pytest.fixture(scope="module")
def features(bars):
    return group_by_ticker(add_features(bars))


def column(rows: list[dict], name: str) -> list:
    return [row[name] for row in rows]


def test_flat_series_yields_exact_neutral_values(features):
    neutral = {
        "rsi_7": 50,
        "macd_histogram": 0,
        "bb_position": 0.5,
        "stoch_k": 50,
        "volatility_5d": 0,
        "gap": 0,
    }
    neutral |= dict.fromkeys(
        ("volatility_ratio", "relative_volume", "volume_ratio_5"), 1
    )
    assert {name: features["FLAT"][-1][name] for name in neutral} == neutral


def test_rsi_is_neutral_until_first_price_drop(features):
    assert column(features["UPDOWN"], "rsi_7") == approx([50, 50, 46.153846])
    assert set(column(features["RISING"], "rsi_14")) == {50}


def test_rolling_indicators_are_null_during_warm_up(features):
    null_counts = {
        name: column(features["WALK"], name).count(None) for name in INDICATORS
    }
    assert list(null_counts.values()) == [
        0,
        0,
        0,
        2,
        4,
        8,
        2,
        8,
        1,
        3,
        3,
        5,
        10,
        19,
        4,
        19,
        4,
        1,
    ]


def test_zero_price_does_not_raise_or_produce_infinity(features):
    assert column(features["ZERO"], "return_1d") == [None, -100, None, 50, 100]
    assert column(features["ZERO"], "return_3d") == [None, None, None, -25, None]
    assert column(features["ZERO"], "roc_3") == [None, None, None, -25, 0]


def test_gap_and_stochastic_use_unadjusted_close(features):
    assert column(features["ZERO"], "gap") == approx(
        [None, -93.75, 0, 62.5, 100 * 6.5 / 6]
    )
    assert features["ZERO"][-1]["stoch_k"] == approx(100 * (12 + 2) / (13 + 2))


def test_indicators_have_no_lookahead_bias(features):
    for name in INDICATORS:
        assert (
            column(features["REVISED"], name)[:-1]
            == column(features["WALK"], name)[:-1]
        )


def test_smoothing_matches_recurrence_across_blocks(spark):
    bars_df = make_df(
        spark,
        "daily_bars",
        series("LONG", LONG) + series("RISING", RISING_AFTER_ONE_FALL),
    )
    actual = group_by_ticker(
        indicators.add_indicators(bars_df, [indicators.rsi(), indicators.macd()])
    )
    for ticker, prices in {"LONG": LONG, "RISING": RISING_AFTER_ONE_FALL}.items():
        assert column(actual[ticker], "rsi_7") == approx(
            brute_force.rsi(prices, 7), abs=1e-10
        )
        assert column(actual[ticker], "rsi_14") == approx(
            brute_force.rsi(prices, 14), abs=1e-10
        )
        assert column(actual[ticker], "macd_histogram") == approx(
            brute_force.macd_histogram(prices), abs=1e-10
        )


def test_indicator_periods_are_configurable(spark):
    custom_indicators = [
        indicators.rsi([2, 30]),
        indicators.macd(5, 35, 4),
        indicators.moving_averages([50], distances=[]),
    ]
    actual = group_by_ticker(
        indicators.add_indicators(
            make_df(spark, "daily_bars", series("A", LONG[:4000])), custom_indicators
        )
    )["A"]
    assert column(actual, "rsi_2") == approx(brute_force.rsi(LONG[:4000], 2), abs=1e-10)
    assert column(actual, "rsi_30") == approx(
        brute_force.rsi(LONG[:4000], 30), abs=1e-10
    )
    assert column(actual, "macd_histogram") == approx(
        brute_force.macd_histogram(LONG[:4000], 5, 35, 4), abs=1e-10
    )
    assert column(actual, "ma50")[48:50] == [None, approx(sum(LONG[:50]) / 50)]


def test_smoothing_handles_short_and_long_periods_in_one_call(spark):
    bars_df = make_df(spark, "daily_bars", series("A", LONG[:6000]))
    unchunked_df = indicators.add_indicators(bars_df, [indicators.rsi([2, 50, 3000])])
    for result_df in (
        unchunked_df,
        indicators.add_indicators_in_chunks(
            bars_df, [indicators.rsi([2, 50, 3000])], DAILY, 700
        ),
    ):
        actual = group_by_ticker(result_df)["A"]
        for period in (2, 50, 3000):
            assert column(actual, f"rsi_{period}") == approx(
                brute_force.rsi(LONG[:6000], period), abs=1e-9
            )


def test_training_features_drop_only_rows_with_nulls(bars):
    training_df = training_features(bars)
    assert_same_rows(
        training_df, add_target(add_features(bars)).select(training_df.columns).dropna()
    )
    row_counts = {
        ticker: len(rows) for ticker, rows in group_by_ticker(training_df).items()
    }
    assert (row_counts.get("TWENTY"), row_counts["TWENTYONE"], row_counts["WALK"]) == (
        None,
        1,
        40,
    )


def test_prediction_features_forward_fill_then_backward_fill(bars, features):
    filled = group_by_ticker(prediction_features(bars))
    assert set(column(filled["WALK"], "bb_position")[:20]) == {
        features["WALK"][19]["bb_position"]
    }
    assert set(column(filled["HOLE4"], "relative_volume")[29:50]) == {
        features["HOLE4"][29]["relative_volume"]
    }
    assert filled["HOLE4"][30]["volume"] == filled["HOLE4"][29]["volume"]
    assert column(filled["UPDOWN"], "ma5") == [None] * 3


def test_prediction_features_handle_missing_open_high_low_columns(bars):
    minimal_df = prediction_features(
        bars.select("ticker", "bar_date", "close_price", "adj_close", "volume")
    )
    assert "stoch_k" not in minimal_df.columns and "target" not in minimal_df.columns
    assert {row["gap"] for row in collect_sorted(minimal_df.select("gap"))} == {0}
