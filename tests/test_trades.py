import math
import statistics

import pytest
from pytest import approx

from barcast.operators.indicators import add_indicators, rsi
from barcast.operators.series import split_into_overlapping_chunks
from barcast.operators.trades import (
    TICK_SERIES,
    daily_bars,
    intraday_bars,
    compute_intraday_features,
    compute_tick_bands,
    compute_tick_momentum,
    clean_trades,
)
from barcast.session import session_settings
from tests import brute_force
from tests.builders import at_hour, day, make_df, random_walk, collect_sorted

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SESSION_TRADES = [
    (3, "A", at_hour(13), 11.0, 5),
    (2, "A", at_hour(13), 10.0, None),
    (2, "A", at_hour(13), 10.0, None),
    (1, "A", at_hour(13.5), 12.0, 7),
    (4, "A", at_hour(14), math.nan, 1),
    (5, "A", at_hour(14), 0.0, 1),
    (6, "A", at_hour(14), None, 1),
    (7, "A", at_hour(25), 9.0, 1),
]


def make_simultaneous_trades(spark, **prices_by_ticker: list[float]):
    """Build trades that share one timestamp, so partitioning by time cannot split them."""
    rows = [
        (ticker, price)
        for ticker, prices in prices_by_ticker.items()
        for price in prices
    ]
    return clean_trades(
        make_df(
            spark,
            "trades",
            [(n, row[0], at_hour(13), row[1], n % 7) for n, row in enumerate(rows)],
        )
    )


def test_daily_bar_includes_trades_past_utc_midnight(spark):
    (bar,) = collect_sorted(
        daily_bars(clean_trades(make_df(spark, "trades", SESSION_TRADES)))
    )
    assert list(bar.values()) == ["A", day(0), 10, 12, 9, 9, 13, 4]


def test_intraday_bar_interval_is_configurable(spark):
    bars = collect_sorted(
        intraday_bars(
            clean_trades(make_df(spark, "trades", SESSION_TRADES)), "30 minutes"
        ),
        "bar_start",
    )
    actual = [(bar["bar_start"], bar["open_price"], bar["close_price"]) for bar in bars]
    assert actual == [
        (at_hour(13), 10, 11),
        (at_hour(13.5), 12, 12),
        (at_hour(25), 9, 9),
    ]


def test_chunk_size_is_bounded_for_skewed_tickers(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        chunks_df = split_into_overlapping_chunks(
            make_simultaneous_trades(spark, BUSY=[1.0] * 950, QUIET=[1.0] * 5),
            TICK_SERIES,
            overlap=10,
            chunk_rows=100,
        )
    chunk_sizes = [
        row["count"]
        for row in collect_sorted(
            chunks_df.groupBy("ticker", "chunk").count(), "ticker", "chunk"
        )
    ]
    assert chunk_sizes == [100, *[110] * 8, 60, 5]


def test_momentum_is_correct_across_chunk_boundaries(spark):
    prices_by_ticker = {
        "WALK": random_walk(12_000),
        "RISING": [10.0, *(9 + n / 100 for n in range(12_000))],
        "STALLED": random_walk(2500) + [40.0] * 2000,
        "SINGLE": [5.0],
    }
    with session_settings(spark, NO_COALESCE_CONF):
        actual = collect_sorted(
            compute_tick_momentum(
                make_simultaneous_trades(spark, **prices_by_ticker), chunk_rows=3000
            ),
            "trade_id",
        )
    for ticker, prices in prices_by_ticker.items():
        rows = [row for row in actual if row["ticker"] == ticker]
        assert [row["rsi_7"] for row in rows] == approx(
            brute_force.rsi(prices, 7), abs=1e-10
        )
        assert [row["rsi_14"] for row in rows] == approx(
            brute_force.rsi(prices, 14), abs=1e-10
        )
        assert [row["macd_histogram"] for row in rows] == approx(
            brute_force.macd_histogram(prices), abs=1e-10
        )


@pytest.mark.parametrize(
    "momentum",
    [
        lambda df: compute_tick_momentum(df).orderBy("traded_at"),
        lambda df: compute_tick_momentum(df, chunk_rows=2999).orderBy("traded_at"),
        lambda df: compute_intraday_features(
            intraday_bars(df, "1 second"), chunk_rows=7000
        ).orderBy("bar_start"),
        lambda df: add_indicators(
            df.withColumnRenamed("price", "adj_close"), [rsi()], TICK_SERIES
        ).sort("traded_at"),
    ],
    ids=["ticks", "short chunks", "intraday bars", "one series"],
)
def test_rsi_stays_constant_over_long_flat_runs(spark, momentum):
    def pad_with_last(values: list[float], count: int) -> list[float]:
        return values + values[-1:] * count

    first = random_walk(15_000)
    second = random_walk(50, seed=2)
    third = random_walk(50, seed=3)
    prices = pad_with_last(first, 6000) + pad_with_last(second, 50_000) + third
    # 2,000 flat rows do not underflow doubles, yet are enough to make earlier price changes negligible.
    reference_rsi = brute_force.rsi(
        pad_with_last(first, 2000) + pad_with_last(second, 2000) + third, 14
    )
    expected = (
        pad_with_last(reference_rsi[:15_000], 6000)
        + pad_with_last(reference_rsi[17_000:17_050], 50_000)
        + reference_rsi[-50:]
    )
    trades_df = make_df(
        spark,
        "trades",
        [(n, "A", at_hour(n / 1800), price, 1) for n, price in enumerate(prices)],
    )
    assert momentum(trades_df).select("rsi_14").toArrow()[0].to_pylist() == approx(
        expected, abs=1e-10
    )


def test_bands_are_correct_when_chunks_are_smaller_than_window(spark):
    prices = random_walk(100)
    actual = collect_sorted(
        compute_tick_bands(make_simultaneous_trades(spark, A=prices), chunk_rows=7),
        "trade_id",
    )
    assert [row["bb_position"] is None for row in actual] == [True] * 19 + [False] * 81
    for n in range(19, 100):
        window = prices[n - 19 : n + 1]
        returns = [100 * (prices[k] / prices[k - 1] - 1) for k in range(n - 4, n + 1)]
        assert actual[n]["ma9"] == approx(statistics.fmean(window[-9:]))
        assert actual[n]["bb_position"] == approx(
            0.5 + (prices[n] - sum(window) / 20) / (4 * statistics.stdev(window))
        )
        assert actual[n]["volatility_5d"] == approx(statistics.stdev(returns))
        assert actual[n]["relative_volume"] == approx(
            n % 7 / statistics.fmean(k % 7 for k in range(n - 19, n + 1))
        )
