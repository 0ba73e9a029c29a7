"""Check queries against hand-computed results on a small synthetic market dataset.

Ticker A rises from 10 to 51 over 42 days. Its training rows are days 19 to 40, and its 20 samples have labels 32 to 41
(train), 42 to 46 (validation) and 47 to 51 (test). Ticker B trades at 10, 8 and 12, then at 9 and 11 after a long gap.
"""

import math
import statistics
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pytest import approx

from barcast.queries import datasets, features, prices, serving, storage
from tests import brute_force
from tests.builders import (
    make_artifact,
    at_hour,
    day,
    make_delivery,
    make_df,
    make_prediction_write,
    make_request,
    collect_sorted,
    series,
    make_settings_file,
    make_version_write,
)

SPLIT_SETTINGS = {"SEQUENCE_LENGTH": 2, "TRAIN_RATIO": 0.5, "VAL_RATIO": 0.25}
REFETCHED_DELIVERY = make_delivery("B", 200, 9.0, fetched_at=at_hour(5000))
TRADES = [(13, 10.0), (14, 9.0), (14.5, 8.0), (38, 12.0)]
OUTPUTS = {
    "validation": [(0.0, 0.25), (0.5, 0.25)],
    "test": [(1.0, 0.5), (math.nan, 0.0), (1.5, 2.0)],
}
TABLES = {
    "daily_bars": [
        *series("A", [10.0 + n for n in range(42)]),
        *series("B", [10.0, 8.0, 12.0]),
        *(
            make_delivery("B", 200, 9.0),
            make_delivery("B", 201, 11.0),
            REFETCHED_DELIVERY,
            REFETCHED_DELIVERY,
        ),
    ],
    "trades": [
        (n, "A", at_hour(hour), price, n) for n, (hour, price) in enumerate(TRADES, 1)
    ],
    "ticker_lists": [(1, "A,B,NONE")],
    "ticker_settings": [
        make_settings_file(
            "A",
            FEATURE_COLS=["Adj Close", "Dividends"],
            DROP_COLUMNS=["Open"],
            **SPLIT_SETTINGS,
        )
    ],
    "snapshot_calls": [
        *((n, at_hour(24 * n + 12), None) for n in (42, 201, 202)),
        (300, at_hour(0), "soon"),
        (301, at_hour(24 + 2), str(day(1))),
    ],
    "version_writes": [
        make_version_write("A", "v1", 1),
        make_version_write("B", "v1", 1),
    ],
    "model_artifacts": [
        make_artifact("A", "v1", ["Adj Close"], feature_max=[50.0]),
        make_artifact("B", "v1", sequence_length=4),
    ],
    "prediction_writes": [make_prediction_write("B", "v1", 43, 9.0)],
    "service_requests": [
        make_request(1, {"ticker": "A", "date": str(day(42))}, hours=5),
        make_request(
            2, {"ticker": "A", "date": str(day(42)), "version": "v1"}, hours=4
        ),
        make_request(
            3, {"ticker": "A", "date": str(day(43)), "version": "v9"}, hours=3
        ),
        make_request(4, {"ticker": "B", "date": str(day(42))}),
    ],
    "holdout_outputs": [
        (ticker, "v1", split, sample_index, *pair)
        for ticker in ("A", "A", "UNBOUNDED")
        for split, pairs in OUTPUTS.items()
        for sample_index, pair in enumerate(pairs)
    ],
}
QUERIES = {
    query.__name__: partial(query, **options)
    for options, queries in [
        ({"day": day(202)}, [prices.missing_tickers]),
        ({"day": day(42)}, [serving.last_sequence, serving.serving_range_drift]),
        (
            {},
            [
                prices.hourly_features,
                features.forward_target,
                features.features_train,
                serving.cache_misses,
            ],
        ),
        (
            {},
            [
                storage.stale_snapshots,
                storage.snapshot_history_skew,
                storage.ingest_summary,
            ],
        ),
        (
            {},
            [
                datasets.history_preview,
                datasets.scaler_leakage,
                datasets.minmax_fit,
                datasets.range_drift,
            ],
        ),
    ]
    for query in queries
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that gets a query's rows as sorted tuples, optionally limited to the given columns."""
    data_dir = tmp_path_factory.mktemp("market")
    for table, rows in TABLES.items():
        make_df(spark, table, rows).write.parquet(str(data_dir / f"{table}.parquet"))
    with ThreadPoolExecutor(4) as pool:
        rows_by_query = dict(
            zip(
                QUERIES,
                pool.map(
                    lambda query: collect_sorted(query(spark, str(data_dir))),
                    QUERIES.values(),
                ),
            )
        )
    return lambda name, *columns: sorted(
        tuple(row[column] for column in columns or row) for row in rows_by_query[name]
    )


def test_missing_tickers(result):
    assert result("missing_tickers") == [
        ("A", False, True, day(41)),
        ("NONE", True, True, None),
    ]


def test_hourly_features_do_not_reset_between_trading_days(result):
    assert result(
        "hourly_features",
        "bar_start",
        "volume",
        "rsi_7",
        "ma3",
        "distance_ma3",
        "return_1d",
        "gap",
    ) == [
        (at_hour(13), 1, 50, None, None, None, None),
        (at_hour(14), 5, 0, None, None, approx(-20), -10),
        (at_hour(38), 4, approx(100 * 4 / (4 + 2 * 6 / 7)), 10, 20, 50, 50),
    ]


def test_target_horizon_counts_bars_not_calendar_days(result):
    rows = {row[:2]: row[2:] for row in result("forward_target")}
    assert rows["A", day(0)] == (10, 11, day(1), 15)
    assert rows["A", day(41)] == (51, None, None, None)
    assert rows["B", day(2)] == (12, 9, day(200), None)


def test_ma_distances_and_ratios_on_rising_series(result):
    columns = "distance_ma3", "distance_ma9", "volatility_ratio", "volume_ratio_5"
    returns = [100 / price for price in range(19, 29)]
    expected = (
        100 / 28,
        400 / 25,
        statistics.stdev(returns[5:]) / statistics.stdev(returns),
        1296 / 1222,
    )
    assert result("features_train", "bar_date", *columns)[0] == (
        day(19),
        *map(approx, expected),
    )


def test_late_arriving_bar_marks_all_affected_snapshots_stale(result):
    assert result("stale_snapshots") == [
        (day(n), "B", at_hour(24 * n + 12), 1, 1, day(200), at_hour(5000))
        for n in (201, 202)
    ]


def test_skew_is_zero_unless_series_starts_before_lookback_window(result):
    rows = {row[:2]: row[2:] for row in result("snapshot_history_skew")}
    assert rows[day(42), "B"] == approx((3, 0, 0, 0, 0), abs=1e-12)
    full_history = [10, 8, 12, 9, 11]
    rsi_skew = [50 - value for value in brute_force.rsi(full_history, 14)[3:]]
    macd_skew = [
        a - b
        for a, b in zip(
            brute_force.macd_histogram(full_history[3:]),
            brute_force.macd_histogram(full_history)[3:],
        )
    ]
    assert rows[day(202), "B"] == approx(
        (
            2,
            sum(map(abs, rsi_skew)) / 2,
            sum(map(abs, macd_skew)) / 2,
            rsi_skew[1],
            macd_skew[1],
        )
    )


def test_ingest_summary_reports_totals_or_rejection_reason_per_call(result):
    assert result("ingest_summary") == [
        (42, "completed", day(42), day(-78), 2, 1, 45),
        (201, "completed", day(201), day(81), 1, 2, 1),
        (202, "completed", day(202), day(82), 1, 2, 2),
        (300, "invalid_date", None, None, None, None, None),
        (301, "future_date", day(1), None, None, None, None),
    ]


def test_history_preview_excludes_dropped_columns(result):
    cells = {
        row[:2]: row[2]
        for row in result("history_preview", "row_no", "column_name", "value")
    }
    assert len(cells) == 22 * 26 and (0, "Open") not in cells
    assert (cells[0, "Adj Close"], cells[21, "target"]) == (29, 51)


def test_scalers_fit_on_all_rows_and_leak_holdout_range(result):
    assert result("minmax_fit") == [
        ("A", "feature", 0, "Adj Close", 29, 50),
        ("A", "feature", 1, "Dividends", 0, 0),
        ("A", "target", 0, "target", 30, 51),
    ]
    # The last training sample's input sequence contains the prices 38 and 39.
    assert result("scaler_leakage")[0][-1] == approx((50 - 39) / (50 - 29))


def test_range_drift_flags_holdout_prices_outside_training_range(result):
    assert result("range_drift") == [
        ("A", "test", 5, 5, 32, 41, 47, 51, 15, 10, True),
        ("A", "validation", 5, 5, 32, 41, 42, 46, 10, 5, True),
    ]


def test_last_sequence_is_scaled_without_clipping_and_drift_bounds_are_inclusive(
    result,
):
    assert result("last_sequence") == [
        ("A", "v1", "ok", 42, day(39), day(41), [approx([0.98]), [1], approx([1.02])]),
        ("B", "v1", "insufficient_history", 3, None, None, None),
    ]
    assert result("serving_range_drift") == [
        ("A", "v1", 0, "Adj Close", 0.98, 1.02, 0, 1, True)
    ]


def test_cache_misses_are_grouped_by_forecast_key(result):
    assert result("cache_misses") == [
        ("A", "v1", day(43), day(42), 2, at_hour(4), True, 42),
        ("A", "v9", day(44), day(43), 1, at_hour(3), False, 0),
    ]
