from pytest import approx
from barcast.operators.features import prediction_features
from tests.builders import (
    at_hour,
    make_delivery,
    make_df,
    random_walk,
    collect_sorted,
    series,
)


def test_features_for_last_rows_match_full_series_computation(spark):
    prices = random_walk(80)
    bars = (
        series("PLAIN", prices)
        + series("SHORT", prices[:22])
        + series("TINY", prices[:3])
    )
    bars += series("ZERO", [*prices[:70], 0.0, *prices[71:]])
    bars += [
        make_delivery("GAPS", n, price, volume=None if n in (40, 55, 70) else n)
        for n, price in enumerate(prices)
    ]
    bars_df = make_df(spark, "daily_bars", bars).selectExpr("*", "5 AS wanted")
    expected = {}
    for row in collect_sorted(prediction_features(bars_df), "ticker", "bar_date"):
        expected.setdefault(row["ticker"], []).append(row)
    actual = collect_sorted(
        prediction_features(bars_df, last_rows="wanted"), "ticker", "bar_date"
    )
    assert actual == [
        row | {"series_rows": len(rows)}
        for rows in expected.values()
        for row in rows[-5:]
    ]
