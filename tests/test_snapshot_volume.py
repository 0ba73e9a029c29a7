"""Tests for the shuffle and storage cost of multi-day snapshots."""

import pyarrow.parquet as pq
import pytest

from barcast.operators.features import prediction_features
from barcast.operators.snapshots import SnapshotCalendar, build_snapshot_features
from tests.builders import day, make_df, random_walk, collect_sorted, series, sine_wave

CALENDAR = SnapshotCalendar([day(4), day(5), day(6)], 3)


@pytest.mark.parametrize("by_day", [False, True])
def test_bars_are_shuffled_before_fan_out_to_snapshot_dates(spark, capsys, by_day):
    snapshot_keys_df = make_df(
        spark, "as_of date, ticker string", [(day(4), "A"), (day(6), "A")]
    )
    bars_df = make_df(
        spark, "daily_bars", series("A", sine_wave(8)) + series("B", sine_wave(8))
    )
    snapshots_df = build_snapshot_features(
        bars_df,
        CALENDAR,
        snapshot_keys_df if by_day else snapshot_keys_df.select("ticker").distinct(),
    )
    snapshots_df.explain()
    plan_above_join, fan_out_join, _ = capsys.readouterr().out.partition(
        "Join [bar_date"
    )
    assert fan_out_join and "Exchange" not in plan_above_join
    actual = [
        (row["as_of"], row["ticker"], row["bar_date"])
        for row in collect_sorted(snapshots_df, "as_of", "bar_date")
    ]
    assert actual == [
        (day(n), "A", day(n - lag))
        for n in ((4, 6) if by_day else (4, 5, 6))
        for lag in (3, 2, 1)
    ]


def test_shared_rolling_windows_exactly_match_per_snapshot_features(spark, capsys):
    rows = series("A", random_walk(40) + [0.0] + [7.0] * 25 + sine_wave(24)) + series(
        "B", sine_wave(12)
    )
    for n, column in (
        (3, "volume"),
        (33, "volume"),
        (35, "high_price"),
        (60, "open_price"),
        (61, "close_price"),
    ):
        rows[n][column] = None
    bars_df = make_df(spark, "daily_bars", rows[:70] + rows[73:])
    calendar = SnapshotCalendar([day(n) for n in range(1, 120)], 30)
    snapshots_df = build_snapshot_features(
        bars_df, calendar, make_df(spark, "ticker string", [("A",), ("B",)])
    )
    snapshots_df.explain()
    plan_above_join, _, plan_below_join = capsys.readouterr().out.partition(
        "Join [bar_date"
    )
    assert "lag(_volume" in plan_below_join and "lag(_volume" not in plan_above_join
    expected_df = prediction_features(calendar.slices(bars_df), calendar.series)
    assert snapshots_df.dtypes == expected_df.dtypes
    assert collect_sorted(
        snapshots_df, "as_of", "ticker", "bar_date"
    ) == collect_sorted(expected_df, "as_of", "ticker", "bar_date")
