import pytest

from barcast.plans.history import build_history, refresh_history
from barcast.sources.tables import UpsertTable
from barcast.sources.warehouse import Warehouse
from tests import brute_force
from tests.builders import (
    make_artifact,
    at_hour,
    day,
    make_delivery,
    make_df,
    keyed,
    random_walk,
    collect_sorted,
    series,
    ticker_lists,
)
from tests.compare import assert_same_rows

PRICES = random_walk(50)
DELIVERIES = (
    series("A", PRICES)
    + series("B", PRICES)
    + series("SHORT", PRICES[:21])
    + series("UNLISTED", PRICES)
)


def get_execution_timestamps(df, *key_columns: str) -> dict:
    rows_by_key = keyed(
        df.select(*key_columns, "execution_timestamp").distinct(), *key_columns
    )
    return {key: row["execution_timestamp"] for key, row in rows_by_key.items()}


def test_build_history_filters_dates_first_and_overwrites_only_processed_tickers(
    spark, warehouse
):
    deliveries_df = make_df(spark, "daily_bars", DELIVERIES)
    before = get_execution_timestamps(
        build_history(warehouse, deliveries_df, ticker_lists(spark, "A,B")), "ticker"
    )
    ticker_lists_df = ticker_lists(spark, "A,B,SHORT,UNKNOWN")
    history_df = build_history(
        warehouse,
        deliveries_df.filter("ticker != 'B'"),
        ticker_lists_df,
        day(10),
        day(40),
    )
    rows = collect_sorted(history_df.filter("ticker = 'A'"), "bar_date")
    assert [row["rsi_14"] for row in rows] == pytest.approx(
        brute_force.rsi(PRICES[10:40], 14)[19:-1]
    )
    after = get_execution_timestamps(history_df, "ticker")
    assert (
        after.keys() == {"A", "B"}
        and after["A"] > before["A"]
        and after["B"] == before["B"]
    )
    assert keyed(warehouse.history.groups(), "ticker").keys() == {"A", "B", "SHORT"}


def test_incremental_refresh_matches_full_rebuild_and_skips_unchanged_tickers(
    spark, warehouse, tmp_path
):
    ticker_lists_df = ticker_lists(spark, "A,B,SHORT")
    before = get_execution_timestamps(
        build_history(
            warehouse, make_df(spark, "daily_bars", DELIVERIES), ticker_lists_df
        ),
        "ticker",
    )
    revisions = [
        make_delivery("A", 3, 70.0, fetched_at=at_hour(2000)),
        make_delivery("SHORT", 3, None, fetched_at=at_hour(2000)),
    ]
    deliveries_df = make_df(spark, "daily_bars", DELIVERIES + revisions)
    assert keyed(
        refresh_history(warehouse, deliveries_df, ticker_lists_df, since=at_hour(2000)),
        "ticker",
    ).keys() == {"A", "SHORT"}
    refreshed_df = warehouse.history.read()
    rebuilt_df = build_history(
        Warehouse(spark, str(tmp_path)), deliveries_df, ticker_lists_df
    )
    assert_same_rows(
        refreshed_df.drop("execution_timestamp"), rebuilt_df.drop("execution_timestamp")
    )
    after = get_execution_timestamps(refreshed_df, "ticker")
    assert "SHORT" in before and "SHORT" not in after and after["B"] == before["B"]


def test_interrupted_republish_keeps_serving_previous_model(
    spark, warehouse, monkeypatch
):
    def publish(sequence_length: int) -> None:
        warehouse.models.publish(
            make_df(
                spark,
                "model_artifacts",
                [make_artifact("A", "v1", sequence_length=sequence_length)],
            )
        )

    def fail_on_scalers_upsert(table, df, original_upsert=UpsertTable.upsert):
        if table is warehouse.models.scalers:
            raise InterruptedError
        return original_upsert(table, df)

    publish(3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", fail_on_scalers_upsert)
        publish(4)
    assert [
        row["sequence_length"] for row in collect_sorted(warehouse.models.read())
    ] == [3]
    publish(5)
    assert [
        row["sequence_length"] for row in collect_sorted(warehouse.models.read())
    ] == [5]
