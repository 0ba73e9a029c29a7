from pytest import approx

from barcast.operators import sequences, splits
from barcast.operators.frames import with_columns
from barcast.operators.settings import load_settings
from barcast.schemas import FEATURES
from tests.builders import day, make_df, keyed, collect_sorted, make_settings_file


def history(spark, **prices: list[float]):
    """Build a price history DataFrame with the next price as the target and all other features nearly constant."""
    rows = [
        (ticker, day(n), *pair)
        for ticker, closes in prices.items()
        for n, pair in enumerate(zip(closes, closes[1:]))
    ]
    other_features = {
        column: "7 + adj_close * 1e-13"
        for column in FEATURES.values()
        if column != "adj_close"
    }
    return with_columns(
        make_df(
            spark, "ticker string, bar_date date, adj_close double, target double", rows
        ),
        **other_features
    )


def settings(spark, **overrides: dict):
    return load_settings(
        make_df(
            spark,
            "ticker_settings",
            [
                make_settings_file(ticker, **values)
                for ticker, values in overrides.items()
            ],
        )
    )


def sequential_prices(length: int) -> list[float]:
    return [float(n) for n in range(1, length + 1)]


def test_sequences_use_per_ticker_settings_and_labels_are_two_bars_ahead(spark):
    settings_df = settings(
        spark,
        A={"FEATURE_COLS": ["gap", "Adj Close"], "SEQUENCE_LENGTH": 3},
        B={"FEATURE_COLS": ["Adj Close"], "SEQUENCE_LENGTH": 8},
        SHORT={"SEQUENCE_LENGTH": 9},
    )
    scaled_df = sequences.scale_history(
        history(
            spark,
            A=sequential_prices(10),
            B=sequential_prices(10),
            SHORT=sequential_prices(10),
        ),
        settings_df,
    )
    samples = keyed(sequences.build_sliding_sequences(scaled_df), "ticker", "sample_no")
    assert samples.keys() == {*(("A", n) for n in range(6)), ("B", 0)}
    first = samples["A", 0]
    assert first["x"] == [approx([0, (price - 1) / 8], abs=1e-9) for price in (1, 2, 3)]
    assert (first["first_date"], first["bar_date"], 2 + 8 * first["y"]) == (
        day(0),
        day(3),
        5,
    )
    assert samples["B", 0]["x"] == [[n / 8] for n in range(8)]


def test_split_boundaries_round_floating_point_products_down(spark):
    settings_df = settings(
        spark, A={"SEQUENCE_LENGTH": 30, "TRAIN_RATIO": 0.7, "VAL_RATIO": 0.2}
    )
    samples = collect_sorted(
        splits.assign_temporal_splits(
            history(spark, A=sequential_prices(201)), settings_df
        ),
        "bar_date",
    )
    assert [row["split_name"] for row in samples] == ["train"] * 118 + [
        "validation"
    ] * 34 + ["test"] * 18


def test_training_window_is_selected_after_filtering(spark):
    prices = [30.0, 31.0, 32.0, 5.0, 34.0, 6.0, 36.0]
    history_df = history(spark, A=prices, B=prices)
    relevance_filter = splits.RelevanceFilter(min_price=25, min_date=day(1))
    settings_df = settings(spark, A={"DF_SIZE": 2}, B={})
    window = collect_sorted(
        splits.select_training_window(history_df, settings_df, relevance_filter),
        "ticker",
        "row_no",
    )
    assert [(row["row_no"], row["adj_close"]) for row in window] == [
        (0, 32),
        (1, 34),
        (0, 31),
        (1, 32),
        (2, 34),
    ]
    impact = keyed(
        splits.compute_filter_impact(history_df, relevance_filter), "ticker"
    )["A"]
    assert (
        impact["n_price_removed"],
        impact["n_date_removed"],
        impact["date_pct"],
    ) == (2, 1, 25)
