"""Property-based tests against the reference SQL, using deliveries with revisions, ties and edge-case values."""

import math

import duckdb
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from barcast.operators.bars import current_bars
from barcast.operators.features import prediction_features, training_features
from barcast.queries import sql
from tests.builders import at_hour, make_delivery, make_df, random_walk, series
from tests.compare import assert_same_rows

edge_case_numbers = st.sampled_from([None, math.nan, math.inf, 0.0, -7.25, 41.5])
revisions = st.builds(
    lambda ticker, day_offset, hours, overrides: make_delivery(
        ticker, day_offset, 50.0, fetched_at=at_hour(hours), **overrides
    ),
    st.sampled_from("AB"),
    st.integers(-3, 70),
    st.sampled_from([0, 5000]),
    st.dictionaries(
        st.sampled_from(
            ["open_price", "high_price", "low_price", "close_price", "adj_close"]
        ),
        edge_case_numbers,
    )
    | st.fixed_dictionaries({"volume": st.sampled_from([None, 0, 2**40])}),
)


@pytest.mark.parametrize(
    ("name", "features"),
    [("features_train", training_features), ("features_predict", prediction_features)],
)
@settings(max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(revisions, min_size=5, max_size=25), st.integers(1, 4))
def test_features_match_reference_sql_for_any_deliveries_in_any_order(
    spark, name, features, revised_rows, num_partitions
):
    rows = (
        series("A", random_walk(70))
        + series("B", random_walk(30, seed=2))
        + revised_rows
        + revised_rows
    )
    deliveries_df = make_df(spark, "daily_bars", rows)
    expected = (
        duckdb.connect()
        .register("daily_bars", deliveries_df.toArrow())
        .sql(sql.build_statement(name))
        .to_arrow_table()
    )
    assert_same_rows(
        features(
            current_bars(deliveries_df.repartition(num_partitions, "delivery_id"))
        ),
        expected,
    )
