"""Tests for conversation repair. All chat turns are synthetic, and many are deliberately malformed."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from barcast.llm.kernels.edit_paths import (
    CLOSED,
    EMPTY,
    END,
    EditCosts,
    find_min_cost_edits,
    build_row_layers,
)
from barcast.session import checkpoint
from tests.builders import make_df
from tests.llm import plain
from tests.llm.corpus import get_physical_plan

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
CHEAP_INSERT_COSTS = {"rerole": 2, "delete": 2, "insert": 1, "truncated": 1}


def assert_repair_matches_reference(
    turns, rows: list[tuple], segment_rows: int = 1024, **costs: int
) -> None:
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    expected = {
        conv_id: plain.repair(conv_rows, **costs)
        for conv_id, conv_rows in conversations.items()
    }
    segments_df = checkpoint(
        repair_conversations(turns, EditCosts(**costs), segment_rows)
    )
    assert segments_df.filter(f"size(rows) > {segment_rows}").isEmpty()
    report = build_repair_report(segments_df).collect()
    assert len(report) == len(expected)
    assert {row[0]: row[1:] for row in report} == {
        conv_id: summary for conv_id, (summary, _) in expected.items()
    }
    expected_turns = [
        (conv_id, n, *turn)
        for conv_id, (_, repaired) in expected.items()
        for n, turn in enumerate(repaired)
    ]
    assert sorted(
        map(tuple, explode_repaired_turns(segments_df).collect()), key=str
    ) == sorted(expected_turns, key=str)


@settings(max_examples=1500, deadline=None)
@given(
    st.text("suaoSUAOx", max_size=9),
    st.integers(0, 4),
    st.integers(0, 6),
    st.integers(1, 5),
    st.integers(0, 5),
)
def test_integer_weights_minimize_cost_and_break_ties_by_audit(
    symbols, rerole, delete, insert, truncated
):
    costs = rerole, delete, insert, truncated
    faults = [
        "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
        for symbol in symbols
    ]
    rows = [
        (ROLES[symbol.lower()], str(n), faults[n]) for n, symbol in enumerate(symbols)
    ]
    layers = build_row_layers(EditCosts(*costs))
    result = find_min_cost_edits(
        [layers[symbol] for symbol in symbols + END], EMPTY, CLOSED
    )
    turns = [
        (role or rows[row][0], "" if row is None else str(row))
        for row, role in map(dict.values, result["turns"])
    ]
    assert (result["cost"], result["audit"], turns) == plain.find_min_cost_repair(
        rows, *costs
    )


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 2, "user", "Because. \n"),
        (1, 5, "user", "And th"),
        (1, 6, "assistant", "\t"),
    ]
    (report,) = build_repair_report(
        repair_conversations(make_df(spark, SCHEMA, rows))
    ).collect()
    assert report[:-1] == (1, 2, 1, 1, 1, 3, 7, "KKDRDD")
    assert report.repaired_sha256 == plain.sha256(
        "system:Be brief.\nuser:Why?\nassistant:Because. \n"
    )


@pytest.mark.parametrize(
    ("segment_rows", "costs"), [(1024, {}), (4, {}), (7, CHEAP_INSERT_COSTS)]
)
def test_segmented_repair_of_long_conversations_matches_reference(
    spark, as_if_large, segment_rows, costs
):
    rng = random.Random(segment_rows)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "", None]
    texts = [
        f"{n}{ending}"
        for n in range(40)
        for ending in (".", "!", "? ", ".", "", ".\x85")
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(2 * length)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, length in [
            (None, 70),
            (-1, 64),
            (-2, 17),
            *((n, 1 + n % 11) for n in range(40)),
        ]
        for _ in range(length)
    ]
    rows += [(-3, 0, "user", "Again.")] * 30 + [(-3, 1, "assistant", "Yes.")]
    assert_repair_matches_reference(
        make_df(spark, SCHEMA, rows).repartition(3), rows, segment_rows, **costs
    )


def test_short_conversations_shuffle_once_and_keep_text_in_jvm(spark):
    turns_df = spark.range(40).selectExpr(
        "id DIV 4 AS conv_id", "id AS turn", "'user' AS role", "id || '.' AS text"
    )
    plan = get_physical_plan(build_repair_report(repair_conversations(turns_df)))
    assert plan.count("Exchange") == plan.count("ArrowEvalPython") == 1
    assert "LocalTableScan <empty>" in plan.split("MapInArrow")[1].splitlines()[1]


def test_mixed_length_conversations_are_each_repaired_once(spark):
    conversations = {
        conv_id: [(n, "user", f"{n % 5}.") for n in range(length)]
        for conv_id, length in enumerate((3, 4, 5, 9))
    }
    turns_df = make_df(
        spark,
        SCHEMA,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
    )
    report_df = build_repair_report(repair_conversations(turns_df, segment_rows=4))
    assert get_physical_plan(report_df).count("ArrowEvalPython [edits(") == 2
    assert sorted(map(tuple, report_df.collect())) == [
        (conv_id, *plain.repair(rows)[0]) for conv_id, rows in conversations.items()
    ]


def test_handles_edge_case_rows_and_colliding_columns(spark):
    rows = [
        (None, None, None, None),
        (1, None, "user", "x" * 3_000_000 + "."),
        (1, None, None, "No role."),
        (2, 7, "user", ""),
        (2, 7, "user", None),
        (3, -4, "üser", "Ünï 😀\x00!"),
        (3, 2**40, "Assistant", "${spark.app.name}."),
    ]
    extra_cols = [
        f"'mine' AS {name}"
        for name in ("conversation", "segment", "rows", "fault", "n_rows", "first")
    ]
    assert_repair_matches_reference(
        make_df(spark, SCHEMA, rows).selectExpr("*", *extra_cols), rows
    )


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    assert_repair_matches_reference(make_df(spark, SCHEMA, []), [])
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
