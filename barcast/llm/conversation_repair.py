"""Repairing conversations into an optional system turn and then pairs of user and assistant turns, at least cost."""

from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from barcast.functions.literals import literal, struct
from barcast.llm.formulas import digest
from barcast.llm.kernels.edit_paths import (
    CLOSED,
    EMPTY,
    END,
    MUST_GO,
    EditCosts,
    find_min_cost_edits,
    contract_layers,
    find_boundary_states,
    fold_reports,
    build_row_layers,
)
from barcast.llm.rows import join_lookup
from barcast.operators.frames import aggregate, with_columns, project
from barcast.operators.keyed import enrich_by_key
from barcast.operators.series import Series, add_row_numbers
from barcast.session import checkpoint

DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_TURNS = Series(("conversation",), ("turn", "role", "text"))
_WHITE_SPACE = " \t\n\v\f\r"
_LAYER_SCHEMA = "array<struct<source: int, target: int, cost: bigint, digits: string>>"
_EDITS_SCHEMA = (
    "struct<cost: bigint, audit: string, turns: array<struct<row: int, role: string>>>"
)
_FULL_CONVERSATION_STATES = {"first": str(EMPTY), "last": str(CLOSED)}


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = 1024
) -> DataFrame:
    """Repair the conversations in rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per `segment`, a stretch of at most `segment_rows` rows of a conversation: whether it `is_whole`,
    its `rows` with their `fault`, the `audit` and `cost` of its edits, and its `repaired` turns. See `repaired_turns`
    and `repair_report`.

    A row's fault is the first of 'blank' (only white space), 'duplicate' (its role and text came earlier) and
    'truncated' (it does not end in a full stop, '!' or '?'). Blank and duplicate rows are deleted. The audit has a
    letter per edit: Keep, Rerole to user or assistant, Delete, or Insert an empty turn. Only a role's initial counts,
    and of the cheapest audits the ASCII-least is taken.

    No task holds more than a segment of a conversation, and the result does not depend on `segment_rows`: each
    segment of a longer one is contracted to its best paths between states, and these are searched in the same way.

    A null role or text is one space, and texts of any length are read whole. Null ids form one conversation. Rows
    are taken by turn, nulls first, and ties by role and then text, so a repeated row is a duplicate. No rows give no
    rows, and other columns are ignored.
    """
    if segment_rows < 2:
        raise ValueError("a segment must hold at least two rows")
    rows = project(
        turns,
        "conv_id",
        # Null fields of a struct are equal, so this key also joins the rows without an id.
        conversation="struct(conv_id)",
        turn="bigint(turn)",
        role="coalesce(role, ' ')",
        text="coalesce(text, ' ')",
    )
    sizes = checkpoint(
        aggregate(rows, ["conversation"], n_rows="count(*)").where(
            f"n_rows > {segment_rows}"
        )
    )
    longest = project(sizes, "max(n_rows)").first()[0]
    if longest is None:
        return _apply_edits(_segment_short_conversations(rows), costs)
    sized = join_lookup(rows, sizes, "conversation", "turn, role, text", "left")
    long = _segment_long_conversations(
        sized.where("n_rows IS NOT NULL"), longest, costs, segment_rows
    )
    return _apply_edits(
        _segment_short_conversations(sized.where("n_rows IS NULL")).unionByName(long),
        costs,
    )


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """The result of `repair_conversations` as rows of `conv_id`, `turn` (gapless from 0), `role` and `text`."""
    sized = project(
        segments, "conv_id", "segment", "repaired", conversation="struct(conv_id)"
    )
    before = Series(("conversation",), ("segment",)).earlier("sum(n_turns)")
    counted = project(sized, "conversation", "segment", n_turns="size(repaired)")
    bases = project(counted, "conversation", "segment", base=before).where(
        "segment > 0"
    )
    placed = project(
        sized.join(bases, ["conversation", "segment"], "left"),
        "conv_id",
        "base",
        "posexplode(repaired)",
    )
    return project(
        placed, "conv_id", "coalesce(base, 0) + pos AS turn", "col.role", "col.text"
    )


def build_repair_report(segments: DataFrame) -> DataFrame:
    """The result of `repair_conversations` as one row per conversation: `COUNTS`, `audit` and `repaired_sha256`.

    `gaps` counts the missing turn numbers between the first and the last, and `illegal` the neighbouring rows whose
    initials are not su, ua or au. The digest is that of the repaired `role:text` lines.

    A conversation of one segment is reported where it lies, in the JVM. SHA-256 is sequential, so the segments of a
    longer one stream through one task for it; `repaired_turns` has no such step.
    """
    whole = _counted(segments.where("is_whole"), previous="NULL")
    reports = project(
        whole,
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        repaired_sha256="sha2(transcript, 256)",
    )
    parts = _counted(
        segments.where("NOT is_whole"),
        Series(("conv_id",), ("segment",)).lag("element_at(marks, -1)"),
    )
    # The window has already brought each conversation's segments into one task.
    ordered = parts.sortWithinPartitions("conv_id", "segment")
    fold = partial(
        fold_reports, counts=COUNT_COLUMNS, schema=to_arrow_schema(reports.schema)
    )
    return reports.union(ordered.mapInArrow(fold, reports.schema))


def _counted(segments: DataFrame, previous: str) -> DataFrame:
    """Each segment's `COUNTS`, `audit` and `transcript`, given a formula for the last mark of the one before it."""
    marked = project(
        segments,
        *("conv_id", "segment", "cost", "audit"),
        **{
            fault: f"bigint(size(filter(rows.fault, fault -> fault = '{fault}')))"
            for fault in DEFECT_TYPES
        },
        marks="transform(rows, row -> (row.turn AS turn, left(row.role, 1) AS initial))",
        transcript="binary(array_join(transform(repaired, turn -> concat(turn.role, ':', turn.text)), '\\n'))",
    )
    paired = with_columns(
        marked, before=f"slice(concat(array({previous}), marks), 1, size(marks))"
    )

    def summed(step: str) -> str:
        return f"aggregate(zip_with(before, marks, (a, b) -> {step}), 0L, (total, n) -> total + coalesce(n, 0))"

    return with_columns(
        paired,
        gaps=summed("greatest(b.turn - a.turn - 1, 0)"),
        illegal=summed("int(concat(a.initial, b.initial) NOT IN ('su', 'ua', 'au'))"),
    ).drop("marks", "before")


def _segment_short_conversations(rows: DataFrame) -> DataFrame:
    earlier_copies = Series(("conv_id", "role", "text"), ("turn",)).position()
    marked = with_columns(
        rows.repartition("conv_id"),
        is_repeat=f"{earlier_copies} > 0",
        segment="0L",
        is_last="true",
    )
    # As a constant, the flag lets a reader of only whole or only split conversations skip the other branch.
    return with_columns(
        _collect_segments(marked), **_FULL_CONVERSATION_STATES, is_whole="true"
    )


def _segment_long_conversations(
    rows: DataFrame, longest: int, costs: EditCosts, size: int
) -> DataFrame:
    """The segments of long conversations, each with the `first` and `last` state that the best path has there."""
    numbered = with_columns(add_row_numbers(rows, _TURNS), content=digest("text"))
    seen = enrich_by_key(
        numbered,
        ["conversation", "role", "content"],
        spread_by="row_no",
        first_no="min(row_no)",
    )
    marked = with_columns(
        seen,
        is_repeat="row_no > first_no",
        segment=f"row_no DIV {size}",
        is_last="row_no = n_rows - 1",
    )
    segments = checkpoint(_collect_segments(marked))
    layers = build_row_layers(costs)
    contract = _make_row_udf(
        lambda symbols: contract_layers([layers[symbol] for symbol in symbols]),
        _LAYER_SCHEMA,
    )
    links = segments.select(
        "conversation", "segment", contract("symbols").alias("layer")
    )
    states = _resolve_boundary_states(links, -(-longest // size), size)
    return with_columns(
        segments.join(states, ["conversation", "segment"]), is_whole="false"
    )


def _resolve_boundary_states(links: DataFrame, longest: int, size: int) -> DataFrame:
    """The states around each `layer`. More than `size` layers are contracted again, and solved from the top down."""

    def as_tuples(layers: list) -> list:
        return [[tuple(edge.values()) for edge in layer] for layer in layers]

    placed = project(
        links, "conversation", "layer", place="segment", segment=f"segment DIV {size}"
    )
    in_order = "sort_array(collect_list(struct(place, layer))).layer"
    chains = checkpoint(aggregate(placed, ["conversation", "segment"], layers=in_order))
    if longest > size:
        contract = _make_row_udf(
            lambda layers: contract_layers(as_tuples(layers)), _LAYER_SCHEMA
        )
        upper = chains.select(
            "conversation", "segment", contract("layers").alias("layer")
        )
        bounded = chains.join(
            _resolve_boundary_states(upper, -(-longest // size), size),
            ["conversation", "segment"],
        )
    else:
        bounded = with_columns(chains, **_FULL_CONVERSATION_STATES)
    cross = _make_row_udf(
        lambda layers, *ends: find_boundary_states(as_tuples(layers), *ends),
        "array<struct<first: int, last: int>>",
    )
    crossed = bounded.select(
        "conversation", "segment", posexplode(cross("layers", "first", "last"))
    )
    return project(crossed, "conversation", "col.*", segment=f"segment * {size} + pos")


def _collect_segments(marked: DataFrame) -> DataFrame:
    """Gather each segment's `rows`, and reduce them to the `symbols` that the search needs."""
    ending = f"right(trim(TRAILING {literal(_WHITE_SPACE)} FROM text), 1)"
    fault = """CASE WHEN ending = '' THEN 'blank'
                    WHEN is_repeat THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
    initial = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    symbol = f"CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial) ELSE '{MUST_GO}' END"
    gathered = aggregate(
        with_columns(
            marked, ending=ending, fault=fault, initial=initial, symbol=symbol
        ),
        ["conv_id", "conversation", "segment"],
        rows="sort_array(collect_list(struct(turn, role, text, is_repeat, fault, symbol)))",
        is_last="max(is_last)",
    )
    return with_columns(
        gathered, symbols=f"array_join(rows.symbol, '') || IF(is_last, '{END}', '')"
    ).drop("is_last")


def _apply_edits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Texts stay in the JVM. Python sees only symbols, which most conversations share with many others."""
    layers = build_row_layers(costs)
    result = to_arrow_type(DataType.fromDDL(_EDITS_SCHEMA))

    @arrow_udf(_EDITS_SCHEMA)
    def edits(*columns: pa.Array) -> pa.Array:
        solve = lru_cache(None)(
            lambda symbols, *ends: find_min_cost_edits(
                [layers[symbol] for symbol in symbols], *ends
            )
        )
        return pa.array(map(solve, *(column.to_pylist() for column in columns)), result)

    turn = {
        "role": "coalesce(turn.role, get(rows, turn.row).role)",
        "text": "coalesce(get(rows, turn.row).text, '')",
    }
    return project(
        segments.select("*", edits("symbols", "first", "last").alias("edits")),
        *("conv_id", "segment", "is_whole", "edits.audit", "edits.cost"),
        rows="transform(rows, row -> (row.turn AS turn, row.role AS role, row.fault AS fault))",
        repaired=f"transform(edits.turns, turn -> {struct(turn)})",
    )


def _make_row_udf(function, result: str):
    """`function` applied to each row of some columns, which cross to Python in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result))

    @arrow_udf(result)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *(column.to_pylist() for column in columns)), arrow_type
        )

    return apply
