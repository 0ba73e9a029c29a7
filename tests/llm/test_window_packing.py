import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barcast.llm import queries
from barcast.llm.kernels.window_fit import plan_windows
from barcast.llm.window_packing import (
    chunk_for_windows,
    pack_windows,
    assemble_padded_windows,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_column_by_id,
    extra_columns_preserved,
    make_edge_case_df,
    table,
    tokenizer_path,
)

WORD_BPE = "word_bpe_49k.json"


def expected_pieces(documents, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    pieces = Counter()
    for doc_id, text, *_ in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            pieces[doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)] += 1
    return pieces


def get_window_loads(placements) -> list[int]:
    """Return sorted window loads from (offset, window, length) tuples, asserting contiguous window IDs and offsets."""
    loads = Counter()
    for offset, window, length in sorted(placements):
        assert offset == loads[window]
        loads[window] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


def assert_best_fit(rows, capacity: int) -> None:
    expected = sorted(plain.best_fit_loads([row.length for row in rows], capacity))
    assert (
        get_window_loads((row.offset, row.sequence_id, row.length) for row in rows)
        == expected
    )


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_run_length_plan_matches_per_piece_best_fit(case):
    capacity, lengths = case
    placements = [
        (
            run.first_offset + n % run.per_window * run.length,
            run.first_window + n // run.per_window,
            run.length,
        )
        for run in plan_windows(Counter(lengths), capacity)
        for n in range(run.extent)
    ]
    assert Counter(length for _, _, length in placements) == Counter(lengths)
    assert get_window_loads(placements) == sorted(
        plain.best_fit_loads(lengths, capacity)
    )


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 40) for length in range(1, 4097)}
    plan = list(plan_windows(histogram, 4096))
    assert (
        sum(run.extent for run in plan) == sum(histogram.values()) > 10**12
        and len(plan) < 30_000
    )


def test_edge_case_rows_round_trip_through_padded_windows(spark):
    packed_df = pack_windows(
        chunk_for_windows(
            make_edge_case_df(spark, "ids", "encoded"), tokenizer_path(WORD_BPE), 250, 2
        ),
        250,
    )
    rows = packed_df.collect()
    windows = {
        row.sequence_id: row
        for row in assemble_padded_windows(packed_df, 250, 7).collect()
    }
    assert Counter(row[:5] for row in rows) == expected_pieces(EDGE_CASE_ROWS, 250)
    assert all(
        windows[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )
    assert_best_fit(rows, 250)


def test_windows_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces_df = spark.sql(
        "SELECT id AS doc_id, id AS length, unhex(repeat('01000000', int(id))) AS ids FROM range(7, 11)"
    )
    windows = sorted(
        assemble_padded_windows(
            pack_windows(pieces_df, 10, "doc_id"), 10, pad_id=300
        ).collect()
    )
    expected = [[1] * 10, [1] * 9 + [300], [1] * 8, [1] * 7 + [300] * 3]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in windows] == expected


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, as_if_large):
    pieces_df = spark.range(900).selectExpr(
        "id", "IF(id % 3 = 0, 7, 1 + pmod(hash(id), 50)) AS length"
    )
    rows = sorted(pack_windows(pieces_df, 50, "id").collect())
    assert rows == sorted(pack_windows(pieces_df.repartition(7), 50, "id").collect())
    assert_best_fit(rows, 50)


def test_handles_column_name_collisions_empty_input_and_invalid_lengths(spark):
    rows = pack_windows(
        make_edge_case_df(spark, "offset", "rank").selectExpr("*", "3 AS length"),
        10,
        "doc_id",
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and extra_columns_preserved(rows)
    assert_best_fit(rows, 10)
    empty_df = pack_windows(
        chunk_for_windows(table(spark, []), tokenizer_path(WORD_BPE), 8, 2), 8
    )
    assert empty_df.collect() == assemble_padded_windows(empty_df, 8).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_windows(
            spark.sql("SELECT explode(array(0, 8, 9, NULL)) AS length"), 8, "length"
        )


def test_query_packs_every_token_by_best_fit(spark, sample_folder):
    rows = queries.packed_windows(spark, sample_folder).collect()
    texts = get_column_by_id(sample_folder, "documents", "text")
    assert Counter(row[:5] for row in rows) == expected_pieces(texts.items(), 4096)
    assert_best_fit(rows, 4096)
