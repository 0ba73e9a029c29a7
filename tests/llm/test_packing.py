import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barcast.llm import queries
from barcast.llm.kernels import tokens
from barcast.llm.kernels.bin_completion import improve_packing, lower_bound
from barcast.llm.packing import tokenize_and_chunk, pack_pieces
from barcast.llm.window_packing import assemble_sequences
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_column_by_id,
    make_edge_case_df,
    random_text,
    table,
    tokenizer_path,
)

WORD_BPE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(WORD_BPE))


@pytest.fixture(scope="module")
def by_word(tokenizer) -> tokens.IdEncoder:
    return tokens.IdEncoder(tokenizer.to_str(), by_word=True)


def encode_token_ids(encoder: tokens.IdEncoder, text: str) -> list[int]:
    return np.frombuffer(
        encoder.encode(pa.array(["Left out.", None, text])[1:])[1].as_py(), "<u4"
    ).tolist()


def expected_pieces(
    tokenizer: Tokenizer, doc_id: int | None, text: str | None, capacity: int
) -> list[tuple]:
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )
    chunks = [
        (start, ids[start : start + capacity]) for start in range(0, len(ids), capacity)
    ]
    return [
        (doc_id, index, start, len(chunk), chunk.tobytes())
        for index, (start, chunk) in enumerate(chunks)
    ]


def count_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, n_improved = random.Random(0), 0
    for _ in range(600):
        sizes = [
            rng.randint(rng.choice([1, 5]), rng.choice([9, 12, 20]))
            for _ in range(rng.randint(0, 11))
        ]
        bins = improve_packing(plain.best_fit(sizes, 20), 20, steps=10**6)
        assert sorted(sum(bins, [])) == sorted(sizes) and all(
            sum(contents) <= 20 for contents in bins
        )
        assert (
            lower_bound(Counter(sizes), 20)
            <= len(bins)
            == plain.min_bin_count(sizes, 20)
        )
        n_improved += len(bins) < len(plain.best_fit_loads(sizes, 20))
    assert n_improved > 3


def test_falls_back_to_best_fit_when_step_limit_is_reached():
    sizes = [5, 4, 4, 3, 2, 2]
    assert [
        len(improve_packing(plain.best_fit(sizes, 10), 10, steps))
        for steps in (0, 2, 100)
    ] == [3, 3, 2]


@settings(max_examples=300, deadline=None)
@given(
    st.text(
        st.sampled_from(" \t\n\x0b\x1c\x85 'sΣİé.7") | st.characters(codec="utf-8"),
        max_size=30,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, by_word, text):
    assert (
        encode_token_ids(by_word, text)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_plain_word_fast_path_matches_tokenizer(tokenizer, by_word):
    rng = random.Random(0)
    words = [
        "".join(
            rng.choices(tokens.LETTERS, k=4) + rng.choices(tokens.PUNCTUATION, k=n % 3)
        )
        for n in range(5000)
    ]
    assert sum(by_word.plain_word.fullmatch(word) is not None for word in words) > 4900
    assert (
        encode_token_ids(by_word, " ".join(words))
        == tokenizer.encode(" ".join(words)).ids
    )


def test_word_cache_stays_bounded(tokenizer, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 40)
    by_word.clear()
    assert (
        encode_token_ids(by_word, random_text(0, 2000))
        == tokenizer.encode(random_text(0, 2000)).ids
    )
    assert len(by_word) <= 40


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer):
    pieces_df = tokenize_and_chunk(
        make_edge_case_df(spark, "ids", "encoded"),
        tokenizer_path(WORD_BPE),
        256,
        end_id=1,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr(
            "*", "'mine' AS pool", "'mine' AS offset", "map(1, 2) AS row"
        ),
        256,
        200,
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(rows, 256) == len(sequences) and all(
        row.pool == "mine" for row in rows
    )
    unpacked = [
        (*r[:4], sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)])
        for r in rows
    ]
    assert Counter(unpacked) == Counter(
        piece
        for row in EDGE_CASE_ROWS
        for piece in expected_pieces(tokenizer, *row[:2], 256)
    )


def test_identical_rows_are_distributed_across_pools(spark):
    rows = pack_pieces(
        spark.range(1000).selectExpr("3 AS length"), 10, pool_size=100
    ).collect()
    assert len(rows) == 1000 and count_sequences(rows, 10) == 334
    assert max(Counter(row.sequence_id % 10 for row in rows).values()) < 150


def test_pooled_packing_beats_best_fit_and_is_independent_of_partitioning(spark):
    pieces_df = spark.range(600).selectExpr(
        "id", "array(5, 4, 4, 3, 2, 2)[id % 6] * 10 - IF(id % 6 < 3, 1, 0) AS length"
    )
    rows, repartitioned_rows = (
        sorted(pack_pieces(df, 100, pool_size=90).collect())
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert rows == repartitioned_rows and count_sequences(rows, 100) < len(
        plain.best_fit([row.length for row in rows], 100)
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_and_chunk(table(spark, []), tokenizer_path(WORD_BPE), 8, 1), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.sql("SELECT explode(array(0, 8, 9, NULL)) AS length"), 8)


def test_query_uses_minimum_number_of_sequences(spark, tokenizer, small_data):
    rows = queries.packed_sequences(spark, small_data).collect()
    texts = get_column_by_id(small_data, "documents", "text")
    expected = [
        piece
        for doc_id, text in texts.items()
        for piece in expected_pieces(tokenizer, doc_id, text, 4096)
    ]
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert count_sequences(rows, 4096) == math.ceil(
        sum(row.length for row in rows) / 4096
    )
