import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from barcast.llm import queries
from barcast.llm.kernels.equal_average import CodebookSearch
from barcast.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    read_codebooks,
    write_codebooks,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import plain

SCHEMA = "vec_id bigint, embedding array<float>, label int"


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 3),
    st.integers(1, 9),
    st.integers(1, 4),
    st.sampled_from([1, 3, 200]),
)
def test_codebook_search_matches_brute_force_including_ties(
    seed, n_subspaces, n_entries, subspace_dim, max_value
):
    rng = np.random.default_rng(seed)
    codebooks = rng.integers(
        -max_value, max_value + 1, (n_subspaces, n_entries, subspace_dim)
    )
    points = rng.integers(
        -2 * max_value, 2 * max_value + 1, (40, n_subspaces * subspace_dim)
    )
    np.testing.assert_array_equal(
        CodebookSearch(codebooks).nearest(points),
        plain.nearest_entries(points, codebooks),
    )


def test_entry_exactly_on_bound_is_not_pruned():
    assert CodebookSearch(np.array([[[-1, -1], [1, 1]]])).nearest(np.array([[0, 0]]))[
        0
    ].tolist() == [[0]]


def test_search_prunes_most_distance_computations():
    rng = np.random.default_rng(0)
    codebooks = rng.integers(-99, 99, (16, 64, 4))
    points = rng.integers(-99, 99, (5000, 64))
    search = CodebookSearch(codebooks)
    np.testing.assert_array_equal(
        search.nearest(points), plain.nearest_entries(points, codebooks)
    )
    assert search.n_distances < 5000 * 16 * 64 / 2


def test_fit_codebooks_matches_reference_on_skewed_data(spark, as_if_large):
    values = np.random.default_rng(1).normal(0, 0.2, (300, 6)).astype(np.float32)
    values[::3] = values[0]
    vectors_df = make_df(spark, SCHEMA, enumerate(values.tolist())).repartition(7)
    codebooks = fit_codebooks(vectors_df, parts=3, entries=8, rounds=3)
    points = np.floor(256 * values).astype(np.int64)
    np.testing.assert_array_equal(
        codebooks.entries, plain.fitted_codebooks(points, 3, 8, 3)
    )
    rows = sorted(
        decode_vectors(encode_vectors(vectors_df, codebooks), codebooks).collect()
    )
    expected_codes, distances = plain.nearest_entries(points, codebooks.entries)
    assert [list(row.code) for row in rows] == expected_codes.tolist()
    decoded = np.floor(256 * np.array([row.embedding for row in rows]))
    assert (
        [row.error for row in rows]
        == distances.sum(axis=1).tolist()
        == ((decoded - points) ** 2).sum(1).tolist()
    )


def test_handles_edge_case_vectors_ids_and_column_names(spark):
    valid_rows = [
        (None, [1.0, -0.001]),
        (2, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (2, [0.25, 0.0]),
    ]
    wrong_dim_rows = [(3, []), (4, [1.0] * 50_000)]
    invalid_rows = [
        (0, None),
        (1, [None, 1.0]),
        (5, [math.nan, 0.0]),
        (6, [0.0, -math.inf]),
    ]
    extra_columns = [
        f"'mine' AS {name}" for name in ("row", "point", "x", "coded", "Code")
    ]
    vectors_df = make_df(
        spark, SCHEMA, valid_rows + wrong_dim_rows + invalid_rows
    ).selectExpr("*", *extra_columns)
    codebooks = fit_codebooks(vectors_df, parts=2)
    assert codebooks.entries.tolist() == [
        [[64], [128], [128], [256]],
        [[0], [128], [128], [-1]],
    ]
    assert codebooks.sha256 == plain.sha256("64,128,128,256,0,128,128,-1")
    rows = decode_vectors(encode_vectors(vectors_df, codebooks), codebooks).collect()
    assert [row.code for row in rows] == [
        b"\3\3",
        b"\1\1",
        b"\1\1",
        b"\0\0",
        None,
        None,
    ]
    assert [(row.error, row.embedding is None) for row in rows] == [(0, False)] * 4 + [
        (None, True)
    ] * 2
    assert {row[3:7] for row in rows} == {("mine",) * 4}


def test_handles_empty_input_and_rejects_invalid_dimensions_and_values(spark):
    for rows, expected_codes in (([], []), ([(1, None), (2, [])], [None])):
        vectors_df = make_df(spark, SCHEMA, rows)
        assert [
            row.code
            for row in encode_vectors(vectors_df, fit_codebooks(vectors_df)).collect()
        ] == expected_codes
    with pytest.raises(ValueError, match="3 components"):
        fit_codebooks(make_df(spark, SCHEMA, [(1, [1.0, 2.0, 3.0])]), parts=2)
    with pytest.raises(PySparkException, match="too large"):
        fit_codebooks(make_df(spark, SCHEMA, [(1, [1e30])]), parts=1)


def test_query_matches_reference_sql(spark, sample_folder):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS SELECT * FROM '{sample_folder}/embeddings.parquet'"
    )
    expected = connection.sql(queries.VECTOR_CODES_SQL).to_arrow_table()
    assert_same_rows(queries.vector_codes(spark, sample_folder), expected)


@pytest.mark.parametrize("n_vectors", [0, 9])
def test_codebooks_round_trip_and_digest_mismatch_raises(spark, tmp_path, n_vectors):
    vectors_df = make_df(
        spark, SCHEMA, [(n, [n / 7, -n / 3, 0.5, n % 2], 0) for n in range(n_vectors)]
    )
    fitted = fit_codebooks(vectors_df, parts=2, entries=3, rounds=1, scale=64)
    path = str(tmp_path / "books")
    write_codebooks(spark, fitted, path)
    loaded = read_codebooks(spark, path)
    np.testing.assert_array_equal(loaded.entries, fitted.entries, strict=True)
    assert loaded.scale == 64

    # Write a copy with a deliberately corrupted digest.
    spark.read.parquet(path).replace(fitted.sha256, "0" * 64).write.parquet(
        str(tmp_path / "spoilt")
    )
    with pytest.raises(ValueError, match="digest"):
        read_codebooks(spark, str(tmp_path / "spoilt"))
