import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from barcast.llm import near_dedup, queries
from barcast.llm.kernels import alignment
from barcast.llm.kernels.alignment import is_within_edit_distance
from barcast.llm.kernels.order_minhash import (
    OrderMinHasher,
    add_counts,
    count_tokens,
    hash_words,
    hash_shingles,
    select_rare_tokens,
)
from barcast.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_column_by_id,
    extra_columns_preserved,
    make_docs_df,
    make_edge_case_df,
    random_text,
    table,
)

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"x{rng.random()}"], [words[index], "the"]]
        )
    return " ".join(words)


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES, st.sampled_from([1, 2, 3, 256]))
def test_banded_alignment_matches_full_edit_distance(a, b, strip_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_STRIP", strip_size)
        actual = [
            is_within_edit_distance(np.array(a), np.array(b), limit)
            for limit in range(17)
        ]
    assert actual == [plain.edit_distance(a, b) <= limit for limit in range(17)]


def test_alignment_handles_very_long_edited_and_reordered_texts():
    words = hash_words(random_text(0, 80_000))
    edited = np.where(np.arange(80_000) % 40, words, 0)
    paragraphs = words.reshape(-1, 2, 100)
    assert is_within_edit_distance(words, edited, 16_000) and is_within_edit_distance(
        words, edited, 2000
    )
    assert not is_within_edit_distance(
        words, edited, 1999
    ) and not is_within_edit_distance(words, paragraphs[:, ::-1].ravel(), 16_000)


def test_finds_near_duplicates_when_scattered_edits_change_most_shingles(spark):
    rng = random.Random(1)
    originals = [random_text(seed, 400) for seed in range(100)]
    edited = [apply_random_edits(text, 10 + n, rng) for n, text in enumerate(originals)]
    clusters = {
        row.doc_id: row.class_id
        for row in find_near_duplicates(
            make_docs_df(spark, originals + edited)
        ).collect()
    }
    detected = {doc_id for doc_id in range(100) if clusters[doc_id + 100] == doc_id}
    expected = {
        doc_id
        for doc_id in range(100)
        if plain.near_duplicate_pairs({0: originals[doc_id], 1: edited[doc_id]})
    }
    assert (
        set(range(25)) <= detected <= expected
        and len(detected) >= 0.9 * len(expected)
        and len(expected) < 100
    )


@settings(max_examples=500, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 40),
    st.sampled_from([0.5, 0.6, 0.8, 0.9]),
    st.integers(0, 9),
)
def test_near_duplicates_share_rare_token_within_length_bound_for_any_frequencies(
    seed, n_words, similarity, frequency_cap
):
    rng = random.Random(seed)
    text = random_text(seed, n_words)
    texts = [text, apply_random_edits(text, int((1 - similarity) * n_words), rng)]
    hashed_texts = list(map(hash_words, texts))
    frequencies = np.array(rng.choices(range(frequency_cap + 1), k=500))
    for batch in add_counts(count_tokens([pa.record_batch({"text": texts})], 500)):
        frequencies += batch["counts"][0].values.to_numpy()[:500]
    selections = (
        select_rare_tokens(words, frequencies, similarity, frequency_cap)
        for words in hashed_texts
    )
    assert len(
        np.intersect1d(
            *(
                rare["tokens"][rare["reaches"] >= max(map(len, hashed_texts))]
                for rare in selections
            )
        )
    )


def test_repeated_shingles_are_labelled_by_occurrence():
    short, long = (set(hash_shingles(hash_words("la " * n), 5)) for n in (10, 30))
    assert (len(short), len(long)) == (6, 26) and short < long


def test_minhash_has_expected_collision_rate_and_is_order_sensitive():
    hasher = OrderMinHasher(4000, 4)
    shingles = hash_shingles(hash_words(random_text(0, 504)), 5)
    assert np.mean(hasher(shingles[:450]) == hasher(shingles[50:])) == pytest.approx(
        0.8**4, abs=0.03
    )
    assert not np.any(hasher(shingles) == hasher(shingles[::-1]))


def test_thresholds_are_inclusive_and_reordered_texts_are_not_duplicates(spark):
    words = random_text(0, 105).split()
    halves = (random_text(1, 100), random_text(2, 100))
    texts = [
        " ".join(part)
        for part in (
            words[:84],
            map(str.upper, words[:104]),
            words[22:],
            halves,
            halves[::-1],
        )
    ]
    rows = sorted(find_near_duplicates(make_docs_df(spark, texts)).collect())
    assert [row[1:4] for row in rows] == [
        (0, 2, True),
        (0, 2, False),
        (2, 1, True),
        (3, 1, True),
        (4, 1, True),
    ]


def test_finds_all_near_duplicates_in_oversized_buckets(spark, as_if_large):
    rng = random.Random(0)
    template = random_text(0, 120)
    passage = random_text(1, 70)
    chain = [random_text(2, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = [
        apply_random_edits(template, rng.randint(1, 4), rng) for _ in range(150)
    ] + chain
    texts += [
        f"{passage} {random_text(seed, rng.randint(5, 40))}" for seed in range(10, 70)
    ] + [chain[3]] * 100
    rng.shuffle(texts)
    rows = find_near_duplicates(
        make_docs_df(spark, texts), NearDuplicateConfig(block_texts=3)
    ).collect()
    expected = plain.near_duplicate_clusters(dict(enumerate(texts)))
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert {row.doc_id: row.class_size for row in rows if row.kept} == Counter(
        expected.values()
    )


def test_tokens_shared_only_within_one_cluster_are_not_indexed(spark):
    cluster_text = random_text(0, 100)
    other_text = " ".join(f"other{n}" for n in range(100))
    rows = [(n, 0, 101, f"{cluster_text} x{n}") for n in range(200)] + [
        (n, n, 101, f"{other_text} x{n}") for n in (200, 201)
    ]
    nodes_df = spark.createDataFrame(
        rows, "node bigint, label bigint, size bigint, text string"
    )
    entry_counts = Counter(
        row.label
        for row in near_dedup._index_rare_tokens(
            nodes_df, 202 * 101, NearDuplicateConfig()
        ).collect()
    )
    assert entry_counts[200] == entry_counts[201] > 0 and entry_counts[0] == 0


def test_only_oversized_buckets_are_broadcast(spark, monkeypatch):
    broadcast_counts = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_counts.append(df.count()) or original_broadcast(df),
    )
    nodes_df = spark.range(300).selectExpr(
        "id AS node", "10L AS size", "array(-1L, id DIV 2, 1000 + id) AS buckets"
    )
    members = near_dedup._find_bucket_members(nodes_df, NearDuplicateConfig()).collect()
    assert sorted(members) == sorted(
        row for n in range(300) for row in [(n, 0, 3), (n, n - n % 2, 1)]
    )
    assert broadcast_counts == [1]


def test_deduplicates_edge_case_rows_and_very_long_text(spark):
    docs_df = make_edge_case_df(spark, "kept", "buckets")
    near_duplicate_df = docs_df.filter("doc_id = 8").withColumns(
        {"doc_id": lit(9), "text": expr("'new ' || text")}
    )
    rows = drop_near_duplicates(
        docs_df.union(near_duplicate_df), NearDuplicateConfig(block_words=50_000)
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        {r for r in EDGE_CASE_ROWS if plain.words(r[1]) or r[0] == 4}
    )
    assert extra_columns_preserved(rows)


def test_empty_input_has_no_clusters(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_brute_force_pairwise_comparison(spark, small_data):
    clusters = {
        row.doc_id: row.class_id
        for row in queries.near_copies(spark, small_data).collect()
    }
    assert clusters == plain.near_duplicate_clusters(
        get_column_by_id(small_data, "documents", "text")
    )
