import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barcast.llm import queries
from barcast.llm.kernels import tree
from barcast.llm.kernels.best_fit import best_fit_decreasing, compute_balanced_capacity
from barcast.llm.sharding import assign_shards, write_shards
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_column_by_id,
    extra_columns_preserved,
    make_docs_df,
    make_edge_case_df,
    table,
)


def get_shard_loads(runs) -> Counter:
    loads = Counter()
    for size, count, shard in runs:
        loads[shard] += size * count
    return loads


def validate_and_get_shard_loads(rows, get_text=lambda row: row.text) -> Counter:
    """Assert that slots are contiguous and identical texts share a shard, then return the bytes per shard."""
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[get_text(row) or ""].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return get_shard_loads(
        (len((get_text(row) or "").encode()) + 8, 1, row.shard) for row in rows
    )


def test_tree_stays_balanced_and_pops_ceiling_key():
    rng, root, keys = random.Random(0), None, set()
    for step in range(2000):
        key = (step if step < 500 else rng.randrange(600), step)
        root, keys = tree.insert(root, key), keys | {key}
        if step % 3 == 0:
            min_key = (rng.randrange(700), 0)
            popped, root = tree.pop_at_least(root, min_key)
            assert popped == min((key for key in keys if key >= min_key), default=None)
            keys.discard(popped)
        assert tree.height(root) <= 1.45 * math.log2(len(keys) + 2)


@given(st.lists(st.integers(1, 60), max_size=60), st.integers(1, 100))
def test_run_length_packing_matches_per_item_best_fit(sizes, capacity):
    loads = get_shard_loads(best_fit_decreasing(Counter(sizes), capacity))
    assert [loads[shard] for shard in range(len(loads))] == plain.best_fit_loads(
        sizes, capacity
    )


@given(st.lists(st.integers(1, 60), min_size=1, max_size=80), st.integers(1, 9))
def test_fixed_bin_count_keeps_loads_within_one_item_of_mean(sizes, n_bins):
    histogram = Counter(sizes)
    loads = get_shard_loads(
        best_fit_decreasing(
            histogram, compute_balanced_capacity(histogram, n_bins), n_bins
        )
    )
    assert loads.total() == sum(sizes) and loads.keys() <= set(range(n_bins))
    assert all(
        abs(loads[shard] - sum(sizes) / n_bins) <= max(sizes) for shard in range(n_bins)
    )


def test_fixed_capacity_shards_match_best_fit(spark):
    texts = [chr(97 + n % 26) * (n * n % 90) for n in range(120)] + ["too large" * 50]
    loads = validate_and_get_shard_loads(
        assign_shards(make_docs_df(spark, texts), capacity=200).collect()
    )
    group_sizes = [(len(text) + 8) * count for text, count in Counter(texts).items()]
    assert [loads[shard] for shard in range(len(loads))] == plain.best_fit_loads(
        group_sizes, 200
    )


def test_oversized_group_gets_dedicated_shard_and_files_round_trip(
    spark, as_if_large, tmp_path
):
    texts = ["same"] * 500 + [f"{n:04}" for n in range(601)]
    write_shards(
        assign_shards(make_docs_df(spark, texts), shards=4),
        str(tmp_path / "shards"),
        rows_per_task=100,
    )
    loads = validate_and_get_shard_loads(
        spark.read.parquet(str(tmp_path / "shards")).collect()
    )
    assert sorted(loads.values()) == [12 * n_rows for n_rows in (200, 200, 201, 500)]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = assign_shards(make_edge_case_df(spark, "shard", "SLOT"), shards=3).collect()
    assert len(validate_and_get_shard_loads(rows)) == 3 and extra_columns_preserved(
        rows
    )
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert assign_shards(table(spark, []), shards=3).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(table(spark, []))


def test_query_balances_bytes_across_shards(spark, medium_data):
    texts = get_column_by_id(medium_data, "documents", "text")
    rows = queries.best_fit_shards(spark, medium_data).collect()
    loads = validate_and_get_shard_loads(rows, lambda row: texts[row.doc_id])
    assert sorted(loads) == list(range(24)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)


def test_groups_that_exactly_fill_capacity_share_a_shard(spark):
    docs_df = spark.range(100).selectExpr("id AS doc_id")
    rows = assign_shards(
        docs_df, capacity=20_002, group="doc_id", size="10001"
    ).collect()
    assert len({row.shard for row in rows}) == 50
